"""Client key of a log line: the last delimited field.

A line such as ``GET|/v1/feed|200|10.0.0.1`` names its client in the last
field. Trailing delimiters are ignored (``a|b|`` names ``b``), an empty line
names the empty client ``''``, and a null line or one made only of
delimiters names none. Keys are exact strings: no trimming or case folding.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIMITER = "|"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip_trailing(value: Column, delimiter: str) -> Column:
    if len(delimiter) == 1:
        return F.rtrim(value, F.lit(delimiter))
    return F.regexp_replace(value, "(" + re.escape(delimiter) + ")+$", "")


def last_field(value: str | Column = "value", delimiter: str = DELIMITER) -> Column:
    """Key named by the last field of ``value``; null where the line names none."""
    v = _col(value)
    stripped = _strip_trailing(v, delimiter)
    return (
        F.when(v.isNull() | ((v != F.lit("")) & (stripped == F.lit(""))), F.lit(None).cast("string"))
        .otherwise(F.substring_index(stripped, delimiter, -1))
    )


def names_client(value: str | Column = "value", delimiter: str = DELIMITER) -> Column:
    """Predicate: the line names a client (``last_field`` is not null). Cheap: no split."""
    v = _col(value)
    return v.isNotNull() & ((v == F.lit("")) | (_strip_trailing(v, delimiter) != F.lit("")))


def malformed_reason(value: str | Column = "value", delimiter: str = DELIMITER) -> Column:
    """Why a line names no client: 'null_value', 'only_delimiters', or null if it names one."""
    v = _col(value)
    stripped = _strip_trailing(v, delimiter)
    return (
        F.when(v.isNull(), F.lit("null_value"))
        .when((v != F.lit("")) & (stripped == F.lit("")), F.lit("only_delimiters"))
    )


def normal_form(key: str | Column = "key") -> Column:
    """Spelling-insensitive form of a key: surrounding blanks and tabs removed, lower-cased.

    Each character is lower-cased by itself, so a sigma doesn't depend on where it stands.
    """
    k = F.translate(_col(key), "\u03a3\u0130", "\u03c3i")
    return F.lower(F.regexp_replace(k, "^[ \\t]+|[ \\t]+$", ""))
