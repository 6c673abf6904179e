"""Wire layouts of the topics, as column expressions.

* string: UTF-8 bytes.
* long: 8 bytes, big-endian two's complement (3 -> 0000000000000003).
* windowed key: the client's UTF-8 bytes followed by the window start as an
  8-byte big-endian epoch-millisecond long; the end is implied by the size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def long_to_bytes(n: str | Column) -> Column:
    """8-byte big-endian two's-complement encoding of a long."""
    return F.unhex(F.lpad(F.hex(_col(n).cast("long")), 16, "0"))


def bytes_to_long(b: str | Column) -> Column:
    """Long of exactly 8 big-endian bytes; null for null or any other length."""
    c = _col(b)
    return F.when(F.length(c) == 8, F.conv(F.hex(c), 16, -10).cast("long"))


def utf8_text(b: str | Column) -> Column:
    """Bytes read as UTF-8 text, each invalid sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(_col(b).cast("string"))


def utf8_valid(b: str | Column) -> Column:
    """Whether the bytes are valid UTF-8; null for null."""
    return F.is_valid_utf8(_col(b).cast("string"))


def window_key_bytes(key: str | Column, window_start: str | Column) -> Column:
    """Windowed key layout: UTF-8 client bytes, then the 8-byte start in epoch ms."""
    return F.concat(F.encode(_col(key), "UTF-8"), long_to_bytes(F.unix_millis(_col(window_start))))


def window_key_client(b: str | Column) -> Column:
    """Client bytes of a windowed key (all but the last 8); null if shorter than 8."""
    c = _col(b)
    return F.when(F.length(c) >= 8, c.substr(F.lit(1), F.length(c) - 8))


def window_key_start_ms(b: str | Column) -> Column:
    """Window start (epoch ms) of a windowed key; null if shorter than 8 bytes."""
    c = _col(b)
    return F.when(F.length(c) >= 8, bytes_to_long(c.substr(F.length(c) - 7, F.lit(8))))
