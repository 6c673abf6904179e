"""SQL fragments for the DuckDB reference queries that state what each job returns.

Times stay TIMESTAMPTZ and are floored with epoch-millisecond arithmetic, so
the queries do not depend on DuckDB's time zone setting.
"""


def key_of(value: str = "value") -> str:
    """The client of a line: last '|' field after stripping trailing '|'; NULL if none."""
    return (f"(CASE WHEN {value} IS NULL OR ({value} <> '' AND rtrim({value}, '|') = '') THEN NULL "
            f"ELSE string_split(rtrim({value}, '|'), '|')[-1] END)")


def floor_ms(col: str, size_ms: int) -> str:
    """``col`` floored to an epoch-aligned interval of ``size_ms`` milliseconds."""
    return f"({col} - to_milliseconds(epoch_ms({col}) % {size_ms}))"


def plus_ms(col: str, ms: int) -> str:
    return f"({col} + to_milliseconds({ms}))"


def utc_day(col: str) -> str:
    return f"CAST({col} AT TIME ZONE 'UTC' AS DATE)"


def utc_text(col: str) -> str:
    return f"strftime({col} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')"


KEYED_RECORDS = f"""SELECT DISTINCT "partition", "offset", ts, {key_of()} AS key
FROM raw_records WHERE {key_of()} IS NOT NULL"""
