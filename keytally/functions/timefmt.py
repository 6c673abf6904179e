"""Event-time arithmetic on epoch microseconds, independent of the session zone.

Buckets and windows are epoch-aligned tumbling intervals: a time ``t`` falls
in ``[floor(t, size), floor(t, size) + size)``.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_US = {
    "us": 1, "microsecond": 1, "microseconds": 1,
    "ms": 1_000, "millisecond": 1_000, "milliseconds": 1_000,
    "s": 1_000_000, "sec": 1_000_000, "second": 1_000_000, "seconds": 1_000_000,
    "m": 60_000_000, "min": 60_000_000, "minute": 60_000_000, "minutes": 60_000_000,
    "h": 3_600_000_000, "hour": 3_600_000_000, "hours": 3_600_000_000,
    "d": 86_400_000_000, "day": 86_400_000_000, "days": 86_400_000_000,
}

DAY_US = 86_400_000_000


def parse_duration(d: str | int | float | dt.timedelta) -> int:
    """Duration in microseconds from ``"30 seconds"``, a timedelta, or a number of seconds."""
    if isinstance(d, dt.timedelta):
        return int(round(d.total_seconds() * 1_000_000))
    if isinstance(d, (int, float)):
        return int(round(d * 1_000_000))
    m = re.fullmatch(r"\s*(\d+(?:\.\d+)?)\s*([a-zA-Z]+)\s*", d)
    if not m or m.group(2).lower() not in _UNITS_US:
        raise ValueError(f"cannot read duration {d!r}")
    return int(round(float(m.group(1)) * _UNITS_US[m.group(2).lower()]))


def to_utc_datetime(t: str | dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text (naive means UTC)."""
    if isinstance(t, str):
        t = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc)


def micros_of(t: str | dt.datetime) -> int:
    """Epoch microseconds of a timestamp parameter."""
    d = to_utc_datetime(t) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def datetime_of(us: int) -> dt.datetime:
    """UTC datetime of epoch microseconds."""
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)


def floor_micros(us: int, size_us: int) -> int:
    return us - us % size_us


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(ts: str | Column, size_us: int) -> Column:
    """Start of the epoch-aligned interval of length ``size_us`` holding ``ts``."""
    u = F.unix_micros(_col(ts))
    return F.timestamp_micros(u - F.pmod(u, F.lit(size_us)))


def shift_micros(ts: str | Column, delta_us: int) -> Column:
    """``ts`` moved by ``delta_us`` microseconds."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(delta_us))


def epoch_ms(ts: str | Column) -> Column:
    """Epoch milliseconds of ``ts`` (sub-millisecond part truncated)."""
    return F.unix_millis(_col(ts))


def format_utc(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of ``ts``; the session zone must be UTC."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of ``ts``, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(DAY_US)).cast("int"))
