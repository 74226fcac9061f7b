"""Time expressions.

Windows are computed from epoch microseconds with floor arithmetic, so they
are aligned to the epoch, half-open ``[start, end)`` and correct for times
before 1970 as well.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_US = {
    "microsecond": 1, "millisecond": 1_000, "ms": 1_000, "second": 1_000_000,
    "s": 1_000_000, "sec": 1_000_000, "minute": 60_000_000, "min": 60_000_000,
    "hour": 3_600_000_000, "h": 3_600_000_000, "day": 86_400_000_000,
    "d": 86_400_000_000,
}


def duration_us(value) -> int:
    """Microseconds in a duration given as text ('5 seconds', '1 hour'),
    a ``timedelta`` or an integer number of milliseconds."""
    if isinstance(value, _dt.timedelta):
        return int(value / _dt.timedelta(microseconds=1))
    if isinstance(value, (int, float)):
        return int(value * 1_000)
    m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+?)s?\s*", str(value))
    if not m or m.group(2).lower() not in _UNITS_US:
        raise ValueError(f"not a duration: {value!r}")
    return int(m.group(1)) * _UNITS_US[m.group(2).lower()]


def epoch_us(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def floor_to(us: Column, step_us: int) -> Column:
    """Largest multiple of ``step_us`` not above ``us`` (floor, also below zero)."""
    return us - F.pmod(us, F.lit(step_us))


def from_epoch_us(us: Column) -> Column:
    return F.timestamp_micros(us)


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC (the session zone is pinned to UTC)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def format_compact(ts: Column) -> Column:
    """Window bound as text, for example 2025/06/02-00:01:05."""
    return F.date_format(ts, "yyyy/MM/dd-HH:mm:ss")


def format_report(ts: Column) -> Column:
    """Time as printed in leaderboard reports, for example 2025-06-02 01:00:00.0."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.S")
