"""Calendar arithmetic on epoch-millisecond columns, in an explicit time zone.

Expressions go through ``TIMESTAMP_NTZ`` and ``convert_timezone``, so results do
not depend on the session time zone.  Day windows on literal dates become two
plain integer bounds on the raw milliseconds, which Parquet scans can use to
skip row groups; wrapping the column in date functions would prevent that.
"""

from __future__ import annotations

import datetime as _dt
import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def to_date_value(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def utc_wall_clock(ms: Column) -> Column:
    """Epoch milliseconds as a ``TIMESTAMP_NTZ`` holding the UTC wall-clock time."""
    return F.timestamp_add("MILLISECOND", ms, _epoch_ntz())


def local_wall_clock(ms: Column, tz: str = "UTC") -> Column:
    """Epoch milliseconds as the local wall-clock time in ``tz`` (``TIMESTAMP_NTZ``)."""
    utc = utc_wall_clock(ms)
    if tz.upper() == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_date(ms: Column, tz: str = "UTC") -> Column:
    """Calendar day in ``tz`` of an epoch-millisecond column."""
    return F.to_date(local_wall_clock(ms, tz))


def local_hour(ms: Column, tz: str = "UTC") -> Column:
    """Hour of day (0 to 23) in ``tz`` of an epoch-millisecond column."""
    return F.hour(local_wall_clock(ms, tz))


def midnight_ms(day, tz: str = "UTC") -> int:
    """Epoch milliseconds of local midnight starting ``day`` in ``tz``."""
    d = to_date_value(day)
    start = _dt.datetime(d.year, d.month, d.day, tzinfo=zoneinfo.ZoneInfo(tz))
    return int(start.timestamp()) * 1000


def day_window_ms(begin, end, tz: str = "UTC") -> tuple[int, int]:
    """Half-open millisecond range [lo, hi) covering calendar days begin..end in ``tz``."""
    lo = midnight_ms(begin, tz)
    hi = midnight_ms(to_date_value(end) + _dt.timedelta(days=1), tz)
    return lo, hi


def starts_within(ms: Column, begin, end, tz: str = "UTC") -> Column:
    """True when ``ms`` falls on a calendar day from begin to end, both included."""
    lo, hi = day_window_ms(begin, end, tz)
    return (ms >= F.lit(lo)) & (ms < F.lit(hi))


def midnight_ms_col(day: Column, tz: str = "UTC") -> Column:
    """Epoch milliseconds of local midnight of a date column in ``tz``."""
    local = day.cast("timestamp_ntz")
    utc = local if tz.upper() == "UTC" else F.convert_timezone(F.lit(tz), F.lit("UTC"), local)
    return F.timestamp_diff("MILLISECOND", _epoch_ntz(), utc)


def add_months(day, months: int) -> _dt.date:
    """``day`` shifted by calendar months, clamped to the month's end like SQL add_months."""
    d = to_date_value(day)
    total = d.year * 12 + (d.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    next_month = _dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (next_month - _dt.timedelta(days=1)).day
    return _dt.date(year, month, min(d.day, last))


def interval_label(begin, end) -> str:
    """The ``yyyy-MM-dd~yyyy-MM-dd`` label of a window."""
    return f"{to_date_value(begin).isoformat()}~{to_date_value(end).isoformat()}"
