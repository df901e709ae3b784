"""Date and time column functions.

All conversions assume a UTC session (see ``lakeshore.session.prepare``).
Whole-second conversions use truncating integer division, so ``-1500`` ms
becomes ``-1`` s (1969-12-31 23:59:59), matching a cut toward zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(c, n: int) -> Column:
    """Integer quotient truncated toward zero (SQL ``div``)."""
    return F.call_function("div", _col(c).cast("bigint"), F.lit(n).cast("bigint"))


def millis_to_seconds_ts(c) -> Column:
    """Epoch milliseconds to a timestamp cut to whole seconds toward zero."""
    return F.timestamp_seconds(int_div(c, 1000))


def micros_to_seconds_ts(c) -> Column:
    """Epoch microseconds to a timestamp cut to whole seconds toward zero."""
    return F.timestamp_seconds(int_div(c, 1_000_000))


def millis_to_ts(c) -> Column:
    """Epoch milliseconds to a timestamp, exact to the millisecond."""
    return F.timestamp_millis(_col(c).cast("bigint"))


def micros_to_ts(c) -> Column:
    """Epoch microseconds to a timestamp, full precision."""
    return F.timestamp_micros(_col(c).cast("bigint"))


def event_date(c) -> Column:
    """Calendar date of a timestamp (UTC) or of ISO date text."""
    return F.to_date(_col(c))


def parse_local_timestamp(c) -> Column:
    """Wall-clock text such as ``2026-05-01T07:00:00Z`` to ``timestamp_ntz``.

    A trailing ``Z`` is ignored rather than applied as a zone, so the clock
    reading never shifts; unreadable text gives NULL.
    """
    return F.regexp_replace(_col(c), r"[Zz]$", "").try_cast("timestamp_ntz")


def parse_timestamp_text(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a zoneless timestamp; NULL if unreadable."""
    return _col(c).try_cast("timestamp_ntz")


def month_key(c) -> Column:
    """``year * 100 + month`` of a timestamp or date; NULL for NULL."""
    return F.year(_col(c)) * 100 + F.month(_col(c))


def day_start_epoch(c) -> Column:
    """Seconds since the epoch of the day's 00:00 UTC."""
    return F.unix_seconds(F.to_timestamp(_col(c).cast("date")))


def day_path(c, prefix: str = "dt=") -> Column:
    """Landing folder name of a day, e.g. ``dt=2026-02-14``."""
    return F.concat(F.lit(prefix), F.date_format(_col(c), "yyyy-MM-dd"))


def hour_bucket_shift(c, hours: int) -> Column:
    """The timestamp truncated to its hour, minus ``hours`` hours."""
    return F.date_trunc("hour", _col(c)) - F.make_dt_interval(F.lit(0), F.lit(hours))
