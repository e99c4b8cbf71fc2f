"""Calendar helpers for ``timestamp_ntz`` event times.

Event times are local wall-clock values without a zone.  Every helper here
stays in ``timestamp_ntz`` and ``date`` arithmetic, so results do not depend
on the session time zone, and day filters are half-open ranges on the raw
column so that Parquet can skip row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    """Accept a ``date``, a ``datetime`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    """Accept a ``datetime``, a ``date`` (midnight) or an ISO string."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def midnight(value) -> Column:
    """Midnight of a day as a ``timestamp_ntz`` literal."""
    return F.lit(as_date(value)).cast("timestamp_ntz")


def ntz_lit(value) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def on_days(time_col: Column | str, start_day, end_day) -> Column:
    """Rows whose calendar date lies in ``[start_day, end_day]``.

    Written as ``start <= time < end + 1 day`` so the predicate reaches the
    Parquet scan as two pushed filters.
    """
    col = F.col(time_col) if isinstance(time_col, str) else time_col
    end_next = as_date(end_day) + dt.timedelta(days=1)
    return (col >= midnight(start_day)) & (col < midnight(end_next))


def floor_to_minutes(time_col: Column | str, minutes: int) -> Column:
    """Start of the clock interval of ``minutes`` that holds the time.

    Intervals start at midnight; ``minutes`` must divide a day.
    """
    if minutes <= 0 or 1440 % minutes:
        raise ValueError("grain must divide a day into whole minutes")
    col = F.col(time_col) if isinstance(time_col, str) else time_col
    minute_of_day = F.hour(col) * 60 + F.minute(col)
    slot = F.floor(minute_of_day / minutes) * minutes
    return F.timestamp_add("MINUTE", slot, F.to_date(col).cast("timestamp_ntz"))


def hm_label(ts_col: Column | str) -> Column:
    """``HH:mm`` time-of-day label of a bucket start."""
    col = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.date_format(col, "HH:mm")
