"""UTC calendar units of timestamps, whatever the session's time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def _day_number(at: str) -> Column:
    return F.floor(F.unix_micros(at) / DAY_MICROS).cast("int")


def utc_date(at: str) -> Column:
    """The UTC date of a timestamp column."""
    return F.date_from_unix_date(_day_number(at))


def utc_week_start(at: str) -> Column:
    """Monday 00:00 UTC of a timestamp column's week."""
    day = _day_number(at)
    return F.timestamp_seconds((day - F.pmod(day + 3, F.lit(7))).cast("long") * 86_400)  # day 0 was a Thursday
