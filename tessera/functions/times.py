"""Time-zone-free conversions between wall-clock and instant timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock_as_utc(c: Column | str) -> Column:
    """A wall-clock ``timestamp_ntz`` as the instant (``timestamp``) at which a
    UTC clock shows that time, independent of the session time zone."""
    t = F.col(c) if isinstance(c, str) else c
    seconds = F.extract(F.lit("SECOND"), t)
    return F.make_timestamp_ltz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), seconds, F.lit("UTC"))


def utc_date(instant: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    t = F.col(instant) if isinstance(instant, str) else instant
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / F.lit(86400)).cast("int"))
