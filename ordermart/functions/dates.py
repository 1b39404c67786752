"""Date helpers over zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(c: Column | str) -> Column:
    """Timestamp without zone: the wall-clock value, whatever the session time zone."""
    return _col(c).cast("timestamp_ntz")


def day_diff(end: Column | str, start: Column | str) -> Column:
    """Calendar days from ``start`` to ``end``: midnights crossed, as a BIGINT.

    23:00 to 01:00 the next day is 1 day. NULL when either side is NULL.
    """
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("bigint")


def month_start(c: Column | str) -> Column:
    """First day of the month, as a DATE."""
    return F.trunc(F.to_date(_col(c)), "month")
