"""Calendar expressions that read wall-clock values as stored, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names in the order Spark's dayofweek() numbers them (1 = Sunday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_name(ts: str | Column, shift_days: int = 0) -> Column:
    """English weekday name of the calendar date `shift_days` days after `ts`; null for null.

    The date is taken from the wall-clock value (a TIMESTAMP_NTZ or DATE cast to DATE), so no
    time zone is involved, and the names come from a fixed list rather than a locale.
    """
    day = F.date_add(_col(ts).cast("date"), shift_days)
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    # The explicit null branch matters: generated code for element_at over a literal array
    # does not return null for a null index.
    return F.when(day.isNotNull(), F.element_at(names, F.dayofweek(day)))


def hour_of_day(ts: str | Column) -> Column:
    """Hour 0-23 of a TIMESTAMP_NTZ wall-clock value."""
    return F.hour(_col(ts))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def months_between_months(start: str | Column, end: str | Column) -> Column:
    """Calendar-month difference from `start`'s month to `end`'s month (negative if earlier)."""
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")
