"""Date arithmetic and calendar attributes on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, floored, as bigint.

    Uses exact elapsed microseconds: 71 hours is 2, 23:00 to 01:00 the next
    day is 0, and one hour backwards is -1. NULL if either side is NULL.
    ``datediff`` would count calendar-day boundaries instead.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def year_month(ts: Column | str) -> dict[str, Column]:
    """``order_year`` and ``order_month`` of a timestamp's wall time."""
    t = _col(ts)
    return {"order_year": F.year(t), "order_month": F.month(t)}


def calendar_attributes(ts: Column | str) -> dict[str, Column]:
    """Day of month, English month name, quarter, year and English weekday.

    ``date_format`` with 'MMMM' and 'EEEE' gives full names ('January',
    'Monday'); ``monthname``/``dayname`` would give abbreviations.
    """
    t = _col(ts)
    return {
        "day": F.dayofmonth(t),
        "month_name": F.date_format(t, "MMMM"),
        "quarter": F.quarter(t),
        "year": F.year(t),
        "weekday": F.date_format(t, "EEEE"),
    }
