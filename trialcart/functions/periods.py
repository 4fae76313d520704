"""Named calendar periods relative to a reference time.

Weeks start on Monday.  Every period is a half-open range on
``delivery_time`` so that the filter reaches the Parquet scan; only
``today`` also admits undelivered orders by their creation date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = ("today", "week", "lastWeek", "month", "year")


def period_bounds(period: Column, as_of: Column) -> tuple[Column, Column]:
    """Start (inclusive) and end (exclusive) timestamps of a named period."""
    day = F.to_date(as_of)
    monday = F.date_trunc("week", day).cast("date")
    month = F.trunc(day, "month")
    year = F.trunc(day, "year")
    start = (F.when(period == "today", day)
             .when(period == "week", monday)
             .when(period == "lastWeek", F.date_sub(monday, 7))
             .when(period == "month", month)
             .when(period == "year", year))
    end = (F.when(period == "today", F.date_add(day, 1))
           .when(period == "week", F.date_add(monday, 7))
           .when(period == "lastWeek", monday)
           .when(period == "month", F.add_months(month, 1))
           .when(period == "year", F.add_months(year, 12)))
    return start.cast("timestamp_ntz"), end.cast("timestamp_ntz")


def in_period(period: Column, as_of: Column, delivery_time: Column, created_at: Column) -> Column:
    """Whether an order falls in the period; false for unknown period names."""
    start, end = period_bounds(period, as_of)
    delivered = (delivery_time >= start) & (delivery_time < end)
    undelivered_today = ((period == "today") & delivery_time.isNull()
                         & (created_at >= start) & (created_at < end))
    return F.coalesce(delivered | undelivered_today, F.lit(False))


def period_filter(period: str, as_of: str, delivery_time: str = "delivery_time",
                  created_at: str = "created_at") -> Column:
    """The same test for a literal period, folded to plain range predicates."""
    if period not in PERIODS:
        return F.lit(False)
    start, end = period_bounds(F.lit(period), F.lit(as_of).cast("timestamp_ntz"))
    dt, ca = F.col(delivery_time), F.col(created_at)
    cond = (dt >= start) & (dt < end)
    if period == "today":
        cond = cond | (dt.isNull() & (ca >= start) & (ca < end))
    return cond
