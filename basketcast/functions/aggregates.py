"""Aggregate expressions that build *summaries* from events and roll them up to coarser grains.

A summary column is named ``<behaviour>_<statistic>``, such as ``cart_count`` or ``buy_last``. The
statistic determines the merge function, so a user-item summary can be rolled up to users, items,
categories or brands without rescanning the event log.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_count, bit_or, col, count_if, expr, lit, when

from basketcast.domain import BEHAVIORS, BUY, Behavior
from basketcast.functions.clock import age_days, decay

MERGE_BY_STATISTIC = {
    "count": F.sum,
    "sum": F.sum,
    "decayed": F.sum,
    "first": F.min,
    "last": F.max,
}


def _behavior_filter(behavior: Behavior, where: Column | None) -> Column:
    return behavior.matches if where is None else behavior.matches & where


def counts(*behaviors: Behavior, where: Column | None = None) -> list[Column]:
    """Return ``X_count``, the number of events per behaviour, optionally filtered by ``where``."""
    return [count_if(_behavior_filter(b, where)).alias(f"{b}_count") for b in behaviors]


def first_times(*behaviors: Behavior, where: Column | None = None) -> list[Column]:
    """Return ``X_first``, the earliest timestamp per behaviour, or null if it has no events."""
    return [
        F.min(when(_behavior_filter(b, where), col("ts"))).alias(f"{b}_first")
        for b in behaviors
    ]


def last_times(*behaviors: Behavior, where: Column | None = None) -> list[Column]:
    """Return ``X_last``, the latest timestamp per behaviour, or null if it has no events."""
    return [
        F.max(when(_behavior_filter(b, where), col("ts"))).alias(f"{b}_last")
        for b in behaviors
    ]


def decayed_counts(
    as_of: date, half_life: float, where: Column | None = None
) -> list[Column]:
    """Return ``X_decayed``, the event count per behaviour with exponential time decay."""
    weight = decay(col("ts"), as_of, half_life)
    return [
        F.sum(when(_behavior_filter(b, where), weight).otherwise(0.0)).alias(
            f"{b}_decayed"
        )
        for b in BEHAVIORS
    ]


def decayed_sums(age: Column, half_life: float) -> list[Column]:
    """Compute ``X_decayed`` from a daily summary, where ``age`` is each row's age in days."""
    weight = F.pow(lit(0.5), age / half_life)
    return [F.sum(b.count * weight).alias(f"{b}_decayed") for b in BEHAVIORS]


def buy_age_sum(as_of: date) -> Column:
    """Return ``buy_age_sum``, the sum of all purchase ages in days."""
    return F.sum(when(BUY.matches, age_days(col("ts"), as_of))).alias("buy_age_sum")


def daily_distinct_hours(*behaviors: Behavior) -> list[Column]:
    """Return ``X_hours``, the distinct hour count per behaviour, for groups within a single day.

    Hours are encoded as a bitmask, so any number of these distinct counts can be computed in one
    regular aggregation.
    """
    return [bit_count(hour_bitmask(b)).alias(f"{b}_hours") for b in behaviors]


def hour_bitmask(behavior: Behavior) -> Column:
    """Return a bitmask with one bit set for each hour of the day that has a matching event."""
    return bit_or(when(behavior.matches, expr("shiftleft(1, hour(ts))")).otherwise(0))


def is_mergeable_statistic(col_name: str) -> bool:
    """Return whether ``col_name`` is a summary column supported by ``merge_aggregates``."""
    return col_name.rpartition("_")[2] in MERGE_BY_STATISTIC


def merge_aggregates(columns: Iterable[str]) -> list[Column]:
    """Return aggregates that merge the summary columns in ``columns``, preserving their names."""
    return [
        MERGE_BY_STATISTIC[name.rpartition("_")[2]](name).alias(name)
        for name in columns
        if is_mergeable_statistic(name)
    ]


def summed_counts(*behaviors: Behavior, where: Column | None = None) -> list[Column]:
    """Sum ``X_count`` over a finer-grained summary, optionally filtered by ``where``."""
    return [
        F.sum(b.count if where is None else when(where, b.count).otherwise(0)).alias(
            f"{b}_count"
        )
        for b in behaviors
    ]


def mean_counts(*behaviors: Behavior) -> list[Column]:
    """Return ``X_mean``, the mean ``X_count`` over a finer-grained summary, including zeros."""
    return [avg(b.count).alias(f"{b}_mean") for b in behaviors]
