"""Features that apply at any grain: counts, decayed counts, active hours, recency and gaps.

Each function returns one row per value of ``keys`` with at least one event.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from basketcast.domain import (
    ANY_BEHAVIOR,
    BEHAVIORS,
    BUY,
    CART,
    CLICK,
    HALF_LIFE_DAYS,
    PAIR_KEYS,
    Behavior,
    Keys,
)
from basketcast.functions import aggregates, scores
from basketcast.functions.aggregates import (
    counts,
    first_times,
    daily_distinct_hours,
    last_times,
)
from basketcast.functions.clock import event_day


def behavior_counts(events: DataFrame, keys: Keys) -> DataFrame:
    """Count click, favourite, cart and purchase events."""
    return events.groupBy(*keys).agg(*counts(*BEHAVIORS))


def daily_counts(events: DataFrame, keys: Keys) -> DataFrame:
    """Count each behaviour per day, for days with at least one event."""
    return behavior_counts(
        events.withColumn("event_day", event_day()), (*keys, "event_day")
    )


def decayed_counts(
    events: DataFrame, keys: Keys, as_of: date, half_life: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Count each behaviour with exponential decay, halving weights every ``half_life`` days."""
    return events.groupBy(*keys).agg(*aggregates.decayed_counts(as_of, half_life))


def click_buy_ratio(events: DataFrame, keys: Keys) -> DataFrame:
    """Compute click and purchase counts, and clicks per purchase."""
    return (
        events.groupBy(*keys)
        .agg(*counts(CLICK, BUY))
        .select("*", scores.click_buy_ratio())
    )


def active_hours(
    events: DataFrame,
    keys: Keys,
    *behaviors: Behavior,
    along_with: Sequence[Column] = (),
) -> DataFrame:
    """Count the distinct clock hours in which each behaviour occurs, as ``<behavior>_hours``.

    Additional summary aggregates passed in ``along_with`` are computed in the same pass.
    """
    daily = events.groupBy(*keys, event_day().alias("event_day")).agg(
        *daily_distinct_hours(*behaviors), *along_with
    )
    hour_totals = [F.sum(f"{b}_hours").alias(f"{b}_hours") for b in behaviors]
    return daily.groupBy(*keys).agg(
        *hour_totals, *aggregates.merge_aggregates(daily.columns)
    )


def hourly_rates(events: DataFrame, keys: Keys, *behaviors: Behavior) -> DataFrame:
    """Count the clock hours with any event and compute each behaviour's rate per active hour."""
    summary = active_hours(events, keys, ANY_BEHAVIOR, along_with=counts(*behaviors))
    return summary.select(
        *keys, "event_hours", *(scores.per_active_hour(b) for b in behaviors)
    )


def recency(events: DataFrame, keys: Keys, as_of: date) -> DataFrame:
    """Compute the hours and days since the latest event of each behaviour."""
    return (
        events.groupBy(*keys)
        .agg(*last_times(*BEHAVIORS))
        .select(*keys, *scores.recency(as_of))
    )


def mean_gaps(events: DataFrame, keys: Keys, *behaviors: Behavior) -> DataFrame:
    """Compute each behaviour's count and the mean hours between its consecutive events."""
    summary = events.groupBy(*keys).agg(
        *counts(*behaviors), *first_times(*behaviors), *last_times(*behaviors)
    )
    gaps = [scores.mean_gap_hours(b) for b in behaviors]
    return summary.select(*keys, *(b.count for b in behaviors), *gaps)


def aggregate_pair_metrics(
    events: DataFrame, keys: Keys, *metrics: Column
) -> DataFrame:
    """Aggregate ``metrics`` from ``functions.rates`` over each key's user-item pairs."""
    pairs = events.groupBy(*dict.fromkeys(keys + PAIR_KEYS))
    summary = pairs.agg(*counts(*BEHAVIORS), *first_times(CART), *last_times(BUY))
    return summary.groupBy(*keys).agg(*metrics)


def group_by_pair_with_behaviors(
    events: DataFrame, *behaviors: Behavior, owner: str = "user_id"
) -> GroupedData:
    """Group by user-item pair, for features that depend only on a few rare behaviours.

    ``owner`` is the user or item key column. All other events for that key collapse into one group
    whose second key is null, so every key keeps a row without shuffling the many click-only pairs.
    """
    other_key = "item_id" if owner == "user_id" else "user_id"
    matches_behavior = col("behavior").isin(*(b.code for b in behaviors))
    return events.groupBy(
        owner, when(matches_behavior, col(other_key)).alias(other_key)
    )
