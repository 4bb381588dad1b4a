"""User cohorts based on purchase history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from basketcast.domain import ANY_BEHAVIOR, BUY, USER_KEYS
from basketcast.functions.aggregates import counts, first_times
from basketcast.functions.clock import start_of_day, add_days
from basketcast.operators.cleaning import user_activity
from basketcast.operators.events import EVENT_COLUMNS, filter_history
from basketcast.operators.skew import balanced_join


def non_buyers(events: DataFrame) -> DataFrame:
    """Return active users with no purchases, along with their event counts."""
    users = events.groupBy("user_id").agg(*counts(ANY_BEHAVIOR, BUY))
    return users.filter(BUY.count == 0).select("user_id", ANY_BEHAVIOR.count)


def buyer_events(events: DataFrame) -> DataFrame:
    """Return all events of users with at least one purchase."""
    events = events.select(*EVENT_COLUMNS)
    activity = user_activity(events)
    buyers = activity.filter(BUY.count > 0).select("user_id")
    filtered = balanced_join(
        events,
        buyers,
        USER_KEYS,
        "left_semi",
        census=activity,
        weight=ANY_BEHAVIOR.count,
    )
    return filtered.select(*EVENT_COLUMNS)


def new_buyers(events: DataFrame, day: date) -> DataFrame:
    """Return users who were active before ``day`` and made their first purchase on that day.

    For reporting only: this reads events from ``day`` itself, so using it in a forecast for that
    day would cause data leakage.
    """
    day_start = start_of_day(day)
    users = (
        filter_history(events, add_days(day, 1))
        .groupBy("user_id")
        .agg(
            *first_times(ANY_BEHAVIOR, BUY),
            *counts(ANY_BEHAVIOR, where=col("ts") < day_start),
            *counts(BUY)
        )
    )
    return users.filter(
        (ANY_BEHAVIOR.first < day_start) & (BUY.first >= day_start)
    ).select(
        "user_id",
        ANY_BEHAVIOR.first.alias("first_seen"),
        BUY.first.alias("first_buy"),
        ANY_BEHAVIOR.count.alias("earlier_events"),
        BUY.count.alias("day_buys"),
    )
