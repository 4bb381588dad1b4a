"""Validate raw log rows and filter events by date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from basketcast.domain import BEHAVIORS, BUY, PAIR_KEYS, TRAINING_DAYS
from basketcast.functions.clock import event_day, start_of_day, add_days

EVENT_COLUMNS = ("event_id", "user_id", "item_id", "behavior", "ts")


def has_known_behavior() -> Column:
    """Return whether a row's code is one of the four known behaviours. Never null."""
    behavior = col("behavior")
    return behavior.isNotNull() & behavior.isin(*(b.code for b in BEHAVIORS))


def is_valid_event() -> Column:
    """Return whether a row has a user, item, timestamp and known behaviour. Never null."""
    is_complete = isnotnull("user_id") & isnotnull("item_id") & isnotnull("ts")
    return is_complete & has_known_behavior()


def filter_valid_events(log: DataFrame) -> DataFrame:
    """Return the valid events. Duplicate rows are kept, since each counts as an action."""
    return log.filter(is_valid_event())


def between(events: DataFrame, start: date | None, end: date) -> DataFrame:
    """Return the events from ``start`` (inclusive, if given) to ``end`` (exclusive).

    If the log is partitioned by ``event_day``, partitions outside the range are pruned.
    """
    condition = col("ts") < start_of_day(end)
    if start is not None:
        condition &= col("ts") >= start_of_day(start)
    if "event_day" in events.columns:
        condition &= col("event_day") < end
        if start is not None:
            condition &= col("event_day") >= start
    return events.filter(condition)


def filter_history(
    events: DataFrame, as_of: date, days: int | None = None
) -> DataFrame:
    """Return the events before ``as_of``, optionally limited to the last ``days`` days."""
    return between(events, None if days is None else add_days(as_of, -days), as_of)


def purchased_pairs(events: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the distinct user-item pairs bought on each of ``days``, with that day as ``as_of``."""
    purchases = between(events, min(days), add_days(max(days), 1)).filter(BUY.matches)
    return (
        purchases.filter(event_day().isin(*days))
        .select(event_day().alias("as_of"), *PAIR_KEYS)
        .distinct()
    )


def time_split(
    events: DataFrame, as_of: date, train_days: int = TRAINING_DAYS
) -> DataFrame:
    """Tag events in the window before ``as_of`` as ``train`` and purchases on it as ``test``."""
    in_training = col("ts") < start_of_day(as_of)
    return (
        between(events, add_days(as_of, -train_days), add_days(as_of, 1))
        .filter(in_training | BUY.matches)
        .select(
            when(in_training, "train").otherwise("test").alias("split_name"),
            *EVENT_COLUMNS
        )
    )
