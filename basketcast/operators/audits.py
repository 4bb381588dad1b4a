"""Business limit and data quality checks for the event log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from basketcast.domain import BUY, CART, CART_CAP, ITEM_PURCHASE_CAP
from basketcast.functions.aggregates import counts, last_times
from basketcast.functions.clock import hours_interval
from basketcast.functions.scores import flag, is_cart_abandoned
from basketcast.operators.activity import group_by_pair_with_behaviors
from basketcast.operators.events import has_known_behavior, is_valid_event

LATE_AFTER_HOURS = 24


def is_late_arrival() -> Column:
    """Return whether a row was received more than a day after its event time."""
    return col("received_at") > col("ts") + hours_interval(LATE_AFTER_HOURS)


def cart_cap_audit(events: DataFrame, cap: int = CART_CAP) -> DataFrame:
    """Count each user's carted items with no later purchase and flag counts above ``cap``.

    Cart removals are not logged, so this is an upper bound on the actual cart size.
    """
    pairs = group_by_pair_with_behaviors(events, CART, BUY).agg(*last_times(CART, BUY))
    open_items = count_if(is_cart_abandoned())
    return pairs.groupBy("user_id").agg(
        open_items.alias("open_items"), flag(open_items > cap).alias("over_cap")
    )


def item_purchase_cap_audit(
    events: DataFrame, cap: int = ITEM_PURCHASE_CAP
) -> DataFrame:
    """Count purchases per item and flag counts above the plausibility limit ``cap``."""
    items = events.groupBy("item_id").agg(*counts(BUY))
    return items.withColumn("over_cap", flag(BUY.count > cap))


def count_invalid_rows(log: DataFrame) -> DataFrame:
    """Return a single row with the total and invalid row counts of the raw log."""
    return log.agg(
        count("*").alias("log_rows"), count_if(~is_valid_event()).alias("invalid_rows")
    )


def log_quality(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the raw rows with each type of data quality issue, per arrival day."""
    arrivals = log.withColumn("received_day", col("received_at").cast("date"))
    checks = {
        "row_count": lit(True),
        "null_user": isnull("user_id"),
        "null_item": isnull("item_id"),
        "null_ts": isnull("ts"),
        "bad_behavior": ~has_known_behavior(),
        "late_rows": is_late_arrival(),
        "early_rows": col("received_at") < col("ts"),
        "valid_rows": is_valid_event(),
    }
    # Pre-aggregate by day and item so that popular items cannot skew the catalogue join.
    per_item = arrivals.groupBy("received_day", "item_id").agg(
        *(count_if(check).alias(name) for name, check in checks.items())
    )
    is_unlisted = isnotnull("item_id") & isnull("listed")
    issue_counts = (
        per_item.join(
            catalog.select("item_id", lit(1).alias("listed")), "item_id", "left"
        )
        .groupBy("received_day")
        .agg(
            *(F.sum(name).alias(name) for name in checks),
            F.sum(when(is_unlisted, col("row_count")).otherwise(0)).alias(
                "unlisted_item"
            ),
        )
    )
    id_counts = arrivals.groupBy("received_day").agg(
        count_distinct("event_id").alias("ids")
    )
    return issue_counts.join(id_counts, "received_day").select(
        "received_day",
        "row_count",
        (col("row_count") - col("ids")).alias("repeated_rows"),
        "null_user",
        "null_item",
        "null_ts",
        "bad_behavior",
        "unlisted_item",
        "late_rows",
        "early_rows",
        "valid_rows",
    )
