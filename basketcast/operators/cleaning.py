"""Filter out crawlers and low-activity users.

Users are classified from their *activity*: a table with one row per user and the columns
``event_count``, ``click_count`` and ``buy_count``. The resulting filter applies to any table with a
``user_id``, so jobs can aggregate the log first and clean the smaller summary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    row_number,
    sign,
    struct,
    when,
)

from basketcast.domain import ANY_BEHAVIOR, BUY, CLICK, NO_CLEANING, USER_KEYS, Cleaning
from basketcast.functions.aggregates import counts, summed_counts
from basketcast.functions.scores import flag
from basketcast.operators.skew import balanced_join
from basketcast.sources.workspace import materialize

CRAWLER = "crawler"
LOW_ACTIVITY = "low_activity"
KEPT = "kept"
USER_STATUSES = (CRAWLER, LOW_ACTIVITY, KEPT)


def user_activity(events: DataFrame) -> DataFrame:
    """Count events, clicks and purchases per user, checkpointed because every rule reads them."""
    return materialize(events.groupBy("user_id").agg(*counts(ANY_BEHAVIOR, CLICK, BUY)))


def top_clickers(activity: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` users by clicks with their ``click_rank``, breaking ties by lowest id."""
    order_by = [CLICK.count.desc(), "user_id"]
    top_users = activity.orderBy(*order_by).limit(top_n)
    return top_users.withColumn(
        "click_rank", row_number().over(Window.orderBy(*order_by))
    )


def clean(
    df: DataFrame, activity: DataFrame, config: Cleaning = Cleaning()
) -> DataFrame:
    """Drop rows that belong to crawlers or low-activity users.

    A broadcast anti join on at most ``top_clickers`` ids runs first, removing the most skewed keys
    before any shuffle.
    """
    cleaned = df
    if config.top_clickers:
        top_users = top_clickers(activity, config.top_clickers)
        crawlers = top_users if config.strict else top_users.filter(BUY.count == 0)
        cleaned = cleaned.join(
            broadcast(crawlers.select("user_id")), "user_id", "left_anti"
        )
    if config.min_events > 1 or config.strict:
        is_excluded = (ANY_BEHAVIOR.count < config.min_events) | lit(config.strict) & (
            BUY.count == 0
        )
        users = activity.filter(is_excluded).select("user_id")
        cleaned = balanced_join(
            cleaned,
            users,
            USER_KEYS,
            "left_anti",
            census=activity,
            weight=ANY_BEHAVIOR.count,
        )
    return cleaned.select(*df.columns)


def clean_summary(summary: DataFrame, config: Cleaning = Cleaning()) -> DataFrame:
    """Clean a full-history summary using its own event, click and purchase counts."""
    if config == NO_CLEANING:
        return summary
    summary = materialize(summary)
    activity = materialize(
        summary.groupBy("user_id").agg(*summed_counts(ANY_BEHAVIOR, CLICK, BUY))
    )
    return clean(summary, activity, config)


def classify_users(activity: DataFrame, config: Cleaning = Cleaning()) -> DataFrame:
    """Add each user's cleaning status under ``config`` and under its strict variant."""
    strict_config = Cleaning(config.top_clickers, config.min_events, strict=True)
    return _with_click_rank(activity, config.top_clickers).select(
        *activity.columns,
        flag(isnotnull("click_rank")).alias("top_clicker"),
        _user_status(config).alias("verdict"),
        _user_status(strict_config).alias("strict_verdict"),
    )


def kept_users(activity: DataFrame, config: Cleaning) -> DataFrame:
    """Return the rows of ``activity`` that pass cleaning, preserving any extra columns."""
    return (
        classify_users(activity, config)
        .filter(col("verdict") == KEPT)
        .select(*activity.columns)
    )


def removal_report(activity: DataFrame, config: Cleaning = Cleaning()) -> DataFrame:
    """Return a single row counting the users and records removed by each rule, and those kept."""
    metrics = []
    for status in USER_STATUSES:
        has_status = col("verdict") == status
        metrics.append(count_if(has_status).alias(f"{status}_users"))
        metrics.append(
            _sum_where(has_status, ANY_BEHAVIOR.count).alias(f"{status}_records")
        )
    return classify_users(activity, config).agg(*metrics)


def compare_cleaning_rules(
    activity: DataFrame, purchased_pairs: DataFrame, configs: Sequence[Cleaning]
) -> DataFrame:
    """Count the users, events and ``purchased_pairs`` that each cleaning config removes.

    Users that no config can distinguish are pre-aggregated into segments, so the cost of evaluating
    many configs does not grow with the number of users.
    """
    ranked = _with_click_rank(activity, max(config.top_clickers for config in configs))
    users = ranked.join(purchased_pairs.groupBy("user_id").count(), "user_id", "full")
    event_cap = max(config.min_events for config in configs)
    segments = users.groupBy(
        "click_rank",
        when(ANY_BEHAVIOR.count > event_cap, event_cap)
        .otherwise(ANY_BEHAVIOR.count)
        .alias("event_count"),
        sign(BUY.count).alias("buy_count"),
    ).agg(
        count(ANY_BEHAVIOR.count).alias("users"),
        F.sum(ANY_BEHAVIOR.count).alias("events"),
        F.sum("count"),
    )
    pair_count = col("sum(count)")

    def build_metrics(config: Cleaning) -> Column:
        status = when(ANY_BEHAVIOR.count.isNotNull(), _user_status(config))
        return struct(
            lit(config.top_clickers).alias("top_n"),
            lit(config.min_events).alias("min_events"),
            lit(int(config.strict)).alias("is_strict"),
            *(
                _sum_where(status == name, col(unit)).alias(
                    f"{name.partition('_')[0]}_{unit}"
                )
                for unit in ("users", "events")
                for name in USER_STATUSES
            ),
            _sum_where(lit(True), pair_count).alias("bought"),
            _sum_where(status != KEPT, pair_count).alias("lost_pairs"),
        )

    return segments.agg(array(*map(build_metrics, configs)).alias("all")).select(
        inline("all")
    )


def _with_click_rank(activity: DataFrame, top_n: int) -> DataFrame:
    top_users = top_clickers(activity, top_n).select("user_id", "click_rank")
    return activity.join(broadcast(top_users), "user_id", "left")


def _user_status(config: Cleaning) -> Column:
    is_top_clicker = col("click_rank") <= config.top_clickers
    never_bought = BUY.count == 0
    is_crawler = (
        is_top_clicker | never_bought
        if config.strict
        else is_top_clicker & never_bought
    )
    is_low_activity = ANY_BEHAVIOR.count < config.min_events
    return when(is_crawler, CRAWLER).when(is_low_activity, LOW_ACTIVITY).otherwise(KEPT)


def _sum_where(condition: Column, value: Column) -> Column:
    return coalesce(F.sum(when(condition, value)), lit(0))
