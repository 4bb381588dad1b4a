"""Log cleaning, cohort and time window selection, and data quality checks."""

import logging
from collections.abc import Sequence
from datetime import date
from itertools import product, starmap

from pyspark.sql import DataFrame, SparkSession

from basketcast.domain import (
    AS_OF,
    BRAND_KEYS,
    CART_CAP,
    CATEGORY_KEYS,
    ITEM_PURCHASE_CAP,
    MIN_USER_EVENTS,
    TOP_CLICKERS,
    Cleaning,
)
from basketcast.operators import audits, cleaning, cohorts
from basketcast.operators.events import EVENT_COLUMNS, filter_history, purchased_pairs
from basketcast.plans.reading import read_events, read_for_cleaning, read_history
from basketcast.plans.sql import with_event_views
from basketcast.sources.day_tables import write_day_partition
from basketcast.sources.workspace import resolve_output_dir

NEW_BUYER_DAY = date(2023, 11, 19)

logger = logging.getLogger(__name__)


def history_window(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Return the events in the lookback window before the prediction date."""
    return read_history(spark, data_dir, as_of, days).select(*EVENT_COLUMNS)


HISTORY_WINDOW_SQL = with_event_views(
    "SELECT event_id, user_id, item_id, behavior, ts FROM history"
)


def clean_behavior_log(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    log_dir: str | None = None,
    rules: Cleaning = Cleaning(),
) -> DataFrame:
    """Filter out crawlers, then low-activity users, and write the remaining events.

    Writes the ``as_of`` partitions of ``cleaned_log``, ``user_activity`` (the metrics used to
    classify users) and ``cleaning_report`` (what each rule removed).
    """
    output_root = resolve_output_dir(spark, output_dir)
    events, rules = read_for_cleaning(spark, data_dir, as_of, log_dir, rules)
    group_keys = [key for key in CATEGORY_KEYS + BRAND_KEYS if key in events.columns]
    events = events.select(*EVENT_COLUMNS, *group_keys)
    activity = write_day_partition(
        cleaning.user_activity(events), output_root, "user_activity", as_of
    )
    report = write_day_partition(
        cleaning.removal_report(activity, rules), output_root, "cleaning_report", as_of
    )
    logger.info("cleaning for %s: %s", as_of, report.first().asDict())
    cleaned = write_day_partition(
        cleaning.clean(events, activity, rules), output_root, "cleaned_log", as_of
    )
    return cleaned.select(*EVENT_COLUMNS)


CLEAN_BEHAVIOR_LOG_SQL = with_event_views(
    "SELECT event_id, user_id, item_id, behavior, ts FROM cleaned"
)


def remove_crawlers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    strict: bool = False,
    top_clickers: int = TOP_CLICKERS,
) -> DataFrame:
    """Filter out top clickers with no purchases or, if ``strict``, all top clickers and non-buyers."""
    events = read_history(spark, data_dir, as_of).select(*EVENT_COLUMNS)
    rules = Cleaning(top_clickers, min_events=0, strict=strict)
    return cleaning.clean(events, cleaning.user_activity(events), rules)


REMOVE_CRAWLERS_SQL = with_event_views("""
    WITH top AS (
        SELECT user_id, bool_or(behavior = 4) AS bought FROM history GROUP BY user_id
        ORDER BY count(*) FILTER (behavior = 1) DESC, user_id LIMIT 20)
    SELECT event_id, user_id, item_id, behavior, ts FROM history
    WHERE user_id NOT IN (SELECT user_id FROM top WHERE NOT bought)""")


def remove_low_activity(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int | None = None,
    min_events: int = MIN_USER_EVENTS,
) -> DataFrame:
    """Filter out users with fewer than ``min_events`` events (10 by default)."""
    events = read_history(spark, data_dir, as_of, days).select(*EVENT_COLUMNS)
    rules = Cleaning(top_clickers=0, min_events=min_events)
    return cleaning.clean(events, cleaning.user_activity(events), rules)


REMOVE_LOW_ACTIVITY_SQL = with_event_views("""
    SELECT event_id, user_id, item_id, behavior, ts FROM history
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 10""")


def crawler_screen(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int | None = None,
    rules: Cleaning = Cleaning(),
) -> DataFrame:
    """Classify each user as crawler, low-activity or kept, under the given and strict rules."""
    events = read_history(spark, data_dir, as_of, days)
    return cleaning.classify_users(cleaning.user_activity(events), rules)


CRAWLER_SCREEN_SQL = with_event_views("""
    WITH users AS (
        SELECT user_id, count(*) AS event_count, count(*) FILTER (behavior = 1) AS click_count,
               count(*) FILTER (behavior = 4) AS buy_count,
               (row_number() OVER (ORDER BY click_count DESC, user_id) <= 20)::INT AS top_clicker
        FROM history GROUP BY user_id)
    SELECT *,
           CASE WHEN top_clicker = 1 AND buy_count = 0 THEN 'crawler'
                WHEN event_count < 10 THEN 'low_activity' ELSE 'kept' END AS verdict,
           CASE WHEN top_clicker = 1 OR buy_count = 0 THEN 'crawler'
                WHEN event_count < 10 THEN 'low_activity' ELSE 'kept' END AS strict_verdict
    FROM users""")


def cleaning_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    top_clicker_options: Sequence[int] = (0, 20, 100),
    min_event_options: Sequence[int] = (1, 5, 10, 20),
) -> DataFrame:
    """Report the users, events and purchases removed by each combination of cleaning thresholds.

    Each combination is evaluated in both default and strict mode. ``lost_pairs`` counts the pairs
    purchased on the prediction date by removed users, which can no longer be predicted.
    """
    events = read_events(spark, data_dir)
    param_grid = product(top_clicker_options, min_event_options, (False, True))
    activity = cleaning.user_activity(filter_history(events, as_of))
    ground_truth = purchased_pairs(events, [as_of])
    return cleaning.compare_cleaning_rules(
        activity, ground_truth, list(starmap(Cleaning, param_grid))
    )


CLEANING_THRESHOLD_SWEEP_SQL = with_event_views("""
    WITH truth AS (SELECT DISTINCT user_id, item_id FROM actions WHERE behavior = 4 AND age = 0),
    users AS (
        SELECT count(*) AS n, bool_or(behavior = 4) AS buyer,
               row_number() OVER (ORDER BY count(*) FILTER (behavior = 1) DESC, user_id) AS place,
               (SELECT count(*) FROM truth WHERE truth.user_id = history.user_id) AS pairs
        FROM history GROUP BY user_id),
    options AS (
        FROM (VALUES (0), (20), (100)) a (top_n), (VALUES (1), (5), (10), (20)) b (min_events),
             (VALUES (0), (1)) c (is_strict)),
    judged AS (
        SELECT *, (place <= top_n)::INT + (NOT buyer)::INT + is_strict >= 2 AS crawler,
               NOT crawler AND n < min_events AS low, NOT crawler AND NOT low AS kept
        FROM options LEFT JOIN users ON true)
    SELECT top_n, min_events, is_strict, count(*) FILTER (crawler) AS crawler_users,
           count(*) FILTER (low) AS low_users, count(*) FILTER (kept) AS kept_users,
           sum(if(crawler, n, 0))::BIGINT AS crawler_events,
           sum(if(low, n, 0))::BIGINT AS low_events, sum(if(kept, n, 0))::BIGINT AS kept_events,
           (SELECT count(*) FROM truth) AS bought, sum(if(NOT kept, pairs, 0))::BIGINT AS lost_pairs
    FROM judged GROUP BY top_n, min_events, is_strict""")


def non_buyers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """List the users who interacted with the shop but never bought."""
    return cohorts.non_buyers(read_history(spark, data_dir, as_of, days))


NON_BUYERS_SQL = with_event_views("""
    SELECT user_id, count(*) AS event_count FROM history
    GROUP BY user_id HAVING NOT bool_or(behavior = 4)""")


def buyer_events(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Return all events from users with at least one purchase."""
    return cohorts.buyer_events(read_history(spark, data_dir, as_of, days))


BUYER_EVENTS_SQL = with_event_views("""
    SELECT event_id, user_id, item_id, behavior, ts FROM history
    QUALIFY bool_or(behavior = 4) OVER (PARTITION BY user_id)""")


def new_buyers(
    spark: SparkSession, data_dir: str, day: date = NEW_BUYER_DAY
) -> DataFrame:
    """Return users who were active before ``day`` and made their first purchase on that date."""
    return cohorts.new_buyers(read_events(spark, data_dir), day)


NEW_BUYERS_SQL = with_event_views("""
    SELECT user_id, min(ts) AS first_seen, min(ts) FILTER (behavior = 4) AS first_buy,
           count(*) FILTER (event_day < '2023-11-19') AS earlier_events,
           count(*) FILTER (event_day = '2023-11-19' AND behavior = 4) AS day_buys
    FROM actions GROUP BY user_id
    HAVING earlier_events > 0 AND first_buy::DATE = '2023-11-19'""")


def cart_cap_audit(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, cap: int = CART_CAP
) -> DataFrame:
    """Count each user's open cart items and flag users who exceed the cart size limit."""
    return audits.cart_cap_audit(read_history(spark, data_dir, as_of), cap)


CART_CAP_AUDIT_SQL = with_event_views("""
    WITH pairs AS (
        SELECT user_id, last(behavior ORDER BY ts, behavior) FILTER (behavior >= 3) AS state
        FROM history GROUP BY user_id, item_id)
    SELECT user_id, count(*) FILTER (state = 3) AS open_items, (open_items > 50)::INT AS over_cap
    FROM pairs GROUP BY user_id""")


def item_purchase_cap_audit(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    cap: int = ITEM_PURCHASE_CAP,
) -> DataFrame:
    """Flag items with an implausibly high purchase count (above ``cap``)."""
    return audits.item_purchase_cap_audit(read_history(spark, data_dir, as_of), cap)


ITEM_PURCHASE_CAP_AUDIT_SQL = with_event_views("""
    SELECT item_id, count(*) FILTER (behavior = 4) AS buy_count, (buy_count > 7000)::INT AS over_cap
    FROM history GROUP BY item_id""")
