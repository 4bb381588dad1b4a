"""Audience metrics per brand, or per category or item when ``group`` is overridden."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketcast.domain import AS_OF, AUDIENCE_PERIODS, BRAND_KEYS, Cleaning, Keys
from basketcast.functions import rates
from basketcast.operators import audience
from basketcast.operators.windows import Windows
from basketcast.plans.reading import read_catalog, read_for_cleaning, read_history
from basketcast.plans.sql import (
    COUNTS_SQL,
    PER_USER_SQL,
    render_per_behavior,
    with_event_views,
)
from basketcast.sources.day_tables import write_day_partition

# SQL fragments for the reference queries below.
BOUNCE = "avg((event_count = 1 AND click_count = 1)::INT) AS bounce_rate"
ACTIVE = "avg((click_count >= 3)::INT) AS active_rate"
BRAND_USERS = f"""(
    SELECT brand_id, count(*) AS event_count, {COUNTS_SQL}
    FROM history WHERE brand_id IS NOT NULL GROUP BY brand_id, user_id)"""


def brand_audience_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    log_dir: str | None = None,
    rules: Cleaning = Cleaning(),
    periods: Windows = AUDIENCE_PERIODS,
    min_clicks: int = rates.MIN_ACTIVE_CLICKS,
) -> DataFrame:
    """Compute each brand's bounce rate, active-user rate and events per user for each period.

    Cleans the log and writes the result to the ``as_of`` partition of ``brand_audience``.
    """
    events, rules = read_for_cleaning(spark, data_dir, as_of, log_dir, rules)
    catalog = read_catalog(spark, data_dir)
    ratios = audience.cleaned_period_ratios(
        events, catalog, as_of, periods=periods, min_clicks=min_clicks, rules=rules
    )
    return write_day_partition(ratios, output_dir, "brand_audience", as_of)


BRAND_AUDIENCE_JOB_SQL = with_event_views(f"""
    SELECT brand_id, period_days, count(*) AS visitors, {BOUNCE}, {ACTIVE},
           {render_per_behavior("avg({x}_count) AS {x}_per_user")}
    FROM (SELECT brand_id, period_days, count(*) AS event_count, {COUNTS_SQL}
          FROM cleaned JOIN periods ON age <= period_days
          WHERE brand_id IS NOT NULL GROUP BY brand_id, period_days, user_id)
    GROUP BY brand_id, period_days""")


def bounce_rate(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int | None = None,
    group: Keys = BRAND_KEYS,
) -> DataFrame:
    """Compute the share of each brand's visitors whose only event was a single click."""
    events = read_history(spark, data_dir, as_of, days)
    catalog = read_catalog(spark, data_dir)
    return audience.describe(
        events, catalog, group, rates.visitors(), rates.bounce_rate()
    )


BOUNCE_RATE_SQL = with_event_views(
    f"""
    SELECT brand_id, count(*) AS visitors, {BOUNCE} FROM {BRAND_USERS} GROUP BY brand_id"""
)


def active_user_rate(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int | None = None,
    group: Keys = BRAND_KEYS,
    min_clicks: int = rates.MIN_ACTIVE_CLICKS,
) -> DataFrame:
    """Compute the share of each brand's visitors with at least ``min_clicks`` clicks (default 3)."""
    events = read_history(spark, data_dir, as_of, days)
    catalog = read_catalog(spark, data_dir)
    metrics = rates.visitors(), rates.active_rate(min_clicks)
    return audience.describe(events, catalog, group, *metrics)


ACTIVE_USER_RATE_SQL = with_event_views(
    f"""
    SELECT brand_id, count(*) AS visitors, {ACTIVE} FROM {BRAND_USERS} GROUP BY brand_id"""
)


def per_capita_actions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int | None = None,
    group: Keys = BRAND_KEYS,
) -> DataFrame:
    """Compute each brand's clicks, favourites, cart adds and purchases per visitor."""
    events = read_history(spark, data_dir, as_of, days)
    catalog = read_catalog(spark, data_dir)
    return audience.describe(events, catalog, group, *rates.per_user_means())


PER_CAPITA_ACTIONS_SQL = with_event_views(
    f"""
    SELECT brand_id, {PER_USER_SQL} FROM history WHERE brand_id IS NOT NULL GROUP BY brand_id"""
)


def repeat_customer_rate(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    group: Keys = BRAND_KEYS,
    periods: Windows = AUDIENCE_PERIODS,
) -> DataFrame:
    """Compute the share of users with two or more events, per brand, period and behaviour."""
    events = read_history(spark, data_dir, as_of)
    catalog = read_catalog(spark, data_dir)
    return audience.repeat_customer_rate(events, catalog, as_of, group, periods)


REPEAT_CUSTOMER_RATE_SQL = with_event_views("""
    SELECT brand_id, period_days, behavior, count(*) AS user_count,
           count(*) FILTER (n >= 2) AS repeat_users, repeat_users / user_count AS repeat_rate
    FROM (SELECT brand_id, period_days, behavior, user_id, count(*) AS n
          FROM history JOIN periods ON age <= period_days WHERE brand_id IS NOT NULL GROUP BY ALL)
    GROUP BY brand_id, period_days, behavior""")


def old_customer_rate(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    group: Keys = BRAND_KEYS,
    periods: Windows = AUDIENCE_PERIODS,
) -> DataFrame:
    """Compute the share of each period's users also seen before it, per brand and behaviour."""
    events = read_history(spark, data_dir, as_of)
    catalog = read_catalog(spark, data_dir)
    return audience.old_customer_rate(events, catalog, as_of, group, periods)


OLD_CUSTOMER_RATE_SQL = with_event_views("""
    SELECT brand_id, period_days, behavior, count(*) AS user_count,
           count(*) FILTER (oldest > period_days) AS old_users, old_users / user_count AS old_rate
    FROM (SELECT brand_id, behavior, user_id, min(age) AS newest, max(age) AS oldest
          FROM history WHERE brand_id IS NOT NULL GROUP BY ALL)
    JOIN periods ON newest <= period_days
    GROUP BY brand_id, period_days, behavior""")


def non_first_visit_order_rate(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int | None = None,
    group: Keys = BRAND_KEYS,
) -> DataFrame:
    """Compute each brand's share of orders placed after the day of the buyer's first visit."""
    events = read_history(spark, data_dir, as_of, days)
    return audience.later_order_rate(events, read_catalog(spark, data_dir), group)


NON_FIRST_VISIT_ORDER_RATE_SQL = with_event_views("""
    SELECT brand_id, count(*) FILTER (behavior = 4) AS buy_count,
           count(*) FILTER (behavior = 4 AND event_day > first_visit) AS later_buys,
           later_buys / nullif(buy_count, 0) AS later_rate
    FROM (SELECT *, min(event_day) OVER (PARTITION BY user_id, brand_id) AS first_visit
          FROM history WHERE brand_id IS NOT NULL)
    GROUP BY brand_id""")
