"""User-category and user-brand affinity features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketcast.domain import AS_OF, BUY, CART, CLICK, FAV, HALF_LIFE_DAYS
from basketcast.operators import affinity, sequence
from basketcast.plans.reading import read_catalog, read_history
from basketcast.plans.sql import (
    COUNTS_SQL,
    PREFERENCES_SQL,
    render_per_behavior,
    elapsed_hours_sql,
    with_event_views,
)
from basketcast.sources.workspace import materialize

# SQL fragments for the reference queries below.
PER_CATEGORY = (
    "FROM history WHERE category_id IS NOT NULL GROUP BY user_id, category_id"
)
PER_BRAND = "FROM history WHERE brand_id IS NOT NULL GROUP BY user_id, brand_id"
CATEGORY_COUNTS = f"(SELECT user_id, category_id, {COUNTS_SQL} {PER_CATEGORY})"
BRAND_COUNTS = f"(SELECT user_id, brand_id, {COUNTS_SQL} {PER_BRAND})"
DEVIATION = "{x}_count / nullif(avg({x}_count) OVER (PARTITION BY user_id), 0) - 1 AS {x}_deviation"
SPAN = (
    elapsed_hours_sql("min(ts) FILTER (behavior = {code})", "max(ts)") + " AS {x}_span"
)


def user_category_like_score(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Score user-category affinity as a weighted sum of event counts, with purchases weighted 2."""
    events = read_history(spark, data_dir, as_of, days)
    return affinity.like_scores(events, read_catalog(spark, data_dir))


USER_CATEGORY_LIKE_SCORE_SQL = with_event_views(f"""
    SELECT *, (0.1 * click_count + fav_count + cart_count + 2 * buy_count)::DOUBLE AS like_score
    FROM {CATEGORY_COUNTS}""")


def user_category_purchase_share(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute each user's share of all purchases in a category."""
    events = read_history(spark, data_dir, as_of, days)
    return affinity.purchase_share(events, read_catalog(spark, data_dir))


USER_CATEGORY_PURCHASE_SHARE_SQL = with_event_views(f"""
    SELECT user_id, category_id, buy_count,
           (sum(buy_count) OVER (PARTITION BY category_id))::BIGINT AS category_buys,
           buy_count / nullif(category_buys, 0) AS buy_share
    FROM {CATEGORY_COUNTS}""")


def user_category_preference(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Score a user's category preference from event counts above that user's per-category mean."""
    events = read_history(spark, data_dir, as_of, days)
    catalog = read_catalog(spark, data_dir)
    return affinity.group_preferences(
        materialize(affinity.group_counts(events, catalog))
    )


USER_CATEGORY_PREFERENCE_SQL = with_event_views(f"""
    SELECT user_id, category_id, {PREFERENCES_SQL},
           click_preference + 2 * fav_preference + 3 * cart_preference AS preference
    FROM {CATEGORY_COUNTS}""")


def user_brand_relative_deviation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compare a user's clicks and purchases on a brand with that user's mean per brand."""
    events = read_history(spark, data_dir, as_of, days)
    return affinity.relative_deviation(events, read_catalog(spark, data_dir))


USER_BRAND_RELATIVE_DEVIATION_SQL = with_event_views(f"""
    SELECT user_id, brand_id, click_count, buy_count, {render_per_behavior(DEVIATION, CLICK, BUY)}
    FROM {BRAND_COUNTS}""")


def user_brand_favorite_deviation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compare a user's favourites of a brand with that brand's mean favourites per user."""
    events = read_history(spark, data_dir, as_of, days)
    return affinity.favorite_deviation(events, read_catalog(spark, data_dir))


USER_BRAND_FAVORITE_DEVIATION_SQL = with_event_views(f"""
    SELECT user_id, brand_id, fav_count, avg(fav_count) OVER (PARTITION BY brand_id) AS brand_mean,
           fav_count / nullif(brand_mean, 0) - 1 AS fav_deviation
    FROM {BRAND_COUNTS}""")


def user_brand_span(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int | None = None,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Compute per brand the hours from a user's first visit, favourite, cart add and purchase to the last visit."""
    events = read_history(spark, data_dir, as_of, days)
    return affinity.visit_spans(
        events, read_catalog(spark, data_dir), as_of, half_life=half_life
    )


USER_BRAND_SPAN_SQL = with_event_views(f"""
    SELECT user_id, brand_id, {elapsed_hours_sql("min(ts)", "max(ts)")} AS visit_span,
           {render_per_behavior(SPAN, FAV, CART, BUY)}, visit_span * pow(0.5, min(age) / 3) AS visit_decayed,
           {render_per_behavior("{x}_span * pow(0.5, min(age) / 3) AS {x}_decayed", FAV, CART, BUY)}
    {PER_BRAND}""")


def user_brand_click_share(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute each brand's share of a user's total clicks."""
    events = read_history(spark, data_dir, as_of, days)
    return affinity.click_share(events, read_catalog(spark, data_dir))


USER_BRAND_CLICK_SHARE_SQL = with_event_views("""
    SELECT user_id, brand_id, count(*) FILTER (behavior = 1) AS click_count,
           (sum(click_count) OVER (PARTITION BY user_id))::BIGINT AS user_clicks,
           click_count / nullif(user_clicks, 0) AS click_share
    FROM history GROUP BY user_id, brand_id QUALIFY brand_id IS NOT NULL""")


def user_brand_mean_purchase_age(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute the mean age in days of a user's purchases of a brand."""
    events = read_history(spark, data_dir, as_of, days)
    return affinity.mean_purchase_age(events, read_catalog(spark, data_dir), as_of)


USER_BRAND_MEAN_PURCHASE_AGE_SQL = with_event_views(f"""
    SELECT user_id, brand_id, count(*) FILTER (behavior = 4) AS buy_count,
           avg(age) FILTER (behavior = 4) AS mean_buy_days
    {PER_BRAND}""")


def user_brand_clicks_before_first_purchase(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Count a user's clicks on a brand up to their first purchase of that brand."""
    events = read_history(spark, data_dir, as_of, days)
    return sequence.group_clicks_before_first_purchase(
        events, read_catalog(spark, data_dir)
    )


USER_BRAND_CLICKS_BEFORE_FIRST_PURCHASE_SQL = with_event_views("""
    SELECT user_id, brand_id, first_buy,
           sum((behavior = 1)::INT * (ts <= first_buy)::INT)::BIGINT AS clicks_before
    FROM (SELECT *, min(ts) FILTER (behavior = 4) OVER (PARTITION BY user_id, brand_id) AS first_buy
          FROM history WHERE brand_id IS NOT NULL)
    GROUP BY user_id, brand_id, first_buy""")
