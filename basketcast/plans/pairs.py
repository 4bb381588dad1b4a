"""Features of user-item pairs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketcast.domain import (
    AS_OF,
    BUY,
    CLICK,
    FAV,
    HALF_LIFE_DAYS,
    PAIR_KEYS,
    Cleaning,
)
from basketcast.operators import activity, affinity, pairs, sequence, trends
from basketcast.plans.reading import read_catalog, read_for_cleaning, read_history
from basketcast.plans.sql import (
    COUNT_COLUMNS,
    COUNTS_SQL,
    DECAYED_COUNTS_SQL,
    PREFERENCES_SQL,
    RECENCY_SQL,
    render_per_behavior,
    elapsed_hours_sql,
    with_event_views,
    side_by_side,
)
from basketcast.sources.day_tables import write_day_partition

# SQL fragments shared by the queries below.
PAIR_COUNTS = (
    f"(SELECT user_id, item_id, {COUNTS_SQL} FROM history GROUP BY user_id, item_id)"
)
LIKE_SCORE = "0.1 * click_count + fav_count + cart_count + 5 * buy_count"
PREVIOUS = (
    "lag(ts) OVER (PARTITION BY user_id, item_id, behavior ORDER BY ts) AS previous"
)
GAP = (
    f"avg({elapsed_hours_sql('previous', 'ts')})"
    + " FILTER (behavior = {code}) AS {x}_gap_hours"
)
WITH_FIRST_BUY = """(
    SELECT *, min(ts) FILTER (behavior = 4) OVER (PARTITION BY user_id, item_id) AS first_buy
    FROM history)"""


def user_item_feature_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    log_dir: str | None = None,
    rules: Cleaning = Cleaning(),
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Write counts, decayed counts, mean intervals, recency and preferences per user-item pair.

    Cleans the log and writes the ``as_of`` partition of ``user_item_features`` for retained users.
    """
    events, rules = read_for_cleaning(spark, data_dir, as_of, log_dir, rules)
    features = pairs.cleaned_pair_features(events, as_of, half_life, rules)
    return write_day_partition(features, output_dir, "user_item_features", as_of)


USER_ITEM_FEATURE_JOB_SQL = with_event_views(f"""
    SELECT *, {PREFERENCES_SQL} FROM (
        SELECT user_id, item_id, {COUNTS_SQL}, {DECAYED_COUNTS_SQL}, {render_per_behavior(GAP)}, {RECENCY_SQL}
        FROM (SELECT *, {PREVIOUS} FROM cleaned) GROUP BY user_id, item_id)""")


def top_liked_items(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, top_k: int = 3
) -> DataFrame:
    """Return each user's ``top_k`` items by like score, with days since the last cart add."""
    return pairs.top_liked_items(read_history(spark, data_dir, as_of), as_of, top_k)


TOP_LIKED_ITEMS_SQL = with_event_views(f"""
    SELECT user_id,
           (row_number() OVER (PARTITION BY user_id ORDER BY {LIKE_SCORE} DESC, item_id))::INT
               AS item_rank,
           item_id, ({LIKE_SCORE})::DOUBLE AS like_score, cart_days
    FROM (SELECT user_id, item_id, {COUNTS_SQL}, min(age) FILTER (behavior = 3) AS cart_days
          FROM history GROUP BY user_id, item_id)
    QUALIFY item_rank <= 3""")


def pair_behavior_counts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Count clicks, favourites, cart adds and purchases per user-item pair."""
    return activity.behavior_counts(
        read_history(spark, data_dir, as_of, days), PAIR_KEYS
    )


PAIR_BEHAVIOR_COUNTS_SQL = with_event_views(f"SELECT * FROM {PAIR_COUNTS}")


def pair_decayed_counts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int | None = None,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Compute exponentially decayed event counts per user-item pair (``half_life`` in days)."""
    events = read_history(spark, data_dir, as_of, days)
    return activity.decayed_counts(events, PAIR_KEYS, as_of, half_life)


PAIR_DECAYED_COUNTS_SQL = with_event_views(
    f"""
    SELECT user_id, item_id, {DECAYED_COUNTS_SQL} FROM history GROUP BY user_id, item_id"""
)


def pair_recency(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute the hours and days since each user-item pair's latest event of each behavior type."""
    return activity.recency(
        read_history(spark, data_dir, as_of, days), PAIR_KEYS, as_of
    )


PAIR_RECENCY_SQL = with_event_views(f"""
    SELECT user_id, item_id, {RECENCY_SQL} FROM history GROUP BY user_id, item_id""")


def pair_mean_intervals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute the mean click, favourite and purchase intervals in hours per user-item pair."""
    return activity.mean_gaps(
        read_history(spark, data_dir, as_of, days), PAIR_KEYS, CLICK, FAV, BUY
    )


PAIR_MEAN_INTERVALS_SQL = with_event_views(f"""
    SELECT * EXCLUDE (cart_count) FROM (
        SELECT user_id, item_id, {COUNTS_SQL}, {render_per_behavior(GAP, CLICK, FAV, BUY)}
        FROM (SELECT *, {PREVIOUS} FROM history) GROUP BY user_id, item_id)""")


def pair_hours_to_last_purchase(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute the hours from each user-item pair's first event to its latest purchase."""
    return pairs.hours_to_last_purchase(read_history(spark, data_dir, as_of, days))


PAIR_HOURS_TO_LAST_PURCHASE_SQL = with_event_views(f"""
    SELECT user_id, item_id, count(*) FILTER (behavior = 4) AS buy_count,
           {elapsed_hours_sql("min(ts)", "max(ts) FILTER (behavior = 4)")} AS span_hours,
           span_hours / buy_count AS hours_per_buy
    FROM history GROUP BY user_id, item_id""")


def pair_hourly_rates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute clicks and favourites per active hour for each user-item pair."""
    return activity.hourly_rates(
        read_history(spark, data_dir, as_of, days), PAIR_KEYS, CLICK, FAV
    )


PAIR_HOURLY_RATES_SQL = with_event_views("""
    SELECT user_id, item_id, count(DISTINCT event_hour) AS event_hours,
           count(*) FILTER (behavior = 1) / event_hours AS clicks_per_hour,
           count(*) FILTER (behavior = 2) / event_hours AS favs_per_hour
    FROM history GROUP BY user_id, item_id""")


def pair_behavior_hours(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Count distinct click hours and distinct purchase hours per user-item pair."""
    return activity.active_hours(
        read_history(spark, data_dir, as_of, days), PAIR_KEYS, CLICK, BUY
    )


PAIR_BEHAVIOR_HOURS_SQL = with_event_views("""
    SELECT user_id, item_id, count(DISTINCT event_hour) FILTER (behavior = 1) AS click_hours,
           count(DISTINCT event_hour) FILTER (behavior = 4) AS buy_hours
    FROM history GROUP BY user_id, item_id""")


def pair_interaction_age(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute the days since a user's first and last interaction with an item."""
    return pairs.interaction_age(read_history(spark, data_dir, as_of, days), as_of)


PAIR_INTERACTION_AGE_SQL = with_event_views("""
    SELECT user_id, item_id, max(age) AS first_days, min(age) AS last_days
    FROM history GROUP BY user_id, item_id""")


def pair_click_buy_ratio(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute the click-to-purchase ratio for each user-item pair."""
    return activity.click_buy_ratio(
        read_history(spark, data_dir, as_of, days), PAIR_KEYS
    )


PAIR_CLICK_BUY_RATIO_SQL = with_event_views(f"""
    SELECT user_id, item_id, click_count, buy_count,
           click_count / nullif(buy_count, 0) AS click_buy_ratio
    FROM {PAIR_COUNTS}""")


def pair_like_score(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Score each user-item pair as a weighted sum of event counts, with a purchase weight of 5."""
    return pairs.like_scores(read_history(spark, data_dir, as_of, days))


PAIR_LIKE_SCORE_SQL = with_event_views(f"""
    SELECT *, ({LIKE_SCORE})::DOUBLE AS like_score FROM {PAIR_COUNTS}""")


def pair_share_of_item_clicks(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute each user's share of an item's total clicks."""
    return pairs.share_of_item_clicks(read_history(spark, data_dir, as_of, days))


PAIR_SHARE_OF_ITEM_CLICKS_SQL = with_event_views(f"""
    SELECT user_id, item_id, click_count,
           (sum(click_count) OVER (PARTITION BY item_id))::BIGINT AS item_clicks,
           click_count / nullif(item_clicks, 0) AS click_share
    FROM {PAIR_COUNTS}""")


def pair_interest(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute interest as a user's clicks on an item divided by the user's total event count."""
    return pairs.interest_scores(read_history(spark, data_dir, as_of, days))


PAIR_INTEREST_SQL = with_event_views("""
    SELECT user_id, item_id, count(*) FILTER (behavior = 1) AS click_count,
           (sum(count(*)) OVER (PARTITION BY user_id))::BIGINT AS user_events,
           click_count / user_events AS interest
    FROM history GROUP BY user_id, item_id""")


def pair_centered_preference(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Mean-center each pair's counts by subtracting the user's mean counts per item."""
    return pairs.centered_preferences(read_history(spark, data_dir, as_of, days))


PAIR_CENTERED_PREFERENCE_SQL = with_event_views(f"""
    SELECT user_id, item_id, {PREFERENCES_SQL} FROM {PAIR_COUNTS}""")


def pair_weighted_preference(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Score each pair as a weighted sum of its mean-centered click, favourite and cart counts."""
    return pairs.weighted_preference(read_history(spark, data_dir, as_of, days))


PAIR_WEIGHTED_PREFERENCE_SQL = with_event_views(f"""
    SELECT user_id, item_id,
           click_preference + 2 * fav_preference + 3 * cart_preference AS preference
    FROM (SELECT user_id, item_id, {PREFERENCES_SQL} FROM {PAIR_COUNTS})""")


def pair_in_preferred_category(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, top_k: int = 1
) -> DataFrame:
    """Flag whether each purchased item is in one of its buyer's ``top_k`` preferred categories."""
    events = read_history(spark, data_dir, as_of)
    return affinity.purchases_in_preferred_category(
        events, read_catalog(spark, data_dir), top_k
    )


PAIR_IN_PREFERRED_CATEGORY_SQL = with_event_views("""
    WITH preferred AS (
        SELECT user_id, category_id, 1 AS in_preferred
        FROM history WHERE category_id IS NOT NULL GROUP BY user_id, category_id
        QUALIFY rank() OVER (PARTITION BY user_id ORDER BY sum([0.1, 1, 1, 2][behavior]) DESC) = 1)
    SELECT DISTINCT user_id, item_id, category_id, coalesce(in_preferred, 0) AS in_preferred
    FROM history LEFT JOIN preferred USING (user_id, category_id) WHERE behavior = 4""")


def pair_actions_before_first_purchase(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Count each user-item pair's cart adds and favourites up to its first purchase."""
    return sequence.actions_before_first_purchase(
        read_history(spark, data_dir, as_of, days)
    )


PAIR_ACTIONS_BEFORE_FIRST_PURCHASE_SQL = with_event_views(f"""
    SELECT user_id, item_id, first_buy,
           sum((behavior = 3)::INT * (ts <= first_buy)::INT)::BIGINT AS carts_before,
           sum((behavior = 2)::INT * (ts <= first_buy)::INT)::BIGINT AS favs_before
    FROM {WITH_FIRST_BUY} GROUP BY user_id, item_id, first_buy""")


def pair_clicks_after_purchase(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Count each user-item pair's clicks after its first purchase."""
    return sequence.clicks_after_purchase(read_history(spark, data_dir, as_of, days))


PAIR_CLICKS_AFTER_PURCHASE_SQL = with_event_views(f"""
    SELECT user_id, item_id, first_buy,
           sum((behavior = 1)::INT * (ts > first_buy)::INT)::BIGINT AS clicks_after
    FROM {WITH_FIRST_BUY} GROUP BY user_id, item_id, first_buy""")


def pair_cart_patterns(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Count each pair's cart adds: pre-purchase, post-purchase or replaced by a same-category item."""
    events = read_history(spark, data_dir, as_of, days)
    return sequence.cart_patterns(events, read_catalog(spark, data_dir))


PAIR_CART_PATTERNS_SQL = with_event_views("""
    WITH buys AS (SELECT * FROM history WHERE behavior = 4),
    carts AS (
        SELECT user_id, item_id,
               EXISTS (FROM buys b WHERE b.user_id = c.user_id AND b.item_id = c.item_id
                       AND b.ts >= c.ts) AS followed,
               EXISTS (FROM buys b WHERE b.user_id = c.user_id AND b.item_id = c.item_id
                       AND b.ts < c.ts) AS preceded,
               EXISTS (FROM buys b WHERE b.user_id = c.user_id AND b.category_id = c.category_id
                       AND b.item_id <> c.item_id AND b.ts >= c.ts) AS other
        FROM history c WHERE behavior = 3)
    SELECT user_id, item_id, count(*) AS cart_count,
           count(*) FILTER (followed) AS carts_before_buy,
           count(*) FILTER (preceded) AS carts_after_buy,
           count(*) FILTER (other AND NOT followed) AS carts_replaced,
           (carts_before_buy > 0)::INT AS converted
    FROM carts GROUP BY user_id, item_id""")


def pair_multi_window_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build a wide table of the main pair features over 3, 7, 13 and 25-day lookback windows."""
    return trends.pair_trends(read_history(spark, data_dir, as_of), as_of)


PAIR_MULTI_WINDOW_FEATURES_SQL = with_event_views(f"""
    WITH counted AS (
        SELECT user_id, item_id, window_days, count(*) FILTER (age <= window_days) AS event_count,
               {render_per_behavior("count(*) FILTER (behavior = {code} AND age <= window_days) AS {x}_count")}
        FROM history JOIN windows ON age <= 25 GROUP BY user_id, item_id, window_days),
    features AS (
        SELECT *, ({LIKE_SCORE})::DOUBLE AS like_score,
               click_count / nullif(sum(click_count) OVER (PARTITION BY item_id, window_days), 0)
                   AS click_share,
               click_count / nullif(sum(event_count) OVER (PARTITION BY user_id, window_days), 0)
                   AS interest
        FROM counted)
    SELECT user_id, item_id, {side_by_side([*COUNT_COLUMNS, "like_score", "click_share", "interest"])}
    FROM features GROUP BY user_id, item_id""")
