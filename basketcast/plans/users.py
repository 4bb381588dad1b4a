"""User-level feature jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketcast.domain import (
    ANY_BEHAVIOR,
    AS_OF,
    BUY,
    CART,
    CLICK,
    FAV,
    HALF_LIFE_DAYS,
    USER_KEYS,
    Cleaning,
)
from basketcast.operators import activity, recent, sequence, trends, users
from basketcast.plans.reading import read_catalog, read_for_cleaning, read_history
from basketcast.plans.sql import (
    COUNT_TEMPLATE,
    COUNT_COLUMNS,
    COUNTS_SQL,
    DECAYED_COUNTS_SQL,
    RECENCY_SQL,
    render_per_behavior,
    elapsed_hours_sql,
    with_event_views,
    side_by_side,
)
from basketcast.sources.day_tables import write_day_partition

# SQL fragments for the reference queries below.
HOURS = "count(DISTINCT event_hour) FILTER (behavior = {code}) AS {x}_hours"
HOURLY_CLICKS = """count(DISTINCT event_hour) AS event_hours,
    count(*) FILTER (behavior = 1) / event_hours AS clicks_per_hour"""
RECENT_COUNTS = render_per_behavior(
    "count(*) FILTER (behavior = {code} AND age <= 2) AS {x}_2d"
)
RECENT_RATIOS = render_per_behavior(
    "avg((age <= 2)::INT) FILTER (behavior = {code} AND age <= 9) AS {x}_ratio"
)
RECENT_RATIO = "avg((age <= 2)::INT) FILTER (age <= 9) AS event_ratio"
RECENT_BREADTH = """count(DISTINCT item_id) FILTER (age <= 2) AS items_2d,
    count(DISTINCT category_id) FILTER (age <= 2) AS categories_2d"""
DESIRE = "sum(if(age <= 2, [0.1, 1, 1, 5][behavior], 0))::DOUBLE AS desire"

# Annotate each event with its pair's prior favourite and cart counts, and clicks since the last purchase.
PURCHASE_PATHS = """
    WITH ordered AS (
        SELECT *, count(*) FILTER (behavior = 4) OVER earlier AS episode,
               count(*) FILTER (behavior IN (2, 3)) OVER earlier AS intents,
               count(*) FILTER (behavior = 3) OVER earlier AS carts
        FROM history
        WINDOW earlier AS (PARTITION BY user_id, item_id ORDER BY ts, behavior, event_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
    paths AS (
        SELECT *, count(*) FILTER (behavior = 1) OVER (PARTITION BY user_id, item_id, episode)
                      AS lead_up
        FROM ordered)"""


def user_feature_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    log_dir: str | None = None,
    rules: Cleaning = Cleaning(),
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Compute counts, decayed counts, active hours and recency per user.

    Applies the cleaning rules and writes the ``as_of`` partition of ``user_features``.
    """
    events, rules = read_for_cleaning(spark, data_dir, as_of, log_dir, rules)
    features = users.cleaned_user_features(events, as_of, half_life, rules)
    return write_day_partition(features, output_dir, "user_features", as_of)


USER_FEATURE_JOB_SQL = with_event_views(f"""
    SELECT user_id, {COUNTS_SQL}, {DECAYED_COUNTS_SQL}, {render_per_behavior(HOURS)}, {RECENCY_SQL}, {HOURLY_CLICKS}
    FROM cleaned GROUP BY user_id""")


def user_recent_activity_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    log_dir: str | None = None,
    rules: Cleaning = Cleaning(),
) -> DataFrame:
    """Compute recent activity features per user.

    Covers two-day event counts, distinct items and categories, two-day to nine-day activity ratios
    and purchase intent (``desire``). Applies the cleaning rules and writes the ``as_of`` partition
    of ``user_recent_activity``.
    """
    events, rules = read_for_cleaning(spark, data_dir, as_of, log_dir, rules)
    catalog = read_catalog(spark, data_dir)
    features = recent.cleaned_recent_activity(events, catalog, as_of, rules=rules)
    return write_day_partition(features, output_dir, "user_recent_activity", as_of)


USER_RECENT_ACTIVITY_JOB_SQL = with_event_views(f"""
    SELECT user_id, {RECENT_COUNTS}, {RECENT_RATIOS}, {RECENT_RATIO}, {RECENT_BREADTH}, {DESIRE}
    FROM cleaned GROUP BY user_id""")


def user_behavior_counts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Count each user's clicks, favourites, cart adds and purchases."""
    return activity.behavior_counts(
        read_history(spark, data_dir, as_of, days), USER_KEYS
    )


USER_BEHAVIOR_COUNTS_SQL = with_event_views(
    f"SELECT user_id, {COUNTS_SQL} FROM history GROUP BY user_id"
)


def user_decayed_counts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int | None = None,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Count each user's events with exponential time decay (``half_life`` is in days)."""
    events = read_history(spark, data_dir, as_of, days)
    return activity.decayed_counts(events, USER_KEYS, as_of, half_life)


USER_DECAYED_COUNTS_SQL = with_event_views(
    f"SELECT user_id, {DECAYED_COUNTS_SQL} FROM history GROUP BY user_id"
)


def user_behavior_hours(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Count the distinct hourly buckets in which each user had any event."""
    return activity.active_hours(
        read_history(spark, data_dir, as_of, days), USER_KEYS, ANY_BEHAVIOR
    )


USER_BEHAVIOR_HOURS_SQL = with_event_views(
    """
    SELECT user_id, count(DISTINCT event_hour) AS event_hours FROM history GROUP BY user_id"""
)


def user_active_hours(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Count the distinct hourly buckets in which each user clicked."""
    return activity.active_hours(
        read_history(spark, data_dir, as_of, days), USER_KEYS, CLICK
    )


USER_ACTIVE_HOURS_SQL = with_event_views(
    f"""
    SELECT user_id, {render_per_behavior(HOURS, CLICK)} FROM history GROUP BY user_id"""
)


def user_hours_by_behavior(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Count each user's distinct hourly buckets separately for clicks, favourites and purchases."""
    return activity.active_hours(
        read_history(spark, data_dir, as_of, days), USER_KEYS, CLICK, FAV, BUY
    )


USER_HOURS_BY_BEHAVIOR_SQL = with_event_views(
    f"""
    SELECT user_id, {render_per_behavior(HOURS, CLICK, FAV, BUY)} FROM history GROUP BY user_id"""
)


def user_hourly_click_rate(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute each user's clicks per active hour."""
    return activity.hourly_rates(
        read_history(spark, data_dir, as_of, days), USER_KEYS, CLICK
    )


USER_HOURLY_CLICK_RATE_SQL = with_event_views(f"""
    SELECT user_id, {HOURLY_CLICKS} FROM history GROUP BY user_id""")


def user_recency(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute the hours and days since each user's latest event of each behaviour."""
    return activity.recency(
        read_history(spark, data_dir, as_of, days), USER_KEYS, as_of
    )


USER_RECENCY_SQL = with_event_views(
    f"SELECT user_id, {RECENCY_SQL} FROM history GROUP BY user_id"
)


def user_recent_counts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count each user's events in the last two days, by behaviour."""
    return recent.recent_counts(read_history(spark, data_dir, as_of), as_of)


USER_RECENT_COUNTS_SQL = with_event_views(f"""
    SELECT user_id, {RECENT_COUNTS} FROM history GROUP BY user_id""")


def user_recent_breadth(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the distinct items and categories each user interacted with in the last two days."""
    events = read_history(spark, data_dir, as_of)
    return recent.recent_breadth(events, read_catalog(spark, data_dir), as_of)


USER_RECENT_BREADTH_SQL = with_event_views(f"""
    SELECT user_id, {RECENT_BREADTH} FROM history GROUP BY user_id""")


def user_recent_activity_ratio(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the ratio of each user's two-day event counts to their nine-day counts."""
    return recent.activity_ratios(read_history(spark, data_dir, as_of), as_of)


USER_RECENT_ACTIVITY_RATIO_SQL = with_event_views(f"""
    SELECT user_id, {RECENT_RATIOS}, {RECENT_RATIO} FROM history GROUP BY user_id""")


def user_purchase_desire(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score each user's purchase intent as a weighted count of events in the last two days."""
    return recent.purchase_desire(read_history(spark, data_dir, as_of), as_of)


USER_PURCHASE_DESIRE_SQL = with_event_views(
    f"SELECT user_id, {DESIRE} FROM history GROUP BY user_id"
)


def user_last_activity(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Return the timestamp, behaviour and item of each user's latest event."""
    return users.last_activity(read_history(spark, data_dir, as_of, days))


USER_LAST_ACTIVITY_SQL = with_event_views("""
    SELECT DISTINCT ON (user_id)
           user_id, ts AS last_ts, behavior AS last_behavior, item_id AS last_item_id
    FROM history ORDER BY ts DESC, behavior DESC, event_id DESC""")


def user_breadth(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Count the distinct items and categories that each user clicked, favourited and carted."""
    return users.breadth(
        read_history(spark, data_dir, as_of, days), read_catalog(spark, data_dir)
    )


USER_BREADTH_SQL = with_event_views("""
    SELECT user_id,
           count(DISTINCT item_id) FILTER (behavior = 1) AS click_items,
           count(DISTINCT item_id) FILTER (behavior = 2) AS fav_items,
           count(DISTINCT item_id) FILTER (behavior = 3) AS cart_items,
           count(DISTINCT category_id) FILTER (behavior = 1) AS click_categories,
           count(DISTINCT category_id) FILTER (behavior = 2) AS fav_categories,
           count(DISTINCT category_id) FILTER (behavior = 3) AS cart_categories
    FROM history GROUP BY user_id""")


def user_mean_actions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute each user's mean clicks, favourites and cart adds per distinct item and category."""
    events = read_history(spark, data_dir, as_of, days)
    return users.mean_actions(events, read_catalog(spark, data_dir))


USER_MEAN_ACTIONS_SQL = with_event_views(f"""
    SELECT user_id, {render_per_behavior(COUNT_TEMPLATE + " / count(DISTINCT item_id) AS {x}s_per_item", CLICK, FAV, CART)},
           count(category_id) FILTER (behavior = 1) / any_value(touched) AS clicks_per_category,
           count(category_id) FILTER (behavior = 2) / any_value(touched) AS favs_per_category,
           count(category_id) FILTER (behavior = 3) / any_value(touched) AS carts_per_category
    FROM (SELECT *, nullif(count(DISTINCT category_id) OVER (PARTITION BY user_id), 0) AS touched
          FROM history)
    GROUP BY user_id""")


def user_purchase_category_dist(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute each user's purchase distribution by category."""
    events = read_history(spark, data_dir, as_of, days)
    return users.purchase_categories(events, read_catalog(spark, data_dir))


USER_PURCHASE_CATEGORY_DIST_SQL = with_event_views(
    """
    SELECT user_id, category_id, count(*) AS buy_count,
           count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS buy_share
    FROM history WHERE behavior = 4 AND category_id IS NOT NULL GROUP BY user_id, category_id"""
)


def user_purchase_hour_dist(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute each user's purchase distribution by hour of day and flag the peak hour."""
    return users.purchase_hours(read_history(spark, data_dir, as_of, days))


USER_PURCHASE_HOUR_DIST_SQL = with_event_views("""
    SELECT user_id, hour(ts)::INT AS hour_of_day, count(*) AS buy_count,
           count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS buy_share,
           (rank() OVER (PARTITION BY user_id ORDER BY count(*) DESC, hour_of_day) = 1)::INT
               AS is_main
    FROM history WHERE behavior = 4 GROUP BY user_id, hour_of_day""")


def user_repeat_purchase_rate(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute the share of each user's purchased items that were repurchased (e.g. consumables)."""
    return users.repeat_purchase_rate(read_history(spark, data_dir, as_of, days))


USER_REPEAT_PURCHASE_RATE_SQL = with_event_views(
    f"""
    SELECT user_id, count(*) FILTER (buy_count >= 1) AS bought_items,
           count(*) FILTER (buy_count >= 2) AS rebought_items,
           rebought_items / nullif(bought_items, 0) AS repeat_rate
    FROM (SELECT user_id, {COUNTS_SQL} FROM history GROUP BY user_id, item_id) GROUP BY user_id"""
)


def user_direct_purchases(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Count each user's purchases with no prior favourite or cart add, and their preceding clicks."""
    return sequence.direct_purchases(read_history(spark, data_dir, as_of, days))


USER_DIRECT_PURCHASES_SQL = with_event_views(f"""{PURCHASE_PATHS}
    SELECT user_id, count(*) FILTER (behavior = 4) AS buy_count,
           count(*) FILTER (behavior = 4 AND intents = 0) AS direct_buys,
           sum(if(behavior = 4 AND intents = 0, lead_up, 0))::BIGINT AS direct_clicks
    FROM paths GROUP BY user_id""")


def user_clicks_per_purchase(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute each user's mean number of clicks on an item leading up to its purchase."""
    return sequence.clicks_per_purchase(read_history(spark, data_dir, as_of, days))


USER_CLICKS_PER_PURCHASE_SQL = with_event_views(f"""{PURCHASE_PATHS}
    SELECT user_id, count(*) FILTER (behavior = 4) AS buy_count,
           sum(if(behavior = 4, lead_up, 0))::BIGINT AS lead_clicks,
           lead_clicks / nullif(buy_count, 0) AS clicks_per_buy
    FROM paths GROUP BY user_id""")


def user_cart_affinity(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute the share of each user's purchases preceded by a cart add of the same item."""
    return sequence.cart_affinity(read_history(spark, data_dir, as_of, days))


USER_CART_AFFINITY_SQL = with_event_views(f"""{PURCHASE_PATHS}
    SELECT user_id, count(*) FILTER (behavior = 4) AS buy_count,
           count(*) FILTER (behavior = 4 AND carts > 0) AS carted_buys,
           carted_buys / nullif(buy_count, 0) AS cart_affinity
    FROM paths GROUP BY user_id""")


def user_cart_conversion(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute the share of each user's carted items that the user later bought."""
    return users.cart_conversion(read_history(spark, data_dir, as_of, days))


USER_CART_CONVERSION_SQL = with_event_views(f"""{PURCHASE_PATHS}
    SELECT user_id, count(DISTINCT item_id) FILTER (behavior = 3) AS carted_items,
           count(DISTINCT item_id) FILTER (behavior = 4 AND carts > 0) AS converted_items,
           converted_items / nullif(carted_items, 0) AS cart_conversion
    FROM paths GROUP BY user_id""")


def user_purchase_interval(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute the mean hours between each user's consecutive purchases."""
    return users.purchase_interval(read_history(spark, data_dir, as_of, days))


USER_PURCHASE_INTERVAL_SQL = with_event_views(f"""
    SELECT user_id, count(*) FILTER (behavior = 4) AS buy_count,
           avg({elapsed_hours_sql("previous", "ts")}) FILTER (behavior = 4) AS mean_gap_hours
    FROM (SELECT *, lag(ts) OVER (PARTITION BY user_id, behavior ORDER BY ts) AS previous
          FROM history)
    GROUP BY user_id""")


def user_click_buy_ratio(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute each user's click-to-purchase ratio across all items."""
    return activity.click_buy_ratio(
        read_history(spark, data_dir, as_of, days), USER_KEYS
    )


USER_CLICK_BUY_RATIO_SQL = with_event_views(f"""
    SELECT user_id, click_count, buy_count, click_count / nullif(buy_count, 0) AS click_buy_ratio
    FROM (SELECT user_id, {COUNTS_SQL} FROM history GROUP BY user_id)""")


def user_purchasing_power(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Score each user's purchasing power as ``buy_count - 0.01 * click_count``."""
    return users.purchasing_power(read_history(spark, data_dir, as_of, days))


USER_PURCHASING_POWER_SQL = with_event_views(f"""
    SELECT user_id, click_count, buy_count,
           (buy_count - 0.01 * click_count)::DOUBLE AS purchasing_power
    FROM (SELECT user_id, {COUNTS_SQL} FROM history GROUP BY user_id)""")


def user_multi_window_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the main user features over the last 3, 7, 13 and 25 days as one wide table."""
    return trends.user_trends(read_history(spark, data_dir, as_of), as_of)


USER_MULTI_WINDOW_FEATURES_SQL = with_event_views(f"""
    WITH marked AS (
        SELECT *, count(*) FILTER (behavior = 4) OVER pair AS buys,
               min(ts) FILTER (behavior = 3) OVER pair AS first_cart
        FROM history JOIN windows ON age <= window_days
        WINDOW pair AS (PARTITION BY window_days, user_id, item_id)),
    features AS (
        SELECT user_id, window_days, {COUNTS_SQL}, {render_per_behavior(HOURS, CLICK)},
               click_count / nullif(buy_count, 0) AS click_buy_ratio,
               count(DISTINCT item_id) FILTER (buys >= 2)
                   / nullif(count(DISTINCT item_id) FILTER (buys >= 1), 0) AS repeat_rate,
               count(DISTINCT item_id) FILTER (behavior = 4 AND ts >= first_cart)
                   / nullif(count(DISTINCT item_id) FILTER (behavior = 3), 0) AS cart_conversion
        FROM marked GROUP BY user_id, window_days)
    SELECT user_id, {side_by_side([*COUNT_COLUMNS, "click_hours"], empty="0")},
           {side_by_side(["click_buy_ratio", "repeat_rate", "cart_conversion"])}
    FROM features GROUP BY user_id""")
