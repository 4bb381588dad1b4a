"""Item-level and category-level features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketcast.domain import (
    AS_OF,
    CATEGORY_KEYS,
    ITEM_KEYS,
    NO_CLEANING,
    PAIR_KEYS,
    Cleaning,
)
from basketcast.functions import rates
from basketcast.operators import (
    activity,
    affinity,
    audience,
    cleaning,
    items,
    sequence,
    trends,
)
from basketcast.operators.skew import balanced_join
from basketcast.plans.reading import read_catalog, read_for_cleaning, read_history
from basketcast.plans.sql import (
    COUNTS_SQL,
    PER_USER_SQL,
    PREFERENCES_SQL,
    render_per_behavior,
    with_event_views,
)
from basketcast.sources.day_tables import write_day_partition
from basketcast.sources.inputs import POPULARITY_WEIGHTS
from basketcast.sources.workspace import materialize, resolve_output_dir

# SQL fragments shared by the queries below.
WITH_PAIR_BUYS = (
    "*, count(*) FILTER (behavior = 4) OVER (PARTITION BY user_id, item_id) AS buys"
)
RETURNING = """count(DISTINCT user_id) FILTER (buys >= 1) AS buyers,
    count(DISTINCT user_id) FILTER (buys >= 2) AS returning_buyers,
    returning_buyers / nullif(buyers, 0) AS return_rate"""
POPULARITY = (
    "sum([click_weight, fav_weight, cart_weight, buy_weight][behavior])::DOUBLE"
)
PER_CATEGORY = "FROM history WHERE category_id IS NOT NULL GROUP BY category_id"


def item_feature_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    log_dir: str | None = None,
    rules: Cleaning = Cleaning(),
) -> DataFrame:
    """Write each item's totals, per-user means, repeat buyer metrics and buyer-to-visitor ratio.

    Cleans the log and writes the ``as_of`` partition of ``item_features``.
    """
    events, rules = read_for_cleaning(spark, data_dir, as_of, log_dir, rules)
    pair_counts = items.cleaned_pair_counts(events, rules)
    return write_day_partition(
        items.item_features(pair_counts), output_dir, "item_features", as_of
    )


ITEM_FEATURE_JOB_SQL = with_event_views(f"""
    SELECT item_id, count(DISTINCT user_id) AS visitors, {COUNTS_SQL}, {PER_USER_SQL}, {RETURNING},
           buyers / visitors AS buyer_ratio
    FROM (SELECT {WITH_PAIR_BUYS} FROM cleaned) GROUP BY item_id""")


def category_feature_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    log_dir: str | None = None,
    rules: Cleaning = Cleaning(),
) -> DataFrame:
    """Write category totals and means, and each retained user's category preferences.

    Cleans the log, writes the ``as_of`` partitions of ``category_features`` and
    ``user_category_preferences``, and returns the two tables joined on category.
    """
    output_root = resolve_output_dir(spark, output_dir)
    events, rules = read_for_cleaning(spark, data_dir, as_of, log_dir, rules)
    counts = affinity.group_counts(events, read_catalog(spark, data_dir))
    if rules != NO_CLEANING:
        counts = cleaning.clean(counts, cleaning.user_activity(events), rules)
    counts = materialize(counts)
    totals = write_day_partition(
        items.category_features(counts), output_root, "category_features", as_of
    )
    preferences = write_day_partition(
        affinity.group_preferences(counts),
        output_root,
        "user_category_preferences",
        as_of,
    )
    joined = balanced_join(
        preferences, totals, CATEGORY_KEYS, census=totals, weight=col("category_users")
    )
    return joined.select(
        "user_id", *totals.columns, *preferences.drop("user_id", *CATEGORY_KEYS).columns
    )


CATEGORY_FEATURE_JOB_SQL = with_event_views(f"""
    SELECT user_id, category_id, count(*) OVER category AS category_users,
           {render_per_behavior("(sum({x}_count) OVER category)::BIGINT AS {x}_total")},
           {render_per_behavior("avg({x}_count) OVER category AS {x}_per_user")}, {PREFERENCES_SQL},
           click_preference + 2 * fav_preference + 3 * cart_preference AS preference
    FROM (SELECT user_id, category_id, {COUNTS_SQL} FROM cleaned
          WHERE category_id IS NOT NULL GROUP BY user_id, category_id)
    WINDOW category AS (PARTITION BY category_id)""")


def item_behavior_counts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Count clicks, favourites, cart adds and purchases per item."""
    return activity.behavior_counts(
        read_history(spark, data_dir, as_of, days), ITEM_KEYS
    )


ITEM_BEHAVIOR_COUNTS_SQL = with_event_views(
    f"SELECT item_id, {COUNTS_SQL} FROM history GROUP BY item_id"
)


def item_daily_counts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Build each item's daily time series of clicks, favourites, cart adds and purchases."""
    return activity.daily_counts(read_history(spark, data_dir, as_of, days), ITEM_KEYS)


ITEM_DAILY_COUNTS_SQL = with_event_views(f"""
    SELECT item_id, event_day, {COUNTS_SQL} FROM history GROUP BY item_id, event_day""")


def item_click_buy_ratio(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute the click-to-purchase ratio for each item."""
    return activity.click_buy_ratio(
        read_history(spark, data_dir, as_of, days), ITEM_KEYS
    )


ITEM_CLICK_BUY_RATIO_SQL = with_event_views(f"""
    SELECT item_id, click_count, buy_count, click_count / nullif(buy_count, 0) AS click_buy_ratio
    FROM (SELECT item_id, {COUNTS_SQL} FROM history GROUP BY item_id)""")


def item_purchase_days(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Count the distinct days on which each item was purchased."""
    return items.count_purchase_days(read_history(spark, data_dir, as_of, days))


ITEM_PURCHASE_DAYS_SQL = with_event_views("""
    SELECT item_id, count(DISTINCT event_day) FILTER (behavior = 4) AS days_sold
    FROM history GROUP BY item_id""")


def item_per_user_means(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute each item's mean clicks, favourites, cart adds and purchases per visitor."""
    pair_counts = activity.behavior_counts(
        read_history(spark, data_dir, as_of, days), PAIR_KEYS
    )
    return pair_counts.groupBy("item_id").agg(*rates.per_user_means())


ITEM_PER_USER_MEANS_SQL = with_event_views(
    f"SELECT item_id, {PER_USER_SQL} FROM history GROUP BY item_id"
)


def item_returning_customers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute each item's buyer count, repeat buyer count and repeat purchase rate."""
    return items.returning_customers(read_history(spark, data_dir, as_of, days))


ITEM_RETURNING_CUSTOMERS_SQL = with_event_views(
    f"""
    SELECT item_id, {RETURNING} FROM (SELECT {WITH_PAIR_BUYS} FROM history) GROUP BY item_id"""
)


def item_buyer_visitor_ratio(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute the fraction of each item's visitors who purchased it."""
    pair_counts = activity.behavior_counts(
        read_history(spark, data_dir, as_of, days), PAIR_KEYS
    )
    return pair_counts.groupBy("item_id").agg(
        rates.visitors(), rates.buyer_count(), rates.buyer_ratio()
    )


ITEM_BUYER_VISITOR_RATIO_SQL = with_event_views("""
    SELECT item_id, count(DISTINCT user_id) AS visitors,
           count(DISTINCT user_id) FILTER (behavior = 4) AS buyers, buyers / visitors AS buyer_ratio
    FROM history GROUP BY item_id""")


def item_followup_purchases(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count follow-up purchases of other items in the same category, per item and window."""
    events = read_history(spark, data_dir, as_of)
    return sequence.followup_purchases(events, read_catalog(spark, data_dir), as_of)


ITEM_FOLLOWUP_PURCHASES_SQL = with_event_views("""
    WITH buys AS (SELECT * FROM history JOIN windows ON age <= window_days WHERE behavior = 4),
    firsts AS (SELECT DISTINCT ON (window_days, user_id, item_id) * FROM buys ORDER BY ts, event_id)
    SELECT f.item_id, f.window_days, count(DISTINCT f.user_id) AS buyers,
           count(b.item_id) AS followup_buys
    FROM firsts f LEFT JOIN buys b
      ON b.window_days = f.window_days AND b.user_id = f.user_id AND b.category_id = f.category_id
     AND b.item_id <> f.item_id AND (b.ts, b.event_id) > (f.ts, f.event_id)
    GROUP BY f.item_id, f.window_days""")


def item_multi_window_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute item totals and engagement rates over 3, 7, 13 and 25-day lookback windows."""
    return trends.item_trends(read_history(spark, data_dir, as_of), as_of)


ITEM_MULTI_WINDOW_FEATURES_SQL = with_event_views(f"""
    WITH aged AS (
        SELECT *, max(age) FILTER (behavior = 4) OVER (PARTITION BY user_id, item_id) AS oldest_buy
        FROM history),
    marked AS (
        SELECT *, count(*) OVER pair AS n, count(*) FILTER (behavior = 1) OVER pair AS clicks,
               count(*) FILTER (behavior = 4) OVER pair AS buys
        FROM aged JOIN windows ON age <= window_days
        WINDOW pair AS (PARTITION BY window_days, user_id, item_id))
    SELECT item_id, window_days, {COUNTS_SQL},
           count(DISTINCT event_day) FILTER (behavior = 4) AS days_sold,
           count(DISTINCT user_id) AS visitors, count(DISTINCT user_id) FILTER (buys > 0) AS buyers,
           count(DISTINCT user_id) FILTER (n = 1 AND clicks = 1) / visitors AS bounce_rate,
           count(DISTINCT user_id) FILTER (clicks >= 3) / visitors AS active_rate,
           count(DISTINCT user_id) FILTER (buys >= 2) / nullif(buyers, 0) AS repeat_rate,
           count(DISTINCT user_id) FILTER (buys > 0 AND oldest_buy > window_days)
               / nullif(buyers, 0) AS old_rate
    FROM marked GROUP BY item_id, window_days""")


def item_popularity(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Score item popularity under each analyst-defined weighting scheme."""
    counts = activity.behavior_counts(
        read_history(spark, data_dir, as_of, days), ITEM_KEYS
    )
    return items.score_popularity(
        counts, ITEM_KEYS, POPULARITY_WEIGHTS.read(spark, data_dir)
    )


ITEM_POPULARITY_SQL = with_event_views(f"""
    SELECT scheme, item_id, {POPULARITY} AS popularity
    FROM history, popularity_weights GROUP BY scheme, item_id""")


def category_behavior_counts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Count clicks, favourites, cart adds and purchases per category."""
    events = read_history(spark, data_dir, as_of, days)
    return items.category_counts(events, read_catalog(spark, data_dir))


CATEGORY_BEHAVIOR_COUNTS_SQL = with_event_views(
    f"SELECT category_id, {COUNTS_SQL} {PER_CATEGORY}"
)


def category_per_user_means(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute each category's mean clicks, favourites, cart adds and purchases per visitor."""
    events = read_history(spark, data_dir, as_of, days)
    catalog = read_catalog(spark, data_dir)
    return audience.describe(events, catalog, CATEGORY_KEYS, *rates.per_user_means())


CATEGORY_PER_USER_MEANS_SQL = with_event_views(
    f"SELECT category_id, {PER_USER_SQL} {PER_CATEGORY}"
)


def category_popularity(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Score category popularity under each analyst-defined weighting scheme."""
    counts = category_behavior_counts(spark, data_dir, as_of, days)
    return items.score_popularity(
        counts, CATEGORY_KEYS, POPULARITY_WEIGHTS.read(spark, data_dir)
    )


CATEGORY_POPULARITY_SQL = with_event_views(
    f"""
    SELECT scheme, category_id, {POPULARITY} AS popularity
    FROM history, popularity_weights WHERE category_id IS NOT NULL GROUP BY scheme, category_id"""
)


def category_cart_conversion(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Compute each category's cart-to-purchase conversion rate over user-item pairs."""
    events = read_history(spark, data_dir, as_of, days)
    return items.category_cart_conversion(events, read_catalog(spark, data_dir))


CATEGORY_CART_CONVERSION_SQL = with_event_views("""
    SELECT category_id, count(DISTINCT (user_id, item_id)) FILTER (behavior = 3) AS carted_pairs,
           count(DISTINCT (user_id, item_id)) FILTER (behavior = 4 AND carted) AS converted_pairs,
           converted_pairs / nullif(carted_pairs, 0) AS cart_conversion
    FROM (SELECT *, bool_or(behavior = 3) OVER (PARTITION BY user_id, item_id ORDER BY ts) AS carted
          FROM history)
    WHERE category_id IS NOT NULL GROUP BY category_id""")
