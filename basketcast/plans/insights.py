"""Business reports: daily shop trends, cart substitutes and repurchase due dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketcast.domain import AS_OF
from basketcast.operators import carts, habits
from basketcast.plans.reading import read_catalog, read_events, read_history
from basketcast.plans.sql import COUNTS_SQL, with_event_views


def shop_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shop-wide daily counts of events, visitors, buyers, and new and returning users."""
    return habits.daily_trend(read_events(spark, data_dir))


SHOP_DAILY_TREND_SQL = with_event_views(f"""
    WITH visits AS (SELECT DISTINCT user_id, event_day AS day FROM actions),
    marked AS (
        SELECT *, min(event_day) OVER everything AS first_day,
               min(event_day) FILTER (behavior = 4) OVER everything AS first_buy,
               (user_id, event_day - 1) IN (SELECT (user_id, day) FROM visits) AS came_back
        FROM actions WINDOW everything AS (PARTITION BY user_id))
    SELECT event_day, {COUNTS_SQL}, count(DISTINCT user_id) AS visitors,
           count(DISTINCT user_id) FILTER (behavior = 4) AS buyers,
           count(DISTINCT user_id) FILTER (first_day = event_day) AS new_visitors,
           count(DISTINCT user_id) FILTER (came_back) AS returning_visitors,
           count(DISTINCT user_id) FILTER (first_buy = event_day) AS first_buyers,
           count(DISTINCT user_id) FILTER (first_buy = event_day AND first_day < event_day)
               AS won_lookers,
           (SELECT count(DISTINCT user_id) FROM visits
            WHERE day BETWEEN event_day - 6 AND event_day) AS visitors_7d
    FROM marked GROUP BY event_day""")


def cart_substitutes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Rank the same-category items purchased instead of each abandoned cart item."""
    events = read_history(spark, data_dir, as_of, days)
    return carts.cart_substitutes(events, read_catalog(spark, data_dir))


CART_SUBSTITUTES_SQL = with_event_views(
    """
    WITH abandoned AS (
        SELECT user_id, item_id, category_id, max(ts) AS left_at FROM history WHERE behavior >= 3
        GROUP BY ALL HAVING last(behavior ORDER BY ts, behavior) = 3),
    replaced AS (
        SELECT a.item_id, first(b.item_id ORDER BY b.ts, b.event_id) AS substitute_id,
               count(*) OVER (PARTITION BY a.item_id) AS leavers
        FROM abandoned a LEFT JOIN history b ON b.behavior = 4 AND b.user_id = a.user_id
         AND b.category_id = a.category_id AND b.ts >= left_at
        GROUP BY a.user_id, a.item_id)
    SELECT item_id, substitute_id, count(*) AS switchers, leavers,
           switchers / leavers AS switch_share,
           row_number() OVER (PARTITION BY item_id ORDER BY switchers DESC, substitute_id)::INT
               AS substitute_rank
    FROM replaced WHERE substitute_id IS NOT NULL GROUP BY item_id, substitute_id, leavers"""
)


def repurchase_due_dates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Estimate the repurchase interval and next purchase date for each purchased user-item pair."""
    events = read_history(spark, data_dir, as_of, days)
    return habits.estimate_repurchase_dates(events, read_catalog(spark, data_dir))


REPURCHASE_DUE_DATES_SQL = with_event_views("""
    WITH gaps AS (
        SELECT *, event_day - lag(event_day) OVER (
            PARTITION BY user_id, item_id ORDER BY event_day) AS gap
        FROM (SELECT DISTINCT user_id, item_id, category_id, event_day
              FROM history WHERE behavior = 4)),
    levels AS (
        SELECT DISTINCT user_id, item_id, count(*) OVER pair AS buy_dates,
               max(event_day) OVER pair AS last_buy_day,
               list(gap ORDER BY gap) FILTER (gap > 0) OVER pair AS own,
               list(gap ORDER BY gap) FILTER (gap > 0) OVER (PARTITION BY item_id) AS item,
               list(gap ORDER BY gap) FILTER (gap > 0 AND category_id IS NOT NULL)
                   OVER (PARTITION BY category_id) AS category
        FROM gaps WINDOW pair AS (PARTITION BY user_id, item_id))
    SELECT user_id, item_id, buy_dates, last_buy_day,
           CASE WHEN own IS NOT NULL THEN 'pair' WHEN item IS NOT NULL THEN 'item'
                WHEN category IS NOT NULL THEN 'category' ELSE 'none' END AS basis,
           len(coalesce(own, item, category, [])) AS gap_count,
           coalesce(own, item, category)[(gap_count + 1) // 2] AS cycle_days,
           last_buy_day + cycle_days::INT AS due_day
    FROM levels""")
