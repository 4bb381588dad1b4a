"""Configurable feature tables: any basic feature at any grain."""

from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from basketcast.domain import (
    AS_OF,
    BRAND_KEYS,
    FEATURE_WINDOWS,
    ITEM_KEYS,
    PAIR_KEYS,
    USER_KEYS,
    Keys,
)
from basketcast.operators.windowed import WindowedFeatures
from basketcast.operators.windows import WINDOW, Windows
from basketcast.plans.reading import read_catalog, read_history
from basketcast.plans.sql import COUNTS_SQL, with_event_views, side_by_side
from basketcast.sources.day_tables import write_day_partition

FEATURES = {
    "counts": WindowedFeatures.counts,
    "decayed_counts": WindowedFeatures.decayed_counts,
    "click_buy_ratio": WindowedFeatures.click_buy_ratio,
    "active_hours": WindowedFeatures.active_hours,
    "hourly_rates": WindowedFeatures.hourly_rates,
    "mean_gaps": WindowedFeatures.mean_gaps,
    "recency": WindowedFeatures.recency,
    "cart_conversion": WindowedFeatures.cart_conversion,
    "repeat_rates": WindowedFeatures.repeat_rates,
    "direct_purchases": WindowedFeatures.direct_purchases,
    "actions_before_first_purchase": WindowedFeatures.actions_before_first_purchase,
    "clicks_after_purchase": WindowedFeatures.clicks_after_purchase,
    "cart_patterns": WindowedFeatures.cart_patterns,
}


def multi_window_features(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    feature: str = "click_buy_ratio",
    grain: Keys = ITEM_KEYS,
    windows: Windows = FEATURE_WINDOWS,
) -> DataFrame:
    """Compute a basic feature at the given grain over trailing windows, pivoted to wide format."""
    windowed = _build_windowed_features(spark, data_dir, grain, as_of, windows)
    return windowed.side_by_side(FEATURES[feature](windowed))


MULTI_WINDOW_FEATURES_SQL = with_event_views(f"""
    SELECT item_id, {side_by_side(["click_count", "buy_count", "click_buy_ratio"])}
    FROM (SELECT item_id, window_days, {COUNTS_SQL},
                 click_count / nullif(buy_count, 0) AS click_buy_ratio
          FROM history JOIN windows ON age <= window_days GROUP BY item_id, window_days)
    GROUP BY item_id""")


def write_feature_table(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    feature: str = "counts",
    grain: Keys = USER_KEYS + BRAND_KEYS,
    days: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute a basic feature at the given grain and write it to the ``as_of`` partition.

    The table name combines grain, feature and window, e.g. ``user_brand_counts`` or ``item_recency_7d``.
    """
    window_days = (as_of - date.min).days if days is None else days
    df = FEATURES[feature](
        _build_windowed_features(spark, data_dir, grain, as_of, [window_days])
    ).drop(WINDOW)
    table_name = "_".join([*(key.removesuffix("_id") for key in grain), feature])
    return write_day_partition(
        df, output_dir, table_name if days is None else f"{table_name}_{days}d", as_of
    )


WRITE_FEATURE_TABLE_SQL = with_event_views(f"""
    SELECT user_id, brand_id, {COUNTS_SQL}
    FROM history WHERE brand_id IS NOT NULL GROUP BY user_id, brand_id""")


def _build_windowed_features(
    spark: SparkSession, data_dir: str, grain: Keys, as_of: date, windows: Windows
) -> WindowedFeatures:
    events = read_history(spark, data_dir, as_of, max(windows)).select(
        *PAIR_KEYS, "behavior", "ts"
    )
    catalog_loader = cache(partial(read_catalog, spark, data_dir))
    return WindowedFeatures(
        events, catalog_loader, grain, as_of, list(dict.fromkeys(windows))
    )
