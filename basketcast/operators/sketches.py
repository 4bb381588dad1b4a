"""Reach, quantiles and heavy hitters from sketches and histograms that stay small as the log grows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from basketcast.domain import ANY_BEHAVIOR, AUDIENCE_PERIODS, BUY, CLICK, PAIR_KEYS
from basketcast.functions.aggregates import counts, summed_counts
from basketcast.functions.clock import age_days, event_day
from basketcast.operators.catalog import attach_catalog
from basketcast.operators.windows import Windows
from basketcast.sources.workspace import materialize

GRAIN = ("grain", "grain_id")

# 2**13 registers: at most 8 kB per sketch, and a standard error of about 1.2%.
SKETCH_PRECISION = 13

QUANTILES_PER_MILLE = (100, 250, 500, 750, 900, 990, 999)

HEAVY_HITTER_SHARE = 0.002
CLICK_BUCKETS = 2**14


def daily_reach_sketches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build daily event counts and HyperLogLog sketches of visitors and buyers per category and brand."""
    daily_pairs = events.groupBy(*PAIR_KEYS, event_day().alias("event_day")).agg(
        *counts(ANY_BEHAVIOR, BUY)
    )
    unpivoted = attach_catalog(materialize(daily_pairs), catalog).select(
        "*", _unpivot(category=col("category_id"), brand=col("brand_id")).alias(*GRAIN)
    )
    buyer_id = when(BUY.count > 0, col("user_id"))
    return (
        unpivoted.filter(isnotnull("grain_id"))
        .groupBy(*GRAIN, "event_day")
        .agg(
            *summed_counts(ANY_BEHAVIOR),
            hll_sketch_agg("user_id", SKETCH_PRECISION).alias("visitors"),
            hll_sketch_agg(buyer_id, SKETCH_PRECISION).alias("buyers"),
        )
    )


def reach(
    sketches: DataFrame, as_of: date, periods: Windows = AUDIENCE_PERIODS
) -> DataFrame:
    """Estimate distinct visitors and buyers per period by merging the daily sketches."""
    age = age_days(col("event_day"), as_of)
    return (
        sketches.withColumn("period_days", explode(lit(list(periods))))
        .filter(age.between(1, col("period_days")))
        .groupBy(*GRAIN, "period_days")
        .agg(
            *summed_counts(ANY_BEHAVIOR),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("visitors"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers"),
        )
    )


def activity_quantiles(
    events: DataFrame, quantiles_per_mille: Sequence[int] = QUANTILES_PER_MILLE
) -> DataFrame:
    """Compute quantiles of events and clicks per user, purchases per sold item, and events per pair.

    Counts that sum to N have fewer than sqrt(2N) + 1 distinct values, so their histogram stays
    small even for a large log, can be merged in parallel, and yields exact quantiles.
    """
    pairs = materialize(
        events.groupBy(*PAIR_KEYS).agg(*counts(ANY_BEHAVIOR, CLICK, BUY))
    )
    user_counts = pairs.groupBy("user_id").agg(*summed_counts(ANY_BEHAVIOR, CLICK))
    item_counts = (
        pairs.filter(BUY.count > 0).groupBy("item_id").agg(*summed_counts(BUY))
    )
    metric_values = (
        user_counts.select(
            _unpivot(user_events=ANY_BEHAVIOR.count, user_clicks=CLICK.count)
        )
        .union(item_counts.select(_unpivot(item_buys=BUY.count)))
        .union(pairs.select(_unpivot(pair_events=ANY_BEHAVIOR.count)))
        .toDF("metric", "value")
    )

    metric_window = Window.partitionBy("metric")
    histogram = (
        metric_values.groupBy("metric", "value")
        .count()
        .withColumns(
            {
                "population": F.sum("count").over(metric_window),
                "at_most": F.sum("count").over(metric_window.orderBy("value")),
            }
        )
    )
    return (
        histogram.withColumn("per_mille", explode(lit(list(quantiles_per_mille))))
        .filter(1000 * col("at_most") >= col("per_mille") * col("population"))
        .groupBy("metric", "per_mille", "population")
        .agg(F.min("value").alias("estimate"))
    )


def find_click_heavy_hitters(
    events: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the users and items that account for at least ``min_share`` of all clicks.

    The first pass counts clicks in a fixed number of hash buckets. A heavy hitter's bucket always
    meets the threshold, and at most ``1 / min_share`` buckets per grain can do so. The second pass
    counts only the keys in those buckets, which avoids shuffling millions of infrequent keys.
    """
    grains = {"user": col("user_id"), "item": col("item_id")}
    clicks = events.filter(CLICK.matches).select(_unpivot(**grains).alias(*GRAIN))
    clicks = clicks.withColumn(
        "bucket", F.hash("grain_id").bitwiseAND(CLICK_BUCKETS - 1)
    )
    bucket_counts = clicks.groupBy("grain", "bucket").count()

    total_clicks = bucket_counts.agg(
        (F.sum("count") / len(grains)).cast("long")
    ).scalar()
    is_heavy = col("count") / col("total_clicks") >= min_share
    candidate_buckets = (
        bucket_counts.withColumn("total_clicks", total_clicks)
        .filter(is_heavy)
        .drop("count")
    )
    return (
        clicks.join(broadcast(candidate_buckets), ["grain", "bucket"])
        .groupBy(*GRAIN, "total_clicks")
        .count()
        .filter(is_heavy)
        .select(*GRAIN, col("count").alias("click_estimate"), "total_clicks")
    )


def _unpivot(**columns: Column) -> Column:
    """Unpivot ``columns`` into one (name, value) row per column."""
    structs = [
        struct(lit(name), value.alias("value")) for name, value in columns.items()
    ]
    return inline(array(*structs))
