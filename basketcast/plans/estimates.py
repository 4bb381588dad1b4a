"""Approximate analytics: audience reach, activity quantiles and click heavy hitters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketcast.domain import AS_OF, AUDIENCE_PERIODS
from basketcast.functions.clock import date_range_ending, add_days
from basketcast.operators import sketches
from basketcast.plans.reading import read_catalog, read_history
from basketcast.sources.day_tables import DayTable, rebalance_for_write
from basketcast.sources.files import child
from basketcast.sources.workspace import resolve_output_dir


def approx_audience_reach(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    refresh_days: int = max(AUDIENCE_PERIODS),
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate the distinct visitors and buyers of every category and brand per period.

    Overwrites the last ``refresh_days`` daily partitions of ``reach_sketches`` and computes the
    estimates from that table. After the initial backfill, a daily run only needs to refresh the
    days that can still receive late-arriving rows.
    """
    events = read_history(spark, data_dir, as_of, refresh_days)
    daily_sketches = sketches.daily_reach_sketches(
        events, read_catalog(spark, data_dir)
    )
    table = DayTable(
        spark,
        child(resolve_output_dir(spark, output_dir), "reach_sketches"),
        "event_day",
    )
    yesterday = add_days(as_of, -1)
    table.replace_days(
        rebalance_for_write(daily_sketches, "event_day"),
        date_range_ending(yesterday, refresh_days),
    )
    required_days = date_range_ending(yesterday, max(AUDIENCE_PERIODS))
    return sketches.reach(table.read(required_days, daily_sketches.schema), as_of)


def approx_activity_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Estimate user and item activity quantiles, to help choose cleaning thresholds and caps."""
    return sketches.activity_quantiles(read_history(spark, data_dir, as_of, days))


def approx_heavy_clickers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int | None = None
) -> DataFrame:
    """Find heavy hitters by share of total clicks: likely crawlers and hot items."""
    return sketches.find_click_heavy_hitters(read_history(spark, data_dir, as_of, days))
