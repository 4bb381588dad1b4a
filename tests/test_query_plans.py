"""Test that physical query plans scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame

from basketcast.functions.clock import event_day
from basketcast.operators.catalog import attach_catalog
from basketcast.plans import pairs, users
from basketcast.plans.reading import read_events
from basketcast.sources.inputs import BEHAVIOR_LOG
from tests.compare import assert_same_rows

# Window functions are allowed only over partitions that are bounded in size or limited pre-shuffle.
BOUNDED_WINDOWS = {
    "approx_activity_quantiles",
    "ingest_reject_report",
    "repurchase_cycles",
    "repurchase_due_dates",
    "repurchase_survival_curves",
    "shop_daily_trend",
}
BOUNDED_BY_COLUMN = "_slice|click_rank|batch#"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("brand_length, is_broadcast", [(10, True), (2_000, False)])
def test_catalog_broadcast_depends_on_uncompressed_size(
    spark, small_shop, tmp_path, brand_length, is_broadcast
):
    columns = (
        "id AS item_id",
        "'c' AS category_id",
        f"repeat('b', {brand_length}) AS brand_id",
    )
    spark.range(50_000).selectExpr(*columns).write.parquet(str(tmp_path / "catalog"))
    assert sum(file.stat().st_size for file in (tmp_path / "catalog").iterdir()) < 2**20

    catalog_df = spark.read.parquet(str(tmp_path / "catalog"))
    enriched_df = attach_catalog(
        read_events(spark, small_shop).filter("event_id % 100 = 0"), catalog_df
    )
    enriched_df.collect()
    assert (
        bool(re.search(r"BroadcastHashJoin \[item_id", get_executed_plan(enriched_df)))
        == is_broadcast
    )


def test_scan_prunes_columns_and_pushes_down_filters(spark, messy_shop):
    plan = get_executed_plan(pairs.pair_like_score(spark, messy_shop))
    assert (
        "ReadSchema: struct<user_id:bigint,item_id:bigint,behavior:int,ts:timestamp_ntz>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(user_id)" in plan


def test_date_partitioned_log_uses_partition_pruning(spark, messy_shop, tmp_path):
    log_df = BEHAVIOR_LOG.read(spark, messy_shop).withColumn("event_day", event_day())
    log_df.coalesce(1).write.partitionBy("event_day").parquet(
        BEHAVIOR_LOG.path(str(tmp_path))
    )

    counts_df = users.user_behavior_counts(spark, str(tmp_path), days=3)
    assert re.search(
        r"PartitionFilters: \[.*event_day#\d+ >= 2023-11-28",
        get_executed_plan(counts_df),
    )
    assert_same_rows(counts_df, users.user_behavior_counts(spark, messy_shop, days=3))
