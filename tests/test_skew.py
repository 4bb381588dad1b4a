"""Test that skew handling spreads hot keys across partitions without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    last,
    lit,
    signum,
    spark_partition_id,
    when,
)

from basketcast.operators import dataset, skew
from basketcast.operators.running import with_previous_values, with_running_sums
from basketcast.operators.skew import balanced_join, shuffle_hash_join, with_totals
from tests.compare import assert_same_rows

KEY = ("key",)


@pytest.fixture(scope="module")
def rows(large_scale):
    """Skewed rows: a third share one hot key, a sixth have a null key, and some values are null."""
    rng = random.Random(5)
    data = [
        (
            rng.choice([1, 1, None, *rng.sample(range(60), 3)]),
            position,
            rng.choice([None, -1, 2, 7]),
        )
        for position in rng.sample(range(3_000), 3_000)
    ]
    return large_scale.createDataFrame(data, "key long, place long, value long")


@pytest.fixture(scope="module")
def table(large_scale):
    return large_scale.range(1, 80, 2).select(
        col("id").alias("key"), (-col("id")).alias("tag")
    )


def largest_partition_share(df) -> float:
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_plain_join(rows, table, how):
    assert_same_rows(balanced_join(rows, table, KEY, how), rows.join(table, "key", how))


def test_inaccurate_key_frequencies_do_not_change_join_result(rows, table):
    joined_df = balanced_join(rows, table, KEY, census=table, weight=col("key") * 10)
    assert_same_rows(joined_df, rows.join(table, "key", "left"))


@pytest.mark.parametrize("hot_key", [1, 2, None])
def test_hot_key_is_salted_whether_matched_or_unmatched(large_scale, table, hot_key):
    key = when(col("id") < 16_000, lit(hot_key)).otherwise(col("id")).alias("key")
    skewed_df = large_scale.range(20_000).select(key, "id")
    assert largest_partition_share(skewed_df.join(table, "key", "left")) > 0.8
    assert largest_partition_share(balanced_join(skewed_df, table, KEY)) < 0.3


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_shuffle_hash_join_matches_plain_join_without_sorting(rows, table, how):
    for weight in (None, col("key") * 10):
        joined_df = shuffle_hash_join(rows, table, KEY, how, weight)
        assert_same_rows(joined_df, rows.join(table, "key", how))
        assert "Sort" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_shuffle_hash_join_bounds_partition_size_and_salts_hot_key(
    large_scale, monkeypatch
):
    key = when(col("id") < 16_000, 1).otherwise(col("id")).alias("key")
    skewed_df = large_scale.range(20_000).select(key, "id")
    monkeypatch.setattr(skew, "PORTION_ROWS", 100)
    joined_df = shuffle_hash_join(
        skewed_df, skewed_df.groupBy("key").count(), KEY, weight=col("count")
    )
    assert joined_df.rdd.getNumPartitions() > 40
    assert largest_partition_share(joined_df) < 0.1


def test_duplicate_rows_are_spread_across_partitions(large_scale, table):
    duplicates_df = large_scale.range(0, 20_000, 1, 40).select(
        signum("id").cast("long").alias("key")
    )
    assert largest_partition_share(balanced_join(duplicates_df, table, KEY)) < 0.5


def test_salting_is_independent_of_row_order_and_floating_point_error(
    large_scale, table
):
    def get_partition_ids(order, error):
        sorted_df = large_scale.range(0, 2_000, 1, 4).sortWithinPartitions(order)
        skewed_df = sorted_df.selectExpr(
            "id % 2 AS key", "id", f"id * 0.1d + {error} AS decayed"
        )
        return balanced_join(skewed_df, table, KEY).select("id", spark_partition_id())

    assert_same_rows(
        get_partition_ids(asc("id"), 0.0), get_partition_ids(desc("id"), 1e-12)
    )


def test_balanced_join_rejects_full_join_and_mismatched_key_types(rows, table):
    with pytest.raises(ValueError, match="copies"):
        balanced_join(rows, table, KEY, "full")
    with pytest.raises(TypeError, match="same types"):
        balanced_join(rows, table.withColumn("key", col("key").cast("int")), KEY)


def test_null_brands_do_not_skew_feature_joins(large_scale, monkeypatch):
    max_share_by_key = {}

    def spy_balanced_join(rows, table, keys, **kwargs):
        joined_df = balanced_join(rows, table, keys, **kwargs)
        max_share_by_key[keys[-1]] = largest_partition_share(joined_df)
        return joined_df

    monkeypatch.setattr(dataset, "balanced_join", spy_balanced_join)
    ids_df = large_scale.range(4_000)
    mostly_null = "if(id % 10 = 0, string(id), NULL)"
    catalog_df = ids_df.selectExpr(
        "id AS item_id", f"{mostly_null} AS category_id", f"{mostly_null} AS brand_id"
    )
    feature_exprs = [f"1L AS {name}" for name in dataset.FEATURE_COLUMNS[:8]]
    pairs_df = ids_df.selectExpr(
        "DATE '2023-12-01' AS as_of", "7L AS user_id", "id AS item_id", *feature_exprs
    )

    assert dataset.build_feature_table(pairs_df, catalog_df).count() == 4_000
    assert len(max_share_by_key) == 4 and max(max_share_by_key.values()) < 0.35


def test_totals_match_window_function(rows):
    non_null_df = rows.dropna(subset="key")
    expected = non_null_df.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert_same_rows(
        with_totals(non_null_df, KEY, F.sum("value").alias("total")), expected
    )


@pytest.mark.parametrize("keys", [KEY, ()])
def test_running_sums_match_window_function(rows, keys):
    window = Window.partitionBy(*keys).orderBy(desc("place"))
    expected = rows.withColumn("total", coalesce(F.sum("value").over(window), lit(0)))
    assert_same_rows(
        with_running_sums(rows, keys, [desc("place")], total=col("value")), expected
    )


def test_previous_values_are_forward_filled_across_all_null_slices(rows):
    skewed_df = rows.withColumn("key", when(col("place") < 2_900, lit(1)))
    sparse_col = when(col("place").isin(5, 10, 2_950), col("place"))
    window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed_df.withColumns(
        {
            "rare": last(sparse_col, True).over(window),
            "common": last("value", True).over(window),
        }
    )
    actual = with_previous_values(
        skewed_df, KEY, ["place"], rare=sparse_col, common=col("value")
    )
    assert_same_rows(actual, expected)


def test_global_running_sum_is_spread_across_partitions(large_scale):
    df = large_scale.range(20_000).select(F.hash("id").alias("place"), "id")
    ranked_df = with_running_sums(df, (), ["place", "id"], rank=lit(1))
    assert largest_partition_share(ranked_df.filter(col("rank") > 0)) < 0.35
