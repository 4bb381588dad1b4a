"""Test that rows are shuffled before they are exploded, and only when they must be co-located."""

import re

import pytest

from basketcast.domain import AS_OF, NO_CLEANING
from basketcast.functions.clock import date_range_ending
from basketcast.operators import dataset, skew
from basketcast.plans import items, maintenance
from basketcast.plans.reading import read_events
from basketcast.sources import batches, incremental
from tests.compare import assert_same_rows, run_sql
from tests.test_query_plans import get_executed_plan


def test_multi_day_candidates_are_exploded_after_shuffle(spark, messy_shop):
    events_df = read_events(spark, messy_shop)
    days = date_range_ending(AS_OF, 9)
    multi_day_df = dataset.build_labelled_candidates(events_df, days, rules=NO_CLEANING)
    after_shuffle, before_shuffle = get_executed_plan(multi_day_df).split("Exchange")
    assert "Generate" in after_shuffle and "Generate" not in before_shuffle
    for day in days[0], days[-1]:
        day_df = dataset.candidates(events_df, day)
        assert_same_rows(
            multi_day_df.filter(multi_day_df.as_of == day).select(*day_df.columns),
            day_df,
        )


def test_events_without_updates_skip_deduplication(spark, small_shop, monkeypatch):
    dedup_input_counts = []
    original_newest = batches.newest

    def spy_newest(rows, keys):
        dedup_input_counts.append(rows.count())
        return original_newest(rows, keys)

    monkeypatch.setattr(batches, "newest", spy_newest)
    merged = maintenance.merge_late_events(spark, small_shop).toArrow()
    assert_same_rows(merged, run_sql(small_shop, maintenance.MERGE_LATE_EVENTS_SQL))
    assert 0 < sum(dedup_input_counts) < len(merged) / 5


@pytest.mark.parametrize("words", [1, 8])
def test_saturated_bloom_filter_does_not_change_merge_result(
    spark, messy_shop, monkeypatch, words
):
    monkeypatch.setattr(incremental, "SIEVE_WORDS", words)
    merged = maintenance.merge_late_events(spark, messy_shop)
    assert_same_rows(merged, run_sql(messy_shop, maintenance.MERGE_LATE_EVENTS_SQL))


def test_item_window_partition_count_scales_with_input_size(
    spark, small_shop, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        skew, "PORTION_ROWS", read_events(spark, small_shop).count() // (4 * cores)
    )
    features_df = items.item_multi_window_features(spark, small_shop)
    shuffle_pattern = (
        r"Exchange hashpartitioning\(user_id#\w+, item_id#\w+, (\d+)\)(.*?)FileScan"
    )
    num_partitions, before_shuffle = re.search(
        shuffle_pattern, get_executed_plan(features_df), re.DOTALL
    ).groups()
    assert int(num_partitions) > cores and "Aggregate" not in before_shuffle
    assert_same_rows(
        features_df, run_sql(small_shop, items.ITEM_MULTI_WINDOW_FEATURES_SQL)
    )
