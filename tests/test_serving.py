"""Test bucketed feature tables: shuffle-free joins, safe reruns, and lookups without the log."""

import re
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from basketcast.domain import AS_OF, NO_CLEANING, PAIR_KEYS, Cleaning
from basketcast.operators import lookup
from basketcast.operators.pairs import cleaned_pair_features
from basketcast.plans import items, pairs, serving, users
from basketcast.plans.reading import read_history
from basketcast.sources.inputs import ACTIONS, PREDICTION_LISTS, InputError
from basketcast.sources.named_tables import TableStore
from basketcast.sources.workspace import materialize
from tests.compare import assert_same_rows, run_sql
from tests.test_query_plans import get_executed_plan
from tests.test_sources import MONDAY, TUESDAY, make_df_failing_in_last_task, content


@pytest.fixture(scope="module")
def output(large_scale, messy_shop, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("served") / "it's a 100% new folder")
    serving.lookup_stored_features(
        large_scale, messy_shop, output_dir=output_dir, buckets=5
    )
    return output_dir


@pytest.fixture(scope="module")
def store(large_scale, output) -> TableStore:
    return TableStore(large_scale, f"{output}/feature_store")


def test_stored_tables_match_feature_job_output(large_scale, messy_shop, store):
    queries = (
        pairs.USER_ITEM_FEATURE_JOB_SQL,
        users.USER_FEATURE_JOB_SQL,
        items.ITEM_FEATURE_JOB_SQL,
    )
    for table, query in zip(serving.TABLES, queries):
        stored_df = large_scale.sql(
            f"SELECT * EXCEPT (as_of) FROM {store.name_of(table)}"
        )
        assert_same_rows(stored_df, run_sql(messy_shop, query))


def test_pair_and_user_tables_join_without_shuffle(store):
    pair_df, user_df, _ = (store.read_day(table, AS_OF) for table in serving.TABLES)
    joined_df = pair_df.join(user_df, "user_id")
    assert len(joined_df.collect()) == pair_df.count() > 0
    assert "SortMergeJoin" in get_executed_plan(
        joined_df
    ) and "Exchange" not in get_executed_plan(joined_df)


def test_pairs_join_user_means_within_buckets(
    large_scale, messy_shop, store, monkeypatch
):
    def check_plan_and_abort(writer, *_, **__):
        sorted_df = writer._df.sortWithinPartitions(*PAIR_KEYS)
        after_join, _, before_join = get_executed_plan(sorted_df).partition(
            "ShuffledHashJoin"
        )
        assert before_join and "Exchange" not in after_join
        # Crawlers are filtered out before the shuffle.
        assert (
            "LeftAnti" in before_join.partition("Exchange hashpartitioning(user_id")[2]
        )
        raise InterruptedError

    monkeypatch.setattr(DataFrameWriter, "insertInto", check_plan_and_abort)
    with pytest.raises(InterruptedError):
        serving.store_features(
            store, read_history(large_scale, messy_shop, AS_OF), AS_OF
        )


@pytest.mark.parametrize("rules", [Cleaning(), Cleaning(2, strict=True), NO_CLEANING])
def test_bucketing_preserves_features_with_nulls_and_duplicates(
    large_scale, messy_shop, rules
):
    log_df = ACTIONS.read(large_scale, messy_shop)
    expected = cleaned_pair_features(log_df, AS_OF, rules=rules)
    assert_same_rows(
        cleaned_pair_features(log_df, AS_OF, rules=rules, buckets=3), expected
    )


def test_oversized_bucket_avoids_in_memory_hash_join(
    large_scale, messy_shop, monkeypatch
):
    monkeypatch.setattr("basketcast.operators.pairs.PORTION_ROWS", 2)
    features_df = cleaned_pair_features(
        read_history(large_scale, messy_shop, AS_OF), AS_OF, buckets=3
    )
    assert "ShuffledHashJoin" not in get_executed_plan(features_df)


def test_lookup_does_not_shuffle_stored_pairs(large_scale, messy_shop, store):
    requested_df = materialize(
        PREDICTION_LISTS.read(large_scale, messy_shop).select(*PAIR_KEYS)
    )
    plan = get_executed_plan(
        lookup.prefilter_pairs(store.read_day(serving.PAIR_TABLE, AS_OF), requested_df)
    )
    assert "Exchange" not in re.split("FileScan .*pair_features", plan)[0]


def test_lookup_registers_tables_in_new_database_without_reading_log(
    spark, messy_shop, output
):
    options = {
        "pairs_dir": PREDICTION_LISTS.path(messy_shop),
        "database": "another_session",
    }
    features_df = serving.lookup_stored_features(
        spark, "", AS_OF, output, lookup_only=True, **options
    )
    assert_same_rows(
        features_df, run_sql(messy_shop, serving.LOOKUP_STORED_FEATURES_SQL)
    )
    assert spark.table("another_session.user_features").count() > 0


def test_rejects_wrong_date_bucket_count_or_database(spark, store, tmp_path):
    with pytest.raises(InputError, match="no pair_features for 2020-01-01"):
        store.read_day(serving.PAIR_TABLE, date(2020, 1, 1))
    with pytest.raises(InputError, match="5 buckets, not 6"):
        TableStore(spark, store.folder, buckets=6)
    with pytest.raises(InputError, match="lies in"):
        TableStore(spark, str(tmp_path), store.database.strip("`"))


def test_rerun_affects_only_its_partition_even_if_empty_or_failed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))

    def overwrite_and_read(df, day: date) -> list[tuple]:
        store.replace_day("ids", df, ("id",), day)
        return content(spark.table(store.name_of("ids")))

    overwrite_and_read(spark.range(2), MONDAY)
    overwrite_and_read(spark.range(1), TUESDAY)
    assert overwrite_and_read(spark.range(5, 6), MONDAY) == [(0, TUESDAY), (5, MONDAY)]
    with pytest.raises(PySparkException, match="executor lost"):
        overwrite_and_read(make_df_failing_in_last_task(spark), MONDAY)
    assert overwrite_and_read(spark.range(0), TUESDAY) == [(5, MONDAY)]
