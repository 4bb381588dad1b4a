"""Test that stored tables survive reruns and failed writes, and invalid inputs are rejected."""

from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from basketcast.plans.ingest import ingest_reject_report
from basketcast.plans.items import item_popularity
from basketcast.sources.batches import (
    newest,
    get_next_batch_id,
    read_batches,
    sum_across_batches,
    write_batch,
)
from basketcast.sources.day_tables import DayTable
from basketcast.sources.inputs import BEHAVIOR_LOG, InputError
from basketcast.sources.literals import create_small_dataframe
from basketcast.sources.progress import StageTracker
from basketcast.sources.workspace import resolve_output_dir, get_shared_dir
from basketcast.streaming.features import STREAM_PAIR_FEATURES_SQL, stream_pair_features
from tests.compare import assert_same_rows, run_sql
from tests.shops import log_rows, write_shop

MONDAY = date(2023, 11, 27)
TUESDAY = date(2023, 11, 28)


def content(df) -> list[tuple]:
    return sorted(tuple(row) for row in df.collect())


def make_df_failing_in_last_task(spark):
    failing_col = when(col("id") < 99, col("id")).otherwise(
        raise_error("executor lost")
    )
    return spark.range(0, 100, 1, 20).select(failing_col.alias("id"))


class TestInputs:
    def test_reports_all_schema_errors(self, spark, messy_shop, tmp_path):
        log_df = BEHAVIOR_LOG.read(spark, messy_shop)
        invalid_df = log_df.drop("item_id").withColumn("ts", col("ts").cast("string"))
        invalid_df.write.parquet(BEHAVIOR_LOG.path(str(tmp_path)))
        with pytest.raises(InputError, match="item_id is missing.*ts is string"):
            BEHAVIOR_LOG.read(spark, str(tmp_path))

    def test_narrower_integers_are_widened(self, spark, messy_shop, tmp_path):
        log_df = BEHAVIOR_LOG.read(spark, messy_shop)
        narrow_cols = {
            "event_id": log_df.event_id.cast("int"),
            "behavior": log_df.behavior.cast("byte"),
        }
        log_df.withColumns(narrow_cols).write.parquet(BEHAVIOR_LOG.path(str(tmp_path)))
        assert_same_rows(BEHAVIOR_LOG.read(spark, str(tmp_path)), log_df)
        streamed_df = stream_pair_features(spark, str(tmp_path))
        assert_same_rows(streamed_df, run_sql(messy_shop, STREAM_PAIR_FEATURES_SQL))

    def test_supports_large_config_tables(self, spark, large_scale, tmp_path):
        names = [f"name{i}" for i in range(10_001)]
        shop = write_shop(
            tmp_path,
            behavior_log=log_rows((1, 1, 4, "2023-11-01")),
            popularity_weights=[(name, *[Decimal(2)] * 4) for name in names],
            behavior_codes=[(name, 4) for name in names],
            log_lines=[
                (n, "a.csv", f"1,1,1,{name},2023-11-01 00")
                for n, name in enumerate(names)
            ],
        )
        for session in (spark, large_scale):
            assert content(item_popularity(session, shop)) == sorted(
                (name, 1, 2) for name in names
            )
            (report,) = ingest_reject_report(session, shop).collect()
            assert (report.verdict, report.line_count) == ("accepted", 10_001)


class TestWorkspace:
    def test_default_output_dir_is_unique_and_under_checkpoint_dir(self, spark):
        assert resolve_output_dir(spark, None).startswith(
            spark.conf.get("spark.checkpoint.dir")
        )
        assert resolve_output_dir(spark, None) != resolve_output_dir(spark, None)

    def test_cluster_requires_checkpoint_dir(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


class TestDayTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = DayTable(spark, str(tmp_path / "table"))
        table.replace_day(spark.range(2), MONDAY)
        table.replace_day(spark.range(1), TUESDAY)
        return table

    def test_rerun_overwrites_only_its_partition(self, spark, table):
        assert content(table.replace_day(spark.range(5, 6), MONDAY)) == [(5,)]
        assert content(table.read()) == [(0, TUESDAY), (5, MONDAY)]

    def test_empty_rerun_clears_its_partition(self, spark, table):
        assert content(table.replace_day(spark.range(0), MONDAY)) == []
        assert content(table.read()) == [(0, TUESDAY)]
        assert table.has_day(MONDAY)

    def test_failed_write_preserves_existing_partition(self, spark, table):
        with pytest.raises(PySparkException, match="executor lost"):
            table.replace_day(make_df_failing_in_last_task(spark), MONDAY)
        assert content(table.read()) == [(0, MONDAY), (0, TUESDAY), (1, MONDAY)]


class TestBatches:
    def test_failed_batch_id_is_reused_and_retry_is_idempotent(self, spark, tmp_path):
        path = str(tmp_path / "table")
        assert (
            content(read_batches(spark, path, "id long")),
            get_next_batch_id(spark, path),
        ) == ([], 0)
        write_batch(spark.range(1), path, 0)
        with pytest.raises(PySparkException, match="executor lost"):
            write_batch(make_df_failing_in_last_task(spark), path, 1)
        assert content(read_batches(spark, path, "id long")) == [(0, 0)]
        assert get_next_batch_id(spark, path) == 1

        for _ in range(2):
            write_batch(spark.range(7, 8), path, 1)
        assert content(spark.read.parquet(path)) == [(0, 0), (7, 1)]

    def test_reads_latest_row_or_sum_per_key(self, spark, tmp_path):
        path, schema = str(tmp_path), "id long, hits long"
        batches = {2: [(1, 5), (2, 6)], 9: [(2, 7), (3, 1)], 10: [(2, None), (3, 2)]}
        for batch_id in (2, 9, 9, 10):
            write_batch(
                create_small_dataframe(spark, batches[batch_id], schema), path, batch_id
            )
        df = read_batches(spark, path, schema)
        assert content(newest(df, ("id",))) == [(1, 5), (2, None), (3, 2)]
        assert content(sum_across_batches(df, ("id",))) == [(1, 5), (2, 13), (3, 3)]


def test_stage_tracker_resumes_interrupted_run_and_restarts_finished_run(
    spark, tmp_path
):
    def run_stages(*stages: str, finish: bool, restart: bool = False) -> str:
        tracker = StageTracker(spark, str(tmp_path), restart)
        executed = []
        for stage in stages:
            tracker.run(stage, lambda: executed.append(stage))
        if finish:
            tracker.finish()
        return "".join(executed)

    assert run_stages("a", finish=False) == "a"
    assert run_stages("a", "b", finish=True) == "b"
    assert run_stages("a", finish=False) == "a"
    assert run_stages("a", "b", finish=True, restart=True) == "ab"
