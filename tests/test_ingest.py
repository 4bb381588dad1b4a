"""Tests for ingesting raw exports and enriching the behavior log."""

from datetime import date

import pytest

from basketcast.plans import ingest, training
from basketcast.sources.incremental import NewFiles
from basketcast.sources.inputs import InputError
from tests.compare import index_by_key
from tests.shops import BEHAVIOR_CODES, RAW_LINE_CASES, log_rows, write_part, write_shop

NUMBERED_LINES = [
    (line_id, "export.csv", text) for line_id, (text, _) in enumerate(RAW_LINE_CASES)
]


def test_every_line_is_loaded_or_quarantined_with_raw_text_and_reason(spark, tmp_path):
    shop = write_shop(
        tmp_path / "shop", log_lines=NUMBERED_LINES, behavior_codes=BEHAVIOR_CODES
    )
    loaded = index_by_key(
        ingest.ingest_log_lines(spark, shop, str(tmp_path)).drop("ts"), "line_id"
    )
    rejected = index_by_key(spark.read.parquet(str(tmp_path / "quarantine")), "line_id")

    assert len(loaded) + len(rejected) == len(RAW_LINE_CASES)
    for line_id, (text, status) in enumerate(RAW_LINE_CASES):
        if status == "accepted":
            assert line_id in loaded
        else:
            assert (rejected[line_id].line_text, rejected[line_id].reason) == (
                text,
                status,
            )


def test_loads_lines_exactly_once_across_reruns_restarts_and_new_exports(
    spark, tmp_path, monkeypatch
):
    shop = write_shop(
        tmp_path / "shop", log_lines=NUMBERED_LINES, behavior_codes=BEHAVIOR_CODES
    )

    # Simulate an interrupted load: only some output files exist and no progress was recorded.
    with monkeypatch.context() as patch:
        patch.setattr(NewFiles, "record", lambda _: None)
        num_accepted = ingest.ingest_log_lines(spark, shop, str(tmp_path)).count()
    next((tmp_path / "ingested_log" / "event_day=2024-02-29").glob("part-*")).unlink()
    assert ingest.ingest_log_lines(spark, shop, str(tmp_path)).count() == num_accepted

    write_part(shop, "log_lines", NUMBERED_LINES, part=3)
    write_part(
        shop, "log_lines", [(500, "next.csv", "8,8,8,buy,2023-11-05 09")], part=2
    )

    loaded_df = ingest.ingest_log_lines(spark, shop, str(tmp_path))
    assert len(index_by_key(loaded_df.select("line_id"), "line_id")) == num_accepted + 1
    assert (
        spark.read.parquet(str(tmp_path / "quarantine")).count()
        == len(RAW_LINE_CASES) - num_accepted
    )


def test_rejects_catalog_with_duplicate_items(spark, tmp_path):
    shop = write_shop(
        tmp_path / "shop", item_catalog=[(1, "a", "x"), (2, "a", "x"), (1, "b", "y")]
    )
    with pytest.raises(InputError, match="item 1 more than once"):
        ingest.attach_catalog(spark, shop, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_enriched_log_is_partitioned_by_day_and_reports_invalid_rows(spark, tmp_path):
    log = log_rows(
        (1, 1, 1, "2023-11-01"), (1, 2, 4, "2023-11-02"), (1, 1, 9, "2023-11-03")
    )
    shop = write_shop(tmp_path / "shop", behavior_log=log, item_catalog=[(1, "a", "x")])
    ingest.attach_catalog(spark, shop, str(tmp_path))

    partitions = sorted(
        path.name for path in (tmp_path / "enriched_log").glob("event_day=*")
    )
    assert partitions == ["event_day=2023-11-01", "event_day=2023-11-02"]
    (report,) = spark.read.parquet(str(tmp_path / "enriched_log_report")).collect()
    assert (report.log_rows, report.invalid_rows) == (3, 1)


def test_rerun_drops_stale_enriched_log_partitions(spark, tmp_path):
    log = log_rows((1, 1, 1, "2023-11-01"), (1, 2, 4, "2023-11-02"))
    for num_rows in (0, 2, 1, 0):
        shop = write_shop(tmp_path / "shop", behavior_log=log[:num_rows])
        assert ingest.attach_catalog(spark, shop, str(tmp_path)).count() == num_rows
        assert spark.read.parquet(str(tmp_path / "enriched_log")).count() == num_rows


def test_time_split_overwrites_train_and_test_sets(spark, tmp_path):
    log = log_rows(
        (1, 1, 1, "2023-11-22"), (1, 1, 1, "2023-11-30"), (1, 1, 4, "2023-12-01")
    )
    shop = write_shop(tmp_path / "shop", behavior_log=log)

    def run_split(as_of: date) -> dict[int, str]:
        result = training.time_split(spark, shop, as_of, str(tmp_path))
        return {row.event_id: row.split_name for row in result.collect()}

    assert run_split(date(2023, 12, 1)) == {2: "train", 3: "test"}
    assert (tmp_path / "time_split" / "split_name=test").is_dir()
    assert run_split(date(2023, 11, 30)) == {1: "train"}
