"""Tests that tables stay correct when late-arriving data is batched, replayed or interrupted."""

from datetime import date

import pytest

from basketcast.plans import maintenance
from basketcast.plans.sql import COUNTS_SQL
from basketcast.sources.batches import write_batch
from tests.compare import assert_same_rows, run_sql
from tests.shops import messy_tables, write_shop

RECOUNT_SQL = f"""
SELECT user_id, item_id, {COUNTS_SQL} FROM ({maintenance.MERGE_LATE_EVENTS_SQL})
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND behavior BETWEEN 1 AND 4
GROUP BY user_id, item_id"""


@pytest.fixture(scope="module")
def partial_shops(tmp_path_factory) -> list[str]:
    """Write three messy shop snapshots with a growing log and a third of the late events each."""
    tables = messy_tables()
    log = tables["behavior_log"]
    late_events = tables["late_events"]
    return [
        write_shop(
            tmp_path_factory.mktemp("step"),
            behavior_log=log[: len(log) * (step + 1) // 3],
            late_events=late_events[step::3],
        )
        for step in range(3)
    ]


def test_late_event_merge_is_idempotent_and_independent_of_batching(
    spark, messy_shop, partial_shops, tmp_path
):
    expected = run_sql(messy_shop, maintenance.MERGE_LATE_EVENTS_SQL)
    for shop in partial_shops:
        merged_df = maintenance.merge_late_events(spark, shop, str(tmp_path))
    assert_same_rows(merged_df, expected)
    assert_same_rows(
        maintenance.merge_late_events(spark, messy_shop, str(tmp_path)), expected
    )


def test_incremental_counts_match_full_recompute_after_interruption(
    spark, messy_shop, partial_shops, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)

    def fail_before_last_write(df, path, batch_id, *sort_cols):
        if path.endswith("counted_events") and batch_id > 0:
            raise InterruptedError
        return write_batch(df, path, batch_id, *sort_cols)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(maintenance, "write_batch", fail_before_last_write)
        maintenance.refresh_pair_counts(spark, partial_shops[1], output_dir)
    for shop in partial_shops:
        maintenance.refresh_pair_counts(spark, shop, output_dir)

    expected = run_sql(messy_shop, RECOUNT_SQL)
    assert_same_rows(maintenance.read_pair_counts(spark, output_dir), expected)
    assert maintenance.refresh_pair_counts(spark, messy_shop, output_dir).isEmpty()
    assert_same_rows(maintenance.read_pair_counts(spark, output_dir), expected)


def test_later_backfill_preserves_earlier_partitions(spark, messy_shop, tmp_path):
    def backfill(as_of: date):
        return maintenance.write_feature_snapshots(
            spark, messy_shop, as_of, 3, str(tmp_path)
        )

    def list_snapshot_files(day: str) -> set:
        return set((tmp_path / "item_snapshots" / f"as_of={day}").glob("part-*"))

    backfill(date(2023, 11, 29))
    preserved = list_snapshot_files("2023-11-28")
    overwritten = list_snapshot_files("2023-11-29")
    first_result = backfill(date(2023, 12, 1)).toArrow()
    assert preserved and list_snapshot_files("2023-11-28") == preserved
    assert not list_snapshot_files("2023-11-29") & overwritten
    assert_same_rows(backfill(date(2023, 12, 1)), first_result)
