"""Test that streaming output is independent of event order, micro-batch size and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from basketcast.jobs import get_reference_sql
from basketcast.plans.sql import with_event_views
from basketcast.streaming import cart_state, carts, features
from basketcast.streaming.runner import Pace
from tests.compare import assert_same_rows, index_by_key, run_sql
from tests.shops import MIDNIGHT, log_rows, messy_tables, write_part

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def split_log_into_files() -> list[list[tuple]]:
    """Split the messy log into files: unordered rows, latest days, an invalid row, and the rest."""
    log = messy_tables()["behavior_log"]
    remaining = sorted(log[600:], key=lambda row: row[4] or MIDNIGHT)
    midpoint = len(remaining) // 2
    return [
        log[:600],
        remaining[midpoint:],
        [(-1, None, None, None, None, MIDNIGHT)],
        remaining[:midpoint],
    ]


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    (commits_dir,) = (output_dir / "stream_checkpoints").glob("*/commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    for entry in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        entry.unlink()


@pytest.mark.parametrize(
    "job",
    [
        features.stream_pair_features,
        features.stream_item_hourly_counts,
        features.stream_recent_activity,
        carts.stream_cart_outcomes,
        carts.stream_cart_watch,
    ],
    ids=lambda job: job.__name__,
)
def test_micro_batching_and_replay_do_not_change_results(
    spark, messy_shop, tmp_path, job
):
    shop = str(tmp_path / "shop")
    output = tmp_path / "output"
    files = list(enumerate(split_log_into_files()))
    for part, rows in files[:2]:
        write_part(shop, "behavior_log", rows, part)
    job(spark, shop, output_dir=str(output), pace=ONE_FILE_PER_BATCH)

    delete_last_commit(output)
    for part, rows in files[2:]:
        write_part(shop, "behavior_log", rows, part)
    result = job(spark, shop, output_dir=str(output), pace=ONE_FILE_PER_BATCH)
    assert_same_rows(result, run_sql(messy_shop, get_reference_sql(job)))


def test_running_stream_picks_up_new_files(spark, messy_shop, tmp_path):
    shop = tmp_path / "shop"
    staging = tmp_path / "staging"
    first, *others = split_log_into_files()
    write_part(shop, "behavior_log", first)
    write_part(staging, "behavior_log", sum(others, []), part=1)

    with ThreadPoolExecutor(1) as pool:
        batch_config = Pace(interval="100 milliseconds")
        future = pool.submit(
            features.stream_pair_features, spark, str(shop), pace=batch_config
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            new_file = Path("behavior_log.parquet", "part-1.parquet")
            (staging / new_file).rename(shop / new_file)
            # The first call may return after a file listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            query.stop()
    assert_same_rows(
        future.result(), run_sql(messy_shop, features.STREAM_PAIR_FEATURES_SQL)
    )


def test_events_over_one_day_late_are_quarantined(spark, messy_shop, tmp_path):
    features.stream_item_hourly_counts(
        spark, messy_shop, str(tmp_path), ONE_FILE_PER_BATCH
    )
    late_events_sql = with_event_views("""
        SELECT event_id, user_id, item_id, behavior, ts, received_at FROM actions
        WHERE received_at > ts + INTERVAL 1 DAY""")
    quarantined_df = spark.read.parquet(str(tmp_path / "too_late")).drop("batch")
    assert_same_rows(quarantined_df, run_sql(messy_shop, late_events_sql))


@pytest.mark.parametrize(
    "most_held", [0, 3, 100], ids=["journal", "handed over", "state"]
)
def test_late_purchase_retracts_alert(spark, tmp_path, most_held):
    shop = str(tmp_path / "shop")
    output = str(tmp_path / "output")

    def ingest_and_get_alerted_users(part: int, *actions: tuple) -> set[int]:
        write_part(shop, "behavior_log", log_rows(*actions, first_id=100 * part), part)
        carts.stream_cart_watch(
            spark, shop, cap=2, output_dir=output, most_held=most_held
        )
        return set(index_by_key(carts.current_alerts(spark, output), "user_id"))

    cart_adds = [
        (user, item, 3, f"2023-11-0{item}") for user in (1, 2) for item in (1, 2, 3)
    ]
    assert ingest_and_get_alerted_users(0, *cart_adds, (3, 1, 3, "2023-11-01")) == {
        1,
        2,
    }
    assert ingest_and_get_alerted_users(
        1, (1, 1, 4, "2023-11-02"), (2, 1, 4, "2023-11-03")
    ) == {2}


def test_cart_sizes_are_preserved_for_users_spilled_from_state(
    spark, messy_shop, tmp_path
):
    shop = str(tmp_path / "shop")
    output = tmp_path / "output"
    run_stream = partial(
        carts.stream_cart_watch, spark, shop, 50, str(output), ONE_FILE_PER_BATCH, 12
    )
    first, second, _, third = split_log_into_files()
    write_part(shop, "behavior_log", first, 0)
    write_part(shop, "behavior_log", second, 1)
    run_stream()
    delete_last_commit(output)
    write_part(shop, "behavior_log", third, 2)
    sizes_df = run_stream()
    assert_same_rows(sizes_df, run_sql(messy_shop, carts.STREAM_CART_WATCH_SQL))

    spilled_users = (
        spark.read.parquet(str(output / "cart_days"))
        .groupBy("user_id")
        .min("batch")
        .collect()
    )
    assert len({spill_batch_id for _, spill_batch_id in spilled_users}) > 1
    assert len(spilled_users) < sizes_df.count()


def test_users_in_same_state_bucket_keep_separate_carts(
    spark, messy_shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(cart_state, "USER_BUCKETS", 3)
    shop = str(tmp_path / "shop")
    output = tmp_path / "output"
    for part, rows in enumerate(split_log_into_files()):
        write_part(shop, "behavior_log", rows, part)
    sizes_df = carts.stream_cart_watch(
        spark, shop, 50, str(output), ONE_FILE_PER_BATCH, most_held=12
    )
    assert_same_rows(sizes_df, run_sql(messy_shop, carts.STREAM_CART_WATCH_SQL))
    state_df = spark.read.format("statestore").load(
        str(output / "stream_checkpoints" / "cart_watch")
    )
    assert state_df.count() == 3 < sizes_df.count()
