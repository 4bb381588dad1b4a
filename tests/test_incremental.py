"""Tests that a small incremental load reads about as many rows regardless of history size."""

import random
import re
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from basketcast.operators.skew import BROADCAST_LIMIT, can_broadcast
from basketcast.plans import ingest, maintenance
from basketcast.sources.incremental import NewFiles, build_key_range_filter
from basketcast.sources.inputs import BEHAVIOR_LOG
from basketcast.streaming import carts
from tests.shops import BEHAVIOR_CODES, MIDNIGHT, log_rows, write_part, write_shop

EVENTS_PER_DAY = 4_000


def append_events(shop: str, offsets: range, part: int) -> None:
    """Append synthetic events to the behavior log and raw log lines. Higher offsets are older."""
    rng, log = random.Random(part), []
    for offset in offsets:
        ts = MIDNIGHT - timedelta(
            days=offset // EVENTS_PER_DAY, seconds=rng.randrange(86_400)
        )
        action = abs(offset) // 10, rng.getrandbits(50), rng.choice([3, 4])
        log.append((10**9 - offset, *action, ts, ts))
    write_part(shop, "behavior_log", log, part)
    lines = [(row[0], "export.csv", "{0},{1},{2},buy,{4}".format(*row)) for row in log]
    write_part(shop, "log_lines", lines, part)


def count_rows_read(spark, func, log_dir: Path) -> int:
    """Run ``func`` and return the total input rows its tasks read, per the Spark event log."""
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "test", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        func()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    event_log = "".join(file.read_text() for file in log_dir.rglob("events_*"))
    return sum(map(int, re.findall(r'"Records Read":(\d+)', event_log)))


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_log_lines,
        maintenance.merge_late_events,
        maintenance.refresh_pair_counts,
        carts.stream_cart_outcomes,
        carts.stream_cart_watch,
    ],
    ids=lambda job: job.__name__,
)
def test_rows_read_stay_bounded_when_history_grows_tenfold(spark, tmp_path, job):
    rows_read = []
    for days in (6, 60):
        shop = write_shop(tmp_path / f"shop-{days}", behavior_codes=BEHAVIOR_CODES)
        run = partial(job, spark, shop, output_dir=str(tmp_path / f"output-{days}"))
        append_events(shop, range(days * EVENTS_PER_DAY), part=2)
        run()
        append_events(shop, range(-40, 0), part=3)
        rows_read.append(count_rows_read(spark, run, tmp_path / f"log-{days}"))
    assert 0 < rows_read[1] < 1.5 * rows_read[0]


def test_cart_watch_does_not_scan_history_for_batch_spanning_all_users(spark, tmp_path):
    rows_read = []
    for days in (1, 10):
        shop = write_shop(tmp_path / f"shop-{days}")
        output_dir = str(tmp_path / f"output-{days}")
        run = partial(carts.stream_cart_watch, spark, shop, output_dir=output_dir)
        append_events(shop, range(days * EVENTS_PER_DAY), part=2)
        run()
        cart_events = [
            (user, 1, 3, "2023-11-30") for user in range(0, days * 400, days)
        ]
        write_part(shop, "behavior_log", log_rows(*cart_events), part=3)
        rows_read.append(count_rows_read(spark, run, tmp_path / f"log-{days}"))
    assert 0 < rows_read[1] < 1.1 * rows_read[0]


def test_can_broadcast_rejects_large_table_without_full_scan(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT, "16000")
    session.range(10**6, numPartitions=20).write.parquet(str(tmp_path / "ids"))
    ids_df = session.read.parquet(str(tmp_path / "ids"))
    assert (
        1_000
        < count_rows_read(spark, partial(can_broadcast, ids_df), tmp_path / "log")
        < 10_000
    )
    broadcastable = [
        can_broadcast(ids_df.filter(ids_df.id < n)) for n in (0, 1_000, 1_001, 10**6)
    ]
    assert broadcastable == [True, True, False, False]


def test_loader_returns_only_new_or_modified_files_until_recorded(spark, tmp_path):
    shop = str(tmp_path / "a shop, 100% new")

    def load_new_ids(record: bool) -> set[int]:
        loader = NewFiles(BEHAVIOR_LOG.read(spark, shop), str(tmp_path / "ledger"))
        ids = {row.event_id for row in loader.rows.collect()}
        if record:
            loader.record()
        return ids

    def write_event(part: int, event_id: int) -> None:
        write_part(
            shop,
            "behavior_log",
            log_rows((1, 1, 1, "2023-11-01"), first_id=event_id),
            part,
        )

    write_event(0, 10)
    write_event(1, 11)
    assert [load_new_ids(False), load_new_ids(True), load_new_ids(True)] == [
        {10, 11},
        {10, 11},
        set(),
    ]
    write_event(1, 12)
    write_event(2, 13)
    assert load_new_ids(True) == {12, 13}


def test_key_range_filter_matches_all_keys_with_few_false_positives(spark):
    keys_df = spark.createDataFrame([(5,), (7,), (None,), (900_000,)], "id long")
    matched = spark.range(10**6).filter(build_key_range_filter(keys_df, "id")).collect()
    assert [row.id for row in matched] == [5, 6, 7, 900_000]
