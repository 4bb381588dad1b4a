"""Incremental updates and backfills for late-arriving and corrected events."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from basketcast.domain import AS_OF, BEHAVIORS, PAIR_KEYS
from basketcast.functions.clock import date_range_ending, add_days
from basketcast.functions.scores import total
from basketcast.operators import corrections
from basketcast.operators.activity import behavior_counts
from basketcast.operators.dataset import item_snapshots
from basketcast.operators.events import filter_valid_events
from basketcast.operators.skew import estimate_partition_count
from basketcast.plans.sql import (
    COUNT_COLUMNS,
    COUNTS_SQL,
    render_per_behavior,
    with_event_views,
)
from basketcast.sources.batches import (
    BATCH,
    newest,
    get_next_batch_id,
    merge_latest_records,
    read_batches,
    write_batch,
)
from basketcast.sources.day_tables import DayTable
from basketcast.sources.files import child
from basketcast.sources.incremental import (
    NewFiles,
    build_key_range_filter,
    split_by_bloom_filter,
)
from basketcast.sources.inputs import BEHAVIOR_LOG, LATE_EVENTS
from basketcast.sources.workspace import materialize, resolve_output_dir

BACKFILL_DAYS = 8
EVENT = ("event_id",)

VERSION_SCHEMA = """event_id bigint, user_id bigint, item_id bigint, behavior int, ts timestamp_ntz,
    received_at timestamp_ntz, delivery_id bigint, in_log boolean"""
PAIR_COUNT_SCHEMA = """user_id bigint, item_id bigint,
    click_count bigint, fav_count bigint, cart_count bigint, buy_count bigint"""


def merge_late_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late events and corrections into the stored log, keeping the latest versions.

    The first run initializes ``event_versions`` from the log. Every run appends one batch
    containing only the changed events, then reads back and returns the merged table. Subsequent
    runs read only new input files and the stored events in the matching id ranges.
    """
    path = child(resolve_output_dir(spark, output_dir), "event_versions")
    with _load_changed_versions(spark, data_dir, path) as (upserts, batch_id):
        write_batch(upserts.drop("replaced"), path, batch_id, EVENT)
    return corrections.with_change_type(
        merge_latest_records(read_batches(spark, path, VERSION_SCHEMA), EVENT)
    )


MERGE_LATE_EVENTS_SQL = """
SELECT event_id, user_id, item_id, behavior, ts, received_at,
       CASE WHEN event_id NOT IN (SELECT event_id FROM behavior_log) THEN 'inserted'
            WHEN delivery_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS outcome
FROM (FROM behavior_log UNION ALL BY NAME FROM late_events)
QUALIFY row_number() OVER (PARTITION BY event_id
                           ORDER BY received_at DESC, delivery_id DESC NULLS LAST) = 1"""


def refresh_pair_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply late events to the stored pair counts and return the pairs that changed.

    Maintains ``pair_counts``, the ``pair_count_changes`` changelog and the underlying
    ``counted_events``. Writing ``counted_events`` last commits the batch: a restart before that
    point recomputes the same batch from the previous state, so events are never double-counted.
    """
    output_root = resolve_output_dir(spark, output_dir)
    counts_path = child(output_root, "pair_counts")
    versions_path = child(output_root, "counted_events")
    with _load_changed_versions(spark, data_dir, versions_path) as (upserts, batch_id):
        if get_next_batch_id(spark, counts_path) == 0:
            initial_events = read_batches(spark, versions_path, VERSION_SCHEMA).filter(
                col(BATCH) == 0
            )
            initial_counts = behavior_counts(
                filter_valid_events(initial_events), PAIR_KEYS
            ).repartitionByRange(*PAIR_KEYS)
            write_batch(initial_counts, counts_path, 0, PAIR_KEYS)

        upserts = materialize(upserts)
        affected_users = upserts.select(
            explode(array("user_id", "replaced.user_id")).alias("user_id")
        )
        scan_filter = (col(BATCH) < batch_id) & build_key_range_filter(
            affected_users, "user_id"
        )
        previous_counts = newest(
            read_batches(spark, counts_path, PAIR_COUNT_SCHEMA).filter(scan_filter),
            PAIR_KEYS,
        )
        changes = corrections.compute_pair_count_deltas(previous_counts, upserts)
        changes = write_batch(
            changes, child(output_root, "pair_count_changes"), batch_id
        )
        write_batch(
            changes.select(*PAIR_KEYS, *COUNT_COLUMNS), counts_path, batch_id, PAIR_KEYS
        )
        write_batch(upserts.drop("replaced"), versions_path, batch_id, EVENT)
    return changes


REFRESH_PAIR_COUNTS_SQL = f"""
WITH states AS (
    SELECT DISTINCT event_id, user_id, item_id, behavior, ts, false AS is_new FROM behavior_log
    UNION ALL
    SELECT event_id, user_id, item_id, behavior, ts, true FROM ({MERGE_LATE_EVENTS_SQL}))
SELECT user_id, item_id, {render_per_behavior("count(*) FILTER (behavior = {code} AND is_new) AS {x}_count")},
       {render_per_behavior("{x}_count - count(*) FILTER (behavior = {code} AND NOT is_new) AS {x}_change")},
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN NOT bool_or(is_new) THEN 'deleted'
            ELSE 'updated' END AS outcome
FROM states
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND behavior BETWEEN 1 AND 4
GROUP BY user_id, item_id
HAVING click_change <> 0 OR fav_change <> 0 OR cart_change <> 0 OR buy_change <> 0"""


def write_feature_snapshots(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    backfill_days: int = BACKFILL_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill point-in-time ``item_snapshots``, then recompute ``as_of - 1`` with late events."""
    events = filter_valid_events(BEHAVIOR_LOG.read(spark, data_dir))
    table = DayTable(
        spark, child(resolve_output_dir(spark, output_dir), "item_snapshots")
    )
    backfill_dates = date_range_ending(as_of, backfill_days)
    rerun_dates = [add_days(as_of, -1)]
    table.replace_days(
        item_snapshots(events, backfill_dates, known_by_then=True), backfill_dates
    )
    recomputed = table.replace_days(
        item_snapshots(events, rerun_dates, known_by_then=False), rerun_dates
    )
    return table.read(schema=recomputed.schema)


WRITE_FEATURE_SNAPSHOTS_SQL = with_event_views(f"""
    SELECT as_of, item_id, {COUNTS_SQL}, count(DISTINCT user_id) AS visitors
    FROM actions JOIN (SELECT DATE '2023-11-24' + range::INT AS as_of FROM range(8))
      ON event_day BETWEEN as_of - 7 AND as_of - 1
    WHERE received_at < as_of OR as_of = '2023-11-30'
    GROUP BY as_of, item_id""")


def read_pair_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest counts written by ``refresh_pair_counts``, excluding all-zero pairs."""
    count_versions = read_batches(
        spark, child(output_dir, "pair_counts"), PAIR_COUNT_SCHEMA
    )
    return newest(count_versions, PAIR_KEYS).filter(
        total(b.count for b in BEHAVIORS) > 0
    )


@contextmanager
def _load_changed_versions(
    spark: SparkSession, data_dir: str, path: str
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the event versions to upsert into the table at ``path``, and their batch id.

    A new table is first initialized from the log. Input files are marked as processed only after
    the ``with`` block exits without an error.
    """
    log_loader = NewFiles(BEHAVIOR_LOG.read(spark, data_dir), f"{path}_files")
    late_loader = NewFiles(LATE_EVENTS.read(spark, data_dir), f"{path}_files")
    if batch_id := get_next_batch_id(spark, path):
        new_log_events = corrections.deduplicate_log(log_loader.rows)
        incoming = materialize(
            late_loader.rows.unionByName(new_log_events, allowMissingColumns=True)
        )
        scan_filter = (col(BATCH) < batch_id) & build_key_range_filter(
            incoming, "event_id"
        )
        candidates, _ = split_by_bloom_filter(
            read_batches(spark, path, VERSION_SCHEMA).filter(scan_filter),
            incoming,
            EVENT,
        )
        existing = newest(candidates, EVENT)
    else:
        # Range partitioning by event_id co-locates duplicates, so one shuffle serves both
        # ordering and deduplication.
        partitioned_log = log_loader.rows.repartitionByRange(
            estimate_partition_count(log_loader.rows), "event_id"
        )
        initial_events = corrections.deduplicate_log(partitioned_log)
        existing = write_batch(initial_events, path, 0, EVENT)
        incoming = late_loader.rows
        batch_id = 1
    yield corrections.get_versions_to_upsert(existing, incoming), batch_id
    log_loader.record()
    late_loader.record()
