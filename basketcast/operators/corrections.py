"""Apply late deliveries and corrections to stored events and the counts derived from them.

Each row is a complete *version* of an event. The latest received version wins; on a tie, a delivery
takes precedence over the log, and a higher delivery ID over a lower one. Because this ordering is
total, the result does not depend on how deliveries are batched, and applying one is idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from basketcast.domain import BEHAVIORS, PAIR_KEYS
from basketcast.functions.scores import flag, total
from basketcast.operators.events import filter_valid_events
from basketcast.sources.incremental import split_by_bloom_filter

CONTENT_COLUMNS = ("user_id", "item_id", "behavior", "ts")


def deduplicate_log(log: DataFrame) -> DataFrame:
    """Return one version per logged event. Rows with the same ID are assumed to be duplicates."""
    events = log.select("event_id", *CONTENT_COLUMNS, "received_at").dropDuplicates(
        ["event_id"]
    )
    return events.withColumns(
        {"delivery_id": lit(None).cast("long"), "in_log": lit(True)}
    )


def get_versions_to_upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the rows to upsert for ``incoming``, each with its previous version as ``replaced``."""
    version = struct("received_at", "delivery_id", *CONTENT_COLUMNS)
    latest_incoming = incoming.groupBy("event_id").agg(
        F.max(version).alias("offer"), bool_or(isnull("delivery_id")).alias("logged")
    )
    # Few events are affected, so prefilter to avoid shuffling the rest.
    affected, _ = split_by_bloom_filter(stored, incoming, ["event_id"])
    current = affected.select("event_id", version.alias("replaced"), "in_log")

    # Structs compare field by field, and the log's null delivery ID sorts first.
    latest_version = greatest("offer", "replaced")
    was_logged = coalesce("in_log", lit(False))
    is_logged = was_logged | col("logged")
    return (
        latest_incoming.join(current, "event_id", "left")
        .filter(~latest_version.eqNullSafe(col("replaced")) | (is_logged != was_logged))
        .select(
            "event_id",
            latest_version.alias("winner"),
            is_logged.alias("in_log"),
            "replaced",
        )
        .select("event_id", "winner.*", "in_log", "replaced")
    )


def with_change_type(versions: DataFrame) -> DataFrame:
    """Add ``outcome``: whether each event was inserted or updated by a delivery, or kept as is."""
    change_type = (
        when(~col("in_log"), "inserted")
        .when(isnotnull("delivery_id"), "updated")
        .otherwise("kept")
    )
    return versions.select(
        "event_id", *CONTENT_COLUMNS, "received_at", change_type.alias("outcome")
    )


def compute_pair_count_deltas(pair_counts: DataFrame, upserts: DataFrame) -> DataFrame:
    """Return new counts and deltas for the pairs changed by ``get_versions_to_upsert`` rows.

    Each upsert decrements the count for the pair of the version it replaces and increments the
    count for its own pair, so the log never needs to be re-aggregated.
    """
    added = upserts.select(*CONTENT_COLUMNS, lit(1).alias("step"))
    retracted = upserts.select(
        *(f"replaced.{name}" for name in CONTENT_COLUMNS), lit(-1).alias("step")
    )
    signed_events = filter_valid_events(added.unionByName(retracted))
    pair_deltas = signed_events.groupBy(*PAIR_KEYS).agg(
        *(F.sum(flag(b.matches) * col("step")).alias(f"{b}_change") for b in BEHAVIORS)
    )

    deltas = {b: col(f"{b}_change") for b in BEHAVIORS}
    old_counts = {b: coalesce(b.count, lit(0)) for b in BEHAVIORS}
    new_counts = {b: old_counts[b] + deltas[b] for b in BEHAVIORS}
    changed_pairs = pair_deltas.filter(
        total(F.abs(delta) for delta in deltas.values()) > 0
    )
    return changed_pairs.join(pair_counts, list(PAIR_KEYS), "left").select(
        *PAIR_KEYS,
        *(new_counts[b].alias(f"{b}_count") for b in BEHAVIORS),
        *deltas.values(),
        _pair_change_type(total(old_counts.values()), total(new_counts.values())).alias(
            "outcome"
        ),
    )


def _pair_change_type(events_before: Column, events_after: Column) -> Column:
    is_deleted = events_after == 0
    return (
        when(events_before == 0, "inserted")
        .when(is_deleted, "deleted")
        .otherwise("updated")
    )
