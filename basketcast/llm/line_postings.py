"""Prefix join and candidate filters for near-duplicate line detection.

A line has one *posting* per prefix token and per size class in which that token can yield a match.
``largest`` implements the positional filter: if this is the first token two lines share, it is the
maximum token count of the other line. The join ``key`` implements the length filter: it combines
the token with a power-of-two size class, and two lines join in the class of the larger line.

The initial search covers all postings, packed as arrays. The few postings needed for a second pass
are built as regular DataFrame rows.
"""

from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    floor,
    greatest,
    log2,
    posexplode,
    sequence,
)

from basketcast.llm.arrays import (
    parent_indices,
    pack_binary,
    concat_ranges,
    run_offsets,
    unpack_binary,
)
from basketcast.llm.batches import (
    SLOTS,
    Batches,
    Columns,
    split_into_buckets,
    count_keys_by_slot,
    map_batches,
    map_groups,
)
from basketcast.llm.words import mix_hash64

SET = ("set_id", "size", "low_bits", "high_bits")
POSTING = ("key", *SET, "doc_order", "largest")
PACKED = np.dtype(
    [(name, "i4" if name in ("size", "largest") else "i8") for name in POSTING]
)
LEADS = """key long, set_id long, size int, low_bits long, high_bits long, doc_order long,
    largest int, other long, distance long, more boolean"""

SHARD_POSTINGS = 20_000
BUCKET_POSTINGS = 50_000
MAX_POSTINGS = 400_000
PAIRS_AT_ONCE = 2**18
FIRST_WINDOW = 8
LEADS_PER_POSTING = 3


def find_initial_candidates(lines: DataFrame, percent: int) -> DataFrame:
    """Return each posting's first few candidates (``other``) and whether it may have ``more``.

    Hot keys are searched one shard at a time, and oversized buckets one chunk at a time. These
    searches are incomplete, so all their postings have ``more`` set, even with no candidates.
    """
    lines = lines.select(*SET, "doc_order", "prefix")

    def extract_keys(batches: Batches) -> Iterator[np.ndarray]:
        return (_build_posting_arrays(batch, percent)[1] for batch in batches)

    slot_counts = count_keys_by_slot(lines.select("size", "prefix"), extract_keys)
    median_count = int(np.median(slot_counts))
    num_buckets = int(slot_counts.sum()) // BUCKET_POSTINGS + 1
    shard_counts = (
        np.maximum(slot_counts - median_count, 0) // max(median_count, SHARD_POSTINGS)
        + 1
    )
    shard_counts = lines.sparkSession.sparkContext.broadcast(
        shard_counts.astype(np.int32)
    )

    def partition_postings(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            line_idx, key, max_size = _build_posting_arrays(batch, percent)
            shard = (
                batch["set_id"].to_numpy()[line_idx]
                % shard_counts.value[key & (SLOTS - 1)]
            )
            bucket_hash = mix_hash64((key ^ shard << 8).view(np.uint64))
            order = np.argsort(bucket_hash)
            postings = np.empty(len(order), PACKED)
            line_idx = line_idx[order]
            postings["key"], postings["largest"] = key[order], max_size[order]
            for name in (*SET, "doc_order"):
                postings[name] = batch[name].to_numpy()[line_idx]
            bucket, offsets = split_into_buckets(bucket_hash[order], num_buckets)
            yield bucket, pack_binary(postings, offsets)

    def search_bucket(batches: Batches) -> Iterator[Columns]:
        chunks = _split_bucket(batches)
        first_chunks = list(islice(chunks, 2))
        for postings in chain(first_chunks, chunks):
            columns = {name: postings[name].copy() for name in POSTING}
            probe_idx, candidate_idx, distance, incomplete = _find_earliest_candidates(
                columns, percent
            )
            incomplete |= (shard_counts.value[columns["key"] & (SLOTS - 1)] > 1) | (
                len(first_chunks) > 1
            )
            yield *(c[probe_idx] for c in columns.values()), columns["set_id"][
                candidate_idx
            ], distance, incomplete[probe_idx]
            unmatched_idx = np.setdiff1d(np.flatnonzero(incomplete), probe_idx)
            nulls = pa.nulls(len(unmatched_idx))
            yield *(
                c[unmatched_idx] for c in columns.values()
            ), nulls, nulls, incomplete[unmatched_idx]

    bucketed = map_batches(lines, partition_postings, "bucket long, postings binary")
    return map_groups(bucketed, "bucket", search_bucket, LEADS)


def build_postings(lines: DataFrame, percent: int) -> DataFrame:
    """Explode ``lines`` into one row per posting."""
    size = col("size").cast("long")
    max_size = floor((size - col("pos")) * (100 + percent) / percent) - size
    class_bounds = (
        floor(log2(n_tokens + 0.5)) for n_tokens in (size, greatest(size, "largest"))
    )
    return (
        lines.select(*SET, "doc_order", posexplode("prefix"))
        .withColumn("largest", max_size.cast("int"))
        .withColumn("size_class", explode(sequence(*class_bounds)))
        .select(col("col").bitwiseXOR(col("size_class")).alias("key"), *POSTING[1:])
    )


def passes_filters(probe: Column, candidate: Column, percent: int) -> Column:
    """Check whether ``candidate`` may match ``probe``. Both are posting structs with the same key."""
    distance = sum(
        bit_count(candidate[field].bitwiseXOR(probe[field])) for field in SET[2:]
    )
    return (
        (candidate["doc_order"] <= probe["doc_order"])
        & (candidate["set_id"] != probe["set_id"])
        & (candidate["size"] <= probe["largest"])
        & (probe["size"] <= candidate["largest"])
        & is_near_duplicate(
            distance, candidate["size"].cast("long") + probe["size"], percent
        )
    )


def is_near_duplicate(symmetric_diff_size, total_size, percent: int):
    """Check whether two sets have a Jaccard similarity of at least ``percent``.

    ``total_size`` is the sum of the two set sizes.
    """
    return symmetric_diff_size * (100 + percent) <= total_size * (100 - percent)


def _build_posting_arrays(
    lines: pa.RecordBatch, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each posting's line index, ``key`` and ``largest`` (NumPy version of ``build_postings``)."""
    prefix_lengths = lines["prefix"].value_lengths().to_numpy()
    line_idx = parent_indices(prefix_lengths)
    size = lines["size"].to_numpy()[line_idx]
    max_size = (size - concat_ranges(0, prefix_lengths)) * (
        100 + percent
    ) // percent - size
    min_class, max_class = (
        np.frexp(n_tokens)[1] - 1 for n_tokens in (size, np.maximum(size, max_size))
    )
    token_idx = parent_indices(max_class - min_class + 1)
    size_class = concat_ranges(min_class, max_class - min_class + 1)
    return (
        line_idx[token_idx],
        lines["prefix"].flatten().to_numpy()[token_idx] ^ size_class,
        max_size[token_idx],
    )


def _split_bucket(batches: Batches) -> Iterator[np.ndarray]:
    """Yield a bucket's postings in chunks of at most ``MAX_POSTINGS``."""
    buffer = np.empty(0, PACKED)
    for batch in batches:
        postings = unpack_binary(batch["postings"], PACKED)[0]
        buffer = np.concatenate([buffer, postings]) if len(buffer) else postings
        while len(buffer) > MAX_POSTINGS:
            yield buffer[:MAX_POSTINGS]
            buffer = buffer[MAX_POSTINGS:]
    yield buffer


def _find_earliest_candidates(
    columns: dict[str, np.ndarray], percent: int
) -> tuple[np.ndarray, ...]:
    """Find pairs of postings that pass all filters.

    Each posting scans the postings with the same key from the same or earlier documents, earliest
    first, in growing windows. It keeps the closest candidates in each window and stops once it has
    found more than ``LEADS_PER_POSTING``.

    Returns the probe row indices, the candidate row indices, the Hamming distances between their
    bitmaps, and a mask of the rows whose results were truncated.
    """
    order = np.lexsort((columns["doc_order"], columns["key"]))
    key, doc_order, size, max_size, low_bits, high_bits = (
        columns[name][order]
        for name in ("key", "doc_order", "size", "largest", *SET[2:])
    )
    key_offsets = run_offsets(key)
    doc_offsets = run_offsets(key, doc_order)
    cursor = np.repeat(key_offsets[:-1], np.diff(key_offsets))
    end = np.repeat(doc_offsets[1:], np.diff(doc_offsets))
    num_found = np.zeros(len(key), np.int64)
    pairs = [np.empty((3, 0), np.int64)]

    active = np.flatnonzero(end - cursor > 1)
    window = FIRST_WINDOW
    while len(active):
        counts = np.minimum(end[active] - cursor[active], window)
        probe, candidate = np.repeat(active, counts), concat_ranges(
            cursor[active], counts
        )
        size_compatible = np.flatnonzero(
            (size[candidate] <= max_size[probe]) & (size[probe] <= max_size[candidate])
        )
        probe, candidate = probe[size_compatible], candidate[size_compatible]
        distance = sum(
            np.bitwise_count((b[probe] ^ b[candidate]).view(np.uint64))
            for b in (low_bits, high_bits)
        )
        distance = distance.astype(np.int64)
        matches = np.flatnonzero(
            is_near_duplicate(distance, size[probe] + size[candidate], percent)
            & (probe != candidate)
        )
        matches = matches[np.lexsort((distance[matches], probe[matches]))]
        probe_offsets = run_offsets(probe[matches])
        matched_probes = probe[matches[probe_offsets[:-1]]]
        selected = matches[
            concat_ranges(num_found[matched_probes], np.diff(probe_offsets))
            < LEADS_PER_POSTING
        ]
        pairs.append(
            [order[probe[selected]], order[candidate[selected]], distance[selected]]
        )
        num_found[matched_probes] += np.diff(probe_offsets)

        cursor[active] += counts
        active = active[
            (cursor[active] < end[active]) & (num_found[active] <= LEADS_PER_POSTING)
        ]
        window = max(
            FIRST_WINDOW, min(2 * window, PAIRS_AT_ONCE // max(len(active), 1))
        )
    truncated = np.zeros(len(key), bool)
    truncated[order[num_found > LEADS_PER_POSTING]] = True
    return *np.hstack(pairs), truncated
