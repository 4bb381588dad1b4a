"""Index word windows to link each text block to the earlier blocks it shares windows with.

A block is ``BLOCK_WINDOWS`` consecutive windows of a document, including all the words they cover.
Each window is matched to one occurrence in a document with a smaller id, if one exists. A block
therefore has at most one reference per window, and typically one or two in total, regardless of
how often a passage is repeated.

Windows are shuffled as packed 64-bit hashes. Each chunk of documents is deduplicated locally
first, so a very frequent window is sent to its bucket only once per chunk.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketcast.llm.arrays import pack_binary, run_offsets, unpack_binary
from basketcast.llm.batches import (
    Batches,
    Columns,
    estimate_bucket_count,
    split_into_buckets,
    map_batches,
    map_groups,
    split_text_batches,
)
from basketcast.llm.words import GOLDEN, ngram_hashes, mix_hash64, split_words

BLOCK_WINDOWS = 256
CHUNK_BYTES = 6 * 2**20

# A route links a block to its reference block. The variant distinguishes texts that share an id.
BLOCK = {"doc_id": np.int64, "variant": np.int32, "block": np.int32}
REFERENCE = {"ref_id": np.int64, "ref_variant": np.int32, "ref_block": np.int32}
ROUTE = np.dtype([*BLOCK.items(), *REFERENCE.items()])
ROUTES = (
    "doc_id long, variant int, block int, ref_id long, ref_variant int, ref_block int"
)
ENTRIES = "bucket long, hash binary, doc_id binary, variant binary, block binary, routes binary"


def reference_routes(docs: DataFrame, window: int) -> DataFrame:
    """Return the distinct ``ROUTES`` for documents with ``doc_id``, ``variant`` and ``text``."""
    buckets = estimate_bucket_count(docs, CHUNK_BYTES)

    def index_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches, CHUNK_BYTES):
            yield from _index_chunk(batch, window, buckets)

    def match_bucket(group: Batches) -> Columns:
        entries = pa.Table.from_batches(list(group))
        dtypes = {"hash": np.uint64, **BLOCK, "routes": ROUTE}
        *windows, local_routes = (
            unpack_binary(entries[name], dtype)[0] for name, dtype in dtypes.items()
        )
        return _pack_routes_by_bucket(
            np.concatenate([local_routes, _match_duplicate_windows(*windows)[0]]),
            buckets,
        )

    def merge_routes(group: Batches) -> Columns:
        routes = _deduplicate_routes(
            np.concatenate(
                [unpack_binary(batch["routes"], ROUTE)[0] for batch in group]
            )
        )
        return [routes[name].copy() for name in ROUTE.names]

    entries = map_batches(
        docs.select("doc_id", "variant", "text"), index_batches, ENTRIES
    )
    routes = map_groups(entries, "bucket", match_bucket, "target long, routes binary")
    return map_groups(routes, "target", merge_routes, ROUTES)


def _index_chunk(batch: pa.RecordBatch, window: int, buckets: int) -> Iterator[Columns]:
    words = split_words(batch["text"])
    starts = np.flatnonzero(words.remaining() >= window)
    text_indices = words.owners()[starts]
    hashes = ngram_hashes(words.hashes(), window)[starts]
    block_keys = [
        batch[name].to_numpy()[text_indices] for name in ("doc_id", "variant")
    ]
    block_keys.append(
        ((starts - words.bounds[text_indices]) // BLOCK_WINDOWS).astype(np.int32)
    )
    del words, starts, text_indices

    routes, first_indices = _match_duplicate_windows(hashes, *block_keys)
    bucket, packed = _pack_routes_by_bucket(routes, buckets)
    yield bucket, *[pa.nulls(len(bucket))] * (1 + len(BLOCK)), packed

    columns = [column[first_indices] for column in (hashes, *block_keys)]
    distinct = run_offsets(*columns)[:-1]
    bucket, bounds = split_into_buckets(columns[0][distinct], buckets)
    yield bucket, *(
        pack_binary(column[distinct], bounds) for column in columns
    ), pa.nulls(len(bucket))


def _match_duplicate_windows(
    hashes: np.ndarray, doc_ids: np.ndarray, variants: np.ndarray, blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return routes for windows found in an earlier document, and the other indices in hash order."""
    order = np.argsort(hashes, kind="stable")
    run_bounds = run_offsets(hashes[order])
    sorted_ids = doc_ids[order]
    run_ids = np.repeat(np.arange(len(run_bounds) - 1), np.diff(run_bounds))
    is_duplicate = (
        sorted_ids > np.minimum.reduceat(sorted_ids, run_bounds[:-1])[run_ids]
    )
    first_indices = order[~is_duplicate]
    targets = order[is_duplicate]
    sources = first_indices[run_offsets(run_ids[~is_duplicate])[run_ids[is_duplicate]]]

    routes = np.empty(len(targets), ROUTE)
    for block_field, ref_field, column in zip(
        BLOCK, REFERENCE, (doc_ids, variants, blocks)
    ):
        routes[block_field], routes[ref_field] = column[targets], column[sources]
    return routes, first_indices


def _deduplicate_routes(routes: np.ndarray) -> np.ndarray:
    routes = routes.take(np.lexsort([routes[name] for name in reversed(ROUTE.names)]))
    return routes.take(run_offsets(*(routes[name] for name in ROUTE.names))[:-1])


def _pack_routes_by_bucket(
    routes: np.ndarray, buckets: int
) -> tuple[np.ndarray, pa.Array]:
    """Deduplicate routes and pack them into buckets by the hash of the referencing block."""
    routes = _deduplicate_routes(routes)
    doc_ids, variants, blocks = (routes[name].astype(np.uint64) for name in BLOCK)
    block_hashes = mix_hash64((doc_ids * GOLDEN + variants) * GOLDEN + blocks)
    order = np.argsort(block_hashes, kind="stable")
    bucket, bounds = split_into_buckets(block_hashes[order], buckets)
    return bucket, pack_binary(routes.take(order), bounds)
