"""Represent documents as sets of word shingles, ordered by exact document frequency, rarest first.

Counting takes one shuffle round trip. Each chunk of documents sends its distinct shingles, packed
by bucket, to be aggregated per bucket, and receives their ranks in the same order. Even a shingle
that occurs in a third of all documents is sent only once per chunk, and no text is shuffled.

Most shingles occur in a single document. These sort first in every set and can never match another
document, so only their count is stored.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from basketcast.llm.arrays import (
    lengths_to_offsets,
    make_list_array,
    parent_indices,
    pack_binary,
    concat_ranges,
    run_offsets,
    unpack_binary,
)
from basketcast.llm.batches import (
    Batches,
    Columns,
    estimate_bucket_count,
    split_into_buckets,
    map_batches,
    map_groups,
    split_text_batches,
)
from basketcast.llm.corpus import DOC_KEY, select_keyed_docs
from basketcast.llm.words import shingle_hashes, split_words

CHUNK_BYTES = 6 * 2**20
# A node id packs the partition id, chunk index and row index into one long, from high to low bits.
CHUNK_BITS, ROW_BITS = 22, 16

# ``values`` holds shingle hashes in a request and ranks in a response. Each chunk also emits a
# metadata row, under a negative bucket id, that maps its shingles back to their documents.
MESSAGE = """bucket long, chunk long, values binary, counts binary, owners binary,
    docs array<struct<doc_id: long, text_hash: long>>"""
SETS = """node long, doc_id long, text_hash long, size long, n_shared long, prefix array<long>,
    shared binary"""


def build_shingle_sets(docs: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    """Return a unique ``node`` id, the ``DOC_KEY`` and the shingle set ``size`` for each row.

    ``shared`` holds the sorted 64-bit ranks of the ``n_shared`` shingles that also occur in other
    rows. ``prefix`` holds the ranks used for prefix filtering: any set that is ``percent`` similar
    must contain at least one of them.
    """
    keyed_docs = select_keyed_docs(docs)
    buckets = estimate_bucket_count(keyed_docs, CHUNK_BYTES)

    def emit_requests(batches: Batches) -> Iterator[Columns]:
        first_chunk_id = TaskContext.get().partitionId() << CHUNK_BITS
        for chunk_id, batch in enumerate(
            split_text_batches(batches, CHUNK_BYTES), first_chunk_id
        ):
            yield from _emit_rank_requests(batch, chunk_id, shingle_size, buckets)

    # Sort so that a retried task produces the same chunks regardless of input row order.
    requests = map_batches(
        keyed_docs.sortWithinPartitions(*DOC_KEY), emit_requests, MESSAGE
    )
    responses = map_groups(requests, "bucket", _rank_shingles, MESSAGE)
    return map_groups(
        responses, "chunk", lambda group: _assemble_sets(group, percent), SETS
    )


def prefix_length(size, percent: int):
    """Return one more than the maximum number of elements a ``percent``-similar set can lack."""
    return size * (100 - percent) // 100 + 1


def _emit_rank_requests(
    batch: pa.RecordBatch, chunk_id: int, shingle_size: int, buckets: int
) -> Iterator[Columns]:
    hashes, shingles_per_doc = shingle_hashes(
        split_words(pc.ascii_lower(batch["text"])), shingle_size
    )
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    doc_indices = parent_indices(shingles_per_doc).astype(np.uint16)[order]
    distinct_indices = run_offsets(hashes, doc_indices)[:-1]
    hashes = hashes[distinct_indices]
    doc_indices = doc_indices[distinct_indices]
    hash_offsets = run_offsets(hashes)
    hashes = hashes[hash_offsets[:-1]]
    counts = np.diff(hash_offsets).astype(np.uint16)

    doc_keys = make_list_array([len(batch)], batch.select(DOC_KEY).to_struct_array())
    yield [-1 - chunk_id], [chunk_id], [None], [counts.tobytes()], [
        doc_indices.tobytes()
    ], doc_keys
    bucket_ids, offsets = split_into_buckets(hashes, buckets)
    nulls = pa.nulls(len(bucket_ids))
    chunk_ids = np.full(len(bucket_ids), chunk_id)
    yield bucket_ids, chunk_ids, pack_binary(hashes, offsets), pack_binary(
        counts, offsets
    ), nulls, nulls


def _rank_shingles(group: Batches) -> Columns:
    """Rank a bucket's shingles: 0 if in only one row, otherwise a unique rank, rarest first."""
    requests = pa.Table.from_batches(list(group))
    bucket_id = requests["bucket"][0].as_py()
    if bucket_id < 0:
        return requests.columns
    hashes, offsets = unpack_binary(requests["values"], np.uint64)
    _, shingle_indices = np.unique(hashes, return_inverse=True)
    doc_freqs = np.bincount(
        shingle_indices, unpack_binary(requests["counts"], np.uint16)[0]
    )
    freq_bins = (3 * np.log2(doc_freqs)).astype(np.int64)
    ranks = np.where(
        doc_freqs > 1, freq_bins << 56 | bucket_id << 28 | np.cumsum(doc_freqs > 1), 0
    )
    nulls = pa.nulls(len(requests))
    return (
        requests["bucket"],
        requests["chunk"],
        pack_binary(ranks[shingle_indices], offsets),
        *[nulls] * 3,
    )


def _assemble_sets(group: Batches, percent: int) -> Columns:
    responses = pa.Table.from_batches(list(group)).sort_by("bucket")
    doc_keys = responses["docs"][0].values
    chunk_id = responses["chunk"][0].as_py()
    ranks = unpack_binary(responses["values"], np.int64)[0].repeat(
        unpack_binary(responses["counts"], np.uint16)[0]
    )
    doc_indices = unpack_binary(responses["owners"], np.uint16)[0]
    sizes = np.bincount(doc_indices, minlength=len(doc_keys))

    ranks, doc_indices = ranks[ranks > 0], doc_indices[ranks > 0]
    ranks = ranks[np.lexsort((ranks, doc_indices))]
    n_shared = np.bincount(doc_indices, minlength=len(doc_keys))
    offsets = lengths_to_offsets(n_shared)
    prefix_sizes = np.clip(
        prefix_length(sizes, percent) - (sizes - n_shared), 0, n_shared
    )
    prefixes = make_list_array(
        prefix_sizes, ranks[concat_ranges(offsets[:-1], prefix_sizes)]
    )
    node_ids = (chunk_id << ROW_BITS) + np.arange(len(doc_keys))
    return (
        node_ids,
        *doc_keys.flatten(),
        sizes,
        n_shared,
        prefixes,
        pack_binary(ranks, offsets),
    )
