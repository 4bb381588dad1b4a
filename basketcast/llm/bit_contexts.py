"""Corpus-wide counts of 0 and 1 bits, conditioned on the preceding bytes.

An *n-gram* is a byte and the five bytes before it, packed into one integer. Bytes are predicted
most significant bit first, and a *node* is the bit prefix seen so far, with a leading 1 sentinel.

A *context table* has two rows. The first holds sorted keys, each packing a leading 1, a context and
the next byte. The second holds the exclusive prefix sums of the counts. The bytes under a node form
a contiguous key range, so its exact count is the difference of two prefix sums, and contexts never
collide.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from basketcast.llm.arrays import lengths_to_offsets, concat_ranges
from basketcast.llm.batches import (
    Batches,
    Columns,
    collect_arrays,
    count_keys,
    map_groups,
)
from basketcast.llm.corpus import text_column
from basketcast.llm.scratch import scratch_tables
from basketcast.llm.words import concat_with_terminator

ORDERS = (1, 2, 3, 4, 5)
GRAM_MASK = 256 ** (max(ORDERS) + 1) - 1
# This byte never occurs in UTF-8. It terminates each text and left-pads its initial context.
EDGE = b"\xff"

# N-grams are hash-partitioned into blocks by their context of this order, so each block has
# complete counts for its long contexts. Short contexts, whose number is bounded by the alphabet
# size, are broadcast to every block.
BLOCK_ORDER, BLOCK_GRAMS = 3, 2**15
FIRST_LONG_KEY = 256 ** (BLOCK_ORDER + 1)
END_KEY = 2**63 - 1
TABLE_BYTES, ENTRY_BYTES = 33 * 10**6, 16

BIT_SHIFTS = np.arange(7, -1, -1)[:, None]


class NGrams(NamedTuple):
    """The n-grams of a batch of texts. Text ``i`` has ``lengths[i]`` n-grams from ``starts[i]``."""

    eight_up_to: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the n-grams ending at the given positions."""
        return self.eight_up_to[positions].astype(np.int64) & GRAM_MASK


def extract_ngrams(texts: pa.Array) -> NGrams:
    """Extract one n-gram per byte of each text, plus one for its terminator."""
    data, offsets = concat_with_terminator(texts, EDGE * max(ORDERS))
    byte_windows = np.ndarray(len(data), ">i8", EDGE * 7 + data.tobytes(), strides=1)
    return NGrams(byte_windows, offsets[:-1], np.diff(offsets) - max(ORDERS) + 1)


def count_ngrams(docs: DataFrame) -> DataFrame:
    """Return each distinct n-gram in the documents as ``key``, with its ``count``."""

    def extract_keys(batch: pa.RecordBatch) -> np.ndarray:
        ngrams = extract_ngrams(batch["text"])
        return ngrams.at(concat_ranges(ngrams.starts, ngrams.lengths))

    return count_keys(docs.select(text_column().alias("text")), extract_keys)


def count_contexts(gram_counts: DataFrame) -> DataFrame:
    """Return each (context, next byte) pair of every order as ``key``, with its ``count``."""
    keys = array(*(_context_key(col("key"), order) for order in ORDERS))
    exploded_df = gram_counts.select(explode(keys).alias("key"), "count")
    return exploded_df.groupBy("key").agg(F.sum("count").alias("count"))


def build_context_table(
    gram_counts: DataFrame, table_bytes: int = TABLE_BYTES
) -> tuple[np.ndarray, bool]:
    """Return a context table for broadcasting and whether it contains every context.

    The table keeps all short contexts, plus the most frequent long ones within ``table_bytes``.
    A context is either fully included or pruned, and is never included without its suffixes.
    """
    is_short = col("key") < FIRST_LONG_KEY
    context_count = F.sum("count").over(Window.partitionBy(shiftright("key", 8)))
    rank = when(is_short, END_KEY).otherwise(context_count)
    with scratch_tables(gram_counts.sparkSession) as materialize:
        entries_df = materialize(count_contexts(gram_counts).withColumn("rank", rank))
        # Safe to collect: the number of distinct counts is at most about sqrt(corpus size).
        ranks, sizes = collect_arrays(entries_df.groupBy("rank").count())
        desc_indices = np.argsort(-ranks)
        pruned_ranks = ranks[desc_indices][
            (np.cumsum(sizes[desc_indices]) + 1) * ENTRY_BYTES > table_bytes
        ]
        retained_df = entries_df.filter(
            is_short | (col("rank") > int(pruned_ranks.max(initial=0)))
        )
        keys, counts = collect_arrays(retained_df.select("key", "count"))
    return table_from_counts(keys, counts), len(keys) == int(sizes.sum())


def table_from_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a context table from keys and counts. Lookups sum the counts of duplicate keys."""
    sort_indices = np.argsort(keys)
    return np.stack(
        [
            np.append(keys[sort_indices], END_KEY),
            lengths_to_offsets(counts[sort_indices]),
        ]
    )


def map_ngram_blocks(
    gram_counts: DataFrame,
    table: np.ndarray,
    func: Callable[[np.ndarray, np.ndarray, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Call ``func(block_table, ngrams, counts)`` on each block, with a table of all its contexts.

    The number of blocks scales with the number of n-grams. ``table`` supplies the short contexts.
    """
    short_end = np.searchsorted(table[0], FIRST_LONG_KEY)
    sc = gram_counts.sparkSession.sparkContext
    short_contexts = sc.broadcast(
        (table[0, :short_end], np.diff(table[1, : short_end + 1]))
    )
    long_orders = ORDERS[ORDERS.index(BLOCK_ORDER) :]

    def process_block(batches: Batches) -> Columns:
        rows = pa.Table.from_batches(list(batches)).sort_by("key")
        ngrams = rows["key"].to_numpy()
        counts = rows["count"].to_numpy()
        parts = [
            short_contexts.value,
            *((_context_key(ngrams, order), counts) for order in long_orders),
        ]
        return func(
            table_from_counts(*map(np.concatenate, zip(*parts))), ngrams, counts
        )

    num_blocks = max(math.ceil(gram_counts.count() / BLOCK_GRAMS), 1)
    block_id = pmod(xxhash64(shiftright("key", 8) % 256**BLOCK_ORDER), lit(num_blocks))
    return map_groups(
        gram_counts.withColumn("block", block_id), "block", process_block, schema
    )


def bits_and_nodes(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits of each n-gram's last byte and the node before each bit, shaped (8, n)."""
    prefixes = ((ngrams & 255) | 256) >> BIT_SHIFTS
    return prefixes & 1, prefixes >> 1


def lookup_bit_counts(
    table: np.ndarray, ngrams: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return the counts of zeros and ones, indexed by (bit value, order, bit position, n-gram)."""
    # Look up the byte range bounds, then each node's split point: its lowest byte with next bit 1.
    byte_bounds = np.broadcast_to([[0], [256]], (2, len(ngrams)))
    split_points = np.concatenate([byte_bounds, (2 * nodes + 1 << BIT_SHIFTS) - 256])
    base_keys = np.stack([_context_key(ngrams, order) & ~255 for order in ORDERS])
    prefix_sums = table[1].take(
        np.searchsorted(table[0], base_keys[..., None] + split_points.T)
    )
    low, high, *mids = np.moveaxis(prefix_sums, -1, 0)

    counts = np.empty((2, len(ORDERS), *nodes.shape), np.float32)
    for bit, (mid, is_one) in enumerate(zip(mids, (ngrams & 255) >= split_points[2:])):
        counts[:, :, bit] = mid - low, high - mid
        low = np.where(is_one, mid, low)
        high = np.where(is_one, high, mid)
    return counts


def is_covered(table: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Return whether the table has each n-gram's longest context, and hence all shorter ones."""
    base_keys = _context_key(ngrams, max(ORDERS)) & ~255
    return table[0].take(np.searchsorted(table[0], base_keys)) < base_keys + 256


def most_frequent_ngrams(table: np.ndarray, limit: int) -> np.ndarray:
    """Return the ``limit`` most frequent n-grams in the table, in ascending key order."""
    start = np.searchsorted(table[0], GRAM_MASK + 1)
    desc_indices = np.argsort(-np.diff(table[1, start:]), kind="stable")
    return np.sort(table[0, start:].take(desc_indices[:limit])) & GRAM_MASK


def _context_key(ngrams, order: int):
    return ngrams % 256 ** (order + 1) + 256 ** (order + 1)
