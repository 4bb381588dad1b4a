"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents and attention cost. With attention masked at
document boundaries, the attention cost is the sum of the squared piece lengths. Pieces are placed
longest first, each into the sequence that satisfies all three limits and minimizes the weighted
norm of the residual capacity (Panigrahy, Talwar, Uyeda and Wieder, 2011).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    count,
    lit,
    octet_length,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from basketcast.llm.batches import Batches, Columns, map_batches
from basketcast.llm.corpus import SPLIT_BYTES, text_column
from basketcast.llm.tokens import tokenize_into_pieces

# Size shards slightly below one pool so that random variation rarely creates a tiny second pool.
SHARD_FILL_RATIO = 0.9
SEQUENCES_PER_SHARD = 2**32


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits and the residual weights used to compare sequences.

    ``attention`` is a fraction of the cost of a single full-length piece. If ``documents`` is None,
    the document limit defaults to ``tokens``.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self):
        if min(self.limits) < 1:
            raise ValueError("a sequence must have room for at least one token")

    @property
    def limits(self) -> tuple[int, int, int]:
        """The token, document and attention cost limits in absolute units."""
        max_documents = self.tokens if self.documents is None else self.documents
        return self.tokens, max_documents, int(self.attention * self.tokens**2)

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that satisfies all limits."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: SequenceCapacity = SequenceCapacity(),
    end_id: int = 0,
    pool_size: int = 16_384,
) -> DataFrame:
    """Tokenize documents and assign each piece a ``sequence_id`` and an ``offset`` in that sequence.

    The other columns come from ``tokenize_into_pieces``; only documents too long for one sequence
    are split. Pieces are distributed evenly over a number of shards based on the corpus size, and
    each task packs ``pool_size`` pieces at a time. The least-filled sequences of each pool are
    repacked with the next pool.

    All rows are packed, including duplicates and rows with a null id. Null or empty text produces a
    piece containing only ``end_id``. Ties go to the sequence that was opened first.
    """
    num_rows, total_bytes = docs.agg(
        count("*"), F.sum(octet_length(text_column()))
    ).first()
    num_shards = math.ceil(
        max(
            num_rows / (SHARD_FILL_RATIO * pool_size),
            (total_bytes or 0) / SPLIT_BYTES,
            1,
        )
    )
    pieces = tokenize_into_pieces(docs, tokenizer_file, capacity.longest_piece, end_id)

    # Salt with the partition id to spread identical rows. Sorting keeps task retries deterministic.
    piece_hash = xxhash64("doc_id", "piece", "ids")
    shard = pmod(F.hash(piece_hash, spark_partition_id()), lit(num_shards))
    sharded = (
        pieces.withColumn("shard", shard)
        .repartitionById(num_shards, "shard")
        .drop("shard")
    )

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        base_id = TaskContext.get().partitionId() * SEQUENCES_PER_SHARD
        for pool, sequence_ids, offsets in pack_in_pools(batches, capacity, pool_size):
            packed = pool.append_column("sequence_id", [base_id + sequence_ids])
            yield from (
                b.columns
                for b in packed.append_column("offset", [offsets]).to_batches()
            )
            base_id += int(sequence_ids.max()) + 1

    schema = f"{pieces.schema.toDDL()}, sequence_id long, offset long"
    return map_batches(sharded.sortWithinPartitions(piece_hash), pack_partition, schema)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one pool by best-fit decreasing and return each piece's 0-based sequence id and offset."""
    limits = np.array(capacity.limits, float)
    scales = np.array(capacity.weights) / limits**2
    residuals = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_open = 0
    for piece in np.argsort(-lengths, kind="stable"):
        length = float(lengths[piece])
        demand = np.array([length, 1, length**2])
        candidates = np.flatnonzero(residuals[0, :num_open] >= length)
        target = num_open
        if len(candidates):
            remaining = residuals.take(candidates, axis=1) - demand[:, None]
            norms = np.where(remaining.min(axis=0) >= 0, scales @ remaining**2, np.inf)
            if norms[best := norms.argmin()] < np.inf:
                target = candidates[best]
        num_open = max(num_open, target + 1)
        sequence_ids[piece], offsets[piece] = (
            target,
            capacity.tokens - residuals[0, target],
        )
        residuals[:, target] -= demand
    return sequence_ids, offsets


def pack_in_pools(
    batches: Batches, capacity: SequenceCapacity, pool_size: int
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Pack ``pool_size`` pieces at a time, yielding pieces with their sequence ids and offsets.

    Full-length pieces bypass the pool. The least-filled sequences of each pool, covering up to half
    of its pieces, are carried over and repacked with the next pool.
    """
    pending = []
    for batch in batches:
        is_full = pc.equal(batch["length"], capacity.tokens)
        if num_full := is_full.true_count:
            yield pa.table(batch.filter(is_full)), np.arange(num_full), np.zeros(
                num_full, np.int64
            )
        queue = pa.Table.from_batches([*pending, batch.filter(pc.invert(is_full))])
        while len(queue) >= pool_size:
            pool = queue[:pool_size]
            lengths = queue["length"][:pool_size].to_numpy()
            sequence_ids, offsets = pack_best_fit(lengths, capacity)
            fill_order = np.argsort(np.bincount(sequence_ids, lengths), kind="stable")
            carryover_ids = fill_order[
                np.cumsum(np.bincount(sequence_ids)[fill_order]) <= pool_size // 2
            ]
            is_final = ~np.isin(sequence_ids, carryover_ids)
            yield pool.filter(is_final), sequence_ids[is_final], offsets[is_final]
            queue = pa.concat_tables([pool.filter(~is_final), queue[pool_size:]])
        pending = [chunk for chunk in queue.to_batches() if len(chunk)]
    if pending:
        last_pool = pa.Table.from_batches(pending)
        yield last_pool, *pack_best_fit(last_pool["length"].to_numpy(), capacity)
