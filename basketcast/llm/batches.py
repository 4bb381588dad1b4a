"""Helpers for running vectorized code on size-bounded batches of text inside Spark tasks."""

import ctypes
import math
import mmap
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, octet_length
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from basketcast.llm.arrays import pack_binary, run_offsets, unpack_binary
from basketcast.llm.corpus import text_column

SLICE_BYTES = 2**20
# Fixed overhead added to each row's text size, which also caps the number of rows per slice.
ROW_BYTES = 256
WORKER_BYTES = 200 * 2**20
TALLY_KEYS = 2**20
SLOTS, SLOT_BLOCKS = 2**20, 256

Columns = Sequence[np.ndarray | pa.Array | list]
Batches = Iterator[pa.RecordBatch]


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes``. An oversized text gets its own slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    ends, start = np.cumsum(sizes), 0
    while start < len(texts):
        cutoff = np.searchsorted(ends, ends[start] - sizes[start] + max_bytes, "right")
        stop = max(int(cutoff), start + 1)
        yield slice(start, stop)
        start = stop


def split_text_batches(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Split record batches by applying ``slice_by_bytes`` to their ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], max_bytes)
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column arrays in ``schema`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Batches) -> Batches:
        for columns in func(batches):
            yield _to_record_batch(columns, arrow_schema)
            release_memory()
        release_memory()

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Batches], Columns | Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns or yields column arrays for each group."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = func(batches)
        for columns in result if isinstance(result, Iterator) else [result]:
            yield _to_record_batch(columns, arrow_schema)
        release_memory()

    return df.groupBy(key).applyInArrow(apply, schema)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
    source: Column | None = None,
    along_with: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each slice of texts.

    Only the text column (or ``source``, if given) and the ``along_with`` columns are sent to
    Python. The ``along_with`` columns are passed to ``compute`` as additional arguments.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    @arrow_udf(schema)
    def compute_udf(*columns: pa.Array) -> pa.Array:
        chunks = (
            [col[rows] for col in columns]
            for rows in slice_by_bytes(columns[0], max_bytes)
        )
        batches = [_to_record_batch(compute(*chunk), arrow_schema) for chunk in chunks]
        release_memory()
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    result = compute_udf(text_column() if source is None else source, *along_with)
    return df.withColumns({name: result[name] for name in arrow_schema.names})


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value with its class definitions, since executors may not have this package."""
    return spark.sparkContext.broadcast(
        _DeferredCall(pickle.loads, cloudpickle.dumps(value))
    )


def broadcast_per_worker(
    spark: SparkSession, make: Callable, *arguments: object
) -> Broadcast:
    """Create a broadcast whose value is built on each worker and cached across tasks."""
    return broadcast_with_code(spark, _DeferredCall(make, *arguments))


class _DeferredCall:
    """A wrapper that unpickles to the result of ``function(*arguments)``."""

    def __init__(self, function: Callable, *arguments: object):
        self.function = function
        self.arguments = arguments

    def __reduce__(self):
        return self.function, self.arguments


def release_memory() -> None:
    """Release unused memory to the OS if this worker's RSS exceeds ``WORKER_BYTES``.

    Python workers are reused, so their allocators would otherwise retain peak memory from earlier
    stages. Below the threshold nothing is released, since reallocating pages is slow.
    """
    if sys.platform != "linux":
        return
    resident_pages = int(Path("/proc/self/statm").read_text().split()[1])
    if resident_pages * mmap.PAGESIZE > WORKER_BYTES:
        pa.default_memory_pool().release_unused()
        if hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
            libc.malloc_trim(0)


def count_keys(
    docs: DataFrame, extract_keys: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return ``key`` and ``count`` for the 64-bit keys ``extract_keys`` finds in all documents.

    Counts are pre-aggregated map-side, so a hot key is shuffled roughly once per task.
    """

    def count_partition(batches: Batches) -> Iterator[Columns]:
        partials = []
        for batch in split_text_batches(batches):
            partials.append(
                np.unique(extract_keys(batch).view(np.int64), return_counts=True)
            )
            if sum(len(keys) for keys, _ in partials) > 2 * TALLY_KEYS:
                partials = [_sum_counts_by_key(partials)]
                if len(partials[0][0]) > TALLY_KEYS:
                    yield partials.pop()
        if partials:
            yield _sum_counts_by_key(partials)

    partial_counts_df = map_batches(docs, count_partition, "key long, count long")
    return (
        partial_counts_df.repartition("key")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def count_keys_by_slot(
    df: DataFrame, extract_keys: Callable[[Batches], Iterable[np.ndarray]]
) -> np.ndarray:
    """Return a histogram of the extracted keys over ``SLOTS`` slots, indexed by their low bits."""
    block_size = SLOTS // SLOT_BLOCKS

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(SLOTS, np.int64)
        for keys in extract_keys(batches):
            np.add.at(counts, keys.view(np.int64) & (SLOTS - 1), 1)
        if counts.any():
            yield np.arange(SLOT_BLOCKS), pack_binary(
                counts, np.arange(SLOT_BLOCKS + 1) * block_size
            )

    def merge_counts(batches: Batches) -> Columns:
        total = np.zeros(block_size, np.int64)
        for batch in batches:
            total += (
                unpack_binary(batch["counts"], np.int64)[0]
                .reshape(-1, block_size)
                .sum(axis=0)
            )
        return batch["block"][:1], [total.tobytes()]

    schema = "block long, counts binary"
    blocks = map_groups(
        map_batches(df, count_partition, schema), "block", merge_counts, schema
    ).toArrow()
    return np.resize(
        unpack_binary(blocks.sort_by("block")["counts"], np.int64)[0], SLOTS
    )


def estimate_bucket_count(docs: DataFrame, bucket_bytes: int) -> int:
    """Estimate the number of buckets needed for at most ``bucket_bytes`` of text per bucket."""
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(total_bytes / bucket_bytes), 4 * parallelism)


def split_into_buckets(
    sorted_hashes: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted hashes into equal-width ranges, returning non-empty bucket IDs and offsets."""
    bucket_ids = ((sorted_hashes >> 32) * buckets >> 32).view(np.int64)
    offsets = run_offsets(bucket_ids)
    return bucket_ids[offsets[:-1]], offsets


def collect_arrays(df: DataFrame) -> list[np.ndarray]:
    """Collect each column to the driver as a NumPy array. The caller must bound the input size."""
    return [column.to_numpy() for column in df.toArrow().columns]


def _sum_counts_by_key(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partials))
    sort_indices = np.argsort(keys, kind="stable")
    keys = keys[sort_indices]
    run_starts = run_offsets(keys)[:-1]
    return keys[run_starts], np.add.reduceat(counts[sort_indices], run_starts)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    def to_array(column, dtype: pa.DataType) -> pa.Array:
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        return (
            column.cast(dtype)
            if isinstance(column, pa.Array)
            else pa.array(column, dtype)
        )

    arrays = [
        to_array(column, dtype)
        for column, dtype in zip(columns, arrow_schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
