"""Incremental processing helpers that keep small batches cheap however much history is stored."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    floor,
    lit,
    shiftright,
    xxhash64,
)

from basketcast.sources import files
from basketcast.sources.workspace import materialize

KEY_RANGES = 64
PAGE_ROWS = 2_000
# The Bloom filter broadcasts at most this many rows of two integers, regardless of the key count.
SIEVE_WORDS = 2**20

FILE_IDENTITY = ("file_path", "file_size", "file_modification_time")


def create_sorted_writer(df: DataFrame, sort_keys: Sequence[str]) -> DataFrameWriter:
    """Return a writer of sorted files with small pages that ``build_key_range_filter`` can skip."""
    # Disable dictionary encoding: a dictionary is read in full even if only a few pages are needed.
    high_cardinality_columns = [
        name for name, dtype in df.dtypes if dtype in ("bigint", "timestamp_ntz")
    ]
    options = {
        f"parquet.enable.dictionary#{name}": False for name in high_cardinality_columns
    }
    writer = df.sortWithinPartitions(*sort_keys).write.options(**options)
    return writer.option("parquet.page.row.count.limit", PAGE_ROWS)


def build_key_range_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a filter of a few ranges covering all values of a numeric ``column`` in ``keys_df``.

    Unlike a join, the filter is pushed down to the Parquet reader, which can skip files and pages.
    """
    key = col(column)
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    range_id = floor(key / ((max_key - min_key) / KEY_RANGES + 1))
    ranges = keys_df.groupBy(range_id).agg(F.min(key), F.max(key)).collect()
    return reduce(or_, (key.between(lower, upper) for _, lower, upper in ranges))


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose keys may be in ``keys_df`` and the rest.

    The first result contains every matching row plus some false positives. The false positive rate
    grows with the number of keys in ``keys_df``, and stays low up to about ten million keys.
    """
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    word_index = key_hash.bitwiseAND(SIEVE_WORDS - 1)
    bit_mask = lit(0)
    for offset in (40, 46, 52):
        bit_index = shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        bit_mask = bit_mask.bitwiseOR(call_function("shiftleft", one, bit_index))
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.join(broadcast(bloom_df), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return joined_df.filter(may_match).select(*df.columns), joined_df.filter(
        ~may_match
    ).select(*df.columns)


class NewFiles:
    """Expose as ``rows`` the records in input files that no completed run has loaded.

    A file is new if its path, size or modification time is different. Call ``record`` once the rows
    are persisted. A failure before then causes them to be reprocessed, so loads must be idempotent.
    """

    def __init__(self, source_df: DataFrame, ledger_path: str):
        spark = source_df.sparkSession
        paths = source_df.inputFiles()
        self.rows = source_df
        self.ledger = ledger_path
        self.listing = None
        if not paths:
            return
        files_df = spark.read.format("binaryFile").load(
            [files.uri_to_path(path) for path in paths]
        )
        self.listing = files_df.select(*(f"_metadata.{name}" for name in FILE_IDENTITY))
        if files.find_any_data_file(spark, ledger_path):
            self.listing = materialize(
                self.listing.subtract(spark.read.parquet(ledger_path))
            )
            new_paths = [
                row.file_path for row in self.listing.select("file_path").collect()
            ]
            self.rows = source_df.filter(col("_metadata.file_path").isin(new_paths))

    def record(self) -> None:
        """Mark the new files as processed so that later runs skip them."""
        if self.listing is not None:
            self.listing.coalesce(1).write.parquet(self.ledger, mode="append")
