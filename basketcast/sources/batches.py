"""Incremental results stored as plain Parquet, partitioned by ``batch``.

Rewriting a batch ID overwrites its partition, so retries are idempotent. Any engine can read these
tables: a key's current value is either its row with the highest batch ID or the sum of its rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by
from pyspark.sql.types import StructType

from basketcast.domain import Keys
from basketcast.sources import files
from basketcast.sources.incremental import create_sorted_writer, split_by_bloom_filter

BATCH = "batch"


def get_batch_path(path: str, batch_id: int) -> str:
    """Return the partition path for a batch."""
    return files.child(path, f"{BATCH}={batch_id}")


def write_batch(
    rows: DataFrame, path: str, batch_id: int, sort_keys: Keys = ()
) -> DataFrame:
    """Overwrite one batch partition and return its rows, read back from storage."""
    writer = create_sorted_writer(rows, sort_keys) if sort_keys else rows.write
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(get_batch_path(path, batch_id), mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(
        get_batch_path(path, batch_id)
    )


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all batches with their ``batch`` column, or an empty DataFrame if none exist yet."""
    schema_ddl = (
        f"{schema if isinstance(schema, str) else schema.toDDL()}, {BATCH} bigint"
    )
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema_ddl).limit(0)
    return spark.read.schema(schema_ddl).parquet(path)


def get_next_batch_id(spark: SparkSession, path: str) -> int:
    """Return the ID after the last completed batch, for jobs without a streaming batch ID."""
    last_batch_id = files.get_last_complete_partition(spark, path, BATCH)
    return 0 if last_batch_id is None else last_batch_id + 1


def newest(rows: DataFrame, keys: Keys) -> DataFrame:
    """Return the latest record for each key by batch ID. Keys must be unique within a batch."""
    value_columns = rows.drop(*keys, BATCH).columns
    return rows.groupBy(*keys).agg(
        *(max_by(name, BATCH).alias(name) for name in value_columns)
    )


def merge_latest_records(rows: DataFrame, keys: Keys) -> DataFrame:
    """Return the same records as ``newest``, optimised for when batch 0 holds most of the rows.

    A Bloom filter lets batch 0 rows that have no later update skip the shuffle.
    """
    updates = rows.filter(col(BATCH) > 0)
    maybe_updated, unchanged = split_by_bloom_filter(
        rows.filter(col(BATCH) == 0), updates, keys
    )
    return newest(maybe_updated.unionByName(updates), keys).unionByName(
        unchanged.drop(BATCH)
    )


def sum_across_batches(rows: DataFrame, keys: Keys) -> DataFrame:
    """Sum each value column per key across all batches."""
    value_columns = rows.drop(*keys, BATCH).columns
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in value_columns))
