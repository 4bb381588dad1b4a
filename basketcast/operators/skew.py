"""Skew-resistant joins and group totals.

A crawler, a best seller or a large brand can account for a third of all rows. Aggregations handle
this through partial aggregation before the shuffle, but a window or shuffle join sends every row
of a hot key to one task. Adaptive query execution is not a reliable fix, because it does not split
a skewed join whose other side is an aggregate on the same key.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from basketcast.domain import Keys
from basketcast.sources.workspace import materialize

# Skew is measured per hash bucket of keys. This caps both the bucket counts and the broadcast list
# of hot buckets at this many rows of two integers, regardless of key cardinality.
KEY_BUCKETS = 2**16
# The target shard size is 1 / SHARDS of all rows, and at least MIN_SHARD_ROWS. Replicating a hot
# bucket's lookup rows once per shard therefore grows the lookup side by at most SHARDS rows plus 25%.
SHARDS = 2**14
MIN_SHARD_ROWS = 1_000
SHARD = "_shard"

# Target rows per partition. Their groups fit in task memory, even with dozens of aggregates each.
PORTION_ROWS = 500_000

EXACT_TYPES = ("bigint", "int", "string", "date", "timestamp_ntz")

# In-memory size of one field in a row. Strings take their own length in addition.
FIELD_BYTES = 8
BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
# A table estimated at up to this multiple of the broadcast threshold is cheap enough to scan in full.
CHEAP_TO_MEASURE = 100


def can_broadcast(table: DataFrame) -> bool:
    """Return whether the in-memory size of ``table`` is within Spark's broadcast threshold.

    Spark's own estimate is based on compressed file size, which greatly understates long repeated
    strings. Measuring takes one scan, which stops early for a large table once it has more rows
    than could fit. Tables with nested columns are never broadcast.
    """
    amount, unit = re.match(
        r"(-?\d+)(\w?)", table.sparkSession.conf.get(BROADCAST_LIMIT)
    ).groups()
    limit_bytes = int(amount) * 1024 ** "bkmgtp".index(unit.lower() or "b")
    if limit_bytes <= 0 or any("<" in dtype for _, dtype in table.dtypes):
        return False
    varlen_cols = [
        name for name, dtype in table.dtypes if dtype.startswith(("string", "binary"))
    ]
    row_bytes = (1 + len(table.columns) + len(varlen_cols)) * FIELD_BYTES
    is_estimate_large = _estimate_size_bytes(table) > CHEAP_TO_MEASURE * limit_bytes
    if is_estimate_large and table.select().offset(limit_bytes // row_bytes).take(1):
        return False
    row_count, *varlen_bytes = table.agg(
        count("*"), *(F.sum(octet_length(c)) for c in varlen_cols)
    ).first()
    return (
        row_count * row_bytes + sum(size or 0 for size in varlen_bytes) <= limit_bytes
    )


def balanced_join(
    df: DataFrame,
    table: DataFrame,
    keys: Keys,
    how: str = "left",
    census: DataFrame | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup ``table`` with one row per key.

    Uses a broadcast join if ``can_broadcast`` allows it, and ``salted_join`` otherwise. The table
    is read twice in both cases, so materialize it first if it is expensive to compute.
    """
    _validate_join(df, table, keys, how)
    if can_broadcast(table):
        return df.join(broadcast(table), list(keys), how)
    return salted_join(df, table, keys, how, census, weight)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Keys,
    how: str = "left",
    census: DataFrame | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Join ``df`` to ``table`` after applying ``salt_hot_keys``. The table is never broadcast."""
    _validate_join(df, table, keys, how)
    salted, replicated = salt_hot_keys(df, table, keys, census, weight)
    return salted.join(replicated, [*keys, SHARD], how).drop(SHARD)


def shuffle_hash_join(
    df: DataFrame,
    table: DataFrame,
    keys: Keys,
    how: str = "left",
    weight: Column | None = None,
) -> DataFrame:
    """Join ``df`` to a materialized ``table`` of a few numeric columns per key, sorting neither side.

    Each task holds its partition of the table in memory, so partitions are limited to about
    ``PORTION_ROWS`` rows. If the keys may be skewed, pass the table's row count column as ``weight``.
    """
    _validate_join(df, table, keys, how)
    if can_broadcast(table):
        return df.join(broadcast(table), list(keys), how)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(estimate_partition_count(table), shuffle_partitions)
    if weight is None:
        join_keys, sides = list(keys), (df, table.hint("shuffle_hash"))
    else:
        join_keys, sides = [*keys, SHARD], salt_hot_keys(
            df, table, keys, table, weight, "shuffle_hash"
        )
    df, table = (side.repartition(num_partitions, *join_keys) for side in sides)
    return df.join(table, join_keys, how).drop(SHARD)


def salt_hot_keys(
    df: DataFrame,
    table: DataFrame,
    keys: Keys,
    census: DataFrame | None = None,
    weight: Column | None = None,
    join_hint: str = "merge",
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys in ``df`` with a ``SHARD`` column and replicate matching ``table`` rows per shard.

    Hot keys are detected by counting ``df``. If a cheaper DataFrame has the same key distribution,
    pass it as ``census``, along with a ``weight`` if each of its rows represents multiple rows.
    """
    bucket = xxhash64(*keys).bitwiseAND(KEY_BUCKETS - 1)
    hot_buckets = broadcast(
        _find_hot_buckets(df if census is None else census, bucket, weight)
    )
    num_shards = coalesce("_shards", lit(1))

    def with_shard(side: DataFrame, shard: Column) -> DataFrame:
        with_shard_count = side.withColumn("_bucket", bucket).join(
            hot_buckets, "_bucket", "left"
        )
        return with_shard_count.select(*side.columns, shard.alias(SHARD))

    salt = pmod(_deterministic_row_hash(df), num_shards)
    all_shards = explode(sequence(lit(0), num_shards - 1))
    # Without the hint, Spark might still broadcast the table based on its compressed size.
    return with_shard(df, salt), with_shard(table, all_shards).hint(join_hint)


def with_totals(
    df: DataFrame, keys: Keys, *aggregates: Column, source: DataFrame | None = None
) -> DataFrame:
    """Add per-key aggregates to each row, as a skew-resistant alternative to a window.

    When chaining calls for different keys, pass the materialized DataFrame that the aggregates are
    computed from as ``source``, so that later calls do not recompute the earlier joins.
    """
    if source is None:
        df = source = materialize(df)
    key_totals = materialize(
        source.groupBy(*keys).agg(count("*").alias("_rows"), *aggregates)
    )
    return balanced_join(
        df, key_totals.drop("_rows"), keys, census=key_totals, weight=col("_rows")
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, where Spark would use too few tasks based on the input size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_by_row_count(df: DataFrame, keys: Keys, copies: int = 1) -> DataFrame:
    """Repartition by ``keys`` into partitions of bounded size for a high-cardinality aggregation.

    Spark sizes partitions by compressed bytes, which is a poor predictor of aggregation memory.
    This uses the row count instead, multiplied by the downstream fan-out factor ``copies``.
    """
    return df.repartition(estimate_partition_count(df, copies), *keys)


def estimate_partition_count(df: DataFrame, copies: int = 1) -> int:
    """Return a partition count for at most about ``PORTION_ROWS`` rows each, and at least one per core."""
    min_partitions = df.count() * copies // PORTION_ROWS + 1
    return max(min_partitions, df.sparkSession.sparkContext.defaultParallelism)


def _estimate_size_bytes(table: DataFrame) -> int:
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _validate_join(df: DataFrame, table: DataFrame, keys: Keys, how: str) -> None:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of the table's rows")
    if any(df.schema[key].dataType != table.schema[key].dataType for key in keys):
        raise TypeError(f"the keys {keys} must have the same types on both sides")


def _find_hot_buckets(
    census: DataFrame, bucket: Column, weight: Column | None
) -> DataFrame:
    """Return the buckets that need more than one shard, with their shard counts."""
    row_count = count("*") if weight is None else F.sum(weight)
    bucket_counts = census.groupBy(bucket.alias("_bucket")).agg(
        row_count.alias("_load")
    )
    target_shard_rows = bucket_counts.agg(F.sum("_load") / SHARDS).scalar()
    num_shards = ceil(
        col("_load") / greatest(target_shard_rows, lit(MIN_SHARD_ROWS))
    ).cast("int")
    return bucket_counts.select("_bucket", num_shards.alias("_shards")).filter(
        col("_shards") > 1
    )


def _deterministic_row_hash(df: DataFrame) -> Column:
    """Return a row hash that is stable across task retries, such as after an executor is lost.

    Otherwise a retry would send rows to different shards, duplicating some and losing others. This
    rules out random numbers and floating-point sums, whose rounding depends on row order. The
    partition id is safe to include, and spreads even identical rows across shards.
    """
    exact_cols = [name for name, dtype in df.dtypes if dtype in EXACT_TYPES]
    return F.hash(*exact_cols, spark_partition_id())
