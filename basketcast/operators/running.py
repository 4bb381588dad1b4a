"""Running aggregates over ordered groups that may be too large for one task.

Rows are range-partitioned into evenly sized partitions, regardless of group boundaries. Each
partition is processed independently, and a group that spans several receives a carry-over from its
preceding partitions. ``order`` must be unique within each group. The partitioned data is
checkpointed, so these functions trigger Spark jobs when called.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from basketcast.domain import Keys
from basketcast.sources.workspace import materialize

SortOrder = Sequence[str | Column]


def with_running_sums(
    df: DataFrame, keys: Keys, order: SortOrder, **amounts: Column
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``amounts``."""
    partitioned = _range_partition(df, keys, order)
    amounts = {name: coalesce(amount, lit(0)) for name, amount in amounts.items()}
    with_carry = _with_carry_over(
        partitioned,
        keys,
        per_slice={name: F.sum(amount) for name, amount in amounts.items()},
        over_slices={name: F.sum(name) for name in amounts},
    )
    running_window = _partition_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = [
        (F.sum(amount).over(running_window) + coalesce(f"_carry.{name}", lit(0))).alias(
            name
        )
        for name, amount in amounts.items()
    ]
    return with_carry.select(*df.columns, *running_sums)


def with_previous_values(
    df: DataFrame, keys: Keys, order: SortOrder, **values: Column
) -> DataFrame:
    """Add the last non-null value from the group's preceding rows for each entry in ``values``."""
    partitioned = _range_partition(df, keys, order)
    with_carry = _with_carry_over(
        partitioned,
        keys,
        per_slice={
            name: max_by(value, when(value.isNotNull(), col("_position")))
            for name, value in values.items()
        },
        over_slices={name: last(name, ignorenulls=True) for name in values},
    )
    preceding_window = _partition_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_values = [
        coalesce(
            last(value, ignorenulls=True).over(preceding_window), f"_carry.{name}"
        ).alias(name)
        for name, value in values.items()
    ]
    return with_carry.select(*df.columns, *previous_values)


def top_n_per_group(
    df: DataFrame, keys: Keys, order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Up to ``windowGroupLimitThreshold``, Spark also applies the limit before the shuffle, so each
    task emits at most ``n`` rows even for a huge group. Above it, rows are numbered with a
    range-partitioned running sum.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rank_window = Window.partitionBy(*keys).orderBy(*order)
        ranked = df.withColumn(rank_col, row_number().over(rank_window))
    else:
        ranked = with_running_sums(df, keys, order, **{rank_col: lit(1)})
    return ranked.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def _range_partition(df: DataFrame, keys: Keys, order: SortOrder) -> DataFrame:
    """Sort the rows and add their partition id and position.

    Spark picks range boundaries by sampling, so the result must be materialized before reuse.
    """
    index_columns = {
        "_slice": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*keys, *order).withColumns(index_columns))


def _partition_window(keys: Keys) -> WindowSpec:
    return Window.partitionBy("_slice", *keys).orderBy("_position")


def _with_carry_over(
    partitioned: DataFrame,
    keys: Keys,
    per_slice: dict[str, Column],
    over_slices: dict[str, Column],
) -> DataFrame:
    """Add ``_carry``, the aggregates of each row's group over its preceding range partitions.

    The result has one task per range partition.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = struct(
        *(agg.over(preceding_window).alias(name) for name, agg in over_slices.items())
    )
    # Only a partition's first and last groups can span partitions, so the others are skipped.
    key_hash = F.hash(lit(0), *keys)
    boundaries = partitioned.groupBy(col("_slice").alias("_of")).agg(
        min_by(key_hash, "_position").alias("_first"),
        max_by(key_hash, "_position").alias("_last"),
    )
    is_boundary_group = (col("_slice") == col("_of")) & key_hash.isin(
        col("_first"), col("_last")
    )
    carry_overs = (
        partitioned.join(broadcast(boundaries), is_boundary_group, "left_semi")
        .groupBy(*keys, "_slice")
        .agg(*(agg.alias(name) for name, agg in per_slice.items()))
        .select(
            col("_slice").alias("_into"),
            struct(*keys).alias("_group"),
            when(count("*").over(preceding_window) > 0, carry).alias("_carry"),
        )
        .filter(col("_carry").isNotNull())
    )
    # Only a partition's first group can start earlier, so at most one row per partition is broadcast.
    join_condition = (col("_slice") == col("_into")) & (struct(*keys) == col("_group"))
    with_carry = partitioned.join(broadcast(carry_overs), join_condition, "left")
    # Repartition by id: the window's hash partitioning could put several range partitions in one task.
    return with_carry.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 1), col("_slice")
    )
