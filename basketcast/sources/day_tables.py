"""Date-partitioned Parquet tables that any engine can read directly."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from basketcast.sources import files
from basketcast.sources.incremental import build_key_range_filter, create_sorted_writer
from basketcast.sources.workspace import resolve_output_dir

# Spark's partition name for null values.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def overwrite_partitions(
    df: DataFrame, path: str, partition_column: str, values: Sequence = ()
) -> DataFrame:
    """Overwrite the partitions present in ``df``.

    Spark stages the files and commits them only after every task has finished, so an interrupted
    write leaves the previous data visible. Dynamic overwrite skips partitions that receive no rows,
    so those are truncated explicitly: the ones listed in ``values``, or all if none are listed.
    Returns the listed partitions as stored, or the whole table if none are listed.
    """
    spark = df.sparkSession
    partition_dirs = [
        files.child(path, f"{partition_column}={value}") for value in values
    ]
    target_dirs = partition_dirs or [
        files.child(path, name)
        for name in files.list_dir(spark, path)
        if f"{partition_column}=" in name
    ]
    old_files = {
        directory: files.find_any_data_file(spark, directory)
        for directory in target_dirs
    }

    writer = df.write.partitionBy(partition_column).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite")

    if not target_dirs and not any(
        f"{partition_column}=" in name for name in files.list_dir(spark, path)
    ):
        # Write an empty partition, since readers cannot infer the schema of a table with no files.
        old_files[files.child(path, f"{partition_column}={HIVE_DEFAULT_PARTITION}")] = (
            None
        )
    for directory, old_file in old_files.items():
        is_stale = old_file is not None and files.exists(spark, old_file)
        if is_stale or not files.exists(spark, directory):
            df.drop(partition_column).limit(0).write.parquet(
                directory, mode="overwrite"
            )
    return _read_partitions(spark, path, df.schema, partition_dirs)


def append_new_rows(
    df: DataFrame, path: str, id_column: str, partition_column: str
) -> DataFrame:
    """Append the rows whose unique ID is not yet in the table, and return the whole table.

    Each file is committed atomically, so a retry after a failure appends exactly the missing rows.
    Only existing rows within the ID ranges of the incoming rows are read.
    """
    spark = df.sparkSession
    new_df = df
    if files.exists(spark, path):
        existing_df = _read_partitions(spark, path, df.schema).filter(
            build_key_range_filter(df, id_column)
        )
        new_df = df.join(existing_df, id_column, "left_anti")
    writer = create_sorted_writer(
        rebalance_for_write(new_df, partition_column), [partition_column, id_column]
    )
    writer.partitionBy(partition_column).parquet(path, mode="append")
    return _read_partitions(spark, path, df.schema)


def rebalance_for_write(df: DataFrame, partition_column: str) -> DataFrame:
    """Rebalance into a few evenly sized files per partition, splitting large ones across tasks."""
    return df.hint("rebalance", partition_column)


@dataclass(frozen=True)
class DayTable:
    """A table partitioned by the date in ``day_column``."""

    spark: SparkSession
    path: str
    day_column: str = "as_of"

    def read(
        self, days: Sequence[date] = (), schema: StructType | None = None
    ) -> DataFrame:
        """Read the whole table, or only the partitions for ``days``, which must exist.

        Pass ``schema`` to skip schema inference.
        """
        return _read_partitions(
            self.spark, self.path, schema, [self._folder(day) for day in days]
        )

    def read_day(self, day: date) -> DataFrame:
        """Read one day's partition, without the partition column."""
        return _read_partitions(self.spark, self._folder(day))

    def has_day(self, day: date) -> bool:
        """Return whether a partition has been written for ``day``, even an empty one."""
        return files.find_any_data_file(self.spark, self._folder(day)) is not None

    def replace_days(self, df: DataFrame, days: Sequence[date]) -> DataFrame:
        """Overwrite the partitions for ``days`` and read them back. Other days are unchanged."""
        return overwrite_partitions(df, self.path, self.day_column, days)

    def replace_day(self, df: DataFrame, day: date) -> DataFrame:
        """Overwrite one day with ``df``, which has no partition column, and read it back."""
        dated_df = df.withColumn(self.day_column, lit(day))
        return self.replace_days(dated_df, [day]).drop(self.day_column)

    def _folder(self, day: date) -> str:
        return files.child(self.path, f"{self.day_column}={day}")


def write_day_partition(
    df: DataFrame, output_dir: str | None, table_name: str, as_of: date
) -> DataFrame:
    """Write a job's output to the partition for its prediction date and read it back."""
    spark = df.sparkSession
    path = files.child(resolve_output_dir(spark, output_dir), table_name)
    return DayTable(spark, path).replace_day(df, as_of)


def _read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    partition_dirs: Sequence[str] = (),
) -> DataFrame:
    """Read a table, or only ``partition_dirs`` to avoid listing the other partitions' files."""
    reader = spark.read.option("basePath", path)
    if schema is None:
        return reader.parquet(*(partition_dirs or [path]))
    return (
        reader.schema(schema).parquet(*(partition_dirs or [path])).select(*schema.names)
    )
