"""Date-partitioned tables registered in the Spark catalogue and bucketed for repeated joins.

All tables in a store are bucketed and sorted by key, with the same bucket count. Tables with the
same key can be joined without a shuffle; against other data, only the other side is shuffled.
"""

import hashlib
import json
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from basketcast.domain import Keys
from basketcast.sources import files
from basketcast.sources.inputs import InputError
from basketcast.sources.literals import create_small_dataframe


class TableStore:
    """A directory of tables exposed as a ``database`` in the session catalogue.

    Table definitions are stored alongside the data, so a table missing from the session catalogue
    is registered on first use. The default database name is derived from the directory path.
    ``buckets`` only applies to a new store, and defaults to the number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        database: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = files.qualify_path(spark, store_dir)
        path_hash = hashlib.sha256(self.folder.encode()).hexdigest()
        self.database = _quote_identifier(database or f"features_{path_hash[:12]}")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_literal(self.folder)}"
        )
        location = unquote(spark.catalog.getDatabase(self.database).locationUri)
        if files.qualify_path(spark, location) != self.folder:
            raise InputError(
                f"the database {self.database} lies in {location}, not in {store_dir}"
            )

        stored_bucket_counts = files.list_partition_numbers(
            spark, self._path("definitions"), "buckets"
        )
        if stored_bucket_counts and buckets not in (None, *stored_bucket_counts):
            raise InputError(
                f"the tables in {store_dir} have {stored_bucket_counts[0]} buckets, not {buckets}"
            )
        default_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.buckets = max(stored_bucket_counts, default=default_buckets)

    def name_of(self, table: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{self.database}.{_quote_identifier(table)}"

    def replace_day(
        self, table: str, df: DataFrame, keys: Keys, as_of: date
    ) -> DataFrame:
        """Overwrite one day's partition, bucketed by the first key and sorted by all ``keys``.

        Other partitions are unchanged, and an interrupted write leaves the previous data visible.
        """
        if not files.exists(
            self.spark, files.child(self._definition(table), files.SUCCESS_MARKER)
        ):
            definition = [(df.schema.toNullable().json(), list(keys))]
            definition_df = create_small_dataframe(
                self.spark, definition, "columns string, keys array<string>"
            )
            definition_df.write.parquet(self._definition(table), mode="append")
        full_name = self._declared(table)
        partition_dir = self._path(table, f"as_of={as_of}")
        old_file = files.find_any_data_file(self.spark, partition_dir)

        # Use one task per bucket so that each bucket is written as a single sorted file.
        dated_df = df.repartition(self.buckets, keys[0]).withColumn("as_of", lit(as_of))
        dated_df.select(*self.spark.table(full_name).columns).write.insertInto(
            full_name, overwrite=True
        )
        if files.find_any_data_file(self.spark, partition_dir) == old_file:
            # Dynamic overwrite skips partitions with no rows, so use a static partition spec.
            statement = f"INSERT OVERWRITE {full_name} PARTITION (as_of = '{as_of}') TABLE {{nothing}}"
            self.spark.sql(statement, nothing=df.limit(0))
            files.touch(self.spark, files.child(partition_dir, files.SUCCESS_MARKER))
        return self.read_day(table, as_of)

    def read_day(self, table: str, as_of: date) -> DataFrame:
        """Read one day's partition, raising ``InputError`` if it was never written."""
        if not files.exists(self.spark, self._path(table, f"as_of={as_of}")):
            raise InputError(f"{self.folder} holds no {table} for {as_of}")
        full_name = self._declared(table)
        # Another application may have written the partition since the table was registered here.
        self.spark.sql(
            f"ALTER TABLE {full_name} ADD IF NOT EXISTS PARTITION (as_of = '{as_of}')"
        )
        return self.spark.table(full_name).filter(col("as_of") == as_of).drop("as_of")

    def _declared(self, table: str) -> str:
        full_name = self.name_of(table)
        if not self.spark.catalog.tableExists(full_name):
            schema_json, keys = self.spark.read.parquet(self._definition(table)).first()
            schema, keys = StructType.fromJson(json.loads(schema_json)), [
                _quote_identifier(key) for key in keys
            ]
            self.spark.sql(f"""
                CREATE TABLE IF NOT EXISTS {full_name} ({schema.toDDL()}, as_of date)
                USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (as_of)
                CLUSTERED BY ({keys[0]}) SORTED BY ({", ".join(keys)}) INTO {self.buckets} BUCKETS
                LOCATION {_quote_literal(self._path(table))}""")
            if files.exists(self.spark, self._path(table)):
                self.spark.catalog.recoverPartitions(full_name)
        return full_name

    def _definition(self, table: str) -> str:
        return self._path("definitions", f"buckets={self.buckets}", table)

    def _path(self, *names: str) -> str:
        return files.child(self.folder, *names)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
