"""CSV import and export of the behaviour log and item catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct
from pyspark.sql.types import DateType

from basketcast.functions.clock import event_day
from basketcast.operators.catalog import attach_catalog
from basketcast.plans.reading import read_catalog
from basketcast.sources import csv_files, files
from basketcast.sources.batches import get_batch_path, read_batches, write_batch
from basketcast.sources.csv_files import ACCEPTED
from basketcast.sources.day_tables import rebalance_for_write, overwrite_partitions
from basketcast.sources.inputs import BEHAVIOR_LOG, ITEM_CATALOG
from basketcast.sources.workspace import materialize, resolve_output_dir
from basketcast.streaming.runner import Pace, configure_file_reader, run

QUARANTINE = "csv_quarantine"
LOADED_SCHEMA = BEHAVIOR_LOG.schema.add("file_day", DateType())
REJECTED_SCHEMA = "event_id bigint, file_day date, reason string"


def export_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full log and catalogue as compressed CSV, and return log record counts per day.

    Files are written to a new ``csv`` directory that ``load_csv_files`` can read. An existing export
    is never overwritten. The counts are computed by reading the files back.
    """
    export_dir = files.child(resolve_output_dir(spark, output_dir), "csv")
    csv_files.write_log(
        BEHAVIOR_LOG.read(spark, data_dir).select(*BEHAVIOR_LOG.columns), export_dir
    )
    csv_files.write_catalog(read_catalog(spark, data_dir), export_dir)
    raw_lines = spark.read.text(
        csv_files.get_table_glob(BEHAVIOR_LOG, export_dir), recursiveFileLookup=True
    )
    loadable_count = count_if(col("verdict") == ACCEPTED).alias("loadable")
    by_day = csv_files.validate_log(csv_files.with_file_metadata(raw_lines)).groupBy(
        "file_day"
    )
    return by_day.agg(count("*").alias("records"), loadable_count)


EXPORT_CSV_FILES_SQL = """
SELECT received_at::DATE AS file_day, count(*) AS records,
       count(ts) FILTER (user_id IS NOT NULL AND item_id IS NOT NULL
                         AND behavior BETWEEN 1 AND 4) AS loadable
FROM behavior_log GROUP BY file_day"""


def load_csv_files(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest log and catalogue CSV files, quarantining invalid records.

    The output directory can be used as the ``data_dir`` of other jobs. Rejected records are written
    to its ``csv_quarantine`` with their raw text, file name and reason. Each log file is loaded
    exactly once, across reruns and restarts. The catalogue is overwritten from the current catalogue
    files, or left unchanged if there are none.

    Returns every log record loaded so far with its ``verdict`` and, if it was accepted, its values
    and the item's category and brand.
    """
    output = resolve_output_dir(spark, output_dir)
    log_path = BEHAVIOR_LOG.path(output)
    quarantine_path = files.child(output, QUARANTINE, BEHAVIOR_LOG.name)
    _load_catalog(spark, csv_dir, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = csv_files.validate_log(batch_df)
        write_batch(
            _select_rejected_records(validated, "event_id", "file_day"),
            quarantine_path,
            batch_id,
        )
        accepted = validated.filter(col("verdict") == ACCEPTED)
        events = accepted.select(
            *BEHAVIOR_LOG.columns, "file_day", event_day().alias("event_day")
        )
        overwrite_partitions(
            rebalance_for_write(events, "event_day"),
            get_batch_path(log_path, batch_id),
            "event_day",
        )

    raw_stream = configure_file_reader(spark.readStream, pace).text(
        csv_files.get_table_glob(BEHAVIOR_LOG, csv_dir)
    )
    run(
        csv_files.with_file_metadata(raw_stream),
        process_batch,
        output,
        "csv_files",
        pace,
    )

    events = read_batches(spark, log_path, LOADED_SCHEMA).withColumn(
        "verdict", lit(ACCEPTED)
    )
    rejected = read_batches(spark, quarantine_path, REJECTED_SCHEMA).withColumnRenamed(
        "reason", "verdict"
    )
    value_cols = [*BEHAVIOR_LOG.schema.names[1:], "category_id", "brand_id"]
    return (
        attach_catalog(events, read_catalog(spark, output))
        .unionByName(rejected, allowMissingColumns=True)
        .select("event_id", "file_day", "verdict", *value_cols)
    )


def _load_catalog(spark: SparkSession, csv_dir: str, output: str) -> None:
    """Load the catalogue, keeping one record per item from its last file by name and quarantining the rest."""
    path = ITEM_CATALOG.path(output)
    if not any(
        name.startswith(ITEM_CATALOG.name) for name in files.list_dir(spark, csv_dir)
    ):
        spark.createDataFrame([], ITEM_CATALOG.schema).write.parquet(
            path, mode="ignore"
        )
        return

    validated = csv_files.validate_catalog(spark, csv_dir)
    deduplicated, duplicates = _deduplicate_items(
        validated.filter(col("verdict") == ACCEPTED)
    )
    rejected = _select_rejected_records(
        validated.unionByName(duplicates.withColumn("verdict", lit("repeated_item")))
    )
    rejected.write.parquet(
        files.child(output, QUARANTINE, ITEM_CATALOG.name), mode="overwrite"
    )
    deduplicated.select(*ITEM_CATALOG.columns).write.parquet(path, mode="overwrite")


def _deduplicate_items(accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each item's last record and the duplicates. If there are none, only ids are shuffled."""
    duplicate_ids = accepted.groupBy("item_id").count().filter(col("count") > 1)
    if duplicate_ids.count() == 0:
        return accepted, accepted.limit(0)
    last_record = F.max(
        struct("file_name", "record", "category_id", "brand_id", "verdict")
    )
    deduplicated = (
        accepted.groupBy("item_id")
        .agg(last_record.alias("last"))
        .select("item_id", "last.*")
    )
    deduplicated = materialize(deduplicated.select(*accepted.columns))
    return deduplicated, accepted.exceptAll(deduplicated)


def _select_rejected_records(validated: DataFrame, *extra_cols: str) -> DataFrame:
    rejected = validated.filter(col("verdict") != ACCEPTED)
    return rejected.select(
        *extra_cols, "file_name", col("verdict").alias("reason"), "record"
    )
