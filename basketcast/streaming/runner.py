"""Helpers for reading the behaviour log as a stream and running micro-batch queries."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from basketcast.operators.events import filter_valid_events
from basketcast.session import STATE_STORE_DEFAULTS, apply_defaults
from basketcast.sources.files import child
from basketcast.sources.inputs import BEHAVIOR_LOG


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    With an ``interval``, such as ``"1 minute"``, the job polls for new files until it is stopped.
    Without one it exits once it has caught up. A backlog is processed in batches of
    ``bytes_per_batch``, or of ``files_per_batch`` if set, so an interruption loses little work.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    bytes_per_batch: int = 32 * 2**30


def stream_events(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    """Stream the valid rows of the behaviour log using its declared schema."""
    BEHAVIOR_LOG.check(spark.read.parquet(BEHAVIOR_LOG.path(data_dir)).schema)
    reader = configure_file_reader(spark.readStream.schema(BEHAVIOR_LOG.schema), pace)
    return filter_valid_events(
        reader.parquet(_as_glob_pattern(BEHAVIOR_LOG.path(data_dir)))
    )


def configure_file_reader(reader: DataStreamReader, pace: Pace) -> DataStreamReader:
    """Configure a reader to ingest every file under its path once, rate-limited by ``pace``."""
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = reader.option("recursiveFileLookup", True).option("maxFileAge", "36500d")
    if pace.files_per_batch:
        return reader.option("maxFilesPerTrigger", pace.files_per_batch)
    return reader.option("maxBytesPerTrigger", pace.bytes_per_batch)


def run(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output_dir: str,
    checkpoint_name: str,
    pace: Pace,
) -> None:
    """Run the query, passing each micro-batch's new or updated rows and ID to ``process_batch``."""
    apply_defaults(stream_df.sparkSession, STATE_STORE_DEFAULTS)
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .option(
            "checkpointLocation",
            child(output_dir, "stream_checkpoints", checkpoint_name),
        )
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _as_glob_pattern(path: str) -> str:
    """Convert a path to a glob; file streams reject a single file's path but accept a pattern."""
    return re.sub(r"(.)\Z", r"[\1]", path)
