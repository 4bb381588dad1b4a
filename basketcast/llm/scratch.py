"""Intermediate tables materialized in the shared directory, so they survive executor loss."""

import gc
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from basketcast.llm.batches import release_memory
from basketcast.sources.files import child, exists, temporary_folder
from basketcast.sources.workspace import get_shared_dir

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Materializer = Callable[[DataFrame], DataFrame]
Settings = dict[str, str | None]

# Threads may share a session, so contexts are reference-counted: the first to enter overrides the
# session's settings and the last to exit restores them.
_lock = threading.Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, Settings] = {}


def materialize_at(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table at ``path`` and read it back."""
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_or_materialize(
    spark: SparkSession, compute: Callable[[], DataFrame], path: str
) -> DataFrame:
    """Load the completed table at ``path``, or materialize ``compute()`` there if there is none.

    Partial output from an interrupted write is neither read nor deleted; the next attempt writes
    to ``<path>-2``, and so on. A table is complete once Spark has written its ``_SUCCESS`` marker.
    """
    for attempt in count(1):
        attempt_path = path if attempt == 1 else f"{path}-{attempt}"
        if exists(spark, child(attempt_path, "_SUCCESS")):
            return spark.read.parquet(attempt_path)
        if not exists(spark, attempt_path):
            return materialize_at(compute(), attempt_path)


def release_unused_resources(spark: SparkSession) -> None:
    """Release the plans, broadcasts and shuffles that are no longer referenced by any DataFrame.

    Spark frees these, on the driver and executors, only after both Python and the JVM have
    garbage-collected them, which may not happen before the next job runs out of memory.
    """
    gc.collect()
    spark._jvm.System.gc()
    release_memory()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as temporary tables.

    The tables are deleted on exit, so checkpoint anything that is needed afterwards.

    Inside the context, Spark deletes each step's shuffle files as soon as it finishes, so peak disk
    usage is that of the largest step rather than the sum. Automatic broadcast joins use only
    runtime (AQE) sizes, since a table's compressed size is a poor estimate of its size in memory.
    Arrow batches are kept small because the JVM and the Python worker each hold several off-heap
    copies of a batch.
    """
    with temporary_folder(
        spark, get_shared_dir(spark)
    ) as scratch_dir, _apply_scratch_settings(spark):
        yield lambda df: materialize_at(df, child(scratch_dir, uuid.uuid4().hex))


@contextmanager
def _apply_scratch_settings(spark: SparkSession) -> Iterator[None]:
    with _lock:
        if not _active_context_counts[spark]:
            _saved_settings[spark] = _swap_settings(spark, _scratch_settings(spark))
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                _swap_settings(spark, _saved_settings.pop(spark))


def _scratch_settings(spark: SparkSession) -> Settings:
    threshold = spark.conf.get(AQE_BROADCAST_THRESHOLD_KEY, None) or spark.conf.get(
        BROADCAST_THRESHOLD_KEY
    )
    return {
        SHUFFLE_CLEANUP_KEY: "true",
        AQE_BROADCAST_THRESHOLD_KEY: threshold,
        BROADCAST_THRESHOLD_KEY: "-1",
        ARROW_BATCH_BYTES_KEY: "5m",
    }


def _swap_settings(spark: SparkSession, settings: Settings) -> Settings:
    """Apply ``settings`` and return the previous values. A value of None means unset."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
    return previous
