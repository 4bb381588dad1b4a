"""The shared directory for checkpoints and default job output."""

import gc
import logging
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from basketcast.session import apply_defaults, is_local_session
from basketcast.sources.files import child, temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DISK_SAVING_DEFAULTS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Larger splits of zstd files hold more rows than a task can aggregate without spilling.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Codegen for wide tables can produce methods above this size, which the JVM never JIT-compiles.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

MaterializeFn = Callable[..., DataFrame]

logger = logging.getLogger(__name__)

# Threads may share a session. The first context to enter applies the settings, and the last to exit
# unsets them.
_lock = threading.Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_applied_settings: dict[SparkSession, list[str]] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local_session(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="basketcast-"))
    return configured_dir or sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function that writes temporary Parquet tables, which are deleted on exit.

    The function takes a DataFrame and optional partition columns, writes it to the shared directory
    and reads it back. The result is much smaller than a checkpoint, and supports column and
    partition pruning.
    """
    with temporary_folder(spark, get_shared_dir(spark)) as temp_dir:

        def write_temp_table(rows: DataFrame, *partition_columns: str) -> DataFrame:
            path = child(temp_dir, uuid.uuid4().hex)
            rows.write.parquet(
                path, partitionBy=list(partition_columns), compression="zstd"
            )
            return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

        yield write_temp_table


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Limit shuffle disk usage to that of the largest query in the block, not the sum of all.

    By default, Spark keeps shuffle files and checkpoints until they are garbage collected. Here,
    shuffle files are deleted after each query, and GC is triggered on exit so that unused
    checkpoints can be cleaned up. ``DISK_SAVING_DEFAULTS`` never override the caller's settings.
    """
    with _lock:
        if not _active_context_counts[spark]:
            _applied_settings[spark] = [
                key for key in DISK_SAVING_DEFAULTS if spark.conf.get(key, None) is None
            ]
            apply_defaults(spark, DISK_SAVING_DEFAULTS)
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                for key in _applied_settings.pop(spark):
                    spark.conf.unset(key)
    gc.collect()
    spark._jvm.System.gc()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    if output_dir is not None:
        return str(output_dir)
    run_dir = child(get_shared_dir(spark), f"run-{uuid.uuid4().hex}")
    logger.info("no output folder was given; writing to %s", run_dir)
    return run_dir
