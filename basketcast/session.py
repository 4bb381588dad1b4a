"""SparkSession creation and default configuration for basketcast jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings that Spark only reads at start-up.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Beyond 2,000 partitions Spark averages block sizes, which hides skew from adaptive execution.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording a Python call site for every expression slows the building of wide feature tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Multi-step jobs generate more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Tasks are short in local mode, so zeroing large memory pages and resolving every generated class
# through a per-session class loader would take up much of their runtime.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Use RocksDB: streaming queries keep one state row per user-item pair, far more than fits on the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

SQL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **STATE_STORE_DEFAULTS,
}

MAX_PARALLEL_JOBS = 4

Item = TypeVar("Item")
Result = TypeVar("Result")


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return _is_local_master(spark.sparkContext.master)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("basketcast")
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if _is_local_master(master) else {}
        )
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()

    defaults = dict(SQL_DEFAULTS)
    if is_local_session(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    apply_defaults(spark, defaults)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply defaults for config keys not already set by the cluster or the caller."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to independent items in a thread pool and return the results in input order.

    Useful for work such as model fitting, whose short sequential jobs leave executors idle.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        # Each call needs its own copy of this thread's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def _is_local_master(master: str) -> bool:
    return master.partition("[")[0] == "local"
