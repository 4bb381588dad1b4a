"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage that Spark can write to.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Empty marker file that Spark creates once a directory is fully written.
SUCCESS_MARKER = "_SUCCESS"


def child(directory: str, *names: str) -> str:
    """Join path segments onto ``directory``, which may be a URI."""
    return "/".join([str(directory).rstrip("/"), *names])


def uri_to_path(uri: str) -> str:
    """Convert a URI from ``DataFrame.inputFiles`` to a glob-escaped path for Spark readers."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", unquote(uri))


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_partition_numbers(
    spark: SparkSession, directory: str, column: str
) -> list[int]:
    """Return the numbers of a directory's ``<column>=<number>`` partitions in ascending order."""
    matches = (
        re.fullmatch(rf"{column}=(\d+)", name) for name in list_dir(spark, directory)
    )
    return sorted(int(match[1]) for match in matches if match)


def get_last_complete_partition(
    spark: SparkSession, directory: str, column: str
) -> int | None:
    """Return the highest partition number that has a success marker, if any."""
    numbers = reversed(list_partition_numbers(spark, directory, column))
    complete = (
        n
        for n in numbers
        if exists(spark, child(directory, f"{column}={n}", SUCCESS_MARKER))
    )
    return next(complete, None)


def find_any_data_file(spark: SparkSession, directory: str) -> str | None:
    """Return the path of one data file in a directory, if any, without a full listing."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return None
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        name = statuses.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return child(directory, name)
    return None


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it on exit."""
    temp_dir = child(parent, f"scratch-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)
