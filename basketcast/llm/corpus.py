"""Helpers for reading corpus tables, keying documents and joining results back to them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from basketcast.sources.files import child, get_size_bytes

# IDs may be null or duplicated, so documents use a composite key of ID and text hash.
DOC_KEY = ("doc_id", "text_hash")
MAX_DOC_ID = 2**63 - 1
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPLIT_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(child(data_dir, f"{name}.parquet"))


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table, repartitioning it across all cores if it has only a few small files."""
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if len(files) < num_cores and all(
        get_size_bytes(spark, file) < SPLIT_BYTES for file in files
    ):
        return df.repartition(num_cores)
    return df


def select_keyed_docs(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text_hash``, ``text`` and any ``extra_cols``."""
    return docs.select(*_key_columns(), text_column().alias("text"), *extra_cols)


def text_column() -> Column:
    """Return ``text`` cast to string, which also handles an all-null ``NullType`` column."""
    return col("text").cast("string")


def doc_id_sort_key() -> Column:
    """Return a sort key for ``doc_id`` that orders nulls last."""
    return coalesce("doc_id", lit(MAX_DOC_ID))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``crc32(string(doc_id)) % num_folds`` equals ``fold``. False for a null ID."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. A null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    A plain column is not enough: the optimizer may inline it into a lambda, where it would be
    re-evaluated for every array element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def count_span_words(spans: Column | str) -> Column:
    """Count the words in an array of disjoint ``(start, end)`` spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def join_results(
    docs: DataFrame, results: DataFrame, how: str
) -> tuple[DataFrame, Column]:
    """Join documents to results on ``DOC_KEY`` without column name collisions.

    Returns the joined DataFrame and the struct column that holds each row's result.
    """
    result_name = unique_column_name(docs, "result")
    doc_id, text_hash = _key_columns()
    result = col(result_name)
    join_condition = doc_id.eqNullSafe(result.doc_id) & (text_hash == result.text_hash)
    return (
        docs.join(results.select(struct("*").alias(result_name)), join_condition, how),
        result,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _key_columns() -> tuple[Column, Column]:
    doc_id = col("doc_id").cast("long")
    return doc_id.alias("doc_id"), xxhash64(text_column()).alias("text_hash")
