"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory that also holds
``labels`` and ``benchmark``. All stages but the last preserve their input columns. Null and empty
texts pass through every stage and are packed as a single end token, texts are evaluated and packed
without truncation, null IDs sort last, and empty input produces empty output.
"""

from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from basketcast.llm.corpus import read_table, read_texts
from basketcast.llm.decontamination import drop_contaminated
from basketcast.llm.jaccard_join import drop_near_duplicates
from basketcast.llm.line_dedup import deduplicate_lines
from basketcast.llm.queries import TOXICITY_THRESHOLD, packing_layout, toxicity_model
from basketcast.llm.scratch import (
    release_unused_resources,
    materialize_at,
    load_or_materialize,
)
from basketcast.llm.toxicity import drop_toxic
from basketcast.sources.files import child
from basketcast.sources.workspace import resolve_output_dir

# A document that retains less than this fraction of its characters is effectively a near duplicate.
LEAST_SHARE_LEFT = 0.25

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_memory_cleanup(stage: Stage) -> Stage:
    """Release unused resources before a stage runs, so memory does not accumulate across stages."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_unused_resources(spark)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_memory_cleanup
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    A score equal to the threshold counts as toxic. Duplicate rows are all kept or all dropped.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


@_with_memory_cleanup
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines similar to an earlier line, and drop documents left with too little text.

    A near duplicate loses most of its lines here, so the next stage could not detect the remainder.
    Lines are ordered by document ID, then by position. Rows with the same ID and text get the same
    edits and are not deduplicated against each other.
    """
    deduplicated_df = deduplicate_lines(
        docs.select(struct("*").alias("doc"), "doc_id", "text")
    )
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        updated_n_chars = when(col("n_removed") > 0, text_length).otherwise(
            col("doc.n_chars")
        )
        doc = doc.withField("n_chars", updated_n_chars)
    is_mostly_removed = length("text") < LEAST_SHARE_LEFT * length("doc.text")
    should_drop = (col("n_removed") > 0) & (
        is_mostly_removed | (col("n_removed") == col("n_lines"))
    )
    return deduplicated_df.filter(~should_drop).select(doc.alias("doc")).select("doc.*")


@_with_memory_cleanup
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate group, and deduplicate identical rows."""
    return drop_near_duplicates(docs)


@_with_memory_cleanup
def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    Shorter items must match in full. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@_with_memory_cleanup
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every remaining document to a sequence of at most 2,048 tokens.

    Duplicate rows are packed separately. Ties between sequences go to the one opened first.
    """
    return packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each result is written as Parquet under its stage's name and read back for the next stage.
    Without an ``output_dir``, results go to a new directory under ``spark.checkpoint.dir``.

    A directory with existing results is rejected unless ``resume`` is set, in which case completed
    stages are skipped. The caller must ensure that those results came from the same input.
    """
    output_path = resolve_output_dir(spark, output_dir)
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        run_stage = partial(stage, spark, docs, sf_dir)
        stage_path = child(output_path, name)
        docs = (
            load_or_materialize(spark, run_stage, stage_path)
            if resume
            else materialize_at(run_stage(), stage_path)
        )
    return docs
