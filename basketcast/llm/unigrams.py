"""Baseline unigram language model with add-one smoothing, fitted on the full training corpus."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
)

from basketcast.llm.arrays import make_list_array
from basketcast.llm.batches import (
    Columns,
    collect_arrays,
    count_keys,
    with_computed_columns,
)
from basketcast.llm.corpus import text_column
from basketcast.llm.scratch import scratch_tables
from basketcast.llm.words import TokenizedTexts, split_words
from basketcast.operators.skew import salted_join
from basketcast.sources.workspace import materialize


def unigram_scores(
    docs: DataFrame, train_docs: DataFrame, head_slots: int = 2**20
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    Texts are split on ASCII whitespace, with A-Z lowercased, and words are compared by 64-bit hash.
    One EOS token is appended to each text, so a null or empty text has only that token.
    ``base_score`` sums ``log10((count + 1) / (train_tokens + distinct tokens + 1))`` over all tokens.

    The most frequent word in each of ``head_slots`` hash slots is broadcast. All other words are
    joined to the full counts table, so the vocabulary size is not limited.
    """

    def hash_words(batch: pa.RecordBatch) -> np.ndarray:
        return _tokenize(batch["text"]).hashes()

    with scratch_tables(docs.sparkSession) as write_scratch:
        word_counts = write_scratch(
            count_keys(train_docs.select(text_column().alias("text")), hash_words)
        )
        return materialize(
            _score_documents(docs, word_counts, train_docs.count(), head_slots)
        )


def _score_documents(
    docs: DataFrame, word_counts: DataFrame, eos_count: int, head_slots: int
) -> DataFrame:
    vocab_size, total_words = word_counts.agg(
        count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    frequent_words_bc = docs.sparkSession.sparkContext.broadcast(
        _build_frequent_word_table(word_counts, head_slots)
    )

    def score_frequent_words(texts: pa.Array) -> Columns:
        frequent_keys, frequent_counts = frequent_words_bc.value
        words = _tokenize(texts)
        keys = words.hashes().view(np.int64)
        rows = words.owners()
        slots = keys % head_slots
        counts = frequent_counts.take(slots) * (frequent_keys.take(slots) == keys)
        unmatched_idx = np.flatnonzero(counts == 0)
        n_unmatched = np.bincount(rows[unmatched_idx], minlength=len(texts))
        log_count_sums = np.bincount(
            rows, np.log10(counts + 1), len(texts)
        ) + math.log10(eos_count + 1)
        n_known = words.counts() - n_unmatched + (eos_count > 0)
        return (
            words.counts() + 1,
            n_known,
            log_count_sums,
            make_list_array(n_unmatched, keys[unmatched_idx]),
        )

    output_cols = ["n_tokens", "n_known", "train_tokens", "base_score"]
    nested_docs = docs.drop(*output_cols).select(
        struct("*").dropFields("text").alias("doc"), "text"
    )
    schema = "n_tokens long, known long, logs double, rest array<long>"
    scored = with_computed_columns(nested_docs, score_frequent_words, schema).drop(
        "text"
    )
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    rare_word_scores = (
        salted_join(
            scored.select("row", explode("rest").alias("key")),
            word_counts,
            ["key"],
            "inner",
        )
        .groupBy("row")
        .agg(
            count("*").alias("more"), F.sum(log10(col("count") + 1)).alias("more_logs")
        )
    )
    log_denominator = math.log10(
        total_words + eos_count + vocab_size + (eos_count > 0) + 1
    )
    log_count_sum = col("logs") + coalesce("more_logs", lit(0.0))
    return (
        scored.drop("rest")
        .join(rare_word_scores, "row", "left")
        .select(
            "doc.*",
            "n_tokens",
            (col("known") + coalesce("more", lit(0))).alias("n_known"),
            lit(total_words + eos_count).cast("long").alias("train_tokens"),
            (log_count_sum - col("n_tokens") * log_denominator).alias("base_score"),
        )
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts))


def _build_frequent_word_table(word_counts: DataFrame, num_slots: int) -> np.ndarray:
    """Return the key and count of the most frequent word per hash slot (count 0 if empty)."""
    slot = pmod("key", lit(num_slots))
    top_words = word_counts.groupBy(slot.alias("slot")).agg(
        max_by("key", "count"), F.max("count")
    )
    keys, counts = collect_arrays(top_words.drop("slot"))
    table = np.zeros((2, num_slots), np.int64)
    table[:, keys % num_slots] = keys, counts
    return table
