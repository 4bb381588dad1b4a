"""Importance resampling of documents towards a target corpus (Xie, Santurkar, Ma and Liang, 2023).

Both corpora are modelled as bags of hashed word n-grams. A document's weight is its log-likelihood
ratio between the target and source models. Adding Gumbel noise to the weights and taking the top k
samples without replacement, in proportion to the likelihood ratios.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram's hash is
the CRC-32 of its space-joined words, which ``prefix_crc`` computes without building the string.
Logarithms are scaled by 1,000 and floored to integers so that sums are order-independent.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    conv,
    desc,
    floor,
    isnotnull,
    lit,
    log,
    percentile_approx,
    sha2,
    substring,
    when,
)

from basketcast.llm.arrays import lengths_to_offsets
from basketcast.llm.batches import (
    Batches,
    Columns,
    broadcast_with_code,
    collect_arrays,
    map_batches,
    split_text_batches,
    with_computed_columns,
)
from basketcast.llm.corpus import DOC_KEY, join_results, select_keyed_docs, text_column
from basketcast.llm.prefix_crc import PrefixCrc
from basketcast.llm.words import ALPHANUMERIC, TokenizedTexts, split_words
from basketcast.operators.running import with_running_sums
from basketcast.sources.workspace import materialize

# Capped because per-bucket counts are collected to the driver and broadcast.
MAX_BUCKETS = 2**22
SLICE_BYTES = 2**19
QUANTILE_ERROR = 0.001


@dataclass(frozen=True)
class HashedNGrams:
    """Text featurizer that hashes n-grams of 1 to ``longest`` words into ``buckets`` buckets."""

    longest: int = 3
    buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"features need a word at least, and 1 to {MAX_BUCKETS} buckets"
            )

    def of(
        self, words: TokenizedTexts, crc: PrefixCrc
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n, yield the first-word index and hash bucket of every n-gram."""
        lengths = words.ends - words.starts
        starts = lengths_to_offsets(lengths + 1)[:-1]
        prefix_crcs = crc.scan(_space_delimited_bytes(words))
        ends = starts + lengths
        remaining = words.remaining()
        for n in range(1, self.longest + 1):
            ngram_starts = np.flatnonzero(remaining >= n)
            checksums = crc.between(
                prefix_crcs, starts[ngram_starts], ends[ngram_starts + n - 1]
            )
            yield ngram_starts, checksums % self.buckets


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios: ``gains`` is ``1000 * log(target frequency / source frequency)``."""

    features: HashedNGrams
    gains: np.ndarray


def fit_importance_model(
    docs: DataFrame, target: DataFrame, features: HashedNGrams = HashedNGrams()
) -> ImportanceModel:
    """Fit per-bucket log ratios from the feature counts of ``target`` and ``docs``.

    Both sides use add-one smoothing, so an empty table gives a uniform distribution. Duplicate
    rows are counted each time they occur.
    """
    source_counts, target_counts = (
        count_features(df, features) + 1.0 for df in (docs, target)
    )
    ratios = target_counts * source_counts.sum() / (source_counts * target_counts.sum())
    return ImportanceModel(features, np.floor(1000 * np.log(ratios)).astype(np.int64))


def count_features(docs: DataFrame, features: HashedNGrams) -> np.ndarray:
    """Count features per bucket over all texts. Each task emits one row per non-empty bucket."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        crc = PrefixCrc()
        counts = np.zeros(features.buckets, np.int64)
        for batch in split_text_batches(batches, SLICE_BYTES):
            for _, buckets in features.of(_tokenize(batch["text"]), crc):
                counts += np.bincount(buckets, minlength=features.buckets)
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        docs.select(text_column().alias("text")), count_partition, "bucket long, n long"
    )
    buckets, totals = collect_arrays(partial_counts.groupBy("bucket").sum("n"))
    counts = np.zeros(features.buckets, np.int64)
    counts[buckets] = totals
    return counts


def with_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the sum of the features' log ratios.

    All three are 0 for a null or empty text. Long texts are not truncated.
    """
    features = model.features
    broadcast = broadcast_with_code(docs.sparkSession, (model.gains, PrefixCrc()))

    def compute_weights(texts: pa.Array) -> Columns:
        (log_ratios, crc), words = broadcast.value, _tokenize(texts)
        ngram_counts, weights = np.zeros((2, len(words.starts)), np.int64)
        for ngram_starts, buckets in features.of(words, crc):
            ngram_counts[ngram_starts] += 1
            weights[ngram_starts] += log_ratios.take(buckets)
        return words.counts(), *(
            np.diff(lengths_to_offsets(v)[words.bounds])
            for v in (ngram_counts, weights)
        )

    return with_computed_columns(
        docs, compute_weights, "n_words long, n_features long, weight long", SLICE_BYTES
    )


def draw(
    weighted_docs: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Sample ``percent`` (rounded down) of the documents with at least ``min_words`` words.

    Takes the output of ``with_importance_weights``. Returns every row with its ``DOC_KEY``,
    ``n_words``, ``n_features``, ``weight``, the noisy ``score`` and a 1-based ``rank``, which is
    null for unsampled rows. Ties are broken by ascending id (nulls last), then by ascending word
    count. The noise depends only on ``seed`` and the id, so duplicate rows tie and get consecutive
    ranks; a null id is hashed as the empty string.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    doc_stats = select_keyed_docs(
        weighted_docs, "n_words", "n_features", "weight"
    ).drop("text")
    scored = materialize(
        doc_stats.withColumn("score", col("weight") + _gumbel_noise(seed))
    )
    eligible = scored.filter(is_long_enough := col("n_words") >= min_words)
    sample_size = eligible.count() * percent // 100

    # Avoid a full sort: rank only rows above a quantile guaranteed to be below the sample cutoff.
    safe_quantile = max(1 - percent / 100 - 2 * QUANTILE_ERROR, 0.0)
    min_score = percentile_approx("score", safe_quantile, round(1 / QUANTILE_ERROR))
    is_candidate = is_long_enough & (
        col("score") >= (eligible.agg(min_score).first()[0] or 0)
    )
    order = [desc("score"), asc_nulls_last("doc_id"), "n_words", "text_hash"]
    ranked = with_running_sums(scored.filter(is_candidate), (), order, rank=lit(1))
    candidates = ranked.withColumn(
        "rank", when(col("rank") <= sample_size, col("rank"))
    )
    return candidates.unionByName(
        scored.filter(~is_candidate), allowMissingColumns=True
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    features: HashedNGrams = HashedNGrams(),
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that ``draw`` samples by similarity to ``target``.

    Duplicate rows (same id and text) are all returned if any of them is sampled.
    """
    weighted_docs = with_importance_weights(
        docs, fit_importance_model(docs, target, features)
    )
    sampled = draw(weighted_docs, percent, min_words, seed).filter(isnotnull("rank"))
    return join_results(docs, sampled.select(*DOC_KEY), "left_semi")[0]


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


def _space_delimited_bytes(words: TokenizedTexts) -> np.ndarray:
    """Concatenate the bytes of all words, with a single space after each."""
    data = words.data.copy()
    keep_mask = np.frombuffer(ALPHANUMERIC, bool).take(data)
    data[words.ends], keep_mask[words.ends] = ord(" "), True
    return data[keep_mask]


def _gumbel_noise(seed: int) -> Column:
    hash_key = concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit("")))
    hash_bits = conv(substring(sha2(hash_key, 256), 1, 8), 16, 10).cast("long")
    return floor(-1000 * log(-log((hash_bits + 0.5) / 2**32)))
