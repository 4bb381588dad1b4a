"""Toxic passage detection using maximal-scoring segments.

Each word is scored by its log-odds of appearing in a toxic text, minus a small cost that gives
ordinary text a negative drift. A linear scan finds all maximal segments (Ruzzo and Tompa, 1999). In
clean text their scores follow an extreme value distribution, which gives an E-value (the expected
number of chance occurrences) for each segment and for a document's top segments combined (Karlin
and Altschul, 1990 and 1993). As a result, a long document neither dilutes a toxic passage nor gets
flagged for its length alone.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    explode_outer,
    greatest,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from basketcast.llm.arrays import (
    lengths_to_offsets,
    make_list_array,
    run_offsets,
    sorted_distinct,
)
from basketcast.llm.batches import (
    Columns,
    collect_arrays,
    count_keys,
    with_computed_columns,
)
from basketcast.llm.corpus import select_keyed_docs, text_column, unique_column_name
from basketcast.llm.labels import sample_labelled_docs
from basketcast.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    mix_hash64,
    shingle_hashes,
    split_words,
)
from basketcast.operators.skew import salted_join
from basketcast.sources.workspace import materialize

# Each word yields three terms: the full word and two stems, which generalize to unseen suffixes.
TERM_BYTES = (None, 6, 4)
TERM_BITS = 47

# The prior on a term's toxic/clean proportions is a mixture of two Dirichlets. Nearly all terms are
# neutral and follow the corpus proportions; the rest use these pseudo-counts.
MIN_TOXIC_TERM_SHARE = 0.001
TOXIC_PSEUDO_COUNT, CLEAN_PSEUDO_COUNT = 8.0, 0.5

# Terms whose toxicity odds are below this multiple of the baseline odds are treated as neutral.
MIN_ODDS_RATIO = 4
NUM_MINHASHES = 4
MAX_DECAY_RATE = 4.0

RESULT_SCHEMA = """score double, e_value double,
    passages array<struct<start: long, end: long, log_odds: double, e_value: double>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """Term hashes with their log-odds, the per-word cost, and the null distribution's decay rate.

    Terms beyond the broadcast limit are stored in the ``rare_terms`` DataFrame.
    """

    terms: np.ndarray
    log_odds: np.ndarray
    word_cost: float
    decay: float
    rare_terms: DataFrame | None = None


class Segment(NamedTuple):
    """Score indices ``first`` to ``last``, whose cumulative sum rises from ``low`` to ``high``."""

    first: int
    last: int
    low: float
    high: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    broadcast_terms: int = 200_000,
    word_cost: float = 0.02,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents labelled 0 or 1 in ``labels.toxic``.

    Terms are counted once per text, and near-duplicate texts roughly once per group, so neither
    repetition nor duplication makes a harmless word look toxic. If either class has no examples,
    the model is empty and every text scores 0. All terms associated with toxic texts are kept. The
    ``broadcast_terms`` most frequent are broadcast and the rest are joined, so this setting never
    affects scores.
    """
    examples = sample_labelled_docs(
        select_keyed_docs(docs), labels, "toxic", max_examples
    )
    key_counts = count_keys(
        _drop_near_duplicates(examples, max_examples), _labelled_terms
    )
    toxic_count = col("key").bitwiseAND(1) * col("count")
    term_counts = key_counts.groupBy(shiftright("key", 1).alias("term")).agg(
        F.sum(toxic_count).alias("toxic"),
        F.sum(col("count") - toxic_count).alias("clean"),
    )
    term_counts = materialize(term_counts)
    total_toxic, total_clean = term_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), word_cost, 1.0)

    min_toxic_count = (col("clean") - 1) * (MIN_ODDS_RATIO * total_toxic / total_clean)
    candidates = term_counts.filter(col("toxic") >= greatest(min_toxic_count, lit(2)))
    base_rate = total_toxic / (total_toxic + total_clean)
    # Terms with equal counts have equal scores, and the sample size bounds the distinct counts.
    toxic, clean, n_terms = collect_arrays(candidates.groupBy("toxic", "clean").count())

    # Null distribution: leave-one-out scores for clean texts, plus the top-scoring term once.
    held_out_scores = term_log_odds(toxic, np.maximum(clean - 1, 0), base_rate)
    null_scores = np.append(
        held_out_scores, term_log_odds(toxic, clean, base_rate).max(initial=0)
    )
    null_probs = np.append(clean * n_terms, 1) * len(TERM_BYTES) / total_clean
    decay = _solve_decay_rate(null_scores, null_probs, word_cost)

    @arrow_udf("double")
    def log_odds_udf(toxic: pa.Array, clean: pa.Array) -> pa.Array:
        return pa.array(term_log_odds(toxic.to_numpy(), clean.to_numpy(), base_rate))

    # Materialize before filtering, or the UDF runs twice and leaves two Python workers per core.
    scored = materialize(
        candidates.withColumn("log_odds", log_odds_udf("toxic", "clean"))
    )
    toxic_terms = scored.filter(col("log_odds") > word_cost)
    frequent_terms = toxic_terms.orderBy(desc("toxic"), "term").limit(broadcast_terms)
    terms, log_odds = collect_arrays(frequent_terms.select("term", "log_odds"))
    rare_terms = (
        materialize(toxic_terms.exceptAll(frequent_terms))
        if len(terms) == broadcast_terms
        else None
    )
    return ToxicityModel(terms, log_odds, word_cost, decay, rare_terms)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.005
) -> DataFrame:
    """Add ``score``, ``e_value`` and ``passages`` to each row, based only on its text.

    ``e_value`` is the expected number of equally strong matches in a clean text of the same length.
    ``score`` ranges from 0 to 1 and is 0.5 when ``e_value`` equals ``significance``. ``passages``
    are the individually significant word ranges (end-exclusive). A text with no positive-scoring
    word, including a null or empty text, has score 0 and a null ``e_value``. Ties between
    overlapping ranges resolve to the shortest, and identical texts get identical results.
    """
    lexicon = docs.sparkSession.sparkContext.broadcast(
        (model.terms, np.append(model.log_odds, 0))
    )
    word_cost, decay = model.word_cost, model.decay

    def score_batch(texts: pa.Array, rare_terms: pa.Array | None = None) -> Columns:
        vocab, log_odds = lexicon.value
        if rare_terms is not None:
            rare_fields = (field.to_numpy() for field in rare_terms.flatten().flatten())
            vocab, log_odds = map(np.append, rare_fields, (vocab, log_odds))
        vocab, words = pa.array(vocab), _tokenize(texts)
        vocab_indices = [
            pc.index_in(terms, vocab).fill_null(-1).to_numpy()
            for terms in _hash_terms(words)
        ]
        word_scores = (
            np.maximum.reduce([log_odds[idx] for idx in vocab_indices]) - word_cost
        )
        positive_idx = np.flatnonzero(word_scores > 0)
        rows = np.searchsorted(words.bounds, positive_idx, "right") - 1

        results = [(0.0, None, [])] * len(texts)
        offsets = run_offsets(rows)
        for row, start, end in zip(rows[offsets[:-1]], offsets, offsets[1:]):
            word_start, word_end = words.bounds[row : row + 2]
            word_idx = positive_idx[start:end]
            e_value, passages = _score_segments(
                word_idx - word_start,
                word_scores[word_idx],
                word_end - word_start,
                word_cost,
                decay,
            )
            passages = [passage for passage in passages if passage[-1] <= significance]
            results[row] = (significance / (significance + e_value), e_value, passages)
        return list(zip(*results))

    if model.rare_terms is None:
        return with_computed_columns(docs, score_batch, RESULT_SCHEMA)
    rare_col = unique_column_name(docs, "rare_terms")
    joined = _with_rare_terms(docs, model.rare_terms, rare_col)
    return with_computed_columns(
        joined, score_batch, RESULT_SCHEMA, along_with=[rare_col]
    ).drop(rare_col)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    scored = score_toxicity(docs.select(struct("*").alias("doc"), "text"), model)
    return scored.filter(col("score") < threshold).select("doc.*")


def term_log_odds(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return each term's posterior log-odds of toxicity relative to the corpus log-odds."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])

    def log_beta(a, b):
        return log_gamma(a) + log_gamma(b) - log_gamma(a + b)

    a = toxic_counts + TOXIC_PSEUDO_COUNT
    b = clean_counts + CLEAN_PSEUDO_COUNT
    log_p_toxic = log_beta(a, b) - log_beta(TOXIC_PSEUDO_COUNT, CLEAN_PSEUDO_COUNT)
    log_p_toxic += math.log(MIN_TOXIC_TERM_SHARE / (1 - MIN_TOXIC_TERM_SHARE))
    log_p_neutral = toxic_counts * math.log(base_rate) + clean_counts * math.log1p(
        -base_rate
    )
    toxic_weight = np.exp(log_p_toxic - np.logaddexp(log_p_toxic, log_p_neutral))
    rate = toxic_weight * a / (a + b) + (1 - toxic_weight) * base_rate
    return np.log(rate / (1 - rate)) - math.log(base_rate / (1 - base_rate))


def find_maximal_segments(lows: list[float], highs: list[float]) -> list[Segment]:
    """Return all maximal segments, given the cumulative sum before and after each positive score.

    Each segment links to the nearest earlier one with a smaller ``low``, keeping the scan linear.
    """
    segments, back_links = [], []
    for index, (low, high) in enumerate(zip(lows, highs)):
        first, prev = index, len(segments) - 1
        while True:
            while prev >= 0 and segments[prev].low >= low:
                prev = back_links[prev]
            if prev < 0 or segments[prev].high >= high:
                break
            first = segments[prev].first
            low = segments[prev].low
            link = back_links[prev]
            del segments[prev:], back_links[prev:]
            prev = link
        segments.append(Segment(first, index, low, high))
        back_links.append(prev)
    return segments


def _score_segments(
    positions: np.ndarray,
    word_scores: np.ndarray,
    n_words: int,
    word_cost: float,
    decay: float,
) -> tuple[float, list[tuple]]:
    """Return a text's E-value and scored segments, given its positive-scoring words."""
    highs = np.cumsum(word_scores) - word_cost * (positions - np.arange(len(positions)))
    segments = find_maximal_segments((highs - word_scores).tolist(), highs.tolist())
    # Clean text starts a new independent trial about every 1 / (decay * word_cost) words.
    log_trials = math.log1p(decay * word_cost * n_words)
    normalized_scores = [
        decay * (segment.high - segment.low) - log_trials for segment in segments
    ]
    passages = [
        (positions[first], positions[last] + 1, high - low, math.exp(-score))
        for (first, last, low, high), score in zip(segments, normalized_scores)
    ]

    # Tail probability of the sum of the top segments, doubled for each additional segment used.
    total, *remaining = sorted(normalized_scores, reverse=True)
    min_log_e_value = -total
    for n_extra, score in enumerate(remaining, 1):
        if score <= 1:
            break
        total += score
        log_correction = (
            n_extra * math.log(2 * total)
            - math.lgamma(n_extra + 1)
            - math.lgamma(n_extra + 2)
        )
        min_log_e_value = min(min_log_e_value, max(log_correction, 0) - total)
    return math.exp(min_log_e_value), passages


def _solve_decay_rate(scores: np.ndarray, probs: np.ndarray, word_cost: float) -> float:
    """Bisect for the positive rate where ``exp(rate * score)`` has mean 1 over clean-text words."""
    low, high = 0.0, MAX_DECAY_RATE
    while high - low > 1e-9:
        rate = (low + high) / 2
        if probs @ np.expm1(rate * scores) > math.expm1(rate * word_cost):
            high = rate
        else:
            low = rate
    return high


def _with_rare_terms(
    docs: DataFrame, rare_terms: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the rows of ``rare_terms`` whose term occurs in each text."""

    def extract_distinct_terms(texts: pa.Array) -> Columns:
        words = _tokenize(texts)
        packed_keys = sorted_distinct(
            (words.owners() << TERM_BITS | np.stack(_hash_terms(words))).ravel()
        )
        rows, terms = np.divmod(packed_keys, 2**TERM_BITS)
        return [make_list_array(np.bincount(rows, minlength=len(texts)), terms)]

    text_hash = xxhash64(text_column()).alias("text_hash")
    doc_terms = with_computed_columns(
        docs.select("text"), extract_distinct_terms, "terms array<long>"
    )
    doc_terms = materialize(doc_terms.select(text_hash, "terms"))
    exploded = doc_terms.select("text_hash", explode("terms").alias("term"))
    by_text = salted_join(exploded, rare_terms, ["term"], "inner").groupBy("text_hash")
    matched_terms = by_text.agg(
        collect_set(struct("term", "log_odds")).alias(output_col)
    )
    nested_docs = docs.select(struct("*").alias("doc"), text_hash)
    return salted_join(
        nested_docs, matched_terms, ["text_hash"], census=doc_terms
    ).select("doc.*", output_col)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.utf8_lower(texts), ALPHANUMERIC)


def _hash_terms(words: TokenizedTexts) -> list[np.ndarray]:
    """Hash each word's terms, truncated to ``TERM_BITS`` to leave room for a row index."""
    return [
        (words.hashes(size) >> 64 - TERM_BITS).view(np.int64) for size in TERM_BYTES
    ]


def _labelled_terms(batch: pa.RecordBatch) -> np.ndarray:
    """Return each text's distinct terms, with the text's label packed into the lowest bit."""
    words = _tokenize(batch["text"])
    packed_keys = sorted_distinct(
        (np.stack(_hash_terms(words)) << 16 | words.owners()).ravel()
    )
    return (packed_keys >> 16) << 1 | batch["label"].to_numpy()[packed_keys & 0xFFFF]


def _drop_near_duplicates(examples: DataFrame, max_examples: int) -> DataFrame:
    """Keep distinct texts with the lowest ``text_hash`` in all their per-label MinHash buckets."""

    def compute_minhashes(texts: pa.Array) -> Columns:
        hashes, counts = shingle_hashes(_tokenize(texts), 5)
        starts = lengths_to_offsets(counts)[:-1][counts > 0]
        minhashes = [
            np.minimum.reduceat(mix_hash64(hashes + i), starts)
            for i in range(NUM_MINHASHES)
        ]
        return [
            make_list_array(
                (counts > 0) * NUM_MINHASHES,
                np.column_stack(minhashes).ravel().view(np.int64),
            )
        ]

    sketches = with_computed_columns(examples, compute_minhashes, "sketch array<long>")
    representatives = (
        sketches.select("label", "text_hash", explode_outer("sketch").alias("minimum"))
        .groupBy("label", "minimum")
        .agg(F.min("text_hash").alias("text_hash"))
        .groupBy("label", "text_hash")
        .count()
        .filter(col("count") == NUM_MINHASHES)
        .orderBy("text_hash", "label")
        .limit(max_examples)
    )
    deduplicated = examples.join(
        broadcast(representatives), ["label", "text_hash"], "left_semi"
    )
    return deduplicated.select("label", "text").distinct()
