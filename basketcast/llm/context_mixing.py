"""Text scoring with online logistic context mixing (Mahoney, 2005).

Five exact contexts, of one to five bytes, each predict the log-odds of the next bit. Two gated
mixers combine them: one selects its weights by the counts of the longest contexts, the other by
the bits seen so far. An adaptive probability map (APM) refines their mean. These components are
trained online on each block of training n-grams, and the parameters are then averaged. A final
mixer keeps adapting while it scores a document and is reset for the next one, so a score never
depends on the other texts being scored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    lit,
    struct,
    xxhash64,
)

from basketcast.llm import bit_contexts
from basketcast.llm.arrays import (
    make_list_array,
    parent_indices,
    pack_binary,
    concat_ranges,
    run_offsets,
    sorted_distinct,
    make_struct_array,
    unpack_binary,
)
from basketcast.llm.batches import (
    Batches,
    Columns,
    collect_arrays,
    map_batches,
    slice_by_bytes,
    with_computed_columns,
)
from basketcast.llm.bit_contexts import (
    BLOCK_GRAMS,
    END_KEY,
    ORDERS,
    bits_and_nodes,
    is_covered,
    most_frequent_ngrams,
    extract_ngrams,
    lookup_bit_counts,
)
from basketcast.llm.corpus import text_column, unique_column_name
from basketcast.llm.scratch import scratch_tables
from basketcast.llm.words import GOLDEN
from basketcast.operators.skew import salted_join
from basketcast.sources.workspace import materialize

COUNT_PRIOR = 0.3
CONFIDENCE_LEVELS = 8
# The APM has an interpolation knot at every integer log-odds value up to this magnitude.
MAP_RANGE = 12
MAP_KNOTS = 2 * MAP_RANGE + 2

WEIGHTS_SHAPE = (2, len(ORDERS), 256)
WEIGHTS, CORRECTIONS = math.prod(WEIGHTS_SHAPE), 256 * MAP_KNOTS

# Each block's n-grams are split into this many mini-batches, with one AdaGrad step per batch.
TRAINING_STEPS = 256
TRAINING_RATE, TRAINING_DAMPING = 0.1, 10.0

# The final mixer combines the refined prediction with those of two low-order contexts, which are
# more robust on out-of-domain text. It applies an AdaGrad update after every step.
FALLBACK_ORDERS = (1, 3)
READING_STEP_BYTES = 256
READING_RATE, READING_DAMPING = 0.25, 0.25
MAX_LOG_ODDS = 20

# Predictions are quantized to one byte each and cached for recent n-grams, using 64 MB per task.
LOG_ODDS_UNIT = 1 / 8
CACHE_BITS = 21
ENTRY_WIDTH = 2 + len(FALLBACK_ORDERS)
# Predictions for the most frequent n-grams are precomputed once and broadcast (at most 26 MB).
SHARED_GRAMS = 800_000

BATCH_BYTES = 2**22
STEPS_AT_ONCE, READERS_AT_ONCE, GRAMS_AT_ONCE = 1024, 16, 1024


@dataclass(frozen=True)
class MixingModel:
    """Bit counts, per-mixer weights indexed by order and gate, and APM log-odds corrections.

    If ``table`` holds only the frequent contexts, ``gram_counts`` holds the n-gram counts from
    which the remaining contexts are derived.
    """

    table: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray
    gram_counts: DataFrame | None = None


class Mixture(NamedTuple):
    """Intermediate results of a forward pass. The last two axes are bit and n-gram."""

    bits: np.ndarray
    inputs: np.ndarray
    gates: tuple[np.ndarray, np.ndarray]
    mixed: list[np.ndarray]
    knot: np.ndarray
    beyond: np.ndarray
    refined: np.ndarray


class PredictionCache:
    """Caches ``predict`` for a fixed model. A few n-grams dominate text, so misses are rare."""

    def __init__(self, model: MixingModel, shared_entries: np.ndarray | None = None):
        self.model = model
        self.entries = np.full((2**CACHE_BITS, ENTRY_WIDTH), -1, np.int64)
        self.shared = (
            _sort_with_sentinel(self.entries[:0])
            if shared_entries is None
            else shared_entries
        )
        self.joined = None
        if model.gram_counts is not None:
            self.supply(self.entries[:0])

    def supply(self, entries: np.ndarray) -> None:
        """Set the joined entries for the next batch's n-grams that the table does not cover."""
        self.joined = _sort_with_sentinel(entries)

    def __getitem__(self, grams: np.ndarray) -> np.ndarray:
        """Return eight quantized log-odds packed into one int64 per n-gram and mixer input."""
        entries = self.entries.take(_cache_slots(grams), axis=0)
        misses = np.flatnonzero(entries[:, 0] != grams)
        missing_grams, inverse = np.unique(grams[misses], return_inverse=True)
        self.entries[_cache_slots(missing_grams)] = computed = self._compute(
            missing_grams
        )
        entries[misses] = computed.take(inverse, axis=0)
        return entries[:, 1:]

    def _compute(self, grams: np.ndarray) -> np.ndarray:
        entries = _search_entries(self.shared, grams)
        is_rare = entries[:, 0] != grams
        entries[is_rare] = self._compute_rare(grams[is_rare])
        return entries

    def _compute_rare(self, grams: np.ndarray) -> np.ndarray:
        if self.joined is None:
            return _build_cache_entries(self.model, grams)
        entries = _search_entries(self.joined, grams)
        is_missing = entries[:, 0] != grams
        if not is_covered(self.model.table, grams[is_missing]).all():
            raise LookupError(
                "a context is neither in the model's table nor joined to its text"
            )
        entries[is_missing] = _build_cache_entries(self.model, grams[is_missing])
        return entries


def fit_mixing_model(
    docs: DataFrame, *, table_bytes: int = bit_contexts.TABLE_BYTES
) -> MixingModel:
    """Count the contexts in ``docs``, then train the mixers and the APM on all their n-grams.

    Each block of n-grams trains its own copy of the parameters. Each parameter is then averaged
    across blocks, weighted by the number of bits that updated it. With no training documents,
    every bit has probability 0.5.

    All counts are exact. The most frequent contexts, up to ``table_bytes``, are broadcast and the
    rest are joined, so ``table_bytes`` affects scoring performance but never the scores.
    """
    with scratch_tables(docs.sparkSession) as materializer:
        gram_counts = materializer(bit_contexts.count_ngrams(docs))
        table, is_complete = bit_contexts.build_context_table(gram_counts, table_bytes)
        schema = "place long, value double, reach double"
        block_parameters = bit_contexts.map_ngram_blocks(
            gram_counts, table, _train_block, schema
        )
        weighted_mean = F.sum(col("value") * col("reach")) / F.sum("reach")
        indices, values = collect_arrays(
            block_parameters.groupBy("place").agg(weighted_mean)
        )
        persisted_counts = None if is_complete else materialize(gram_counts)
    parameters = _initial_parameters()
    parameters[indices] = values
    return replace(
        _model_from_parameters(table, parameters), gram_counts=persisted_counts
    )


def score_texts(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Add ``score`` (log10 probability of the text and its end marker) and ``bits_per_byte``.

    The end marker counts as one byte, and is the only byte of a null or empty text. If the model's
    table does not hold every context, ``docs`` is scanned twice: the first pass finds the n-grams
    that must be joined.
    """
    sc, cache = docs.sparkSession.sparkContext, None
    model_broadcast = sc.broadcast((model.table, model.weights, model.corrections))
    shared_entries = sc.broadcast(
        _build_shared_entries(docs.sparkSession, model_broadcast)
    )
    is_complete = model.gram_counts is None

    @arrow_udf("score double, bits_per_byte double")
    def score(texts: pa.Array, joined_entries: pa.Array) -> pa.Array:
        nonlocal cache
        cache, code_lengths = (
            cache
            or PredictionCache(
                MixingModel(*model_broadcast.value), shared_entries.value
            ),
            [],
        )
        for rows in slice_by_bytes(texts, BATCH_BYTES):
            if not is_complete:
                cache.supply(
                    unpack_binary(joined_entries[rows].flatten(), np.int64)[0].reshape(
                        -1, ENTRY_WIDTH
                    )
                )
            code_lengths.append(compute_code_lengths(cache, texts[rows]))
        nats, lengths = map(np.concatenate, zip(*code_lengths))
        return make_struct_array(
            score=-nats / math.log(10), bits_per_byte=nats / math.log(2) / lengths
        )

    entries_col = unique_column_name(docs, "joined")
    if is_complete:
        docs = docs.withColumn(entries_col, lit(None).cast("array<binary>"))
    else:
        docs = _join_uncovered_ngrams(docs, model, model_broadcast, entries_col)
    result = score(text_column(), entries_col)
    scores = {name: result[name] for name in ("score", "bits_per_byte")}
    return docs.withColumns(scores).drop(entries_col)


def predict(model: MixingModel, grams: np.ndarray) -> np.ndarray:
    """Return the log-odds of the observed bits, indexed by n-gram, final mixer input and bit.

    The model's table must contain every context of these n-grams that occurred in training.
    """
    mixture = _forward_pass(model, grams)
    fallbacks = [mixture.inputs[ORDERS.index(order)] for order in FALLBACK_ORDERS]
    return (np.stack([mixture.refined, *fallbacks]) * (2 * mixture.bits - 1)).transpose(
        2, 0, 1
    )


def compute_code_lengths(
    cache: PredictionCache, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's code length in nats and size in bytes, scoring all texts in lockstep."""
    grams = extract_ngrams(texts)
    num_steps = -(-grams.lengths // READING_STEP_BYTES)
    steps = concat_ranges(0, num_steps)
    schedule = np.stack([steps, parent_indices(num_steps)])[
        :, np.argsort(steps, kind="stable")
    ]

    nats = np.zeros(len(texts))
    weights = np.zeros((len(texts), 1, 1 + len(FALLBACK_ORDERS)), np.float32)
    weights[..., 0] = 1
    grad_sq_sum = np.full((len(texts), 1, 1), READING_DAMPING, np.float32)
    for offset in range(0, len(steps), STEPS_AT_ONCE):
        step_indices, text_indices = schedule[:, offset : offset + STEPS_AT_ONCE]
        predictions = _predict_steps(cache, grams, step_indices, text_indices)
        for start, end in pairwise(
            run_offsets(step_indices, np.arange(len(step_indices)) // READERS_AT_ONCE)
        ):
            batch = text_indices[start:end]
            loss, neg_grad = _step_loss_and_gradient(
                predictions[start:end].astype(np.float32), weights[batch]
            )
            nats[batch] += loss
            grad_sq_sum[batch] += (neg_grad**2).sum(axis=2, keepdims=True)
            weights[batch] += READING_RATE * neg_grad / np.sqrt(grad_sq_sum[batch])

    # Padding past the end of a text has log-odds of 0, so each padding byte adds exactly 8 bits.
    padding_bytes = num_steps * READING_STEP_BYTES - grams.lengths
    return nats - padding_bytes * 8 * math.log(2), grams.lengths


def _forward_pass(
    model: MixingModel, grams: np.ndarray, as_new: bool = False
) -> Mixture:
    """Run the mixers and the APM. With ``as_new``, use leave-one-out counts for each n-gram."""
    bits, nodes = bits_and_nodes(grams)
    bits = bits.astype(np.float32)
    zeros, ones = lookup_bit_counts(model.table, grams, nodes)
    if as_new:
        zeros = np.maximum(zeros - (1 - bits), 0)
        ones = np.maximum(ones - bits, 0)
    inputs = np.log((ones + COUNT_PRIOR) / (zeros + COUNT_PRIOR))

    confidence = np.minimum(np.frexp(zeros[-2:] + ones[-2:])[1], CONFIDENCE_LEVELS - 1)
    gates = (confidence[0] * CONFIDENCE_LEVELS + confidence[1], nodes)
    mixed = [
        (w.take(gate, axis=1) * inputs).sum(axis=0)
        for w, gate in zip(model.weights, gates)
    ]

    mean = np.clip((mixed[0] + mixed[1]) / 2, -MAP_RANGE, MAP_RANGE)
    mean_floor = np.floor(mean)
    knot = (((grams >> 8) & 255) * MAP_KNOTS + MAP_RANGE) + mean_floor.astype(np.int64)
    fraction = mean - mean_floor
    refined = mean + model.corrections.take(knot) * (1 - fraction)
    refined += model.corrections[1:].take(knot) * fraction
    return Mixture(bits, inputs, gates, mixed, knot, fraction, refined)


def _join_uncovered_ngrams(
    docs: DataFrame, model: MixingModel, parts: Broadcast, output_col: str
) -> DataFrame:
    """Add ``output_col``, the cache entries for each text's n-grams that the table does not cover.

    Each entry includes its n-gram, so a text hash collision only adds unused entries.
    """
    covered_contexts = None

    def find_uncovered_ngrams(texts: pa.Array) -> Columns:
        nonlocal covered_contexts
        covered_contexts = (
            np.full(2**CACHE_BITS, -1) if covered_contexts is None else covered_contexts
        )
        text_grams = extract_ngrams(texts)
        positions = concat_ranges(text_grams.starts, text_grams.lengths)
        contexts = text_grams.at(positions) >> 8
        positions = positions[covered_contexts.take(_cache_slots(contexts)) != contexts]
        grams, gram_indices = np.unique(text_grams.at(positions), return_inverse=True)
        in_table = is_covered(parts.value[0], grams)
        covered_contexts[_cache_slots(grams[in_table] >> 8)] = grams[in_table] >> 8

        is_uncovered = ~in_table[gram_indices]
        text_indices = (
            np.searchsorted(text_grams.starts, positions[is_uncovered], "right") - 1
        )
        text_indices, gram_indices = np.divmod(
            sorted_distinct(text_indices * len(grams) + gram_indices[is_uncovered]),
            len(grams),
        )
        return [
            make_list_array(
                np.bincount(text_indices, minlength=len(texts)), grams[gram_indices]
            )
        ]

    def predict_requested(
        table: np.ndarray, grams: np.ndarray, counts: np.ndarray
    ) -> Columns:
        requested = grams[counts == 0]
        entries = _build_cache_entries(MixingModel(table, *parts.value[1:]), requested)
        return requested, pack_binary(
            entries.ravel(), np.arange(len(requested) + 1) * ENTRY_WIDTH
        )

    text_hash = xxhash64(text_column()).alias("text_hash")
    uncovered = with_computed_columns(
        docs.select("text"), find_uncovered_ngrams, "grams array<long>"
    )
    uncovered = materialize(uncovered.select(text_hash, "grams"))
    pairs = uncovered.select("text_hash", explode("grams").alias("key"))
    # A count of 0 routes an n-gram to the block holding its contexts without changing their counts.
    requests = pairs.select("key").distinct().withColumn("count", lit(0))
    predictions = bit_contexts.map_ngram_blocks(
        model.gram_counts.unionByName(requests),
        model.table,
        predict_requested,
        "key long, entry binary",
    )
    by_text = salted_join(pairs, predictions, ["key"], "inner").groupBy("text_hash")
    # Materialize first so upstream shuffle files can be freed before the texts need the disk space.
    entries_by_text = materialize(by_text.agg(collect_set("entry").alias(output_col)))
    keyed_docs = docs.select(struct("*").alias("doc"), text_hash)
    return salted_join(
        keyed_docs, entries_by_text, ["text_hash"], census=uncovered
    ).select("doc.*", output_col)


def _build_cache_entries(model: MixingModel, grams: np.ndarray) -> np.ndarray:
    """Build one row per n-gram: its key, then one int64 of eight quantized log-odds per input."""
    entries = np.repeat(grams[:, None], ENTRY_WIDTH, axis=1)
    for start in range(0, len(grams), GRAMS_AT_ONCE):
        chunk = slice(start, start + GRAMS_AT_ONCE)
        quantized = np.clip(
            predict(model, grams[chunk]) / LOG_ODDS_UNIT, -127, 127
        ).round()
        entries[chunk, 1:] = quantized.astype(np.int8, order="C").view(np.int64)[..., 0]
    return entries


def _build_shared_entries(spark: SparkSession, parts: Broadcast) -> np.ndarray:
    """Precompute sorted cache entries for the most frequent n-grams, one shard per core."""
    num_cores = spark.sparkContext.defaultParallelism

    def compute_shards(batches: Batches) -> Iterator[Columns]:
        model = MixingModel(*parts.value)
        shards = np.array_split(
            most_frequent_ngrams(model.table, SHARED_GRAMS), num_cores
        )
        for batch in batches:
            yield [
                [
                    _build_cache_entries(model, shards[i]).tobytes()
                    for i in batch["id"].to_pylist()
                ]
            ]

    packed = map_batches(
        spark.range(num_cores), compute_shards, "entries binary"
    ).toArrow()["entries"]
    return _sort_with_sentinel(
        unpack_binary(packed, np.int64)[0].reshape(-1, ENTRY_WIDTH)
    )


def _sort_with_sentinel(entries: np.ndarray) -> np.ndarray:
    """Sort entries by n-gram and append a sentinel row that keeps binary searches in bounds."""
    sentinel = np.full((1, ENTRY_WIDTH), END_KEY)
    return np.asfortranarray(
        np.concatenate([entries[np.argsort(entries[:, 0])], sentinel])
    )


def _search_entries(sorted_entries: np.ndarray, grams: np.ndarray) -> np.ndarray:
    return sorted_entries[np.searchsorted(sorted_entries[:, 0], grams)]


def _cache_slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * GOLDEN >> (64 - CACHE_BITS)).view(np.int64)


def _predict_steps(
    cache: PredictionCache,
    grams: bit_contexts.NGrams,
    step_indices: np.ndarray,
    text_indices: np.ndarray,
) -> np.ndarray:
    """Return quantized log-odds for the given (step, text) pairs, by pair, input and bit."""
    offsets = step_indices[:, None] * READING_STEP_BYTES + np.arange(READING_STEP_BYTES)
    in_bounds = offsets < grams.lengths[text_indices, None]
    packed = cache[
        grams.at((offsets * in_bounds + grams.starts[text_indices, None]).ravel())
    ]
    by_input = packed.reshape(*in_bounds.shape, -1).transpose(0, 2, 1)
    return np.multiply(by_input, in_bounds[:, None], order="C").view(np.int8)


def _step_loss_and_gradient(
    inputs: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's loss in nats for one step, and its negative gradient averaged per bit."""
    odds_against = np.exp(
        np.clip((-LOG_ODDS_UNIT * weights) @ inputs, -MAX_LOG_ODDS, MAX_LOG_ODDS)
    )
    inverse_probability = 1 + odds_against
    # A product of four factors cannot overflow, and needs one logarithm instead of four.
    products = inverse_probability.reshape(len(inputs), 4, -1).prod(axis=1)
    neg_grad = (odds_against / inverse_probability) @ inputs.transpose(0, 2, 1)
    return np.log(products).sum(axis=1, dtype=float), neg_grad * (
        LOG_ODDS_UNIT / inputs.shape[2]
    )


def _error(bits: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    return bits - (1 + np.tanh(log_odds / 2)) / 2


def _initial_parameters() -> np.ndarray:
    """Return the initial weights and corrections, concatenated into one vector."""
    return np.repeat(np.float32([1 / len(ORDERS), 0]), [WEIGHTS, CORRECTIONS])


def _model_from_parameters(table: np.ndarray, parameters: np.ndarray) -> MixingModel:
    return MixingModel(
        table, parameters[:WEIGHTS].reshape(WEIGHTS_SHAPE), parameters[WEIGHTS:]
    )


def _train_block(table: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> Columns:
    """Train on one block and return the updated parameters' indices, values and support in bits."""
    # Split a frequent n-gram's count across several samples so that it cannot dominate one step.
    max_sample_weight = max(counts.sum() / max(len(grams), BLOCK_GRAMS), 1)
    num_samples = np.ceil(counts / max_sample_weight).astype(np.int64)
    sample_weights = counts / num_samples
    shuffled = np.random.default_rng(0).permutation(parent_indices(num_samples))

    parameters = _initial_parameters()
    grad_sq_sum = np.full(len(parameters), TRAINING_DAMPING)
    support = np.zeros(len(parameters))
    for batch in np.array_split(shuffled, min(TRAINING_STEPS, len(shuffled))):
        neg_grad, batch_support = _compute_gradient(
            _model_from_parameters(table, parameters),
            grams[batch],
            sample_weights[batch],
        )
        grad_sq_sum += neg_grad**2
        parameters += TRAINING_RATE * neg_grad / np.sqrt(grad_sq_sum)
        support += batch_support
    indices = np.flatnonzero(support)
    return indices, parameters[indices], support[indices]


def _compute_gradient(
    model: MixingModel, grams: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Return the weighted loss's negative gradient and each parameter's support in bits."""
    bits, inputs, gates, mixed, knot, fraction, refined = _forward_pass(
        model, grams, as_new=True
    )
    row_offsets = np.arange(0, WEIGHTS, 256).reshape(2, len(ORDERS), 1, 1)
    knot_weights = np.stack([1 - fraction, fraction])
    parameter_groups = [
        (
            row_offsets + np.stack(gates)[:, None],
            _error(bits, np.stack(mixed))[:, None] * inputs,
            1,
        ),
        (
            WEIGHTS + np.stack([knot, knot + 1]),
            _error(bits, refined) * knot_weights,
            knot_weights,
        ),
    ]
    totals = np.zeros((2, WEIGHTS + CORRECTIONS))
    for indices, *contributions in parameter_groups:
        for total, contribution in zip(totals, contributions):
            weighted = np.broadcast_to(contribution * sample_weights, indices.shape)
            total += np.bincount(indices.ravel(), weighted.ravel(), len(total))
    return totals
