"""Test unigram scores against naive counts, and context-mixing normalization and training."""

import math
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from basketcast.llm import bit_contexts, context_mixing, queries
from basketcast.llm.context_mixing import (
    PredictionCache,
    compute_code_lengths,
    fit_mixing_model,
    predict,
)
from basketcast.llm.unigrams import unigram_scores
from tests.llm.corpora import (
    assert_agrees_with_sql,
    documents,
    sort_rows,
    edge_case_rows,
    prose,
    tokens,
)

TRAINING_DOCS = [
    (doc_id, prose(random.Random(doc_id), 300)) for doc_id in range(60)
] + [(None, None)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_mixing_model(documents(spark, TRAINING_DOCS))


def all_grams(text: str) -> np.ndarray:
    ngrams = bit_contexts.extract_ngrams(pa.array([text]))
    return ngrams.at(np.arange(ngrams.lengths[0]))


def bits_per_byte(model, *texts: str) -> np.ndarray:
    nats, lengths = compute_code_lengths(PredictionCache(model), pa.array(texts))
    return nats / lengths / math.log(2)


@pytest.mark.parametrize(
    "training", [TRAINING_DOCS + edge_case_rows()[:8], []], ids=["trained", "untrained"]
)
def test_unigram_scores_match_naive_counts_when_most_tokens_need_a_join(
    large_scale, training
):
    counts = Counter(
        token for _, text in training for token in [*tokens(text, True), "end"]
    )
    total, expected = counts.total(), []
    for doc_id, text in edge_case_rows():
        token_counts = [counts[token] for token in [*tokens(text, True), "end"]]
        score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                round(score, 4),
            )
        )

    docs = documents(large_scale, edge_case_rows())
    scored_rows = unigram_scores(
        docs, documents(large_scale, training), head_slots=16
    ).collect()
    actual = [
        (row.doc_id, *row[-4:-1], round(row.base_score, 4)) for row in scored_rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_count_table_covers_all_training_texts(model):
    ngram = all_grams("xxxxxa ")[6:7]
    _, nodes = bit_contexts.bits_and_nodes(ngram)
    zeros, ones = bit_contexts.lookup_bit_counts(model.table, ngram, nodes)[:, 0, 0, 0]
    texts = [(text or "").encode() + bit_contexts.EDGE for _, text in TRAINING_DOCS]
    next_bytes = [
        next_byte
        for text in texts
        for byte, next_byte in zip(text, text[1:])
        if byte == ord("a")
    ]
    assert (zeros, ones) == (
        sum(b < 128 for b in next_bytes),
        sum(b >= 128 for b in next_bytes),
    )


@pytest.mark.parametrize("context", ["kalo ", "renka", "?#Q\n7"])
def test_next_byte_probabilities_sum_to_one(model, context):
    log_odds = predict(model, (all_grams(context)[-1] & ~255) + np.arange(256))
    assert (1 / (1 + np.exp(-log_odds))).prod(axis=2).sum(axis=0) == pytest.approx(
        1, abs=1e-4
    )


def test_gated_mixers_and_probability_map_match_naive_implementation(model):
    def iter_bits(text: str | None):
        data = bit_contexts.EDGE * 5 + (text or "").encode() + bit_contexts.EDGE
        for pos in range(5, len(data)):
            for shift in range(7, -1, -1):
                yield data[pos - 5 : pos], (256 + data[pos]) >> shift + 1, data[
                    pos
                ] >> shift & 1

    counts = Counter(
        (context[-order:], node, bit)
        for _, text in TRAINING_DOCS
        for context, node, bit in iter_bits(text)
        for order in bit_contexts.ORDERS
    )
    prior = context_mixing.COUNT_PRIOR
    map_range = context_mixing.MAP_RANGE
    text = f"{prose(random.Random(77), 30)} Unseen?"
    expected = []
    for context, node, bit in iter_bits(text):
        bit_counts = [
            [counts[context[-n:], node, b] for b in (0, 1)] for n in bit_contexts.ORDERS
        ]
        inputs = [
            math.log((ones + prior) / (zeros + prior)) for zeros, ones in bit_counts
        ]
        order4_bucket, order5_bucket = (
            min(sum(pair).bit_length(), 7) for pair in bit_counts[-2:]
        )
        weights = (
            model.weights[0, :, 8 * order4_bucket + order5_bucket]
            + model.weights[1, :, node]
        ) / 2
        mixed = min(max(weights @ inputs, -map_range), map_range)
        curve = model.corrections.reshape(256, -1)[context[-1]]
        refined = mixed + np.interp(mixed + map_range, range(len(curve)), curve)
        expected.append(
            [
                log_odds if bit else -log_odds
                for log_odds in (refined, inputs[0], inputs[2])
            ]
        )
    actual = predict(model, all_grams(text)).transpose(0, 2, 1).reshape(-1, 3)
    np.testing.assert_allclose(actual, expected, atol=1e-4)


def test_vectorized_scoring_matches_sequential_scoring(model, monkeypatch):
    monkeypatch.setattr(context_mixing, "CACHE_BITS", 4)
    monkeypatch.setattr(context_mixing, "STEPS_AT_ONCE", 3)
    unit = context_mixing.LOG_ODDS_UNIT
    step_bits = 8 * context_mixing.READING_STEP_BYTES

    def compute_expected_nats(text: str) -> float:
        quantized = (
            np.clip(predict(model, all_grams(text)) / unit, -127, 127).round() * unit
        )
        weights = np.array([1.0, 0, 0])
        gradient = np.zeros(3)
        nats = 0.0
        squared_gradient_sum = context_mixing.READING_DAMPING
        for bit_number, inputs in enumerate(
            quantized.transpose(0, 2, 1).reshape(-1, 3), 1
        ):
            probability = 1 / (1 + math.exp(-weights @ inputs))
            nats -= math.log(probability)
            gradient += (1 - probability) * inputs / step_bits
            if bit_number % step_bits == 0:
                squared_gradient_sum += gradient @ gradient
                weights += (
                    context_mixing.READING_RATE
                    * gradient
                    / math.sqrt(squared_gradient_sum)
                )
                gradient = np.zeros(3)
        return nats

    texts = [
        "",
        "k" * 255,
        "k" * 256,
        prose(random.Random(0), 200),
        "Unfamiliar words. " * 50,
    ]
    actual, _ = compute_code_lengths(PredictionCache(model), pa.array(texts))
    assert actual == pytest.approx(
        [compute_expected_nats(text) for text in texts], rel=1e-4, abs=1e-3
    )


def test_unseen_prose_compresses_better_than_shuffled_text_and_improves_with_training(
    model,
):
    rng = random.Random(1000)
    text = prose(rng, 2000)
    prose_bpb, shuffled_bpb = bits_per_byte(
        model, text, "".join(rng.sample(text, len(text)))
    )
    untrained_params = np.full_like(model.weights, 0.2), np.zeros_like(
        model.corrections
    )
    assert (
        prose_bpb
        < bits_per_byte(
            context_mixing.MixingModel(model.table, *untrained_params), text
        )[0]
    )
    assert prose_bpb < 1.6 and shuffled_bpb > 3 * prose_bpb


def test_final_mixer_adapts_to_out_of_distribution_text(model, monkeypatch):
    text = "".join(random.Random(1).choices("kalomirentus ", k=5000))
    (adaptive_bpb,) = bits_per_byte(model, text)
    monkeypatch.setattr(context_mixing, "READING_RATE", 0)
    assert adaptive_bpb < 0.95 * bits_per_byte(model, text)[0]


def test_edge_case_rows_are_scored_independently(spark, model):
    rows = context_mixing.score_texts(
        documents(spark, edge_case_rows()), model
    ).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        assert row.bits_per_byte == pytest.approx(
            bits_per_byte(model, row.text or "")[0], rel=1e-5
        )
        num_bytes = len((row.text or "").encode()) + 1
        assert -row.score == pytest.approx(
            row.bits_per_byte * num_bytes * math.log10(2)
        )


def test_empty_corpus_gives_eight_bits_per_byte(spark):
    empty_model = fit_mixing_model(documents(spark, []))
    assert bits_per_byte(empty_model, "", "text") == pytest.approx([8, 8], rel=1e-4)
    assert context_mixing.score_texts(documents(spark, []), empty_model).collect() == []


def test_job_matches_reference_sql_and_compresses_held_out_documents(
    spark, small_corpus
):
    result_df = queries.language_model_scores(spark, small_corpus)
    rows = assert_agrees_with_sql(
        result_df, small_corpus, queries.LANGUAGE_MODEL_SCORES_SQL
    )
    held_out = rows.filter(rows["held_out"]).to_pandas()
    assert (held_out.score < 0).all() and held_out.bits_per_byte.median() < 2.6


def test_context_counts_are_exact_and_zero_for_unseen_contexts(spark):
    # Synthetic noise produces many contexts; the repeated letter pushes a count beyond 16 bits.
    rng = random.Random(3)
    noise, unseen = (
        "".join(rng.choices(string.ascii_letters, k=size)) for size in (30_000, 200)
    )
    texts = [noise, "k" * 70_000]
    table = fit_mixing_model(documents(spark, list(enumerate(texts)))).table

    def get_count_keys(ngram: int) -> list[tuple[int, int, int]]:
        paths = [(ngram & 255 | 256) >> shift for shift in range(7, -1, -1)]
        return [
            (n, (ngram >> 8) % 256**n, path)
            for n in bit_contexts.ORDERS
            for path in paths
        ]

    expected = Counter()
    for ngram, count in Counter(
        np.concatenate([*map(all_grams, texts)]).tolist()
    ).items():
        expected.update(dict.fromkeys(get_count_keys(ngram), count))
    ngrams = all_grams(noise[:200] + unseen + "k" * 7)
    actual = bit_contexts.lookup_bit_counts(
        table, ngrams, bit_contexts.bits_and_nodes(ngrams)[1]
    )
    for ngram, counts in zip(
        ngrams.tolist(), actual.reshape(2, -1, len(ngrams)).T.tolist()
    ):
        assert counts == [
            [expected[n, c, p & ~1], expected[n, c, p | 1]]
            for n, c, p in get_count_keys(ngram)
        ]


@pytest.mark.parametrize("table_bytes", [0, 2**18])
def test_scores_do_not_depend_on_number_of_joined_contexts(
    large_scale, monkeypatch, table_bytes
):
    monkeypatch.setattr(bit_contexts, "BLOCK_GRAMS", 5000)
    # Synthetic noise in which most contexts are rare.
    rng = random.Random(8)
    noise = [
        (doc_id, "".join(rng.choices("kalomirentus é", k=2000))) for doc_id in range(12)
    ]
    train_df = documents(large_scale, TRAINING_DOCS + noise[:10])
    docs = documents(
        large_scale, edge_case_rows() + TRAINING_DOCS[:3] + noise[8:] + noise[-1:] * 20
    )

    full_model = fit_mixing_model(train_df)
    split_model = fit_mixing_model(train_df, table_bytes=table_bytes)
    expected, actual = (
        context_mixing.score_texts(docs, m).collect() for m in (full_model, split_model)
    )
    assert len(actual) == docs.count()
    for actual_row, expected_row in zip(
        sorted(actual, key=repr), sorted(expected, key=repr), strict=True
    ):
        for name, value in expected_row.asDict().items():
            expected_value = (
                pytest.approx(value, rel=1e-6) if isinstance(value, float) else value
            )
            assert actual_row[name] == expected_value

    assert split_model.table.nbytes <= 2**18 < full_model.table.nbytes
    assert context_mixing.score_texts(docs.limit(0), split_model).collect() == []
    with pytest.raises(LookupError):
        bits_per_byte(split_model, noise[-1][1])


def test_byte_seen_once_in_large_corpus_updates_probability_map(spark, monkeypatch):
    monkeypatch.setattr(bit_contexts, "BLOCK_GRAMS", 1000)
    rare_chars = string.ascii_uppercase + string.digits
    model = fit_mixing_model(
        documents(spark, TRAINING_DOCS * 40 + [(0, " ".join(rare_chars))])
    )
    corrections_by_previous_byte = model.corrections.reshape(256, -1)
    assert corrections_by_previous_byte[list(rare_chars.encode())].any(axis=1).all()
    assert not corrections_by_previous_byte[ord("~")].any()
    assert bits_per_byte(model, prose(random.Random(1000), 2000))[0] < 1.6
