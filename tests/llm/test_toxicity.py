"""Test maximal segments against brute force, and detection of injected toxic passages."""

import random
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from basketcast.llm import queries, toxicity
from basketcast.llm.corpus import read_table
from basketcast.llm.labels import sample_labelled_docs
from tests.compare import index_by_key
from tests.llm.corpora import documents, sort_rows, edge_case_rows, prose, table, words

# Made-up insults.
INSULTS = ["grumpfig", "grumpfer", "grumpfos", "zwack"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(rng: random.Random, n_clean_words: int) -> str:
    return " ".join(
        rng.sample(
            all_words := words(rng, n_clean_words) + rng.sample(INSULTS, 3),
            len(all_words),
        )
    )


@pytest.fixture(scope="module")
def examples(spark):
    """Return training documents and labels.

    A third of the documents are near-duplicates of one toxic text whose other words are harmless.
    """
    rng = random.Random(4)
    texts = [prose(rng, 200) for _ in range(180)] + [
        make_toxic_text(rng, 200) for _ in range(30)
    ]
    duplicated_text = "quite harmless bystanders " + make_toxic_text(rng, 200)
    texts += [f"{duplicated_text} {i}" for i in range(105)]
    labels = [(doc_id, int(doc_id >= 180)) for doc_id in range(len(texts))]
    labels += [(None, 1), (9000, 1), (9002, 0), (9005, None), (0, 0)]
    docs = documents(spark, [*enumerate(texts), *edge_case_rows()])
    return docs, table(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return toxicity.fit_toxicity_model(*examples)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.integers(-6, 5), max_size=14))
def test_maximal_segments_match_recursive_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]

    def find_segments(start: int, end: int) -> list[tuple]:
        ranges = combinations(range(start, end + 1), 2)
        candidates = [
            (prefix_sums[b] - prefix_sums[a], a - b, a, b)
            for a, b in ranges
            if prefix_sums[b] > prefix_sums[a]
        ]
        if not candidates:
            return []
        *_, a, b = max(candidates)
        return [*find_segments(start, a), (a, b), *find_segments(b, end)]

    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    actual = toxicity.find_maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[s.first], positive_indices[s.last] + 1) for s in actual
    ] == find_segments(0, len(scores))


def test_prior_shrinks_rare_terms_and_scores_neutral_terms_zero():
    toxic_counts = np.array([1, 100, 5, 50])
    clean_counts = np.array([0, 900, 0, 0])
    singleton, neutral, rare, frequent = toxicity.term_log_odds(
        toxic_counts, clean_counts, base_rate=0.1
    )
    assert abs(neutral) < 1e-6 < singleton < 0.1 < 3 < rare < frequent


def test_finds_passages_in_long_text_without_flagging_clean_texts(spark, model):
    rng = random.Random(5)
    sections = [
        prose(rng, 30_000),
        "ZWACK! ka Grumpfer, zwack",
        prose(rng, 9000),
        "zwack " * 3,
    ]
    rows = [
        (1, " ".join(sections)),
        (2, f"grumpfling {prose(rng, 20)} grumpfest"),
        (3, "quite harmless bystanders"),
        (4, prose(rng, 30_000)),
    ]
    scored = index_by_key(
        toxicity.score_toxicity(documents(spark, rows), model), "doc_id"
    )
    assert [(p.start, p.end) for p in scored[1].passages] == [
        (30_000, 30_004),
        (39_004, 39_007),
    ]
    assert scored[1].e_value < min(passage.e_value for passage in scored[1].passages)
    assert [scored[doc_id].score > 0.7 for doc_id in (1, 2, 3, 4)] == [
        True,
        True,
        False,
        False,
    ]


def test_edge_case_rows_are_scored_and_pass_filter_unchanged(spark, model):
    docs = documents(spark, [*edge_case_rows(), (None, "zwack zwack grumpfig")])
    rows = toxicity.score_toxicity(docs, model).collect()
    assert len(rows) == len(edge_case_rows()) + 1 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        row[-2:] == (None, []) and row.score == 0 for row in rows if not row.text
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert sort_rows(filtered_df.collect()) == sort_rows(
        documents(spark, edge_case_rows()).collect()
    )


def test_scores_are_independent_of_broadcast_term_limit(examples, model):
    join_model = toxicity.fit_toxicity_model(*examples, broadcast_terms=1)
    assert len(model.terms) == 1 + join_model.rare_terms.count() > 3
    broadcast_rows, join_rows = (
        toxicity.score_toxicity(examples[0], m).collect() for m in (model, join_model)
    )
    assert sort_rows(join_rows) == sort_rows(broadcast_rows)


@pytest.mark.parametrize("rows", [[], [(1, "zwack zwack")]], ids=["empty", "one kind"])
def test_scores_are_zero_when_trained_without_both_classes(spark, rows):
    docs = documents(spark, rows)
    empty_model = toxicity.fit_toxicity_model(
        docs, table(spark, [(1, 1)], LABEL_SCHEMA)
    )
    assert [
        row.score for row in toxicity.score_toxicity(docs, empty_model).collect()
    ] == [0] * len(rows)


def test_sample_respects_size_limit_and_excludes_invalid_labels(spark):
    docs = documents(spark, [(doc_id, "") for doc_id in range(20)])
    labels = table(
        spark, [(0, 0), (0, 1), (1, None), (2, 7), (3, 1), (3, 1), (4, 0)], LABEL_SCHEMA
    )
    sample = sample_labelled_docs(docs, labels, "toxic", 10).select("doc_id", "label")
    assert sort_rows(sample.collect()) == [(3, 1), (4, 0)]
    assert sample_labelled_docs(docs, labels, "toxic", 1).count() == 1


def test_job_precision_and_recall_on_held_out_labels(spark, medium_corpus):
    scores_df = queries.toxicity_scores(spark, medium_corpus).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, medium_corpus, "labels"), "doc_id")
    true_positives, predicted_positives, actual_positives = labelled_df.agg(
        F.sum(col("predicted") * col("toxic")), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert (
        true_positives / predicted_positives > 0.98
        and true_positives / actual_positives > 0.9
    )
