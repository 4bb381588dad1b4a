"""Test that the filtered Jaccard join matches brute-force pairs and connected components."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketcast.llm import jaccard_join, queries, shingle_sets
from basketcast.llm.components import connected_components
from basketcast.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    count_similar_docs,
    similar_pairs,
)
from basketcast.llm.scratch import scratch_tables
from tests.llm.corpora import (
    assert_agrees_with_sql,
    documents,
    apply_random_edits,
    sort_rows,
    edge_case_rows,
    prose,
    table,
    tokens,
    words,
)

SETS = st.sets(st.integers(0, 30))


def shingle_set(text: str | None, width: int) -> set[tuple]:
    doc_tokens = tokens(text, lower=True)
    return {
        tuple(doc_tokens[i : i + width])
        for i in range(max(len(doc_tokens) - width + 1, bool(doc_tokens)))
    }


def find_similar_pairs(sets: list[set], percent: int) -> dict[tuple[int, int], float]:
    similarities = {}
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (
            union := len(left) + len(right) - overlap
        ):
            similarities[i, j] = overlap / union
    return similarities


def groups_of(num_nodes: int, edges) -> list[set[int]]:
    components = [{node} for node in range(num_nodes)]
    for i, j in edges:
        merged = components[i] | components[j]
        for node in merged:
            components[node] = merged
    return components


def make_corpus() -> list[tuple]:
    """Build a corpus of near-duplicate documents.

    Includes variants near the similarity threshold, a chain of overlapping texts, clusters
    whose original is absent, and documents that share a passage.
    """
    rng = random.Random(12)
    passage, chain = prose(rng, 60), words(rng, 400)
    texts = ["One two", "one TWO", "one two three", "a b c d e f g", "a b c d e f g h"]
    for original in (prose(rng, size) for size in (8, 30, 120, 120, 300)):
        max_edits = 2 + len(original) // 150
        texts += [
            apply_random_edits(rng, original, rng.randint(1, max_edits))
            for _ in range(25)
        ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 12)]
    texts += [f"{prose(rng, rng.randint(0, 25))} {passage}" for _ in range(40)] + [
        texts[70]
    ] * 60
    return [*zip(rng.sample(range(1000), len(texts)), texts), *edge_case_rows()]


@pytest.mark.parametrize(
    "width, percent, chunk_bytes", [(5, 75, 20_000), (2, 90, 2**22)]
)
def test_components_match_brute_force(
    large_scale, monkeypatch, width, percent, chunk_bytes
):
    monkeypatch.setattr(shingle_sets, "CHUNK_BYTES", chunk_bytes)
    rows = make_corpus()
    sets = [shingle_set(text, width) for _, text in rows]
    expected = []
    for row, shingles, component in zip(
        rows, sets, groups_of(len(rows), find_similar_pairs(sets, percent))
    ):
        ids = [rows[node][0] for node in component if rows[node][0] is not None]
        expected.append((row[0], len(shingles), min(ids, default=None), len(component)))
    result_df = jaccard_components(documents(large_scale, rows), width, percent)
    assert sort_rows(result_df.drop("text_hash", "first").collect()) == sort_rows(
        expected
    )


def test_similar_pairs_match_brute_force(spark):
    rows = make_corpus()[: -len(edge_case_rows())]
    ids = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    pairs, ids = find_similar_pairs([shingle_set(text, 5) for text in ids], 75), list(
        ids.values()
    )
    expected = [
        (*sorted((ids[i], ids[j])), jaccard) for (i, j), jaccard in pairs.items()
    ]
    assert 0.75 in pairs.values()
    assert sort_rows(similar_pairs(documents(spark, rows)).collect()) == sort_rows(
        expected
    )


def test_similar_doc_counts_match_brute_force(spark):
    rows, expected = make_corpus(), []
    pairs = find_similar_pairs([shingle_set(text, 5) for _, text in rows], 75)
    counts = Counter(node for pair in pairs for node in pair)
    for node, (doc_id, text) in enumerate(rows):
        ids = [
            other_id
            for other_id, other_text in rows
            if other_text == text and other_id is not None
        ]
        expected.append((doc_id, min(ids, default=None), counts[node]))
    assert sort_rows(count_similar_docs(documents(spark, rows)).collect()) == sort_rows(
        expected
    )


def test_large_component_needs_few_candidate_pairs_and_verifies_each_once(
    spark, monkeypatch
):
    rng = random.Random(13)
    verified_pairs = []
    original_verify = jaccard_join._verify
    original = prose(rng, 300)
    rows = [(doc_id, apply_random_edits(rng, original, 3)) for doc_id in range(1500)]

    def spy_verify(pairs, *args):
        verified_pairs.extend(pairs.collect())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verify", spy_verify)
    components_df = jaccard_components(documents(spark, rows)).select(
        "component_id", "component_size"
    )
    assert components_df.distinct().collect() == [(0, len(rows))]
    assert len(set(verified_pairs)) == len(verified_pairs) < 5 * len(rows)


def test_drop_near_duplicates_keeps_one_unchanged_row_per_component(spark):
    rows = [
        (5, "a b"),
        (2, "A b"),
        (2, "A b"),
        (2, "other"),
        (None, "a b"),
        (None, "own"),
    ]
    rows += [(7, None), (8, ""), (3, "c d"), (4, "c  d")]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    expected_df = documents(spark, [rows[i] for i in (1, 3, 5, 6, 7, 8)])
    assert deduplicated_df.columns == expected_df.columns
    assert sort_rows(deduplicated_df.collect()) == sort_rows(expected_df.collect())


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_empty_input_returns_no_similar_doc_counts(spark):
    assert count_similar_docs(documents(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(SETS, SETS)
def test_suffix_filter_is_a_lower_bound_and_exact_at_full_depth(left, right):
    arrays = np.array(sorted(left)), np.array(sorted(right))
    assert jaccard_join.hamming_lower_bound(*arrays) <= len(left ^ right)
    assert jaccard_join.hamming_lower_bound(*arrays, depth=8) == len(left ^ right)


def test_components_are_merged_across_tasks(spark):
    rng = random.Random(14)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 150)),
        (70, 70),
        (71, 72),
    ]
    components = groups_of(151, edges)
    with scratch_tables(spark) as store:
        roots = connected_components(
            table(spark, edges, "a long, b long"), store, 40
        ).collect()
    assert sorted(roots) == [
        (n, min(component))
        for n, component in enumerate(components)
        if n > min(component)
    ]


def test_job_matches_reference_sql(spark, small_corpus):
    result_df = queries.near_duplicate_groups(spark, small_corpus)
    assert_agrees_with_sql(result_df, small_corpus, queries.NEAR_DUPLICATE_GROUPS_SQL)


def test_pages_sharing_only_a_template_are_not_candidate_pairs(spark, monkeypatch):
    rng = random.Random(21)
    candidate_counts = []
    original_meetings = jaccard_join.meetings
    template = prose(rng, 164)
    rows = [(doc_id, f"{template} {prose(rng, 40)}") for doc_id in range(600)]

    def spy_meetings(*args):
        candidate_counts.append(original_meetings(*args).count())
        return original_meetings(*args)

    monkeypatch.setattr(jaccard_join, "meetings", spy_meetings)
    components_df = jaccard_join.jaccard_components(
        documents(spark, [*rows, (600, rows[0][1])])
    )
    assert components_df.filter("doc_id != component_id").select(
        "doc_id"
    ).collect() == [(600,)]
    assert 0 < sum(candidate_counts) < len(rows)
