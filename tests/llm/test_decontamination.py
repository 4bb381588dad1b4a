"""Tests that winnowing finds the same matches as a brute-force comparison of all windows."""

import random
import re

import numpy as np
import pytest

from basketcast.llm import decontamination, queries
from basketcast.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm.corpora import (
    assert_agrees_with_sql,
    documents,
    sort_rows,
    merge_into_ranges,
    edge_case_rows,
    prose,
    table,
    with_conflicting_columns,
    words,
)


def make_corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(1)
    passages = [words(rng, length) for length in (40, 25, 11, 10, 9, 4, 2)]
    items = [(item_id, " ".join(passage)) for item_id, passage in enumerate(passages)]
    items += [(20, None), (21, "?!"), (22, "SOLO"), (23, "again " * 30)]
    items += [items[0], (24, items[1][1])]
    items += [(None, "orphan item"), (25, " ".join(rng.choices("ab", k=30)))]
    docs = [(0, "an orphan, item!"), (1, " ".join(rng.choices("ab", k=900)))]
    for doc_id in range(2, 120):
        parts = []
        for passage in rng.sample(passages, 2):
            start = rng.choice([0, 0, rng.randrange(len(passage))])
            excerpt = passage[start : start + rng.choice([3, 9, 10, 11, 40])]
            parts += [
                prose(rng, rng.choice([0, 1, 20])),
                rng.choice([" ", ",\n"]).join(excerpt),
            ]
        docs.append((doc_id, " ".join(parts).replace("k", rng.choice("kK"))))
    return docs + edge_case_rows(), items


def brute_force(text: str | None, items: list[tuple], span: int) -> tuple:
    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))

    item_ids_by_window = {}
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        for start in range(max(len(item_tokens) - span + 1, bool(item_tokens))):
            item_ids_by_window.setdefault(item_tokens[start : start + span], set()).add(
                item_id
            )
    doc_tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for size in set(map(len, item_ids_by_window)):
        for start in range(len(doc_tokens) - size + 1):
            if item_ids := item_ids_by_window.get(doc_tokens[start : start + size]):
                matched_positions.update(range(start, start + size))
                matched_ids |= item_ids
    return (
        len(doc_tokens),
        merge_into_ranges(matched_positions),
        sorted(matched_ids - {None}),
    )


def make_benchmark_df(spark, items):
    return with_conflicting_columns(table(spark, items, "item_id long, text string"))


@pytest.mark.parametrize("span, gram, filter_bits", [(10, 7, 2**28), (8, 2, 2**12)])
def test_spans_and_items_match_brute_force(
    large_scale, monkeypatch, span, gram, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    docs, items = make_corpus()
    input_dfs = documents(large_scale, docs), make_benchmark_df(large_scale, items)
    actual = [
        (row.doc_id, row.n_words, list(map(tuple, row.spans)), row.item_ids)
        for row in find_contamination(*input_dfs, span, gram).collect()
    ]
    expected = [(doc_id, *brute_force(text, items, span)) for doc_id, text in docs]
    assert sort_rows(actual) == sort_rows(expected)


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    rows = [
        (1, "a secret answer"),
        (1, "clean"),
        (None, "Secret, answer"),
        (None, "x"),
        (2, None),
    ]
    docs = documents(spark, rows)
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, [(1, "secret answer")]))
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        [rows[1], *rows[3:]]
    )


def test_empty_tables(spark):
    (row,) = find_contamination(
        documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    ).collect()
    assert (row.n_words, row.spans, row.item_ids) == (2, [], [])
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_winnow_selects_rightmost_minimum_hash_per_window():
    gram_hashes = np.array([7, 3, 9, 3, 8, 8, 8, 8, 1])
    assert winnow(gram_hashes, np.arange(7), 3).tolist() == [1, 3, 6, 7, 8]


def test_job_matches_reference_sql(spark, small_corpus):
    result_df = queries.benchmark_contamination(spark, small_corpus)
    result_table = assert_agrees_with_sql(
        result_df, small_corpus, queries.BENCHMARK_CONTAMINATION_SQL
    )
    assert any(result_table["contaminated"].to_pylist())
