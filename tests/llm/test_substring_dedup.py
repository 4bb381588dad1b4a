"""Test factorization-based substring deduplication against a comparison of all windows."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketcast.llm import queries, window_index
from basketcast.llm.substring_dedup import (
    deduplicate_substrings,
    find_duplicate_spans,
    factorize,
    with_references,
)
from tests.llm.corpora import (
    assert_agrees_with_sql,
    documents,
    apply_random_edits,
    sort_rows,
    merge_into_ranges,
    edge_case_rows,
    prose,
    tokens,
)


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    def build_ngrams(words: list[bytes]) -> list[bytes]:
        return [
            b" ".join(words[i : i + window]) for i in range(len(words) - window + 1)
        ]

    first_doc_ids, results = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for ngram in build_ngrams(tokens(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words, covered = tokens(text), set()
        for start, ngram in enumerate(
            build_ngrams(words) if doc_id is not None else []
        ):
            if first_doc_ids[ngram] < doc_id:
                covered.update(range(start, start + window))
        remaining_words = [word for pos, word in enumerate(words) if pos not in covered]
        results.append(
            (
                doc_id,
                len(words),
                merge_into_ranges(covered),
                text is None,
                remaining_words,
            )
        )
    return results


def make_corpus(window: int) -> list[tuple]:
    """Build texts from spans of earlier texts, both near the window size and much longer."""
    rng = random.Random(11)
    texts = [prose(rng, 900), " ".join(rng.choices("ab", k=700)), "again " * 60]
    for _ in range(80):
        parts = []
        for source in rng.choices(texts, k=3):
            words = source.split()
            start = rng.randrange(len(words))
            length = rng.choice([window - 1, window, window + 1, 2 * window, 600])
            parts += [
                *words[start : start + length],
                *prose(rng, rng.choice([0, 0, 40])).split(),
            ]
        text = apply_random_edits(rng, " ".join(parts), rng.randint(0, 3))
        texts.append(text.replace(" ka", "\n\tka") + " z")
    texts += [texts[0]] * 40
    return [*zip(rng.sample(range(1000), len(texts)), texts), *edge_case_rows()]


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("abc", max_size=30), st.text("ab|", max_size=40), st.integers(1, 7))
def test_factorization_is_greedy_and_spans_cover_exactly_the_shared_windows(
    text, reference, window
):
    boundaries = factorize(text, reference)
    for start, end in zip(boundaries, boundaries[1:]):
        assert end == start + 1 or text[start:end] in reference
        assert end == len(text) or text[start : end + 1] not in reference

    starts = [
        i for i in range(len(text) - window + 1) if text[i : i + window] in reference
    ]
    covered = {
        pos
        for span in find_duplicate_spans(text, reference, window)
        for pos in range(*span)
    }
    assert covered == {start + offset for start in starts for offset in range(window)}


def test_finds_window_spanning_two_short_factors():
    assert factorize("abcdef", "abc|bcdef") == [0, 3, 6]
    assert list(find_duplicate_spans("abcdef", "abc|bcdef", 5)) == [(1, 6)]


@pytest.mark.parametrize("window, chunk_bytes", [(50, 20_000), (9, 2**22)])
def test_spans_and_texts_match_brute_force(
    large_scale, monkeypatch, window, chunk_bytes
):
    monkeypatch.setattr(window_index, "CHUNK_BYTES", chunk_bytes)
    rows = make_corpus(window)
    actual = [
        (
            row.doc_id,
            row.n_words,
            list(map(tuple, row.spans)),
            row.text is None,
            tokens(row.text),
        )
        for row in deduplicate_substrings(
            documents(large_scale, rows), window
        ).collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, window))


def test_texts_with_duplicate_doc_id_get_only_their_own_references(large_scale):
    rng = random.Random(3)
    texts = [prose(rng, 60) for _ in range(100)]
    rows = [(1, text) for text in texts] + [(2, f"{text} z") for text in texts]
    rows += [(2, prose(rng, 60)), *enumerate(texts, 3)]
    docs = documents(large_scale, rows)

    reference_counts = [
        len(row.references or []) for row in with_references(docs, 50).collect()
    ]
    assert sorted(reference_counts) == [0] * 101 + [1] * 200
    actual = deduplicate_substrings(docs).collect()
    spans = [(row.doc_id, row.n_words, list(map(tuple, row.spans))) for row in actual]
    assert sort_rows(spans) == sort_rows(row[:3] for row in brute_force(rows, 50))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " x\na\tb  c y\n\nz a b c"), (3, "A b c "), (4, "")]
    result_df = deduplicate_substrings(documents(spark, rows), 3).select(
        "doc_id", "text"
    )
    assert sort_rows(result_df.collect()) == [rows[0], (2, " x\ny\n\nz "), *rows[2:]]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")]], ids=["empty", "no windows"]
)
def test_input_without_full_window_is_unchanged(spark, rows):
    result_df = deduplicate_substrings(documents(spark, rows))
    assert sort_rows(result_df.select("doc_id", "text").collect()) == rows


def test_job_matches_reference_sql(spark, small_corpus):
    result_df = queries.deduplicated_substrings(spark, small_corpus)
    rows = assert_agrees_with_sql(
        result_df, small_corpus, queries.DEDUPLICATED_SUBSTRINGS_SQL
    )
    assert any(rows["n_removed"].to_pylist())
