"""Test that join-based line deduplication matches a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from basketcast.llm import line_postings, queries
from basketcast.llm.corpus import MAX_DOC_ID, select_keyed_docs
from basketcast.llm.line_dedup import deduplicate_lines
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_rows,
    edge_case_rows,
    prose,
    tokens,
)


def brute_force(rows: list[tuple], percent: int) -> list[tuple]:
    """Deduplicate lines in (id, hash, text) rows by comparing each with all earlier lines."""
    line_sizes, postings, results = [], {}, {}
    for row in sorted(
        set(rows), key=lambda row: (MAX_DOC_ID if row[0] is None else row[0], row[1])
    ):
        lines, kept_lines = (row[2] or "").split("\n"), []
        for line in lines:
            line_tokens = set(tokens(line, lower=True))
            overlaps = np.zeros(len(line_sizes), int)
            for token in line_tokens:
                overlaps[postings.get(token, [])] += 1
                postings[token] = np.append(
                    postings.get(token, []), len(line_sizes)
                ).astype(int)
            if (
                not line_tokens
                or not (
                    100 * overlaps
                    >= percent * (len(line_tokens) - overlaps + line_sizes)
                ).any()
            ):
                kept_lines.append(line)
            line_sizes = np.append(line_sizes, len(line_tokens))
        text = None if row[2] is None else "\n".join(kept_lines)
        n_lines = sum(bool(tokens(line)) for line in lines)
        results[row] = row[0], text, n_lines, len(lines) - len(kept_lines)
    return [results[row] for row in rows]


def make_corpus() -> list[tuple]:
    """Build a corpus with near-threshold lines, frequent tokens and a large cluster of variants."""
    rng = random.Random(10)
    originals = [
        prose(rng, size)
        for size in (1, 3, 4, 5, 8, 9, 15, 16, 17, 31, 33, 64, 300, 900)
    ]

    def make_line() -> str:
        original = rng.choice([originals[9], rng.choice(originals)])
        variant = apply_random_edits(
            rng, original, rng.randint(0, 1 + original.count(" ") // 4)
        )
        frequent_tokens = " ".join(rng.choices("abcdefghijkL", k=rng.randint(1, 14)))
        return rng.choice(
            [variant, variant, variant.upper(), frequent_tokens, "", " \r"]
        )

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 12))) for _ in range(250)
    ]
    return [*zip(rng.sample(range(1000), len(texts)), texts), *edge_case_rows()]


@pytest.mark.parametrize(
    "percent, limits",
    [(80, {}), (60, {"SHARD_POSTINGS": 15}), (90, {"MAX_POSTINGS": 5_000})],
)
def test_deduplicated_lines_match_brute_force(
    large_scale, monkeypatch, percent, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(line_postings, name, limit)
    docs = documents(large_scale, make_corpus())
    result_df = deduplicate_lines(docs, percent)
    assert result_df.columns == [*docs.columns, "n_lines", "n_removed"]
    actual = result_df.select("doc_id", "text", "n_lines", "n_removed").collect()
    assert sort_rows(actual) == sort_rows(
        brute_force(select_keyed_docs(docs).collect(), percent)
    )


def test_removed_lines_still_match_later_lines_and_threshold_is_inclusive(spark):
    rows = [
        (3, "b c d e f g\nB C D E F"),
        (1, "a b c d\n\nd c b a a\n"),
        (2, "a b c d e\nb c d e"),
    ]
    result_df = deduplicate_lines(documents(spark, rows)).select(
        "doc_id", "text", "n_removed"
    )
    assert sort_rows(result_df.collect()) == [
        (1, "a b c d\n\n", 1),
        (2, "", 2),
        (3, "b c d e f g", 1),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "\n ")]], ids=["empty", "no tokens"]
)
def test_input_without_tokens_is_unchanged(spark, rows):
    result_df = deduplicate_lines(documents(spark, rows)).select(
        "doc_id", "text", "n_removed"
    )
    assert sort_rows(result_df.collect()) == [(*row, 0) for row in rows]


def test_job_matches_brute_force(spark, small_corpus):
    docs = pq.read_table(f"{small_corpus}/documents.parquet").to_pylist()
    expected = brute_force([(doc["doc_id"], 0, doc["text"]) for doc in docs], 80)
    assert sort_rows(
        queries.deduplicated_lines(spark, small_corpus).collect()
    ) == sort_rows(expected)
