"""Test that sequence packing keeps each token once, respects capacity and minimizes padding."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketcast.llm import queries, tokens
from basketcast.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
    pack_in_pools,
)
from tests.llm.corpora import documents, sort_rows, edge_case_rows, prose

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
WORD_BPE_PATH = str(TOKENIZER_DIR / queries.TOKENIZER_FILE)
EDGE_CASE_FRAGMENTS = [
    *"aZéÉßΣİ'sll ,.!#_ÿ1\n\x85\x1c",
    "J̌",
    "é",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(Path(WORD_BPE_PATH).read_text())


def expected_pieces(rows: list[tuple], piece_size: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(WORD_BPE_PATH)
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), piece_size)):
            pieces.append(
                (doc_id, piece_index, start, ids[start : start + piece_size].tobytes())
            )
    return pieces


def assert_valid_packing(
    sequence_ids, offsets, lengths, capacity: SequenceCapacity
) -> int:
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    usage_by_sequence = {}
    for sequence_id, offset, length in sorted(zip(sequence_ids, offsets, lengths)):
        previous_usage = usage_by_sequence.get(sequence_id, np.zeros(3, int))
        assert offset == previous_usage[0]
        usage_by_sequence[sequence_id] = previous_usage + [length, 1, length**2]
    assert all((usage <= capacity.limits).all() for usage in usage_by_sequence.values())
    return len(usage_by_sequence)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.by_word
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_token_ids_are_unchanged_with_full_cache_or_whitespace_preserving_tokenizer(
    encoder, monkeypatch
):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 0)
    byte_encoder = tokens.Encoder((TOKENIZER_DIR / "byte_bpe_50k.json").read_text())
    assert not byte_encoder.by_word
    text = prose(random.Random(2), 300).title()
    for current_encoder in (encoder, byte_encoder):
        expected = current_encoder.tokenizer.encode(text).ids
        assert current_encoder.encode(pa.array([text, None])).to_pylist() == [
            expected,
            [],
        ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 70)), st.integers(1, 6), st.sampled_from([0.5, 0.7, 1.0])
)
def test_packing_respects_all_capacity_limits(lengths, max_documents, attention):
    capacity = SequenceCapacity(100, max_documents, attention)
    assert_valid_packing(
        *pack_best_fit(np.array(lengths, int), capacity), lengths, capacity
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 45)),
    st.sampled_from([2, 4, 64]),
    st.sampled_from([0.5, 1.0]),
)
def test_best_fit_matches_brute_force(lengths, max_documents, attention):
    # Power-of-two limits and weights keep the norms exact, so rounding cannot affect ties.
    capacity = SequenceCapacity(64, max_documents, attention, (1, 0.5, 2))
    residuals = []
    expected = {}
    for piece_index, length in sorted(enumerate(lengths), key=lambda entry: -entry[1]):
        remaining = [
            residual - [length, 1, length**2]
            for residual in [*residuals, np.array(capacity.limits)]
        ]
        norms = [
            (residual / capacity.limits) ** 2 @ capacity.weights
            for residual in remaining
        ]
        candidates = [n for n in range(len(residuals)) if remaining[n].min() >= 0]
        best = expected[piece_index] = min(
            candidates, key=norms.__getitem__, default=len(residuals)
        )
        residuals[best : best + 1] = [remaining[best]]
    assert (
        dict(enumerate(pack_best_fit(np.array(lengths, int), capacity)[0])) == expected
    )


def test_ten_thousand_empty_texts_pack_into_five_sequences(spark):
    packed_df = pack_documents(
        documents(spark, [(n, "") for n in range(10_000)]), WORD_BPE_PATH
    )
    assert packed_df.select("sequence_id").distinct().count() == 5


def test_partially_filled_sequences_carry_over_to_next_pool():
    pools = pack_in_pools(
        iter([pa.record_batch({"length": [10] * 40})] * 25), SequenceCapacity(100), 25
    )
    piece_counts = [
        np.unique(sequence_ids, return_counts=True)[1] for _, sequence_ids, _ in pools
    ]
    assert np.concatenate(piece_counts).tolist() == [10] * 100


def test_weights_determine_best_fit_sequence():
    lengths = np.array([70, 40, 40, 10])
    by_tokens, _ = pack_best_fit(lengths, SequenceCapacity(100, weights=(1, 0, 0)))
    by_attention, _ = pack_best_fit(lengths, SequenceCapacity(100, weights=(0, 0, 1)))
    assert (by_tokens.tolist(), by_attention.tolist()) == ([0, 1, 1, 1], [0, 1, 1, 0])


def test_ties_resolve_to_first_sequence():
    assert pack_best_fit(np.array([60, 60, 30]), SequenceCapacity(100))[0].tolist() == [
        0,
        1,
        0,
    ]


def test_edge_case_rows_preserve_all_tokens_across_shards(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, prose(rng, rng.randint(1, 90))) for doc_id in range(150)
    ] + edge_case_rows()
    rows += [(7, "one row, many times")] * 90
    capacity = SequenceCapacity(tokens=256, documents=5, attention=0.25)
    packed_df = pack_documents(
        documents(spark, rows), WORD_BPE_PATH, capacity, pool_size=25
    )
    pieces = packed_df.collect()

    actual = [(piece.doc_id, piece.piece, piece.start, piece.ids) for piece in pieces]
    assert sort_rows(actual) == sort_rows(expected_pieces(rows, 128))
    assert_valid_packing(
        *zip(*((p.sequence_id, p.offset, p.length) for p in pieces)), capacity
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in pieces
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, []), WORD_BPE_PATH).collect() == []


def test_job_uses_near_optimal_sequence_count(spark, small_corpus):
    docs = pq.read_table(f"{small_corpus}/documents.parquet").to_pydict()
    expected = expected_pieces(list(zip(docs["doc_id"], docs["text"])), 2048)
    pieces = queries.packed_pieces(spark, small_corpus).collect()
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(
        (*piece_key, len(ids) // 4, zlib.crc32(ids)) for *piece_key, ids in expected
    )
    num_sequences = assert_valid_packing(
        *zip(*((p.sequence_id, p.offset, p.length) for p in pieces)), SequenceCapacity()
    )
    assert num_sequences <= 1.005 * sum(piece.length for piece in pieces) / 2048
