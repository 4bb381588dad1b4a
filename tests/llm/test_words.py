"""Test the vectorized word utilities against plain Python."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from basketcast.llm import batches
from basketcast.llm.arrays import pack_binary, unpack_binary
from basketcast.llm.scratch import BROADCAST_THRESHOLD_KEY, scratch_tables
from basketcast.llm.words import ALPHANUMERIC, shingle_hashes, split_words
from basketcast.sources.files import exists
from tests.llm.corpora import documents, edge_case_rows, tokens

TEXT_FRAGMENTS = ["a", "b", "é", "\0", " ", "\n", "\x1c", ".", "a" * 7, "ab" * 15]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
)


def assert_one_to_one(values: list, hashes: np.ndarray) -> None:
    assert (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_splits_words_and_hashes_by_content(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in tokens(text)]
    assert words.counts().tolist() == [len(tokens(text)) for text in texts]
    assert (
        words.take(np.arange(len(expected))).cast(pa.binary()).to_pylist() == expected
    )
    assert_one_to_one(expected, words.hashes())
    assert_one_to_one([word[:4] for word in expected], words.hashes(4))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 7))
def test_shingles_do_not_cross_text_boundaries(texts, size):
    shingles_per_text = [
        [
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        ]
        for words in map(tokens, texts)
    ]
    hashes, counts = shingle_hashes(split_words(pa.array(texts, pa.string())), size)
    assert counts.tolist() == list(map(len, shingles_per_text))
    assert_one_to_one(sum(shingles_per_text, []), hashes)


def test_alphanumeric_words_split_only_on_ascii_delimiters():
    text = "".join(f"a{chr(code)}b" for code in range(300)).lower()
    expected = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    words = split_words(pa.array([text]), ALPHANUMERIC)
    assert words.take(np.arange(words.bounds[-1])).to_pylist() == expected


def test_unpack_binary_handles_sliced_arrays():
    values, offsets = unpack_binary(
        pack_binary(np.arange(6), [0, 1, 1, 4, 6])[1:3], np.int64
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3], [0, 0, 3])


def test_slices_cover_all_rows_and_isolate_oversized_row():
    texts = pa.array(["a", None, "x" * 5000, "", "b"])
    assert list(batches.slice_by_bytes(texts, 1000)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_key_counts_are_exact_when_tasks_flush_partial_counts(spark, monkeypatch):
    monkeypatch.setattr(batches, "TALLY_KEYS", 4)

    def get_word_lengths(batch: pa.RecordBatch) -> np.ndarray:
        words = split_words(batch["text"])
        return words.ends - words.starts

    counts_df = batches.count_keys(documents(spark, edge_case_rows()), get_word_lengths)
    assert dict(counts_df.collect()) == Counter(
        len(w) for _, t in edge_case_rows() for w in tokens(t)
    )


def test_scratch_tables_delete_files_and_restore_config(spark):
    original_threshold = spark.conf.get(BROADCAST_THRESHOLD_KEY)
    with scratch_tables(spark) as materialize:
        path, *_ = materialize(spark.range(3)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in path and exists(spark, path)
    assert not exists(spark, path)
    assert spark.conf.get(BROADCAST_THRESHOLD_KEY) == original_threshold
