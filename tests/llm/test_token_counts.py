"""Test token counts against the reference ``tokenizers`` and ``tiktoken`` libraries."""

import base64
import json
import os
import random
import string
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketcast.llm import queries
from basketcast.llm.corpus import read_table
from basketcast.llm.pretokens import PreTokenizer
from basketcast.llm.token_counts import MergeTable, count_tokens, tokens_per_text
from tests.llm.corpora import documents, sort_rows, edge_case_rows

TOKENIZER_PATH = os.path.join(
    os.environ["TOKENIZER_DIR"], queries.COUNTING_TOKENIZER_FILE
)
TABLE = MergeTable.from_file(TOKENIZER_PATH)
SPLITTER = PreTokenizer()
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)

# The byte-level BPE pre-tokenization regex. A tiktoken rank file does not include it.
PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Text fragments that exercise the pre-tokenization and special-token rules.
EDGE_CASE_FRAGMENTS = [
    *"' ' s t re ve m ll d l r S a é 語 1 ٣ ½ ! . 🙂 <|endoftext|> <|endoftext |>".split(),
    *"  \n\t\r\x0b\x1c\x85\xa0\u2003\u200b\u0301\0",
]


def expected_token_count(text: str | None, tokenizer: Tokenizer = LIBRARY) -> int:
    return len(tokenizer.encode(text or "", add_special_tokens=False))


def assert_counts_agree(texts: list[str]) -> None:
    counts = tokens_per_text(pa.array(texts, pa.string()), TABLE, SPLITTER)
    assert counts.tolist() == [expected_token_count(text) for text in texts]


def write_modified_tokenizer(tmp_path: Path, **overrides) -> str:
    path = tmp_path / "tokenizer.json"
    path.write_text(
        json.dumps(
            json.loads(Path(TOKENIZER_PATH).read_text(encoding="utf-8")) | overrides
        )
    )
    return str(path)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text()
    )
)
def test_counts_match_reference_for_arbitrary_batches(texts):
    assert_counts_agree(texts)


def test_counts_match_reference_for_all_edge_case_fragment_triples():
    assert_counts_agree(
        [
            a + b + c
            for a in EDGE_CASE_FRAGMENTS
            for b in EDGE_CASE_FRAGMENTS
            for c in EDGE_CASE_FRAGMENTS
        ]
    )


def test_unicode_character_classes_match_reference():
    code_points = [c for c in range(0, sys.maxunicode, 37) if not 0xD800 <= c < 0xE000]
    assert_counts_agree([f"the{chr(code)}'s  {chr(code)}12" for code in code_points])


def test_counts_match_reference_for_repetitive_and_very_long_pretokens():
    rng = random.Random(1)
    repetitive_texts = [
        unit * n
        for unit in ("a", "ab", "=", " ", "\n", "0", "語")
        for n in range(1, 70)
    ]
    long_texts = [
        "".join(rng.choices(alphabet, k=200_000))
        for alphabet in ("acgt", string.ascii_letters)
    ]
    assert_counts_agree([*repetitive_texts, *long_texts, "x" * 1_000_001])


def test_counts_edge_case_rows_and_preserves_columns(spark):
    docs = documents(spark, edge_case_rows()).withColumnsRenamed(
        {"size": "n_tokens", "key": "n_bytes"}
    )
    result_df = count_tokens(docs, TOKENIZER_PATH)
    assert result_df.columns == docs.columns
    assert sort_rows(
        result_df.select("doc_id", "n_bytes", "n_tokens", "count").collect()
    ) == sort_rows(
        (doc_id, len((text or "").encode()), expected_token_count(text), "extra")
        for doc_id, text in edge_case_rows()
    )
    assert count_tokens(documents(spark, []), TOKENIZER_PATH).count() == 0


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT CAST(X'6869FF21' AS string) AS text")
    assert count_tokens(invalid_df, TOKENIZER_PATH).select(
        "n_bytes", "n_tokens"
    ).first() == (
        4,
        expected_token_count("hi\N{REPLACEMENT CHARACTER}!"),
    )


def test_unregistered_special_tokens_count_as_plain_text(tmp_path):
    path = write_modified_tokenizer(tmp_path, added_tokens=[])
    text = "one<|endoftext|>two"
    (count,) = tokens_per_text(pa.array([text]), MergeTable.from_file(path), SPLITTER)
    assert (
        count
        == expected_token_count(text, Tokenizer.from_file(path))
        > expected_token_count(text)
        == 3
    )


def test_rejects_unsupported_tokenizers(tmp_path):
    end_of_word_bpe_path = os.path.join(
        os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE
    )
    for path in (
        end_of_word_bpe_path,
        write_modified_tokenizer(tmp_path, normalizer={"type": "NFC"}),
    ):
        with pytest.raises(ValueError, match="byte-level BPE"):
            MergeTable.from_file(path)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_counts_match_tiktoken(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(2)
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    tokens = [token.decode(errors="ignore") for token in ranks]
    concatenated = [
        "".join(map(str.strip, rng.choices(tokens, k=6))) for _ in range(20_000)
    ]
    texts = [
        *tokens,
        *concatenated,
        *(a + b * 5 for a in EDGE_CASE_FRAGMENTS for b in EDGE_CASE_FRAGMENTS),
    ]
    counts = tokens_per_text(pa.array(texts), MergeTable.from_file(str(path)), SPLITTER)
    assert counts.tolist() == [len(encoding.encode_ordinary(text)) for text in texts]


def test_rejects_rank_file_with_token_unreachable_by_merges(tmp_path):
    path = tmp_path / "ranks.tiktoken"
    path.write_bytes(base64.b64encode(b"abc") + b" 256\n")
    with pytest.raises(ValueError, match="lower rank"):
        MergeTable.from_file(str(path))


def test_job_matches_reference_tokenizer(spark, small_corpus):
    docs = (
        read_table(spark, small_corpus, "documents").select("doc_id", "text").collect()
    )
    assert sort_rows(queries.token_counts(spark, small_corpus).collect()) == sort_rows(
        (
            doc_id,
            len((text or "").encode()),
            expected_token_count(text),
            expected_token_count(text) > 512,
        )
        for doc_id, text in docs
    )
