"""Test suffix automaton parsing and language identification by lowest phrase count."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from basketcast.llm import language, queries
from basketcast.llm.corpus import read_table
from basketcast.llm.language import fit_language_references, identify_language
from tests.llm.corpora import SYLLABLES, documents, edge_case_rows, prose

SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": "kol am iren sut av hos".split(),
    "cc": "да нет ми ро".split(),
}


def count_phrases_brute_force(text: bytes, reference: bytes) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        start, count = end, count + 1
    return count


@pytest.mark.parametrize("lane_bytes", [1, 7, language.LANE_BYTES])
@settings(deadline=None, database=None)
@given(
    st.text("ab ", max_size=60),
    st.lists(st.text("abc ", min_size=1, max_size=40), min_size=1),
)
def test_phrase_counts_match_brute_force(lane_bytes, reference, texts):
    reference, texts = reference.encode(), [(text * 30).encode() for text in texts]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language, "LANE_BYTES", lane_bytes)
        (counts,) = language.count_phrases(
            texts, [language.build_suffix_automaton(reference)]
        )
    assert counts.tolist() == [
        count_phrases_brute_force(text, reference) for text in texts
    ]


def test_phrase_spans_lanes_but_not_text_boundaries():
    reference = prose(random.Random(4), 2000, SYLLABLES).encode()
    split_offset = 4 * language.LANE_BYTES
    texts = [reference[:split_offset], reference[split_offset:], reference * 3]
    (counts,) = language.count_phrases(
        texts, [language.build_suffix_automaton(reference)]
    )
    assert counts.tolist() == [1, 1, 3]


def test_identifies_rare_languages_despite_class_imbalance_and_duplicates(spark):
    rng = random.Random(6)
    rows = [(1, prose(rng, 300, SYLLABLES_BY_LANGUAGE["aa"]), "aa") for _ in range(60)]
    rows += [
        (None, prose(rng, 300, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for lang in ("bb", "cc")
    ]
    rows += [rows[0]] * 40 + [(2, None, "dd"), (3, "42", "ee"), (4, "unlabelled", None)]
    references = fit_language_references(
        documents(spark, rows, ", lang string"), excerpts=100
    )
    assert list(references) == list(SYLLABLES_BY_LANGUAGE)
    assert len(set(references["aa"].split(b"\n"))) == 100

    held_out_rows = [
        (0, prose(rng, 12, SYLLABLES_BY_LANGUAGE[lang]).upper(), lang)
        for lang in [*SYLLABLES_BY_LANGUAGE] * 10
    ]
    for row in identify_language(
        documents(spark, held_out_rows, ", lang string"), references
    ).collect():
        assert row.lang_pred == row.lang and 0.5 < row.score <= 1


def test_excerpts_per_language_are_reduced_only_when_total_limit_is_set(spark):
    text = "k" * 1001 * language.EXCERPT_CHARS
    docs = documents(
        spark, [(doc_id, text, f"l{doc_id}") for doc_id in range(40)], ", lang string"
    )

    def count_excerpts(**limits: int) -> list[int]:
        return [
            len(reference.split(b"\n"))
            for reference in fit_language_references(docs, **limits).values()
        ]

    assert count_excerpts() == [1000] * 40
    assert count_excerpts(total_excerpts=400) == [10] * 40


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    rows = identify_language(
        documents(spark, edge_case_rows()), {"zz": b" ka ", "yy": b" ka "}
    ).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred, row.score) == (("yy", 0.5) if has_letter else ("und", 0))


def test_handles_empty_input_and_empty_references(spark):
    empty_df = documents(spark, [], ", lang string")
    assert fit_language_references(empty_df) == {}
    assert identify_language(empty_df, {"aa": b"a"}).collect() == []
    assert (
        identify_language(documents(spark, [(1, "word")]), {}).first().lang_pred
        == "und"
    )


def test_job_is_accurate_on_held_out_documents(spark, small_corpus):
    predictions_df = queries.document_languages(spark, small_corpus).filter("held_out")
    labeled_df = predictions_df.join(
        read_table(spark, small_corpus, "documents"), "doc_id"
    )
    correct, total = labeled_df.agg(
        count_if(col("lang") == col("lang_pred")), F.count("*")
    ).first()
    assert total > 200 and correct / total > 0.99
