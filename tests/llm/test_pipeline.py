"""Test that each pipeline stage removes only the records injected for that stage."""

import random

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

import corpus_pipeline
from tests.llm.corpora import documents, sort_rows, edge_case_rows, prose, table

METADATA_SCHEMA = ", lang string, source string, n_chars long"
TOXIC = range(100, 112)
COPY = 200
PARTLY_COPIED = 201
REWRAPPED = 202
LEAKED = 203
NEAR_DUPLICATE_ID = 204


def write_corpus(spark, corpus_dir, texts: list[tuple], benchmark_text: str) -> str:
    rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in texts]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id, _ in texts]
    tables = {
        "documents": documents(spark, rows, METADATA_SCHEMA),
        "labels": table(spark, labels, "doc_id long, toxic int"),
        "benchmark": table(spark, [(1, benchmark_text)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_expected_records(spark, tmp_path):
    rng = random.Random(15)
    benchmark_text = prose(rng, 20)
    unique_text = prose(rng, 100)
    clean_docs = {
        doc_id: "\n".join(prose(rng, 50) for _ in range(4)) for doc_id in range(60)
    }
    # The toxic terms are made-up words.
    injected_docs = {
        doc_id: f"zwack {prose(rng, 30)} grumpfig {prose(rng, 60)}" for doc_id in TOXIC
    }
    injected_docs[COPY] = clean_docs[0]
    injected_docs[PARTLY_COPIED] = f"{clean_docs[1]}\n{unique_text}"
    injected_docs[NEAR_DUPLICATE_ID] = f"{clean_docs[3]}\n{prose(rng, 30)}"
    injected_docs[REWRAPPED] = clean_docs[2].replace("\n", " ")
    injected_docs[LEAKED] = f"{prose(rng, 40)} {benchmark_text}"
    edge_cases = [(300, None), (301, ""), (None, prose(rng, 3000)), (5, clean_docs[5])]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*clean_docs.items(), *injected_docs.items(), *edge_cases],
        benchmark_text,
    )

    pieces = corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "out")).collect()

    input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    removed_ids_by_stage = [
        list(TOXIC),
        [COPY, NEAR_DUPLICATE_ID],
        [REWRAPPED, 5],
        [LEAKED],
    ]
    for (name, _), expected_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        output_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert output_df.schema == input_df.schema
        removed_rows = (
            input_df.select("doc_id").exceptAll(output_df.select("doc_id")).collect()
        )
        assert sort_rows(removed_rows) == sort_rows(zip(expected_ids)), name
        input_df = output_df

    remaining_docs = {
        row.doc_id: (row.text, row.n_chars) for row in output_df.collect()
    }
    expected = clean_docs | dict(edge_cases) | {PARTLY_COPIED: unique_text}
    assert remaining_docs == {
        doc_id: (text, len(text or "")) for doc_id, text in expected.items()
    }
    assert {piece.doc_id for piece in pieces} == set(remaining_docs)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_each_filter_stage_preserves_null_empty_and_large_texts(
    spark, tmp_path, name, stage
):
    corpus_dir = write_corpus(
        spark, tmp_path, edge_case_rows(), "an item that no text has"
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    unique_docs_filter = "doc_id BETWEEN 9000 AND 9010 OR doc_id = 9051 OR text IS NULL"
    result_df = stage(spark, docs, corpus_dir).filter(unique_docs_filter)
    assert sort_rows(result_df.collect()) == sort_rows(
        docs.filter(unique_docs_filter).collect()
    )


def test_pack_stage_emits_first_piece_for_every_edge_case_row(spark, tmp_path):
    pieces = corpus_pipeline.pack(
        spark, documents(spark, edge_case_rows()), str(tmp_path)
    ).collect()
    first_piece_doc_ids = [(piece.doc_id,) for piece in pieces if piece.start == 0]
    assert sort_rows(first_piece_doc_ids) == sort_rows(
        row[:1] for row in edge_case_rows()
    )
    assert max(piece.offset + piece.length for piece in pieces) == 2048


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    calls = []

    def first_stage(spark, docs, corpus_dir):
        calls.append("first")
        return docs.filter("doc_id > 1")

    def second_stage(spark, docs, corpus_dir):
        calls.append("second")
        should_fail = lit(calls.count("second") == 1) & (col("doc_id") == 3)
        number_col = when(should_fail, raise_error("stopped")).otherwise(docs.doc_id)
        return docs.select(number_col.alias("number"))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    corpus_dir = write_corpus(spark, tmp_path, [(1, "a"), (2, "b"), (3, "c")], "item")
    output_dir = str(tmp_path / "out")
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.run(spark, corpus_dir, output_dir)
    for _ in range(2):
        assert sort_rows(
            corpus_pipeline.run(spark, corpus_dir, output_dir, True).collect()
        ) == [(2,), (3,)]
    assert calls == ["first", "second", "second"]
    with pytest.raises(AnalysisException, match="already exists"):
        corpus_pipeline.run(spark, corpus_dir, output_dir)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], "item")).collect()
        == []
    )
