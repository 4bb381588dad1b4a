"""Test quality statistics against brute force, and rule learning against known rules."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from basketcast.llm import queries
from basketcast.llm.decision_list import Condition, first_matching_rule, learn_rules
from basketcast.llm.quality import apply_quality_rules, fit_quality_rules
from tests.llm.corpora import (
    assert_agrees_with_sql,
    documents,
    sort_rows,
    edge_case_rows,
    prose,
    table,
    tokens,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text: str | None) -> tuple:
    words = [word.decode() for word in tokens(text)]
    lines = [line for line in (text or "").split("\n") if tokens(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return *counts, len(words) < 50 or 2 * len(repeated) > len(words)


def test_statistics_match_brute_force(spark):
    rng = random.Random(7)
    fragments = ["a", "b", "é#", "<|>", " ", " ", " ", "\n", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(200)]
    numbers = [str(number) for number in range(50)]
    texts += [
        " ".join(words) for words in (numbers, numbers[1:], numbers[:39] + numbers[:13])
    ]
    texts += [" ".join(numbers[:38] + numbers[:13]), "a a a a", "a a a"]
    rows = [*enumerate(texts), *edge_case_rows()]
    result_df = apply_quality_rules(documents(spark, rows), [])
    actual = result_df.select("doc_id", *BASE_COLUMNS, "kept").collect()
    assert all(row.kept != row.base_failed for row in actual)
    assert sort_rows(row[:-1] for row in actual) == sort_rows(
        (i, *brute_force(t)) for i, t in rows
    )


def test_recovers_true_rules_from_noisy_labels(spark):
    rng = np.random.default_rng(8)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("wxyz"))
    true_labels = (
        (features.x > 0.8) | (features.y <= 0.3) & (features.z > 0.6)
    ).to_numpy()
    noisy_labels = true_labels ^ (rng.random(len(features)) < 0.02)
    rules = learn_rules(
        {name: features[name].to_numpy()[:4000] for name in features},
        noisy_labels[:4000],
    )
    assert len(rules) <= 4
    assert [{condition.feature for condition in rule} for rule in rules[:2]] == [
        {"x"},
        {"y", "z"},
    ]

    predictions = (
        spark.createDataFrame(features[4000:])
        .select(first_matching_rule(rules).isNotNull())
        .collect()
    )
    assert np.mean(np.ravel(predictions) == true_labels[4000:]) > 0.99


def test_reports_first_matching_rule_without_python_udf_or_shuffle(spark):
    text = prose(random.Random(9), 80)
    rules = [
        (Condition("capital_share", True, 0.5), Condition("n_words", False, 80)),
        (Condition("capital_share", True, 0.25),),
    ]
    texts = [text, text.upper(), f"{text} more".upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    result_df = apply_quality_rules(docs, rules).select("kept", "rule")
    assert result_df.collect() == [
        (True, None),
        (False, "capital_share > 0.5 and n_words <= 80"),
        (False, "capital_share > 0.25"),
    ]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, None)]], ids=["empty", "one kind"])
def test_learns_no_rules_without_both_classes(spark, rows):
    labels = table(
        spark, [(1, 0), (2, 0), (None, 1), (3, None)], "doc_id long, quality int"
    )
    docs = documents(spark, rows)
    assert fit_quality_rules(docs, labels) == []
    assert len(apply_quality_rules(docs, []).collect()) == len(rows)


def test_rules_generalize_to_another_corpus(spark, small_corpus, medium_corpus):
    docs_path, labels_path = (
        f"{{}}/{name}.parquet".format for name in ("documents", "labels")
    )
    read = spark.read.parquet
    rules = fit_quality_rules(
        read(docs_path(medium_corpus)), read(labels_path(medium_corpus)), 1000
    )
    result = (
        apply_quality_rules(read(docs_path(small_corpus)), rules).drop("text").toArrow()
    )
    labelled = result.to_pandas().merge(
        pq.read_table(labels_path(small_corpus)).to_pandas()
    )
    labelled = labelled[~labelled.base_failed]
    assert (
        (labelled.kept == (labelled.quality == 1)).mean()
        > 0.98
        > labelled.quality.mean()
    )


def test_job_matches_reference_sql(spark, small_corpus):
    result_df = queries.quality_verdicts(spark, small_corpus)
    rows = assert_agrees_with_sql(
        result_df, small_corpus, queries.QUALITY_VERDICTS_SQL
    ).to_pandas()
    assert (rows.kept == (~rows.base_failed & rows.rule.isna())).all()
