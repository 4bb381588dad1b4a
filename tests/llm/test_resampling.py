"""Test importance resampling against a reference that builds and hashes every n-gram."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketcast.llm import queries
from basketcast.llm.prefix_crc import PrefixCrc
from basketcast.llm.resampling import (
    HashedNGrams,
    draw,
    fit_importance_model,
    with_importance_weights,
    resample,
)
from tests.llm.corpora import (
    assert_agrees_with_sql,
    documents,
    sort_rows,
    edge_case_rows,
    prose,
)

CRC = PrefixCrc()
TOPIC_SYLLABLES = "zu bri qua fex".split()


def hash_ngram_buckets(
    text: str | None, features: HashedNGrams
) -> tuple[int, list[int]]:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    return len(words), [
        zlib.crc32(b" ".join(words[start : start + size])) % features.buckets
        for size in range(1, features.longest + 1)
        for start in range(len(words) - size + 1)
    ]


def brute_force(rows, target, features, percent, min_words, seed) -> list[tuple]:
    featurized = [
        (doc_id, *hash_ngram_buckets(text, features)) for doc_id, text in rows
    ]
    source_counts = Counter(bucket for *_, buckets in featurized for bucket in buckets)
    target_counts = Counter(
        bucket for _, text in target for bucket in hash_ngram_buckets(text, features)[1]
    )
    source_total, target_total = (
        counts.total() + features.buckets for counts in (source_counts, target_counts)
    )
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }

    results, eligible = [], []
    for doc_id, n_words, buckets in featurized:
        digest = hashlib.sha256(
            f"{seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        weight = sum(log_ratios[bucket] for bucket in buckets)
        results.append(
            [doc_id, n_words, len(buckets), weight, weight + gumbel_noise, None]
        )
        eligible += [results[-1]] if n_words >= min_words else []
    eligible.sort(key=lambda row: (-row[4], row[0] is None, row[0], row[1]))
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], 1):
        row[5] = rank
    return sort_rows(results)


def collect_sample(
    spark, rows, target, features=HashedNGrams(), *options
) -> list[tuple]:
    docs = documents(spark, rows).withColumnsRenamed({"size": "rank", "key": "weight"})
    model = fit_importance_model(docs, documents(spark, target), features)
    return sort_rows(
        draw(with_importance_weights(docs, model), *options).drop("text_hash").collect()
    )


@settings(deadline=None)
@given(st.binary(max_size=700), st.data())
def test_prefix_and_substring_crcs_match_zlib(payload, data):
    start, end = sorted(data.draw(st.integers(0, len(payload))) for _ in range(2))
    prefix_crcs = CRC.scan(np.frombuffer(payload, np.uint8))
    assert prefix_crcs.tolist() == [
        zlib.crc32(payload[:i]) for i in range(len(payload) + 1)
    ]
    assert CRC.between(prefix_crcs, np.array([start]), np.array([end])) == zlib.crc32(
        payload[start:end]
    )


def test_crcs_of_megabyte_substrings_match_zlib():
    payload = random.Random(1).randbytes(2**22 + 77)
    ends = np.array([5 + 2**bit + delta for bit in range(23) for delta in (-1, 0, 1)])
    actual = CRC.between(
        CRC.scan(np.frombuffer(payload, np.uint8)), np.full(len(ends), 5), ends
    )
    assert actual.tolist() == [zlib.crc32(payload[5:end]) for end in ends]


@pytest.mark.parametrize(
    "features, options",
    [
        (HashedNGrams(), (5, 20, 42)),
        (HashedNGrams(5, 97), (60, 0, 7)),
        (HashedNGrams(1, 1), (100, 1, 0)),
    ],
)
def test_weights_and_ranks_match_brute_force(large_scale, features, options):
    rng = random.Random(3)
    rows = [
        (doc_id, prose(rng, rng.randint(1, 80))) for doc_id in range(120)
    ] + edge_case_rows()
    rows += [
        (200, "It's--A_b  C,d\n\nÉé 42x@[`{z"),
        (201, prose(rng, 19)),
        (202, prose(rng, 20)),
    ]
    target = [(1, prose(rng, 900, ["ka", "lo", "mi"])), (2, None), (2, "")]
    expected = brute_force(rows, target, features, *options)
    assert collect_sample(large_scale, rows, target, features, *options) == expected


def test_resample_favors_target_distribution_and_preserves_rows(spark):
    rng = random.Random(4)
    rows = [
        (n, prose(rng, 40, TOPIC_SYLLABLES) if n % 10 == 0 else prose(rng, 40))
        for n in range(200)
    ]
    docs = documents(spark, rows)
    target = documents(spark, [(0, prose(rng, 5000, TOPIC_SYLLABLES))])
    sample = resample(docs, target, percent=10)
    assert sort_rows(sample.collect()) == sort_rows(
        docs.where("doc_id % 10 = 0").collect()
    )


def test_samples_in_proportion_to_weights(spark):
    column_exprs = (
        "'' AS text",
        "20L AS n_words",
        "0L AS n_features",
        "id % 2 * 1099 AS weight",
    )
    weighted_df = spark.range(100_000).selectExpr("id AS doc_id", *column_exprs)
    sample = draw(weighted_df, percent=2).where("rank IS NOT NULL").toPandas()
    assert sorted(sample["rank"]) == list(range(1, 2001))
    assert (sample.doc_id % 2).mean() == pytest.approx(3 / 4, abs=0.03)


def test_handles_empty_source_or_target(spark):
    rows = [(1, "one two"), (2, None)]
    assert collect_sample(spark, [], rows) == []
    assert collect_sample(spark, rows, []) == brute_force(
        rows, [], HashedNGrams(), 5, 20, 42
    )


def test_job_matches_reference_sql(spark, tiny_corpus):
    result_df = queries.resampled_documents(spark, tiny_corpus)
    rows = assert_agrees_with_sql(
        result_df, tiny_corpus, queries.RESAMPLED_DOCUMENTS_SQL
    )
    assert 0 < len(rows["rank"].drop_null()) <= len(rows) // 20
