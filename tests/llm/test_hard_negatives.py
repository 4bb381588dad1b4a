"""Tests of hard-negative mining against brute-force pairwise scoring. All vectors are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from basketcast.llm import queries
from basketcast.llm.gnat import HIGHEST, LOWEST, QueryBlock, VectorSpace, GnatIndex
from basketcast.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm.corpora import (
    assert_agrees_with_sql,
    sort_rows,
    table,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(
    rows: list[tuple], anchor_stride: int, config: MiningConfig
) -> list[tuple]:
    points = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e9 for x in vector)
    ]
    triples = []
    for anchor_id, anchor_vector, anchor_label in (
        point for point in points if point[0] % anchor_stride == 0
    ):
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, vector, label in points
        )
        positives = [
            (vec_id, -s)
            for s, vec_id, same_label in ranked
            if same_label and vec_id != anchor_id
        ]
        for positive_id, positive_score in positives[: config.positives]:
            low, high = (
                config.low_percent * positive_score,
                config.high_percent * positive_score,
            )
            hard_negatives = [
                (i, -s)
                for s, i, same_label in ranked
                if not same_label and low <= -100 * s <= high
            ]
            for rank, (negative_id, negative_score) in enumerate(
                hard_negatives[: config.negatives], 1
            ):
                triples.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return sort_rows(triples)


def collect_hard_negatives(
    spark,
    rows,
    anchor_stride: int,
    config: MiningConfig = MiningConfig(),
    schema: str = SCHEMA,
) -> list[tuple]:
    embeddings = table(spark, rows, schema).withColumnRenamed("label", "own")
    embeddings = with_conflicting_columns(embeddings).withColumn("label", col("own"))
    return sort_rows(
        mine_hard_negatives(
            embeddings, col("vec_id") % anchor_stride == 0, config
        ).collect()
    )


def make_clustered_vectors(
    count: int, dim: int, noise_std: float, seed: int = 0
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(30, dim))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return rng.choice(centroids, count) + noise_std * rng.normal(size=(count, dim))


def edge_case_embeddings() -> list[tuple]:
    vectors = make_clustered_vectors(900, 6, 0.2) * np.random.default_rng(1).uniform(
        0.3, 1.5, (900, 1)
    )
    vectors[::3] = vectors[0]
    rows = [(n - 50, vector, n % 4) for n, vector in enumerate(vectors.tolist())]
    valid_vector = rows[1][1]
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan] * 6,
        [math.inf] * 6,
        [-math.inf],
        [1e30] * 6,
    ]
    rows += [(1000 + 10 * n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (2000, [], 1),
        (2010, [0.0] * 6, 2),
        (2020, valid_vector[:3], 3),
        (2030, [*valid_vector, 0.5], 0),
    ]
    return [
        *rows,
        (None, valid_vector, 1),
        (3000, valid_vector, None),
        (3010, valid_vector, 77),
        *rows[48:53],
    ]


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(),
        MiningConfig(2, 6, 0, 100, scale=4, shard_bytes=5_000),
        MiningConfig(scale=2**29),
    ],
)
def test_triples_match_brute_force(large_scale, mining):
    rows = edge_case_embeddings()
    expected = brute_force(rows, 10, mining)
    assert len(expected) > 900
    assert collect_hard_negatives(large_scale, rows, 10, mining) == expected


def test_score_bounds_are_inclusive_and_ties_break_by_smaller_id(spark):
    scores = {
        1: (100, "a"),
        2: (96, "b"),
        4: (95, "b"),
        3: (95, "c"),
        5: (50, "b"),
        6: (49, "b"),
    }
    scores |= {0: (1, "a"), 7: (-10, "a"), 8: (-7, "b")}
    rows = [(vec_id, [x / 256], label) for vec_id, (x, label) in scores.items()]
    schema = "vec_id int, embedding array<float>, label string"
    assert collect_hard_negatives(
        spark, rows, 50, MiningConfig(negatives=9), schema
    ) == [
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 4, 100, 95),
        (0, 1, 3, 5, 100, 50),
    ]


@pytest.mark.parametrize("rows", [[], [(0, None, 1)], [(0, [1.0], 1), (1, [1.0], 1)]])
def test_returns_no_triples_with_fewer_than_two_labels(spark, rows):
    assert collect_hard_negatives(spark, rows, 1) == []


@pytest.mark.parametrize("low, high", [(LOWEST, HIGHEST), (-20_000, -10_000)])
def test_gnat_search_is_exact_and_prunes_out_of_range_vectors(low, high):
    vectors = np.floor(256 * make_clustered_vectors(20_000, 4, 0.03))
    space = VectorSpace(4, np.linalg.norm(vectors, axis=1).max())
    query_vectors = vectors[:200]
    block = QueryBlock(
        space, query_vectors, np.full((200, 1), low), np.full((200, 1), high), 3
    )
    num_scored = GnatIndex(space, vectors, leaf_rows=64).search(
        block, lambda query, row: row % 2 == 1
    )
    assert num_scored < 0.5 * len(query_vectors) * len(vectors)

    expected = []
    for query, scores in enumerate(query_vectors @ vectors.T):
        candidate_rows = np.flatnonzero(
            (low <= scores) & (scores <= high) & (np.arange(20_000) % 2 == 1)
        )
        top_rows = candidate_rows[
            np.argsort(-scores[candidate_rows], kind="stable")[:3]
        ]
        expected += [(query, 0, row, scores[row]) for row in top_rows]
    assert list(zip(*block.results())) == expected


def test_searches_entire_shard_across_multiple_batches_and_blocks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    rows = [
        (n, vector, n % 2)
        for n, vector in enumerate(make_clustered_vectors(1500, 3, 0.3).tolist())
    ]
    assert collect_hard_negatives(session, rows, 5) == brute_force(
        rows, 5, MiningConfig()
    )


def test_job_matches_reference_sql(spark, medium_corpus):
    result_df = queries.hard_negatives(spark, medium_corpus)
    assert_agrees_with_sql(result_df, medium_corpus, queries.HARD_NEGATIVES_SQL)
