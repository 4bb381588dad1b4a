"""Check bootstrap confidence intervals against random resampling of users in NumPy."""

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from basketcast.operators import bootstrap
from basketcast.plans import comparison, evaluation
from basketcast.sources.literals import create_small_dataframe
from tests.compare import assert_same_rows, index_by_key, run_sql

NUM_USERS = 150
LIST_SCHEMA = "list_name string, user_id long, item_id long"


@pytest.fixture(scope="module")
def guesses() -> tuple[dict[str, set], set]:
    """Return synthetic prediction lists of varying recall, and the ground truth.

    User 0 accounts for a third of all purchases.
    """
    rng = np.random.default_rng(8)
    truth = {
        (user, item) for user in range(NUM_USERS) for item in range(rng.integers(3))
    }
    truth |= {(0, item) for item in range(len(truth) // 2)}

    def make_list(recall: float) -> set:
        negatives = {
            (int(user), -1 - n)
            for n, user in enumerate(rng.integers(NUM_USERS, size=200))
        }
        return negatives | {pair for pair in sorted(truth) if rng.random() < recall}

    lists = {
        "Zeta": make_list(0.8),
        "alpha": make_list(0.3),
        "beta": make_list(0.32),
        "émile": make_list(0.9),
    }
    return lists | {"copy": lists["alpha"]}, truth


def run_comparison(spark, lists: dict[str, set], truth: set, copies: int = 1):
    rows = [
        (name, *pair) for name, pairs in lists.items() for pair in [*pairs, (3, None)]
    ]
    predictions_df, purchases_df = (
        spark.createDataFrame(
            pa.table(list(zip(*table * copies)), columns)
        ).repartition(copies)
        for table, columns in [
            (rows, ["list_name", "user_id", "item_id"]),
            (list(truth), ["user_id", "item_id"]),
        ]
    )
    return bootstrap.compare_lists(predictions_df, purchases_df)


def test_confidence_intervals_match_numpy_bootstrap(large_scale, guesses):
    lists, truth = guesses
    weights = np.vstack(
        [np.ones(NUM_USERS), np.random.default_rng(0).poisson(size=(20_000, NUM_USERS))]
    )

    def weighted_count(pairs: set) -> np.ndarray:
        return weights @ np.bincount([user for user, _ in pairs], minlength=NUM_USERS)

    f1 = {
        n: 2
        * weighted_count(pairs & truth)
        / (weighted_count(pairs) + weighted_count(truth))
        for n, pairs in lists.items()
    }
    rows = index_by_key(run_comparison(large_scale, lists, truth), "list_a", "list_b")
    assert set(rows) == set(combinations(sorted(lists, key=str.encode), 2))
    for (a, b), row in rows.items():
        observed, *resampled = f1[a] - f1[b]
        assert row[2:5] == pytest.approx((f1[a][0], f1[b][0], observed))
        bounds = np.percentile(resampled, [1, 4.5, 95.5, 99])
        assert (
            bounds[0] <= row.diff_low <= bounds[1]
            and bounds[2] <= row.diff_high <= bounds[3]
        )

    assert rows["alpha", "copy"][4:] == (0, 0, 0, "neither")
    list_pairs = ("Zeta", "alpha"), ("alpha", "beta"), ("beta", "émile")
    assert [rows[key].winner for key in list_pairs] == ["a", "neither", "b"]


def test_result_ignores_duplicates_and_row_order(spark, guesses):
    assert_same_rows(
        run_comparison(spark, *guesses, copies=3), run_comparison(spark, *guesses)
    )


def test_scores_are_zero_without_valid_pairs_or_purchases(spark):
    lists = create_small_dataframe(spark, [("a", None, 1), ("b", 1, 1)], LIST_SCHEMA)
    assert bootstrap.compare_lists(lists, lists.limit(0)).collect() == [
        ("a", "b", 0, 0, 0, 0, 0, "neither")
    ]


def test_weights_follow_poisson_distribution(spark):
    weights = spark.range(400_000).select(
        bootstrap.poisson_weight(xxhash64("id")).alias("w")
    )
    frequencies = np.bincount(weights.toArrow()["w"].to_numpy())[:5] / 400_000
    np.testing.assert_allclose(frequencies, np.exp(-1) / [1, 1, 2, 6, 24], atol=0.003)


def test_list_and_cart_rule_f1_match_evaluation_jobs(spark, messy_shop, tmp_path):
    result_df = comparison.compare_prediction_lists(
        spark, messy_shop, output_dir=str(tmp_path)
    )
    metrics = run_sql(messy_shop, evaluation.EVALUATE_PREDICTIONS_SQL).to_pandas()
    f1 = dict(zip(metrics.list_name, metrics.f1_score))
    expected = [(a, b, f1[a], f1[b]) for a, b in combinations(sorted(f1), 2)]
    assert sorted(row[:4] for row in result_df.collect()) == expected

    (result,) = pd.read_parquet(tmp_path / "model_comparison_1d").itertuples()
    baseline = (
        run_sql(messy_shop, evaluation.CART_RULE_BACKTEST_SQL)
        .sort_by("as_of")
        .to_pylist()[-1]
    )
    assert (result.list_a, result.list_b, result.f1_a) == (
        "cart_rule",
        "model",
        baseline["f1_score"],
    )


def test_f1_is_pooled_across_test_days(spark, messy_shop):
    (result,) = comparison.model_against_cart_rule(
        spark, messy_shop, test_days=3
    ).collect()
    baseline = (
        run_sql(messy_shop, evaluation.CART_RULE_BACKTEST_SQL)
        .sort_by("as_of")
        .to_pandas()[-3:]
    )
    assert (
        result.f1_a
        == 2 * baseline.correct.sum() / (baseline.predicted + baseline.bought).sum()
    )
    assert result.f1_b > 0 and result.diff_low < result.diff_high


def test_intervals_are_independent_of_lists_per_row(spark, guesses, monkeypatch):
    results = []
    for lists_per_row in (1, 4, bootstrap.LISTS_PER_ROW):
        monkeypatch.setattr(bootstrap, "LISTS_PER_ROW", lists_per_row)
        results.append(sorted(run_comparison(spark, *guesses).collect()))
    assert len(results[0]) == 10 and results[0] == results[1] == results[2]
