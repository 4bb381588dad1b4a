"""Check fitted models against Newton's method, and predictions against a holdout day."""

import numpy as np
import pandas as pd
import pytest

from basketcast.domain import AS_OF, PAIR_KEYS
from basketcast.operators.dataset import FEATURE_COLUMNS, FEATURE_GROUPS
from basketcast.plans import evaluation, training
from basketcast.plans.sql import render_per_behavior, with_event_views
from basketcast.streaming.features import stream_purchase_scores
from tests.compare import assert_same_rows, index_by_key, run_sql
from tests.shops import MIDNIGHT, log_rows, messy_tables, write_shop

COUNT_FEATURES = FEATURE_GROUPS["counts"]


def candidates_sql(age: int) -> str:
    """Return SQL for all users' labeled candidate pairs ``age`` days before the prediction day."""
    in_window = f"age BETWEEN {age + 1} AND {age + 7}"
    return with_event_views(f"""
        SELECT user_id, item_id, bool_or(behavior = 4 AND age = {age})::INT AS label,
               {render_per_behavior("count(*) FILTER (behavior = {code} AND " + in_window + ") AS {x}_count")}
        FROM actions GROUP BY user_id, item_id HAVING bool_or({in_window})""")


def build_train_test_split(shop: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    table = run_sql(shop, training.TRAINING_TABLE_SQL).to_pandas()
    return table[table.as_of < AS_OF], table[table.as_of == AS_OF]


def unscaled_features(df: pd.DataFrame) -> np.ndarray:
    imputed = (
        df[FEATURE_COLUMNS].fillna(dict.fromkeys(FEATURE_GROUPS["days"], 8)).fillna(0)
    )
    return imputed.to_numpy(float)


def balanced_loss(log_odds: np.ndarray, labels: np.ndarray) -> float:
    losses = np.logaddexp(0, np.where(labels == 1, -log_odds, log_odds))
    return (losses[labels == 1].mean() + losses[labels == 0].mean()) / 2


def fit_logistic_newton(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the intercept and coefficients that minimize L2-regularized, class-balanced log loss."""
    design = np.column_stack([np.ones(len(features)), features])
    sample_weights = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    ridge = np.r_[0, np.full(features.shape[1], penalty)]

    def objective(beta):
        return balanced_loss(design @ beta, labels) + ridge @ beta**2

    beta = np.zeros(design.shape[1])
    for _ in range(60):
        probs = np.exp(-np.logaddexp(0, -design @ beta))
        gradient = design.T @ (sample_weights * (probs - labels)) + 2 * ridge * beta
        hessian = (
            design.T * (sample_weights * probs * (1 - probs))
        ) @ design + 2 * np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        while objective(beta - step) > objective(beta) + 1e-15:
            step /= 2
        beta -= step
    return beta


def auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / num_positives / (len(labels) - num_positives)


def baseline_auc(df: pd.DataFrame) -> float:
    return auc(df[COUNT_FEATURES] @ np.array([1, 10, 10, 50]), df.label)


@pytest.mark.parametrize("shop", ["small_shop", "medium_shop", "messy_shop"])
def test_like_score_weights_match_newton_solution(request, spark, shop):
    shop = request.getfixturevalue(shop)
    rows = run_sql(shop, candidates_sql(age=1)).to_pandas()
    expected = fit_logistic_newton(
        rows[COUNT_FEATURES].to_numpy(float), rows.label.to_numpy(), penalty=0.001
    )

    terms = index_by_key(training.fit_like_score_weights(spark, shop), "term")
    weights = [
        terms[name].weight for name in ("intercept", "click", "fav", "cart", "buy")
    ]
    assert weights == pytest.approx(expected, abs=1e-6)
    assert {(t.candidates, t.positives) for t in terms.values()} == {
        (len(rows), rows.label.sum())
    }


def test_predictions_outperform_like_score_on_holdout_day(spark, medium_shop, tmp_path):
    _, test = build_train_test_split(medium_shop)
    scored = training.predict_purchases(
        spark, medium_shop, output_dir=str(tmp_path)
    ).toPandas()
    labeled = test.merge(scored, on=list(PAIR_KEYS), validate="one_to_one")
    assert len(labeled) == len(scored) == len(test)
    assert auc(labeled.probability, labeled.label) > baseline_auc(labeled) + 0.05
    assert (labeled.predicted == (labeled.probability >= 0.5)).all()

    stored = index_by_key(
        spark.read.parquet(str(tmp_path / "predicted_purchases")), *PAIR_KEYS
    )
    predicted_positives = scored[scored.predicted == 1]
    assert set(stored) == set(
        zip(predicted_positives.user_id, predicted_positives.item_id)
    )


def test_streaming_scores_outperform_like_score_on_holdout_day(spark, medium_shop):
    test = run_sql(medium_shop, candidates_sql(age=0)).to_pandas()
    scored = stream_purchase_scores(spark, medium_shop).toPandas()
    labeled = test.merge(
        scored, on=[*PAIR_KEYS, *COUNT_FEATURES], validate="one_to_one"
    )
    assert len(labeled) == len(scored) == len(test)
    assert auc(labeled.probability, labeled.label) > baseline_auc(labeled) + 0.05


def test_predictions_have_no_leakage_from_prediction_day(spark, messy_shop, tmp_path):
    tables = messy_tables()
    tables["behavior_log"] = [
        row for row in tables["behavior_log"] if row[4] and row[4] < MIDNIGHT
    ]
    history_only_df = training.predict_purchases(spark, write_shop(tmp_path, **tables))
    assert_same_rows(training.predict_purchases(spark, messy_shop), history_only_df)


@pytest.mark.parametrize(
    "behavior", [1, 4], ids=["nothing bought", "everything bought"]
)
def test_model_trained_on_single_class_predicts_no_purchases(spark, tmp_path, behavior):
    daily_events = [(1, 1, behavior, f"2023-11-{day}") for day in range(20, 31)]
    shop = write_shop(
        tmp_path, behavior_log=log_rows((1, 1, 4, "2023-11-01"), *daily_events)
    )

    assert {
        row.coefficient for row in training.train_purchase_model(spark, shop).collect()
    } == {0}
    assert {
        row.weight for row in training.fit_like_score_weights(spark, shop).collect()
    } == {0}
    assert training.predict_purchases(spark, shop).collect() == [(1, 1, 0.0, 0)]
    variants = evaluation.feature_group_ablation(spark, shop).drop("variant").collect()
    assert variants == [(1, 0, None, None)] * 8


def test_ablation_evaluates_each_variant_on_test_day(spark, medium_shop):
    _, test = build_train_test_split(medium_shop)
    variants = index_by_key(
        evaluation.feature_group_ablation(spark, medium_shop), "variant"
    )

    assert set(variants) == {
        "all",
        "no_gaps",
        *(f"no_{group}" for group in FEATURE_GROUPS),
    }
    assert variants["all"].auc > baseline_auc(test) + 0.05
    assert len({row.auc for row in variants.values()}) == 8
    for row in variants.values():
        assert (row.test_rows, row.test_positives) == (len(test), test.label.sum())
        assert row.auc_change == pytest.approx(row.auc - variants["all"].auc)
