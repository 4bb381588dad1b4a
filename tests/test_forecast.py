"""End-to-end tests of the daily forecast, from raw log to evaluation metrics."""

from datetime import date
from pathlib import Path

import pytest

from basketcast.domain import AS_OF, NO_CLEANING, PAIR_KEYS
from basketcast.operators.dataset import Lookback
from basketcast.plans import evaluation, preprocessing, training
from basketcast.plans.forecast import daily_forecast_run
from tests.compare import run_sql


def list_partition_files(output_dir: Path, table: str, day: date = AS_OF) -> set[Path]:
    return set((output_dir / "forecast" / table / f"forecast_day={day}").glob("part-*"))


def test_forecast_reports_correct_metrics_and_outperforms_random(
    spark, small_shop, tmp_path
):
    (metrics,) = daily_forecast_run(
        spark, small_shop, output_dir=str(tmp_path)
    ).collect()

    table = run_sql(small_shop, training.TRAINING_TABLE_SQL).to_pandas()
    train = table[table.as_of < AS_OF]
    test = table[table.as_of == AS_OF]
    predictions = spark.read.parquet(
        str(tmp_path / "forecast" / "predictions")
    ).toPandas()
    labeled = predictions.merge(test, on=list(PAIR_KEYS), validate="one_to_one")
    num_purchases = run_sql(small_shop, evaluation.EVALUATE_PREDICTIONS_SQL)["bought"][
        0
    ].as_py()
    assert metrics.asDict() == {
        "as_of": AS_OF,
        "clean_events": run_sql(
            small_shop, preprocessing.CLEAN_BEHAVIOR_LOG_SQL
        ).num_rows,
        "train_rows": len(train),
        "train_positives": train.label.sum(),
        "test_rows": len(test),
        "test_positives": test.label.sum(),
        "bought": num_purchases,
        "predicted": len(predictions),
        "correct": labeled.label.sum(),
        "f1_score": pytest.approx(
            2 * labeled.label.sum() / (len(labeled) + num_purchases)
        ),
    }
    assert labeled.label.mean() > 3 * test.label.mean()


def test_forecast_f1_is_at_least_cart_rule_baseline(spark, medium_shop):
    baseline = (
        run_sql(medium_shop, evaluation.CART_RULE_BACKTEST_SQL)
        .to_pandas()
        .set_index("as_of")
    )
    assert (
        daily_forecast_run(spark, medium_shop).first().f1_score
        >= baseline.f1_score[AS_OF]
    )


def test_top_n_lookback_and_cleaning_are_configurable(spark, messy_shop):
    options = {"top_n": 7, "lookback": Lookback(2, half_life=1), "rules": NO_CLEANING}
    metrics = daily_forecast_run(spark, messy_shop, **options).first()
    window_stats = run_sql(
        messy_shop, evaluation.CANDIDATE_WINDOW_RECALL_SQL
    ).to_pandas()
    assert (metrics.predicted, metrics.test_rows) == (
        7,
        window_stats.set_index("window_days").candidates[2],
    )


def test_empty_log_returns_zero_counts(spark, empty_shop):
    assert daily_forecast_run(spark, empty_shop).collect() == [(AS_OF, *[0] * 8, None)]
