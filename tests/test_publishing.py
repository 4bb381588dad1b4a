"""Test that the published model loads without this library and its probabilities are calibrated."""

import json
import subprocess
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from basketcast.operators import monitoring
from basketcast.operators.dataset import FEATURE_COLUMNS
from basketcast.operators.estimators import (
    CLASS_PROBABILITIES,
    PurchaseClassifier,
    fit_calibration,
    raw_probability,
)
from basketcast.plans import publishing
from basketcast.sources.literals import create_small_dataframe
from basketcast.sources.models import get_latest_model_path, publish_model
from tests.compare import index_by_key
from tests.shops import MIDNIGHT, messy_tables, write_shop
from tests.test_models import auc, build_train_test_split, baseline_auc

# Scores a table in a process that cannot import this library.
STANDALONE_SCORING_SCRIPT = """
import json, sys
sys.modules["basketcast"] = None
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", False).getOrCreate()
rows = PipelineModel.load(sys.argv[1]).transform(spark.read.parquet(sys.argv[2])).collect()
print(json.dumps([(r.user_id, r.item_id, r.class_probabilities[1], r.probability) for r in rows]))
"""


@pytest.fixture(scope="module")
def published(spark, messy_shop, tmp_path_factory):
    output = tmp_path_factory.mktemp("published")
    scores = publishing.publish_calibrated_model(
        spark, messy_shop, output_dir=str(output)
    )
    return output, sorted(map(list, scores.drop("label").collect()))


def make_training_examples(spark):
    """Return synthetic rows in which ``bought`` becomes more likely as ``clicks`` increases."""
    return spark.range(0, 600, 1, 1).selectExpr(
        "nullif(id % 7, 3) AS clicks",
        "id % 11 < id % 7 AS bought",
        "id % 5 = 0 AS later",
    )


def test_standalone_process_reproduces_probabilities_without_library(
    spark, messy_shop, published, tmp_path
):
    output, scores = published
    build_train_test_split(messy_shop)[1].to_parquet(tmp_path / "candidates")
    model_path = get_latest_model_path(
        spark, str(output / "calibrated_model" / "as_of=2023-12-01")
    )
    command = [
        sys.executable,
        "-c",
        STANDALONE_SCORING_SCRIPT,
        model_path,
        str(tmp_path / "candidates"),
    ]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, check=True, timeout=600
    )
    assert len({row[3] for row in scores}) > 1
    assert sorted(json.loads(result.stdout.splitlines()[-1])) == scores


def test_scores_do_not_leak_prediction_day_events(spark, published, tmp_path):
    tables, cutoff = messy_tables(), MIDNIGHT
    tables["behavior_log"] = [
        row for row in tables["behavior_log"] if (row[4] or cutoff) < cutoff
    ]
    scores = publishing.publish_calibrated_model(
        spark, write_shop(tmp_path, **tables)
    ).toPandas()
    assert scores.label.sum() == 0
    np.testing.assert_allclose(
        sorted(scores.drop(columns="label").values.tolist()), published[1]
    )


def test_probabilities_are_calibrated_on_holdout_day(spark, medium_shop, tmp_path):
    scores = publishing.publish_calibrated_model(
        spark, medium_shop, output_dir=str(tmp_path)
    )
    scores, (validation, test) = scores.toPandas(), build_train_test_split(medium_shop)
    raw_brier, calibrated_brier, baseline_brier = (
        ((forecast - scores.label) ** 2).mean()
        for forecast in (
            scores.raw_probability,
            scores.probability,
            validation.label.mean(),
        )
    )
    assert (len(scores), scores.label.sum()) == (len(test), test.label.sum())
    assert calibrated_brier < baseline_brier < raw_brier
    assert scores.probability.sum() == pytest.approx(scores.label.sum(), rel=0.25)
    assert auc(scores.raw_probability, scores.label) >= baseline_auc(test)
    assert scores.sort_values("raw_probability").probability.is_monotonic_increasing

    (errors,) = pd.read_parquet(tmp_path / "calibration_errors").itertuples()
    assert errors.raw_probability_error == pytest.approx(raw_brier)
    assert errors.probability_error == pytest.approx(calibrated_brier)
    bins = pd.read_parquet(tmp_path / "calibration_reliability")
    assert bins.candidates @ bins.share_bought == pytest.approx(scores.label.sum())


def test_saved_estimator_fits_in_pipeline_with_param_overrides(spark, tmp_path):
    PurchaseClassifier(inputCols=["clicks"], labelCol="bought").save(
        str(tmp_path / "estimator")
    )
    classifier = PurchaseClassifier.load(str(tmp_path / "estimator"))
    train_df = make_training_examples(spark)
    model = Pipeline(stages=[classifier]).fit(train_df, {classifier.balanced: False})
    agg_exprs = F.sum(raw_probability()), count_if("bought")
    predicted_purchases, actual_purchases = (
        model.transform(train_df).agg(*agg_exprs).first()
    )
    assert predicted_purchases == pytest.approx(actual_purchases)


@pytest.mark.parametrize("kept", ["later OR bought", "NOT (later AND bought)", "false"])
def test_probabilities_are_zero_when_either_split_lacks_a_class(spark, kept):
    params = {"labelCol": "bought", "validationIndicatorCol": "later"}
    model = PurchaseClassifier(inputCols=["clicks"], **params).fit(
        make_training_examples(spark).where(kept)
    )
    scores = model.transform(make_training_examples(spark)).select(
        raw_probability(), "probability"
    )
    assert set(scores.collect()) == {(0, 0)}


def test_calibration_pools_adjacent_violators_weighted_by_count(spark):
    labels_by_score = {0.1: [0, 0], 0.3: [1], 0.5: [0, 0, 1, 0], 0.9: [1, 1, 1, 0]}
    rows = [
        ([1 - score, score], label)
        for score, labels in labels_by_score.items()
        for label in labels
    ]
    scored_df = create_small_dataframe(spark, rows, "both array<double>, label int")
    scored_df = scored_df.withColumn(CLASS_PROBABILITIES, array_to_vector("both"))
    calibrated_df = (
        fit_calibration(scored_df)
        .transform(scored_df)
        .select(raw_probability(), "probability")
    )
    assert dict(calibrated_df.collect()) == pytest.approx(
        {0.1: 0, 0.3: 0.4, 0.5: 0.4, 0.9: 0.75}
    )


def test_incomplete_model_version_is_skipped_and_not_overwritten(spark, tmp_path):
    first_path = publish_model(spark, PipelineModel([]), str(tmp_path))
    (tmp_path / "version=2").mkdir()
    assert get_latest_model_path(spark, str(tmp_path)) == first_path
    assert publish_model(spark, PipelineModel([]), str(tmp_path)).endswith("version=3")


def test_calibration_bins_include_lower_bound(spark):
    rows = [(0.0, 0), (0.2, 1), (0.5, 0), (1.0, 1), (0.9, 1)]
    scored_df = create_small_dataframe(spark, rows, "probability double, label int")
    bins = sorted(monitoring.calibration_curve(scored_df, [0.0, 0.5, 1.0]).collect())
    np.testing.assert_allclose(bins, [(0, 0.5, 2, 0.1, 0.5), (0.5, 1, 3, 0.8, 2 / 3)])


def test_feature_drift_reports_ks_statistic(large_scale):
    train = [(1, 5, 1), (2, 6, 1), (2, 5, 1), (4, 6, None)]
    test = [
        (2, 5, None),
        (3, 6, None),
        (9, None, None),
        (9, None, None),
        (None, None, None),
    ]
    rows = [(*row, row in test) for row in train + test]
    df = create_small_dataframe(
        large_scale, rows, "moved int, same int, gone int, is_test boolean"
    )
    report = monitoring.feature_drift(df, ["moved", "same", "gone"], col("is_test"))
    assert {name: row[1:] for name, row in index_by_key(report, "feature").items()} == {
        "moved": (4, 5, 0, 1, 2.25, 5.75, 0.5),
        "same": (4, 5, 0, 3, 5.5, 5.5, 0.0),
        "gone": (4, 5, 1, 5, 1.0, None, None),
    }
