"""Jobs that publish the calibrated purchase model and report calibration and feature drift."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketcast.domain import AS_OF, CANDIDATE_DAYS, PAIR_KEYS, Cleaning
from basketcast.functions.clock import date_range_ending
from basketcast.operators import dataset, monitoring
from basketcast.operators.dataset import FEATURE_COLUMNS, Lookback
from basketcast.operators.estimators import PurchaseClassifier, raw_probability
from basketcast.plans.reading import read_catalog, read_events, read_history
from basketcast.plans.training import TRAINING_TABLE_SQL
from basketcast.sources.day_tables import write_day_partition
from basketcast.sources.files import child
from basketcast.sources.models import publish_model
from basketcast.sources.workspace import materialize, resolve_output_dir


def publish_calibrated_model(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    window: int = CANDIDATE_DAYS,
    rules: Cleaning = Cleaning(),
) -> DataFrame:
    """Publish a standard ``PipelineModel`` that outputs calibrated purchase probabilities.

    A class-balanced regression ranks well but overestimates probabilities, so the model is fitted
    on ``as_of - 2`` and calibrated on ``as_of - 1``. Writes the ``as_of`` partition of
    ``calibrated_model``, ``calibration_reliability`` (the calibration curve) and
    ``calibration_errors`` (Brier scores before and after calibration). Returns the prediction
    day's labelled candidates, scored by the reloaded model.
    """
    output_root = resolve_output_dir(spark, output_dir)
    days = date_range_ending(as_of, 3)
    events = read_events(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    table = dataset.build_forecast_table(events, catalog, days, Lookback(window), rules)
    table = materialize(table.select(*dataset.CANDIDATE, "label", *FEATURE_COLUMNS))

    as_of_col = col("as_of")
    classifier = PurchaseClassifier(
        inputCols=FEATURE_COLUMNS, validationIndicatorCol="calibrates", window=window
    )
    model = classifier.fit(
        table.filter(as_of_col < as_of).withColumn("calibrates", as_of_col == days[1])
    )
    model_path = publish_model(
        spark, model, child(output_root, "calibrated_model", f"as_of={as_of}")
    )

    scored = (
        PipelineModel.read()
        .session(spark)
        .load(model_path)
        .transform(table.filter(as_of_col == as_of))
    )
    scored = materialize(
        scored.select(*PAIR_KEYS, "label", raw_probability(), "probability")
    )
    brier_scores = monitoring.brier_scores(
        scored, "label", "raw_probability", "probability"
    )
    write_day_partition(
        monitoring.calibration_curve(scored),
        output_root,
        "calibration_reliability",
        as_of,
    )
    write_day_partition(brier_scores, output_root, "calibration_errors", as_of)
    return scored


def feature_drift_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    window: int = CANDIDATE_DAYS,
    rules: Cleaning = Cleaning(),
) -> DataFrame:
    """Measure each feature's drift between the training day and the prediction day.

    ``distance`` is the Kolmogorov-Smirnov statistic; a value near 0 means matching distributions.
    A large value can reveal a broken feed or a change in the shop before labels are available.
    """
    history = read_history(spark, data_dir, as_of)
    catalog = read_catalog(spark, data_dir)
    table = dataset.build_forecast_table(
        history, catalog, date_range_ending(as_of, 2), Lookback(window), rules
    )
    return monitoring.feature_drift(table, FEATURE_COLUMNS, col("as_of") == as_of)


FEATURE_DRIFT_REPORT_SQL = f"""
WITH inputs AS MATERIALIZED (
    SELECT as_of = '2023-12-01' AS is_test, unnest({FEATURE_COLUMNS}) AS feature,
           unnest([{", ".join(FEATURE_COLUMNS)}]) AS value
    FROM ({TRAINING_TABLE_SQL})),
shares AS (
    SELECT *, count(value) FILTER (is_test) OVER below
                  / nullif(count(value) FILTER (is_test) OVER whole, 0) AS test_share,
           count(value) FILTER (NOT is_test) OVER below
               / nullif(count(value) FILTER (NOT is_test) OVER whole, 0) AS train_share
    FROM inputs
    WINDOW whole AS (PARTITION BY feature), below AS (PARTITION BY feature ORDER BY value))
SELECT feature, count(*) FILTER (NOT is_test) AS train_rows, count(*) FILTER (is_test) AS test_rows,
       train_rows - count(value) FILTER (NOT is_test) AS train_nulls,
       test_rows - count(value) FILTER (is_test) AS test_nulls,
       avg(value) FILTER (NOT is_test) AS train_mean, avg(value) FILTER (is_test) AS test_mean,
       max(abs(train_share - test_share)) AS distance
FROM (SELECT unnest({FEATURE_COLUMNS}) AS feature) LEFT JOIN shares USING (feature)
GROUP BY feature"""
