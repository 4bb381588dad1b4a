"""Significance testing: bootstrap confidence intervals for the F1 difference between two forecasts."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from basketcast.domain import AS_OF, NO_CLEANING, TRAINING_DAYS
from basketcast.functions.clock import date_range_ending, add_days
from basketcast.operators import bootstrap, dataset, evaluation, fitting, model
from basketcast.operators.bootstrap import CONFIDENCE, RESAMPLES
from basketcast.operators.dataset import CANDIDATE, FORECAST_COLUMNS
from basketcast.operators.events import purchased_pairs
from basketcast.plans.reading import read_catalog, read_events
from basketcast.session import run_in_parallel
from basketcast.sources.day_tables import write_day_partition
from basketcast.sources.inputs import PREDICTION_LISTS
from basketcast.sources.literals import create_small_dataframe
from basketcast.sources.workspace import materialize, sparing_disk, working_tables


def compare_prediction_lists(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    resamples: int = RESAMPLES,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Test each pair of submitted prediction lists for a significant difference in F1.

    Also writes ``model_comparison_1d``, the same test for the purchase model versus the cart rule.
    """
    model_against_cart_rule(
        spark, data_dir, as_of, 1, output_dir, resamples, confidence
    )
    prediction_lists = PREDICTION_LISTS.read(spark, data_dir)
    events = read_events(spark, data_dir)
    ground_truth = purchased_pairs(events, [as_of])
    return bootstrap.compare_lists(
        prediction_lists, ground_truth, resamples=resamples, confidence=confidence
    )


def model_against_cart_rule(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    test_days: int = TRAINING_DAYS,
    output_dir: str | None = None,
    resamples: int = RESAMPLES,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Test whether the purchase model significantly outperforms the cart rule over ``test_days`` days.

    Days are pooled because one day has too few purchases to detect a small difference. Each day's
    model and threshold are fitted on the previous day, and neither method excludes any users.
    Writes ``model_comparison_<days>d``.
    """
    test_dates = date_range_ending(as_of, test_days)
    all_dates = date_range_ending(as_of, test_days + 1)
    events = read_events(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    with sparing_disk(spark):
        bought = materialize(purchased_pairs(events, all_dates))
        model_predictions = _predict_walk_forward(events, catalog, bought, all_dates)

    predictions = {
        "model": model_predictions,
        "cart_rule": evaluation.cart_rule_picks(events, test_dates),
    }
    # A placeholder row with null ids keeps a list in the comparison even if it has no predictions.
    prediction_lists = create_small_dataframe(
        spark, [(name,) for name in predictions], "list_name string"
    )
    for name, df in predictions.items():
        prediction_lists = prediction_lists.unionByName(
            df.withColumn("list_name", lit(name)), True
        )
    ground_truth = bought.filter(col("as_of") >= test_dates[0])
    comparison = bootstrap.compare_lists(
        prediction_lists, ground_truth, CANDIDATE, resamples, confidence
    )
    return write_day_partition(
        comparison, output_dir, f"model_comparison_{test_days}d", as_of
    )


def _predict_walk_forward(
    events: DataFrame, catalog: DataFrame, bought: DataFrame, days: list[date]
) -> DataFrame:
    """Predict purchases for each of ``days`` but the first, using the previous day's model and threshold."""
    spark = events.sparkSession
    features = model.features_of(FORECAST_COLUMNS, log_scale=True)
    with working_tables(spark) as store_table:
        forecast_df = dataset.build_forecast_table(
            events, catalog, days, rules=NO_CLEANING, store=store_table
        )
        stored_df = store_table(forecast_df, "as_of")
        models = fitting.fit_each(
            stored_df, col("as_of"), days[:-1], features, balanced=False
        )

        def predict_day(day: date) -> DataFrame:
            is_prev_day = col("as_of") == add_days(day, -1)
            fitted = models[add_days(day, -1)]
            fitted = model.with_best_cutoff(
                fitted,
                stored_df.filter(is_prev_day),
                bought.filter(is_prev_day).count(),
            )
            scored = model.predict(
                fitted, stored_df.filter(col("as_of") == day), "as_of"
            )
            return materialize(scored.filter(col("predicted") == 1).select(*CANDIDATE))

        return reduce(DataFrame.union, run_in_parallel(spark, predict_day, days[1:]))
