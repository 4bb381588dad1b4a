"""Jobs that build labelled datasets, train the purchase model and predict purchases.

A forecast for ``as_of`` is trained on the previous day's candidates, labelled with that day's
purchases.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, substring_index

from basketcast.domain import (
    AS_OF,
    BUY,
    CANDIDATE_DAYS,
    NO_CLEANING,
    PAIR_KEYS,
    Cleaning,
)
from basketcast.functions.clock import date_range_ending, start_of_day, add_days
from basketcast.functions.scores import flag
from basketcast.operators import dataset, events, fitting, model
from basketcast.operators.dataset import (
    CANDIDATE,
    FEATURE_COLUMNS,
    FEATURE_GROUPS,
    FORECAST_COLUMNS,
    Lookback,
)
from basketcast.operators.estimators import to_pipeline_model
from basketcast.operators.model import PurchaseModel, features_of
from basketcast.plans.reading import read_catalog, read_events, read_history
from basketcast.plans.sql import COUNTS_SQL, render_per_behavior, with_event_views
from basketcast.sources.day_tables import (
    DayTable,
    overwrite_partitions,
    write_day_partition,
)
from basketcast.sources.files import child
from basketcast.sources.models import publish_model
from basketcast.sources.workspace import materialize, resolve_output_dir

# Minimal regularisation to keep the coefficients finite when the classes are perfectly separable.
SLIGHT_PENALTY = 1e-9
LIKE_WEIGHT_PENALTY = 0.001

# SQL fragments for the reference queries below.
GRAIN_TOTAL = (
    "(sum({x}_count) FILTER (GRAIN_id IS NOT NULL) OVER (PARTITION BY as_of, GRAIN_id))"
)
GRAIN_TOTALS = ", ".join(
    render_per_behavior((GRAIN_TOTAL + "::BIGINT AS GRAIN_{x}").replace("GRAIN", grain))
    for grain in ("user", "item", "category", "brand")
)


def time_split(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Split the log into eight days of training events and the prediction day's purchases.

    Writes the ``split_name=train`` and ``split_name=test`` partitions of ``time_split`` in one pass.
    """
    path = child(resolve_output_dir(spark, output_dir), "time_split")
    split_events = events.time_split(read_events(spark, data_dir), as_of)
    return overwrite_partitions(split_events, path, "split_name", ["train", "test"])


TIME_SPLIT_SQL = with_event_views("""
    SELECT if(age = 0, 'test', 'train') AS split_name, event_id, user_id, item_id, behavior, ts
    FROM actions WHERE age BETWEEN 1 AND 8 OR (age = 0 AND behavior = 4)""")


def purchase_labels(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    window: int = CANDIDATE_DAYS,
) -> DataFrame:
    """Label each pair seen in the previous ``window`` days by whether it was bought on ``as_of``."""
    window_events = events.between(
        read_events(spark, data_dir), add_days(as_of, -window), add_days(as_of, 1)
    )
    is_history = col("ts") < start_of_day(as_of)
    pairs = window_events.groupBy(*PAIR_KEYS).agg(
        F.max(flag(~is_history & BUY.matches)).alias("label"),
        bool_or(is_history).alias("seen"),
    )
    return pairs.filter("seen").drop("seen")


PURCHASE_LABELS_SQL = with_event_views("""
    SELECT user_id, item_id, bool_or(age = 0 AND behavior = 4)::INT AS label
    FROM actions GROUP BY user_id, item_id HAVING bool_or(age BETWEEN 1 AND 7)""")


def training_table(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    window: int = CANDIDATE_DAYS,
    rules: Cleaning = Cleaning(),
) -> DataFrame:
    """Build the labelled feature rows for the training day and the prediction day.

    Writes ``training_table``, partitioned by ``as_of``.
    """
    days = date_range_ending(as_of, 2)
    event_log = read_events(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    table = dataset.build_forecast_table(
        event_log, catalog, days, Lookback(window), rules
    )
    table = table.select(*CANDIDATE, "label", *FEATURE_COLUMNS)
    path = child(resolve_output_dir(spark, output_dir), "training_table")
    return DayTable(spark, path).replace_days(table, days)


TRAINING_TABLE_SQL = with_event_views(f"""
    WITH earlier AS (
        SELECT * FROM history JOIN (VALUES (DATE '2023-11-30'), (DATE '2023-12-01')) days (as_of)
          ON event_day < as_of),
    kept AS (
        SELECT as_of, user_id FROM earlier GROUP BY as_of, user_id
        QUALIFY count(*) >= 10 AND (bool_or(behavior = 4) OR row_number() OVER (
            PARTITION BY as_of ORDER BY count(*) FILTER (behavior = 1) DESC, user_id) > 20)),
    pairs AS (
        SELECT as_of, user_id, item_id, category_id, brand_id, {COUNTS_SQL},
               {render_per_behavior("as_of - max(event_day) FILTER (behavior = {code}) AS {x}_days")}
        FROM earlier SEMI JOIN kept USING (as_of, user_id) WHERE event_day >= as_of - 7
        GROUP BY as_of, user_id, item_id, category_id, brand_id)
    SELECT as_of, user_id, item_id,
           EXISTS (FROM actions a WHERE a.behavior = 4 AND a.event_day = p.as_of
                   AND a.user_id = p.user_id AND a.item_id = p.item_id)::INT AS label,
           {render_per_behavior("{x}_count")}, {render_per_behavior("{x}_days")}, {GRAIN_TOTALS}
    FROM pairs p""")


def train_purchase_model(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    window: int = CANDIDATE_DAYS,
    rules: Cleaning = Cleaning(),
) -> DataFrame:
    """Fit and save a model on unscaled features, so its coefficients are directly interpretable.

    Writes the ``as_of`` partition of two outputs: the coefficient table ``purchase_model``, which
    is returned, and ``purchase_pipeline``, a ``PipelineModel`` that any Spark application can load.
    """
    output_root = resolve_output_dir(spark, output_dir)
    history = read_history(spark, data_dir, as_of)
    catalog = read_catalog(spark, data_dir)
    table = dataset.build_forecast_table(
        history, catalog, [add_days(as_of, -1)], Lookback(window), rules
    )
    features = features_of(FEATURE_COLUMNS, log_scale=False, window=window)
    fitted_model = fitting.fit(materialize(table), features, SLIGHT_PENALTY)
    publish_model(
        spark,
        to_pipeline_model(spark, fitted_model),
        child(output_root, "purchase_pipeline", f"as_of={as_of}"),
    )
    model_table = write_day_partition(
        fitted_model.to_table(spark), output_root, "purchase_model", as_of
    )
    return model_table.select("feature", "coefficient", "train_rows", "positives")


def predict_purchases(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    threshold: float = model.THRESHOLD,
    model_dir: str | None = None,
    lookback: Lookback = Lookback(),
    rules: Cleaning = Cleaning(),
) -> DataFrame:
    """Score every candidate for the prediction day and write the predicted purchases.

    Uses the saved model in ``model_dir``, a single date partition of a model table. If omitted,
    fits a model, writes it to ``scoring_model`` and reads it back. Pairs scoring at least
    ``threshold`` are written to ``predicted_purchases``. Prediction-day events are never read.
    """
    output_root = resolve_output_dir(spark, output_dir)
    history = read_history(spark, data_dir, as_of)
    catalog = read_catalog(spark, data_dir)
    days = [as_of] if model_dir else date_range_ending(as_of, 2)
    table = materialize(
        dataset.build_forecast_table(history, catalog, days, lookback, rules)
    )

    if model_dir:
        model_table = spark.read.parquet(model_dir)
    else:
        features = features_of(FORECAST_COLUMNS, log_scale=True, window=lookback.window)
        fitted_model = fitting.fit(table.filter(col("as_of") < as_of), features)
        model_table = write_day_partition(
            fitted_model.to_table(spark), output_root, "scoring_model", as_of
        )

    candidates = table.filter(col("as_of") == as_of)
    scored = model.predict(
        replace(PurchaseModel.from_table(model_table), cutoff=threshold), candidates
    )
    predicted_pairs = scored.filter(col("predicted") == 1).select(*PAIR_KEYS)
    write_day_partition(predicted_pairs, output_root, "predicted_purchases", as_of)
    return scored


def fit_like_score_weights(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit the four weights of the like score on the training day's purchases.

    Candidates with identical counts and label are first aggregated into frequency-weighted rows.
    Few distinct rows remain regardless of log size, so fitting to full convergence is cheap.
    """
    history = read_history(spark, data_dir, as_of)
    days = [add_days(as_of, -1)]
    candidates = dataset.build_labelled_candidates(history, days, rules=NO_CLEANING)
    count_columns = FEATURE_GROUPS["counts"]
    weighted_rows = materialize(candidates.groupBy("label", *count_columns).count())
    features = features_of(count_columns, log_scale=False)
    fitted_model = fitting.fit(
        weighted_rows, features, LIKE_WEIGHT_PENALTY, copies="count"
    )
    return fitted_model.to_table(spark).select(
        substring_index("feature", "_", 1).alias("term"),
        col("coefficient").alias("weight"),
        col("train_rows").alias("candidates"),
        "positives",
    )
