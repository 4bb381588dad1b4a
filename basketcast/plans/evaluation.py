"""Evaluation jobs for prediction lists, baselines, individual features and models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from basketcast.domain import (
    AS_OF,
    BUY,
    CLICK,
    FAV,
    NO_CLEANING,
    PAIR_KEYS,
    TRAINING_DAYS,
)
from basketcast.functions.clock import date_range_ending, add_days
from basketcast.functions.scores import f1_score, mean_gap_hours
from basketcast.operators import dataset, evaluation, fitting, model
from basketcast.operators.dataset import (
    CANDIDATE,
    FEATURE_GROUPS,
    FORECAST_COLUMNS,
    Lookback,
)
from basketcast.operators.events import purchased_pairs
from basketcast.operators.model import Feature, features_of
from basketcast.operators.windows import Windows
from basketcast.plans.reading import read_catalog, read_events
from basketcast.plans.sql import METRICS_SQL, with_event_views
from basketcast.session import run_in_parallel
from basketcast.sources.day_tables import DayTable
from basketcast.sources.files import child
from basketcast.sources.inputs import PREDICTION_LISTS
from basketcast.sources.progress import StageTracker
from basketcast.sources.workspace import (
    materialize,
    resolve_output_dir,
    sparing_disk,
    working_tables,
)

GAP_BEHAVIORS = (CLICK, FAV, BUY)

# Ground-truth CTE shared by the SQL queries below.
TRUTH = """truth AS (
    SELECT DISTINCT user_id, item_id, 1 AS hit FROM actions WHERE behavior = 4 AND age = 0)"""


def evaluate_predictions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute precision, recall and F1 for each prediction list against the day's purchases."""
    ground_truth = purchased_pairs(read_events(spark, data_dir), [as_of])
    return evaluation.mark_lists(PREDICTION_LISTS.read(spark, data_dir), ground_truth)


EVALUATE_PREDICTIONS_SQL = with_event_views(f"""
    WITH {TRUTH}
    SELECT *, {METRICS_SQL} FROM (
        SELECT list_name, count(user_id) FILTER (item_id IS NOT NULL) AS predicted,
               (SELECT count(*) FROM truth) AS bought, count(hit) AS correct
        FROM (SELECT DISTINCT list_name, user_id, item_id FROM prediction_lists)
        LEFT JOIN truth USING (user_id, item_id) GROUP BY list_name)""")


def prediction_cutoff_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each scored list's metrics at every threshold and flag the threshold with best F1."""
    ground_truth = purchased_pairs(read_events(spark, data_dir), [as_of])
    return evaluation.cutoff_curve(PREDICTION_LISTS.read(spark, data_dir), ground_truth)


PREDICTION_CUTOFF_CURVE_SQL = with_event_views(f"""
    WITH {TRUTH},
    guesses AS (
        SELECT list_name, user_id, item_id, max(score) AS cutoff FROM prediction_lists
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND NOT isnan(score) GROUP BY ALL),
    curve AS (
        SELECT DISTINCT list_name, count(*) OVER above AS predicted, cutoff,
               count(hit) OVER above AS correct, (SELECT count(*) FROM truth) AS bought
        FROM guesses LEFT JOIN truth USING (user_id, item_id)
        WINDOW above AS (PARTITION BY list_name ORDER BY cutoff DESC))
    SELECT * EXCLUDE (bought), {METRICS_SQL},
           (rank() OVER (PARTITION BY list_name ORDER BY f1_score DESC, cutoff DESC) = 1)::INT
               AS is_best
    FROM curve""")


def candidate_window_recall(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    windows: Windows = evaluation.CANDIDATE_WINDOWS,
) -> DataFrame:
    """Report the candidate count and purchase recall for each lookback window."""
    return evaluation.window_recall(read_events(spark, data_dir), as_of, windows)


CANDIDATE_WINDOW_RECALL_SQL = with_event_views(f"""
    WITH {TRUTH},
    windows_to_try (window_days) AS (VALUES (2), (3), (7), (13), (25))
    SELECT *, reached / nullif(candidates, 0) AS positive_rate,
           reached / nullif(bought, 0) AS recall_score
    FROM (SELECT window_days, count(user_id) AS candidates, count(hit) AS reached,
                 (SELECT count(*) FROM truth) AS bought
          FROM (SELECT DISTINCT window_days, user_id, item_id
                FROM windows_to_try LEFT JOIN history ON age <= window_days)
          LEFT JOIN truth USING (user_id, item_id) GROUP BY window_days)""")


def cart_rule_backtest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    test_days: int = TRAINING_DAYS + 1,
) -> DataFrame:
    """Backtest the baseline that predicts purchases of items left in the cart the day before."""
    days = date_range_ending(as_of, test_days)
    return evaluation.cart_rule_backtest(read_events(spark, data_dir), days)


CART_RULE_BACKTEST_SQL = with_event_views(f"""
    WITH picks AS (
        SELECT event_day + 1 AS day, user_id, item_id FROM actions WHERE behavior >= 3
        GROUP BY ALL HAVING last(behavior ORDER BY ts, behavior) = 3),
    buys AS (SELECT DISTINCT event_day AS day, user_id, item_id FROM actions WHERE behavior = 4)
    SELECT *, {METRICS_SQL} FROM (
        SELECT as_of, (SELECT count(*) FROM picks WHERE day = as_of) AS predicted,
               (SELECT count(*) FROM buys WHERE day = as_of) AS bought,
               (SELECT count(*) FROM picks NATURAL JOIN buys WHERE day = as_of) AS correct
        FROM (SELECT DATE '2023-11-23' + range::INT AS as_of FROM range(9)))""")


def feature_signal_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure each feature's predictive power as its univariate AUC on the training day."""
    return evaluation.feature_signals(read_events(spark, data_dir), add_days(as_of, -1))


FEATURE_SIGNAL_REPORT_SQL = with_event_views("""
    WITH pairs AS (
        SELECT user_id, item_id, bool_or(age = 1 AND behavior = 4) AS positive FROM history
        GROUP BY user_id, item_id HAVING bool_or(age BETWEEN 2 AND 8)),
    kinds (code, kind) AS (VALUES (1, 'click'), (2, 'fav'), (3, 'cart'), (4, 'buy')),
    measured AS (
        SELECT kind, positive, [count(ts), min(age) - 1,
               (epoch_us(max(ts)) - epoch_us(min(ts))) // nullif(3600000000 * (count(ts) - 1), 0)]
               AS measures
        FROM (FROM pairs, kinds) p LEFT JOIN history h
          ON h.user_id = p.user_id AND h.item_id = p.item_id AND behavior = code
         AND age BETWEEN 2 AND 8
        GROUP BY p.user_id, p.item_id, kind, positive),
    features AS (
        FROM kinds, (VALUES (1, '_count'), (2, '_days'), (3, '_gap')) measures (place, suffix)),
    ranked AS (
        SELECT kind || suffix AS feature, measures[place] AS value,
               positive AND value IS NOT NULL AS hit,
               rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST)
                   + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
        FROM features LEFT JOIN measured USING (kind))
    SELECT feature, count(value) AS filled, count(*) FILTER (hit) AS positives,
           (sum(mid_rank) FILTER (hit) - positives * (positives + 1) / 2)
               / nullif(positives * (filled - positives), 0) AS auc
    FROM ranked GROUP BY feature""")


def feature_group_ablation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure each feature group's contribution by refitting the model without it."""
    events = read_events(spark, data_dir)
    days = date_range_ending(as_of, 2)
    groups = {**FEATURE_GROUPS, "gaps": [f"{b}_gap_hours" for b in GAP_BEHAVIORS]}
    all_columns = [name for columns in groups.values() for name in columns]
    variants = {"all": all_columns}
    for group, columns in groups.items():
        variants[f"no_{group}"] = [name for name in all_columns if name not in columns]
    feature_sets = [
        [Feature(name) for name in columns] for columns in variants.values()
    ]
    pair_columns = (
        *groups["counts"],
        *groups["days"],
        *map(mean_gap_hours, GAP_BEHAVIORS),
    )

    with sparing_disk(spark), working_tables(spark) as persist:
        labelled_df = dataset.build_labelled_candidates(events, days).select(
            *CANDIDATE, "label", *pair_columns
        )
        features_df = dataset.build_feature_table(
            labelled_df, read_catalog(spark, data_dir), persist
        )

        # Impute and scale the features once here instead of each time a model is scored.
        scaled_columns = {
            f.column: f.value() for f in features_of(all_columns, log_scale=True)
        }
        prepared_df = persist(
            features_df.withColumns(scaled_columns).drop(*PAIR_KEYS), "as_of"
        )
        train_df, test_df = (prepared_df.filter(col("as_of") == day) for day in days)
        models = fitting.fit_variants(train_df, feature_sets)
        return evaluation.compare_models(
            test_df, dict(zip(variants, models)), baseline="all"
        )


def rolling_model_backtest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    test_days: int = TRAINING_DAYS,
    output_dir: str | None = None,
    restart: bool = False,
    lookback: Lookback = Lookback(),
) -> DataFrame:
    """Retrain the model for each of the last ``test_days`` days and evaluate its top-N predictions.

    N is the number of positive candidates on the previous day. Writes ``backtest_table`` and
    ``backtest_picks``, partitioned by day. After an interruption, the same call processes only the
    unfinished days.
    """
    output_root = resolve_output_dir(spark, output_dir)
    events = read_events(spark, data_dir)
    days = date_range_ending(as_of, test_days)
    feature_table = DayTable(spark, child(output_root, "backtest_table"))
    prediction_table = DayTable(spark, child(output_root, "backtest_picks"))
    features = features_of(FORECAST_COLUMNS, log_scale=True, window=lookback.window)

    def write_features() -> None:
        required_days = date_range_ending(as_of, test_days + 1)
        catalog = read_catalog(spark, data_dir)
        with working_tables(spark) as persist:
            features_df = dataset.build_forecast_table(
                events, catalog, required_days, lookback, NO_CLEANING, persist
            )
            feature_table.replace_days(features_df, required_days)

    def write_predictions(day: date) -> None:
        fitted = models[add_days(day, -1)]
        prediction_table.replace_day(
            model.top_picks(fitted, feature_table.read_day(day), fitted.positives), day
        )

    tracker = StageTracker(
        spark, child(output_root, "backtest_progress", f"{days[0]}_{as_of}"), restart
    )
    with sparing_disk(spark):
        tracker.run("table", write_features)
        train_df = feature_table.read([add_days(day, -1) for day in days])
        pending_train_days = [
            add_days(day, -1) for day in days if not tracker.is_done(f"picks_{day}")
        ]
        models = fitting.fit_each(
            train_df, col("as_of"), pending_train_days, features, balanced=False
        )
        run_in_parallel(
            spark,
            lambda day: tracker.run(f"picks_{day}", lambda: write_predictions(day)),
            days,
        )
    tracker.finish()

    counts_df = (
        feature_table.read(days)
        .groupBy("as_of")
        .agg(count("*").alias("candidates"), F.sum("label").alias("positives"))
    )
    metrics_df = evaluation.mark_days(
        prediction_table.read(days), purchased_pairs(events, days), days
    )
    report_df = evaluation.for_every_day(counts_df, days).join(metrics_df, "as_of")
    return report_df.select(
        *counts_df.columns, "bought", "predicted", "correct", f1_score()
    )
