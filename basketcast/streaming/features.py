"""Streaming features and purchase scores computed from the behaviour log.

Aggregates per user-item pair live in Spark's state store, and each micro-batch writes the pairs it
updated. Time series would make that state grow without bound, so those jobs are stateless: each
micro-batch writes partial counts, which are summed on read.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketcast.domain import AS_OF, BEHAVIORS, NO_CLEANING, PAIR_KEYS
from basketcast.functions.aggregates import counts, last_times
from basketcast.functions.clock import event_hour, add_days
from basketcast.functions.scores import like_score
from basketcast.operators import dataset, fitting
from basketcast.operators.activity import behavior_counts
from basketcast.operators.audits import is_late_arrival
from basketcast.operators.dataset import FEATURE_GROUPS
from basketcast.operators.model import PurchaseModel, features_of
from basketcast.operators.recent import rolling_event_counts
from basketcast.plans.reading import read_history
from basketcast.plans.sql import (
    COUNTS_SQL,
    LATEST_TS_TEMPLATE,
    render_per_behavior,
    with_event_views,
)
from basketcast.sources.batches import (
    newest,
    read_batches,
    sum_across_batches,
    write_batch,
)
from basketcast.sources.day_tables import DayTable
from basketcast.sources.files import child
from basketcast.sources.workspace import materialize, resolve_output_dir
from basketcast.streaming.runner import Pace, run, stream_events

ITEM_HOUR = ("item_id", "hour_start")
USER_DAY = ("user_id", "as_of")


def stream_pair_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each pair's counts, latest action times and like score in ``live_pair_features``."""
    output_path = resolve_output_dir(spark, output_dir)
    events_by_pair = stream_events(spark, data_dir, pace).groupBy(*PAIR_KEYS)
    features = events_by_pair.agg(*counts(*BEHAVIORS), *last_times(*BEHAVIORS)).select(
        "*", like_score()
    )
    return _upsert_pair_stream(
        features, output_path, "live_pair_features", "pair_features", pace
    )


STREAM_PAIR_FEATURES_SQL = with_event_views(f"""
    SELECT user_id, item_id, {COUNTS_SQL}, {render_per_behavior(LATEST_TS_TEMPLATE + " AS {x}_last")},
           sum([0.1, 1, 1, 5][behavior])::DOUBLE AS like_score
    FROM actions GROUP BY user_id, item_id""")


def stream_item_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Build ``item_hourly_counts``, routing events that arrive over a day late to ``too_late``."""
    output_path = resolve_output_dir(spark, output_dir)
    events = stream_events(spark, data_dir, pace)

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        on_time_events = df.filter(~is_late_arrival()).withColumn(
            "hour_start", event_hour()
        )
        return behavior_counts(on_time_events, ITEM_HOUR)

    hourly_path = child(output_path, "item_hourly_counts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            batch_df.filter(is_late_arrival()), child(output_path, "too_late"), batch_id
        )
        write_batch(aggregate_hourly(batch_df), hourly_path, batch_id)

    run(events, process_batch, output_path, "item_hourly_counts", pace)
    return sum_across_batches(
        read_batches(spark, hourly_path, aggregate_hourly(events).schema), ITEM_HOUR
    )


STREAM_ITEM_HOURLY_COUNTS_SQL = with_event_views(
    f"""
    SELECT item_id, event_hour AS hour_start, {COUNTS_SQL}
    FROM actions WHERE received_at <= ts + INTERVAL 24 HOUR GROUP BY item_id, event_hour"""
)


def stream_recent_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain two- and nine-day user activity in ``daily_user_activity`` and add their ratio."""
    output_path = resolve_output_dir(spark, output_dir)
    events = stream_events(spark, data_dir, pace).select("user_id", "ts")
    table_path = child(output_path, "daily_user_activity")
    schema = rolling_event_counts(events).schema

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(rolling_event_counts(batch_df), table_path, batch_id)

    run(events, process_batch, output_path, "recent_activity", pace)
    active_user_days = sum_across_batches(
        read_batches(spark, table_path, schema), USER_DAY
    ).filter(col("events_2d") > 0)
    return active_user_days.withColumn(
        "activity_ratio", col("events_2d") / col("events_9d")
    )


STREAM_RECENT_ACTIVITY_SQL = with_event_views("""
    SELECT user_id, as_of, count(*) FILTER (event_day >= as_of - 2) AS events_2d,
           count(*) AS events_9d, events_2d / events_9d AS activity_ratio
    FROM (SELECT DISTINCT user_id, event_day + unnest([1, 2]) AS as_of FROM actions)
    JOIN actions USING (user_id) WHERE event_day BETWEEN as_of - 9 AND as_of - 1
    GROUP BY user_id, as_of""")


def stream_purchase_scores(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each candidate's purchase probability in ``live_scores``.

    The day's ``pair_model`` is fitted and saved before the stream first starts. Later runs load
    it, so all scores for a day come from the same model.
    """
    output_path = resolve_output_dir(spark, output_dir)
    model_table = DayTable(spark, child(output_path, "pair_model"))
    if not model_table.has_day(as_of):
        model_table.replace_day(
            _fit_pair_model(spark, data_dir, as_of).to_table(spark), as_of
        )
    model = PurchaseModel.from_table(model_table.read_day(as_of))

    candidates = dataset.candidates(stream_events(spark, data_dir, pace), as_of)
    scores = candidates.select(
        *PAIR_KEYS, *FEATURE_GROUPS["counts"], model.probability()
    )
    return _upsert_pair_stream(
        scores, output_path, f"live_scores/{as_of}", f"purchase_scores_{as_of}", pace
    )


def _upsert_pair_stream(
    pairs: DataFrame, output_dir: str, table: str, checkpoint_name: str, pace: Pace
) -> DataFrame:
    """Write the rows updated by each micro-batch and return the latest row for each pair."""
    path = child(output_dir, table)
    run(
        pairs,
        lambda batch_df, batch_id: write_batch(batch_df, path, batch_id),
        output_dir,
        checkpoint_name,
        pace,
    )
    return newest(read_batches(pairs.sparkSession, path, pairs.schema), PAIR_KEYS)


def _fit_pair_model(spark: SparkSession, data_dir: str, as_of: date) -> PurchaseModel:
    """Fit a model on pair-level features only, so an event affects only its own pair's score."""
    history = read_history(spark, data_dir, as_of)
    training_days = [add_days(as_of, -1)]
    training_df = materialize(
        dataset.build_labelled_candidates(history, training_days, rules=NO_CLEANING)
    )
    feature_columns = FEATURE_GROUPS["counts"] + FEATURE_GROUPS["days"]
    return fitting.fit(training_df, features_of(feature_columns, log_scale=True))
