"""Daily forecast pipeline, from the raw log to purchase predictions and evaluation metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from basketcast.domain import AS_OF, PAIR_KEYS, Cleaning
from basketcast.functions.clock import date_range_ending
from basketcast.functions.scores import f1_score
from basketcast.operators import audits, cleaning, dataset, evaluation, fitting, model
from basketcast.operators.catalog import require_unique_items
from basketcast.operators.dataset import FORECAST_COLUMNS, Lookback
from basketcast.operators.events import (
    EVENT_COLUMNS,
    filter_history,
    purchased_pairs,
    filter_valid_events,
)
from basketcast.plans.reading import read_catalog
from basketcast.sources.day_tables import DayTable
from basketcast.sources.files import child
from basketcast.sources.inputs import ACTIONS
from basketcast.sources.progress import StageTracker
from basketcast.sources.workspace import resolve_output_dir

logger = logging.getLogger(__name__)


def daily_forecast_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    top_n: int | None = None,
    restart: bool = False,
    lookback: Lookback = Lookback(),
    rules: Cleaning = Cleaning(),
) -> DataFrame:
    """Clean the log, build features, fit the model, predict the day's purchases and evaluate them.

    Each stage writes its tables under ``forecast``, partitioned by prediction day. After an
    interruption, the same call resumes at the unfinished stage; after a completed run, or with
    ``restart``, it recomputes only that day. Predictions are the candidates that meet the training
    day's best threshold, or the ``top_n`` highest-scoring ones if given. Returns a single row of
    metrics.
    """
    folder = child(resolve_output_dir(spark, output_dir), "forecast")
    pipeline = ForecastPipeline(spark, data_dir, as_of, folder, top_n, lookback, rules)
    tracker = StageTracker(spark, child(folder, "progress", as_of.isoformat()), restart)
    for stage in (
        pipeline.validate,
        pipeline.clean,
        pipeline.build_features,
        pipeline.assemble,
        pipeline.train,
        pipeline.predict,
        pipeline.mark,
    ):
        tracker.run(stage.__name__, stage)
    tracker.finish()
    return pipeline.load("marks")


class ForecastPipeline:
    """The stages of one day's forecast, which exchange data only through persisted tables.

    Tables are partitioned by ``forecast_day``. Within a partition, ``as_of`` distinguishes training
    rows from prediction rows, so consecutive forecasts never share a partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: date,
        folder: str,
        top_n: int | None,
        lookback: Lookback,
        rules: Cleaning,
    ):
        self.spark = spark
        self.as_of = as_of
        self.days = date_range_ending(as_of, 2)
        self.folder = folder
        self.top_n = top_n
        self.lookback = lookback
        self.rules = rules
        self.stored: dict[str, DataFrame] = {}
        self.log = ACTIONS.read(spark, data_dir)
        self.catalog = read_catalog(spark, data_dir)
        self.events = filter_valid_events(self.log)

    def validate(self) -> None:
        """Fail on duplicate catalog items and report the number of invalid log rows."""
        require_unique_items(self.catalog)
        report = self.store("input_report", audits.count_invalid_rows(self.log))
        logger.info("input: %s", report.first().asDict())

    def clean(self) -> None:
        """Write the event history, excluding crawlers and low-activity users."""
        history = filter_history(self.events, self.as_of).select(*EVENT_COLUMNS)
        self.store(
            "cleaned_log",
            cleaning.clean(history, cleaning.user_activity(history), self.rules),
        )

    def build_features(self) -> None:
        """Write features at every grain, using point-in-time cleaning for the training day."""
        labelled_df = dataset.build_labelled_candidates(
            self.events, self.days, self.lookback, self.rules
        )
        pair_features = self.store("user_item_features", labelled_df)
        self.store("user_features", dataset.user_totals(pair_features))
        item_features = self.store(
            "item_features", dataset.item_totals(pair_features, self.catalog)
        )
        for grain in ("category", "brand"):
            self.store(f"{grain}_features", dataset.group_totals(item_features, grain))

    def assemble(self) -> None:
        """Write the training table: one labelled row with all features per candidate."""
        aggregates = (
            self.load(f"{grain}_features")
            for grain in ("user", "item", "category", "brand")
        )
        features_df = dataset.assemble(self.load("user_item_features"), *aggregates)
        self.store("training_table", dataset.select_forecast_columns(features_df))

    def train(self) -> None:
        """Fit the model and tune its threshold on the training day, then save both."""
        train_df = self.load("training_table").filter(col("as_of") < self.as_of)
        features = model.features_of(
            FORECAST_COLUMNS, log_scale=True, window=self.lookback.window
        )
        purchase_count = purchased_pairs(self.events, self.days[:1]).count()
        fitted = model.with_best_cutoff(
            fitting.fit(train_df, features, balanced=False), train_df, purchase_count
        )
        self.store("model", fitted.to_table(self.spark))

    def predict(self) -> None:
        """Score the prediction day's candidates with the saved model; write predicted purchases."""
        candidates = self.load("training_table").filter(col("as_of") == self.as_of)
        saved_model = model.PurchaseModel.from_table(self.load("model"))
        if self.top_n is None or not saved_model.is_trained:
            predictions = model.predict(saved_model, candidates).filter(
                col("predicted") == 1
            )
        else:
            predictions = model.top_picks(saved_model, candidates, self.top_n)
        self.store("predictions", predictions.select(*PAIR_KEYS, "probability"))

    def mark(self) -> None:
        """Evaluate predictions against the day's purchases and write the metrics and row counts."""
        predictions = self.load("predictions").withColumn("as_of", lit(self.as_of))
        ground_truth = purchased_pairs(self.events, [self.as_of])
        is_training = col("as_of") < self.as_of
        is_positive = col("label") == 1
        counts_df = self.load("training_table").agg(
            lit(self.as_of).alias("as_of"),
            lit(self.load("cleaned_log").count()).cast("long").alias("clean_events"),
            count_if(is_training).alias("train_rows"),
            count_if(is_training & is_positive).alias("train_positives"),
            count_if(~is_training).alias("test_rows"),
            count_if(~is_training & is_positive).alias("test_positives"),
        )
        metrics = evaluation.mark_days(predictions, ground_truth, [self.as_of]).first()
        metric_columns = [
            lit(metrics[name]).cast("long").alias(name)
            for name in ("bought", "predicted", "correct")
        ]
        self.store(
            "marks", counts_df.select("*", *metric_columns).select("*", f1_score())
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite this forecast's partition of the named table."""
        self.stored[name] = self._table(name).replace_day(df, self.as_of)
        return self.stored[name]

    def load(self, name: str) -> DataFrame:
        """Return this forecast's partition of a table, written by this run or an interrupted one."""
        return (
            self.stored[name]
            if name in self.stored
            else self._table(name).read_day(self.as_of)
        )

    def _table(self, name: str) -> DayTable:
        return DayTable(self.spark, child(self.folder, name), "forecast_day")
