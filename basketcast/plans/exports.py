"""Staged pipeline from raw exports and the behavior log to the three feature tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from basketcast.domain import (
    AS_OF,
    BEHAVIORS,
    CATEGORY_KEYS,
    HALF_LIFE_DAYS,
    ITEM_KEYS,
    PAIR_KEYS,
    USER_KEYS,
    Cleaning,
)
from basketcast.operators import parsing
from basketcast.operators.events import EVENT_COLUMNS
from basketcast.operators.skew import balanced_join
from basketcast.plans import ingest, items, pairs, preprocessing
from basketcast.plans.reading import read_catalog
from basketcast.plans.sql import COUNTS_SQL, DECAYED_COUNTS_SQL, with_event_views
from basketcast.sources.day_tables import (
    DayTable,
    rebalance_for_write,
    overwrite_partitions,
)
from basketcast.sources.files import child
from basketcast.sources.inputs import ACTIONS, BEHAVIOR_CODES, LOG_LINES
from basketcast.sources.workspace import materialize, resolve_output_dir, sparing_disk

STAGES = (
    "ingest",
    "enrich",
    "clean",
    "pair_features",
    "item_features",
    "category_features",
)
OVERVIEW_TABLES = (
    "cleaned_log",
    "user_item_features",
    "item_features",
    "category_features",
    "user_category_preferences",
)
ROUNDING_NOISE = 1e-9


def exports_to_features_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    rules: Cleaning = Cleaning(),
    half_life: float = HALF_LIFE_DAYS,
    stages: Sequence[str] = STAGES,
) -> DataFrame:
    """Run ingestion, catalog enrichment, one cleaning pass and the feature jobs.

    Each stage (ingest, enrich, clean, pair_features, item_features, category_features) reads the
    persisted upstream tables and overwrites its own output, so any stage can be run on its own.
    Returns the main pair, item and category features for each user-item pair, or the last stage's
    output if any table required for that overview is missing.
    """
    output_root = resolve_output_dir(spark, output_dir)
    ingested_path = child(output_root, "exported_log")
    enriched_path = child(output_root, "enriched_log")
    job_args = (spark, data_dir, as_of, output_root)
    cleaned_path = child(output_root, "cleaned_log")

    def ingest_exports() -> DataFrame:
        lines = LOG_LINES.read(spark, data_dir)
        codes = BEHAVIOR_CODES.read(spark, data_dir)
        validated_df = materialize(parsing.validate_lines(lines, codes))
        rejected_df = rebalance_for_write(
            parsing.rejected_lines(validated_df), "reason"
        )
        overwrite_partitions(
            rejected_df, child(output_root, "export_quarantine"), "reason"
        )
        accepted_df = rebalance_for_write(
            parsing.accepted_events(validated_df), "event_day"
        )
        return overwrite_partitions(accepted_df, ingested_path, "event_day")

    def enrich_log() -> DataFrame:
        sources = spark.read.schema(ACTIONS.schema).parquet(
            ingested_path
        ), ACTIONS.read(spark, data_dir)
        log_df = DataFrame.union(*(source.select(*EVENT_COLUMNS) for source in sources))
        return ingest.write_enriched_log(
            log_df, read_catalog(spark, data_dir), output_root
        )

    stage_runners = {
        "ingest": ingest_exports,
        "enrich": enrich_log,
        "clean": lambda: preprocessing.clean_behavior_log(
            *job_args, enriched_path, rules
        ),
        "pair_features": lambda: pairs.user_item_feature_job(
            *job_args, cleaned_path, half_life=half_life
        ),
        "item_features": lambda: items.item_feature_job(*job_args, cleaned_path),
        "category_features": lambda: items.category_feature_job(
            *job_args, cleaned_path
        ),
    }
    if not stages or set(stages) - set(STAGES):
        raise ValueError(f"choose stages among {', '.join(STAGES)}")
    with sparing_disk(spark):
        *_, last_stage_df = [
            stage_runners[stage]() for stage in STAGES if stage in stages
        ]

    tables = [DayTable(spark, child(output_root, name)) for name in OVERVIEW_TABLES]
    if not all(table.has_day(as_of) for table in tables):
        return last_stage_df
    # Only a full run guarantees that every table was built from the current catalog.
    catalog = read_catalog(spark, data_dir) if set(stages) == set(STAGES) else None
    return _build_overview(*(table.read_day(as_of) for table in tables), catalog)


FEATURE_OVERVIEW_SQL = with_event_views(f"""
    WITH pairs AS (
        SELECT user_id, item_id, category_id, {COUNTS_SQL}, {DECAYED_COUNTS_SQL} FROM cleaned GROUP BY ALL),
    liking AS (
        SELECT user_id, category_id, count(*) OVER (PARTITION BY category_id) AS category_users,
               points - avg(points) OVER (PARTITION BY user_id) AS category_preference
        FROM (SELECT user_id, category_id, sum(behavior % 4) AS points
              FROM cleaned WHERE category_id IS NOT NULL GROUP BY ALL))
    SELECT pairs.* EXCLUDE (category_id), count(*) OVER item AS item_visitors,
           count(*) FILTER (buy_count >= 1) OVER item AS item_buyers,
           count(*) FILTER (buy_count >= 2) OVER item AS item_returning,
           category_id, category_users, category_preference
    FROM pairs LEFT JOIN liking USING (user_id, category_id)
    WINDOW item AS (PARTITION BY item_id)""")
EXPORTS_TO_FEATURES_RUN_SQL = f"""
WITH behavior_log AS (FROM main.behavior_log UNION ALL BY NAME FROM ({ingest.INGEST_LOG_LINES_SQL}))
FROM ({FEATURE_OVERVIEW_SQL})"""


def _build_overview(
    log_df: DataFrame,
    pair_features: DataFrame,
    item_features: DataFrame,
    category_features: DataFrame,
    preferences: DataFrame,
    catalog: DataFrame | None,
) -> DataFrame:
    """Join the feature tables. ``log_df`` is read for item categories only if ``catalog`` is None."""
    if catalog is None:
        item_categories = materialize(
            log_df.select("item_id", "category_id").distinct()
        )
        join_type = "inner"
    else:
        item_categories = catalog.select("item_id", "category_id")
        join_type = "left"
    item_categories = balanced_join(
        item_categories,
        category_features.select("category_id", "category_users"),
        CATEGORY_KEYS,
    )
    item_audience = item_features.select(
        "item_id",
        col("visitors").alias("item_visitors"),
        col("buyers").alias("item_buyers"),
        col("returning_buyers").alias("item_returning"),
    )
    enriched_items = materialize(
        item_audience.join(item_categories, "item_id", join_type)
    )
    pair_columns = [
        f"{b}_{statistic}" for statistic in ("count", "decayed") for b in BEHAVIORS
    ]
    # An item has one pair per visitor, so visitor counts identify hot keys without counting pairs.
    pairs_df = pair_features.select(*PAIR_KEYS, *pair_columns)
    visitors = col("item_visitors")
    pairs_df = materialize(
        balanced_join(
            pairs_df, enriched_items, ITEM_KEYS, census=enriched_items, weight=visitors
        )
    )
    preference = when(F.abs("preference") < ROUNDING_NOISE, 0.0).otherwise(
        col("preference")
    )
    preferences = preferences.select(
        *USER_KEYS, *CATEGORY_KEYS, preference.alias("category_preference")
    )
    return balanced_join(pairs_df, preferences, USER_KEYS + CATEGORY_KEYS).select(
        *PAIR_KEYS,
        *pair_columns,
        *item_audience.columns[1:],
        "category_id",
        "category_users",
        "category_preference",
    )
