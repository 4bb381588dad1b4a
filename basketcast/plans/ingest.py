"""Ingestion jobs: load exports, check data quality and enrich the behavior log."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, get_json_object

from basketcast.functions.clock import event_day
from basketcast.operators import audits, catalog, parsing
from basketcast.operators.events import EVENT_COLUMNS, filter_valid_events
from basketcast.plans.reading import read_catalog
from basketcast.plans.sql import with_event_views
from basketcast.sources.day_tables import (
    append_new_rows,
    rebalance_for_write,
    overwrite_partitions,
)
from basketcast.sources.files import child
from basketcast.sources.incremental import NewFiles
from basketcast.sources.inputs import (
    ACTIONS,
    BEHAVIOR_CODES,
    BEHAVIOR_LOG,
    LOG_LINES,
    TRACKING_EVENTS,
)
from basketcast.sources.workspace import materialize, resolve_output_dir

logger = logging.getLogger(__name__)

LINE_VERDICTS_SQL = """
WITH split AS (
    SELECT *, list_transform(string_split(line_text, ','), lambda field: trim(field, ' ')) AS f
    FROM log_lines),
typed AS (
    SELECT split.*, behavior,
           CASE WHEN regexp_full_match(f[5], '[0-9]{4}(-[0-9]{2}){2} [0-9]{2}((:[0-9]{2}){2})?')
                 AND f[5][1:4] <> '0000' AND f[5][12:13] <= '23'
                THEN try_strptime(f[5], ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H']) END AS ts
    FROM split LEFT JOIN behavior_codes ON action_name =
        translate(f[4], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')),
checked AS (
    SELECT *, CASE
        WHEN coalesce(trim(line_text, ' '), '') = '' THEN 'blank'
        WHEN line_text = 'event_id,user_id,item_id,action,time' THEN 'header'
        WHEN len(f) <> 5 THEN 'field_count'
        WHEN NOT regexp_full_match(array_to_string(f[1:3], ','), '[0-9]{1,18}(,[0-9]{1,18}){2}')
            THEN 'bad_id'
        WHEN behavior IS NULL THEN 'bad_action'
        WHEN ts IS NULL THEN 'bad_time'
        ELSE 'accepted' END AS verdict
    FROM typed)
"""


def ingest_log_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse text exports into a typed log partitioned by day, and quarantine invalid lines.

    Writes ``ingested_log`` and ``quarantine``. The load is incremental and idempotent: previously
    loaded files and lines already in either table are skipped, so the job can be rerun, restarted,
    or given new exports.
    """
    output_root = resolve_output_dir(spark, output_dir)
    loader = NewFiles(
        LOG_LINES.read(spark, data_dir), child(output_root, "ingested_files")
    )
    validated_df = materialize(
        parsing.validate_lines(loader.rows, BEHAVIOR_CODES.read(spark, data_dir))
    )
    append_new_rows(
        parsing.rejected_lines(validated_df),
        child(output_root, "quarantine"),
        "line_id",
        "reason",
    )
    accepted_df = parsing.accepted_events(validated_df)
    ingested_df = append_new_rows(
        accepted_df, child(output_root, "ingested_log"), "line_id", "event_day"
    )
    loader.record()
    return ingested_df


INGEST_LOG_LINES_SQL = f"""{LINE_VERDICTS_SQL}
SELECT line_id, file_name, f[1]::BIGINT AS event_id, f[2]::BIGINT AS user_id,
       f[3]::BIGINT AS item_id, behavior, ts, ts::DATE AS event_day
FROM checked WHERE verdict = 'accepted'"""


def ingest_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export file's accepted lines and its rejected lines by reason, before loading."""
    lines = LOG_LINES.read(spark, data_dir)
    codes = BEHAVIOR_CODES.read(spark, data_dir)
    return parsing.count_statuses_per_file(parsing.validate_lines(lines, codes))


INGEST_REJECT_REPORT_SQL = f"""{LINE_VERDICTS_SQL}
SELECT file_name, verdict, count(*) AS line_count, min(line_id) AS first_line_id,
       count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS file_share
FROM checked GROUP BY file_name, verdict"""


def import_tracking_events(
    spark: SparkSession, data_dir: str, item_path: str = "$.k"
) -> DataFrame:
    """Normalize generic tracking events (action names, JSON properties) to the log schema."""
    column_mapping = {
        "event_id": col("event_id"),
        "user_id": col("user_id"),
        "item_id": get_json_object("props", item_path),
        "action": col("event_type"),
        "ts": col("ts"),
    }
    codes = BEHAVIOR_CODES.read(spark, data_dir)
    return parsing.normalize_events(
        TRACKING_EVENTS.read(spark, data_dir), column_mapping, codes
    )


IMPORT_TRACKING_EVENTS_SQL = """
SELECT event_id, user_id,
       try_cast(regexp_extract(props, '"k": *(-?[0-9]+)', 1) AS BIGINT) AS item_id, behavior, ts
FROM events JOIN behavior_codes ON action_name = lower(event_type)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL"""


def attach_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Enrich valid events with their category and brand, and write them partitioned by day.

    Overwrites ``enriched_log`` and appends the invalid row count to ``enriched_log_report``. Fails
    before writing anything if the catalog contains duplicate items.
    """
    log_df = ACTIONS.read_at(spark, log_dir or ACTIONS.path(data_dir))
    return write_enriched_log(log_df, read_catalog(spark, data_dir), output_dir)


ATTACH_CATALOG_SQL = with_event_views("""
    SELECT event_id, user_id, actions.item_id, behavior, ts, category_id, brand_id,
           (item_catalog.item_id IS NOT NULL)::INT AS listed
    FROM actions LEFT JOIN item_catalog ON actions.item_id = item_catalog.item_id""")


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, unknown codes and items, duplicates and late or early rows per arrival day."""
    return audits.log_quality(
        BEHAVIOR_LOG.read(spark, data_dir), read_catalog(spark, data_dir)
    )


LOG_QUALITY_REPORT_SQL = """
SELECT received_at::DATE AS received_day, count(*) AS row_count,
       count(*) - count(DISTINCT event_id) AS repeated_rows,
       count(*) - count(user_id) AS null_user,
       count(*) - count(log.item_id) AS null_item,
       count(*) - count(ts) AS null_ts,
       count(*) - count(*) FILTER (behavior BETWEEN 1 AND 4) AS bad_behavior,
       count(log.item_id) - count(item_catalog.item_id) AS unlisted_item,
       count(*) FILTER (received_at > ts + INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (received_at < ts) AS early_rows,
       count(ts) FILTER (user_id IS NOT NULL AND log.item_id IS NOT NULL
                         AND behavior BETWEEN 1 AND 4) AS valid_rows
FROM behavior_log AS log LEFT JOIN item_catalog ON log.item_id = item_catalog.item_id
GROUP BY received_day"""


def write_enriched_log(
    log_df: DataFrame, catalog_df: DataFrame, output_dir: str | None
) -> DataFrame:
    """Enrich and write a log from any source. See ``attach_catalog`` for the outputs."""
    catalog.require_unique_items(catalog_df)
    output_root = resolve_output_dir(log_df.sparkSession, output_dir)
    enriched_df = catalog.attach_catalog(
        filter_valid_events(log_df).select(*EVENT_COLUMNS), catalog_df
    )
    rebalanced_df = rebalance_for_write(
        enriched_df.withColumn("event_day", event_day()), "event_day"
    )
    # Sorting by user-item pair greatly improves compression of this table and downstream copies.
    sorted_df = rebalanced_df.sortWithinPartitions(
        "event_day", "user_id", "item_id", "ts"
    )
    written_df = overwrite_partitions(
        sorted_df, child(output_root, "enriched_log"), "event_day"
    )

    report = materialize(audits.count_invalid_rows(log_df))
    logger.info("input: %s", report.first().asDict())
    timestamped_report = report.withColumn("checked_at", current_timestamp())
    timestamped_report.write.parquet(
        child(output_root, "enriched_log_report"), mode="append"
    )
    return written_df.drop("event_day")
