"""Parse, validate and normalize external data into the event log schema."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    isnull,
    least,
    size,
    split,
    translate,
    trim,
    when,
)

from basketcast.functions.clock import event_day
from basketcast.operators.events import EVENT_COLUMNS, filter_valid_events
from basketcast.operators.skew import balanced_join

ACCEPTED = "accepted"

# Export file format: the header, ids, and timestamps with second or hour precision.
# The patterns end in \z because $ would also match before a trailing newline.
HEADER = "event_id,user_id,item_id,action,time"
ID_PATTERN = r"\A[0-9]{1,18}\z"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]:[0-5][0-9])?\z"

FIELDS = HEADER.split(",")
ID_FIELDS = FIELDS[:3]


def with_behavior(df: DataFrame, action_codes: DataFrame) -> DataFrame:
    """Add ``behavior`` by looking up ``action`` in ``action_codes``, or null if there is no match.

    Only ASCII letters are lowercased before the lookup.
    """
    lowercase_action = translate(
        "action", string.ascii_uppercase, string.ascii_lowercase
    )
    normalized = df.withColumn("action_name", lowercase_action)
    return balanced_join(
        normalized, action_codes.select("action_name", "behavior"), ("action_name",)
    )


def normalize_events(
    raw: DataFrame, column_mapping: Mapping[str, Column], action_codes: DataFrame
) -> DataFrame:
    """Convert a table to the event schema, given a column mapping for the ids, ``action`` and ``ts``.

    Rows with an unknown action or an unparseable user, item or timestamp are dropped.
    """
    events = raw.select(
        *(column_mapping[name].try_cast("long").alias(name) for name in ID_FIELDS),
        column_mapping["action"].alias("action"),
        column_mapping["ts"].try_cast("timestamp_ntz").alias("ts"),
    )
    return filter_valid_events(with_behavior(events, action_codes)).select(
        *EVENT_COLUMNS
    )


def validate_lines(lines: DataFrame, action_codes: DataFrame) -> DataFrame:
    """Parse export lines and add a ``verdict``: ``accepted`` or the first validation error.

    Materialize the result before filtering on ``verdict``, or Spark re-splits each line per check.
    """
    text = col("line_text")
    # One extra field is enough to reject a line, so limit the split there.
    split_lines = lines.withColumn("fields", split(text, ",", len(FIELDS) + 1))
    parsed = split_lines.withColumns(
        {name: trim(get("fields", i)) for i, name in enumerate(FIELDS)}
    )

    time = col("time")
    ts = when(time.rlike(TIME_PATTERN), time.try_cast("timestamp_ntz"))
    typed = with_behavior(parsed, action_codes).withColumn("ts", ts)
    has_valid_ids = least(*(col(name).rlike(ID_PATTERN) for name in ID_FIELDS))
    status = (
        when(text.isNull() | (trim(text) == ""), "blank")
        .when(text == HEADER, "header")
        .when(size("fields") != len(FIELDS), "field_count")
        .when(~has_valid_ids, "bad_id")
        .when(isnull("behavior"), "bad_action")
        .when(isnull("ts"), "bad_time")
        .otherwise(ACCEPTED)
    )
    return typed.select(
        *lines.columns, *ID_FIELDS, "behavior", "ts", status.alias("verdict")
    )


def accepted_events(validated_lines: DataFrame) -> DataFrame:
    """Return the accepted lines as typed events."""
    return validated_lines.filter(col("verdict") == ACCEPTED).select(
        "line_id",
        "file_name",
        *(col(name).cast("long") for name in ID_FIELDS),
        "behavior",
        "ts",
        event_day().alias("event_day"),
    )


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their original text and rejection reason."""
    return validated_lines.filter(col("verdict") != ACCEPTED).select(
        "line_id", "file_name", "line_text", col("verdict").alias("reason")
    )


def count_statuses_per_file(validated_lines: DataFrame) -> DataFrame:
    """Return the line count, first line id and share of the file's lines per file and ``verdict``."""
    status_counts = validated_lines.groupBy("file_name", "verdict").agg(
        count("*").alias("line_count"), F.min("line_id").alias("first_line_id")
    )
    # After aggregation each file has one row per status, so this window cannot be skewed.
    file_line_count = F.sum("line_count").over(Window.partitionBy("file_name"))
    return status_counts.withColumn("file_share", col("line_count") / file_line_count)
