"""Input readers shared by most jobs."""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketcast.domain import NO_CLEANING, Cleaning
from basketcast.operators.events import filter_history, filter_valid_events
from basketcast.sources.inputs import ACTIONS, ITEM_CATALOG, InputError


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid events in the behaviour log, across all dates."""
    return filter_valid_events(ACTIONS.read(spark, data_dir))


def read_history(
    spark: SparkSession, data_dir: str, as_of: date, days: int | None = None
) -> DataFrame:
    """Read the valid events before ``as_of``, optionally limited to the last ``days`` days."""
    return filter_history(read_events(spark, data_dir), as_of, days)


def read_for_cleaning(
    spark: SparkSession,
    data_dir: str,
    as_of: date,
    log_dir: str | None,
    rules: Cleaning,
) -> tuple[DataFrame, Cleaning]:
    """Return the event history and the cleaning rules to apply to it.

    Reads from ``log_dir`` if given, otherwise from ``data_dir``. A log partitioned by ``as_of`` is
    already cleaned. Cleaning it again would drop the next highest-ranked users by click count, so
    it is returned with ``NO_CLEANING``.
    """
    if log_dir is None:
        return read_history(spark, data_dir, as_of), rules
    events = ACTIONS.read_at(spark, re.sub(r"/as_of=[^/]*/?$", "", str(log_dir)))
    if "as_of" in events.columns:
        events, rules = events.filter(col("as_of") == as_of).drop("as_of"), NO_CLEANING
        if not any(f"/as_of={as_of}/" in file for file in events.inputFiles()):
            raise InputError(f"{log_dir} holds no log that was cleaned for {as_of}")
    return filter_history(filter_valid_events(events), as_of), rules


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the item catalogue."""
    return ITEM_CATALOG.read(spark, data_dir)
