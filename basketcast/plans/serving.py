"""Write features to the feature store and serve lookups without reading the event log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketcast.domain import (
    AS_OF,
    HALF_LIFE_DAYS,
    ITEM_KEYS,
    PAIR_KEYS,
    USER_KEYS,
    Cleaning,
)
from basketcast.operators import items, lookup, pairs, users
from basketcast.plans.items import ITEM_FEATURE_JOB_SQL
from basketcast.plans.pairs import USER_ITEM_FEATURE_JOB_SQL
from basketcast.plans.reading import read_for_cleaning
from basketcast.plans.sql import render_per_behavior
from basketcast.plans.users import USER_FEATURE_JOB_SQL
from basketcast.sources.files import child
from basketcast.sources.inputs import PREDICTION_LISTS, WANTED_PAIRS
from basketcast.sources.named_tables import TableStore
from basketcast.sources.workspace import resolve_output_dir

PAIR_TABLE, USER_TABLE, ITEM_TABLE = TABLES = (
    "pair_features",
    "user_features",
    "item_features",
)


def lookup_stored_features(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    pairs_dir: str | None = None,
    lookup_only: bool = False,
    database: str | None = None,
    buckets: int | None = None,
    log_dir: str | None = None,
    rules: Cleaning = Cleaning(),
) -> DataFrame:
    """Store pair, user and item features as named tables and look up the requested pairs.

    Writes the ``as_of`` partition of ``pair_features``, ``user_features`` and ``item_features`` in
    ``feature_store``. With ``lookup_only``, the partitions must already exist and the event log is
    not read. Pairs are read from ``pairs_dir`` if given, otherwise from all prediction lists.
    """
    store_path = child(resolve_output_dir(spark, output_dir), "feature_store")
    store = TableStore(spark, store_path, database, buckets)
    if not lookup_only:
        events, rules = read_for_cleaning(spark, data_dir, as_of, log_dir, rules)
        store_features(store, events, as_of, rules)
    requested_pairs = WANTED_PAIRS.read_at(
        spark, pairs_dir or PREDICTION_LISTS.path(data_dir)
    )
    return fetch_features(store, requested_pairs, as_of)


LOOKUP_STORED_FEATURES_SQL = f"""
SELECT w.user_id, w.item_id, (p.user_id IS NOT NULL)::INT AS pair_known,
       (u.user_id IS NOT NULL)::INT AS user_known, (i.item_id IS NOT NULL)::INT AS item_known,
       {render_per_behavior("coalesce(p.{x}_count, 0) AS {x}_count")},
       {render_per_behavior("coalesce(p.{x}_decayed, 0) AS {x}_decayed")}, {render_per_behavior("p.{x}_last_days")},
       {render_per_behavior("coalesce(u.{x}_count, 0) AS user_{x}")},
       {render_per_behavior("coalesce(i.{x}_count, 0) AS item_{x}")}, clicks_per_hour, buyer_ratio
FROM (SELECT DISTINCT user_id, item_id FROM prediction_lists) w
LEFT JOIN ({USER_ITEM_FEATURE_JOB_SQL}) p ON p.user_id = w.user_id AND p.item_id = w.item_id
LEFT JOIN ({USER_FEATURE_JOB_SQL}) u ON u.user_id = w.user_id
LEFT JOIN ({ITEM_FEATURE_JOB_SQL}) i ON i.item_id = w.item_id
WHERE w.user_id IS NOT NULL AND w.item_id IS NOT NULL"""


def store_features(
    store: TableStore, events: DataFrame, as_of: date, rules: Cleaning = Cleaning()
) -> None:
    """Overwrite the ``as_of`` partition of the three feature tables using historical ``events``."""
    pair_features = pairs.cleaned_pair_features(
        events, as_of, HALF_LIFE_DAYS, rules, store.buckets
    )
    user_features = users.cleaned_user_features(events, as_of, HALF_LIFE_DAYS, rules)
    stored_pairs = store.replace_day(PAIR_TABLE, pair_features, PAIR_KEYS, as_of)
    store.replace_day(USER_TABLE, user_features, USER_KEYS, as_of)
    store.replace_day(ITEM_TABLE, items.item_features(stored_pairs), ITEM_KEYS, as_of)


def fetch_features(
    store: TableStore, requested_pairs: DataFrame, as_of: date
) -> DataFrame:
    """Look up the ``as_of`` features for any DataFrame with ``user_id`` and ``item_id`` columns."""
    return lookup.lookup_features(
        requested_pairs, *(store.read_day(table, as_of) for table in TABLES)
    )
