"""Catalogue lookups for item categories and brands."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, isnotnull, lit

from basketcast.domain import ITEM_KEYS, PAIR_KEYS, Keys
from basketcast.functions.aggregates import merge_aggregates
from basketcast.operators.skew import balanced_join, can_broadcast, salted_join
from basketcast.sources.inputs import InputError
from basketcast.sources.workspace import materialize


def require_unique_items(catalog: DataFrame) -> None:
    """Raise ``InputError`` on duplicate catalogue items, which would fan out events in joins."""
    duplicate = catalog.groupBy("item_id").count().filter(col("count") > 1).first()
    if duplicate is not None:
        raise InputError(f"the catalogue lists item {duplicate.item_id} more than once")


def attach_catalog(
    df: DataFrame, catalog: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Add ``category_id``, ``brand_id`` and ``listed``, keeping rows for unlisted items."""
    lookup = catalog.select(
        "item_id", "category_id", "brand_id", lit(1).alias("listed")
    )
    return balanced_join(df, lookup, ITEM_KEYS, census=census).select(
        *df.columns,
        "category_id",
        "brand_id",
        coalesce("listed", lit(0)).alias("listed"),
    )


def select_items_with_group(catalog: DataFrame, group_keys: Keys) -> DataFrame:
    """Select ``item_id`` and the category or brand column, dropping items where it is null."""
    (column,) = group_keys
    return catalog.select("item_id", column).filter(isnotnull(column))


def with_group(
    df: DataFrame, catalog: DataFrame, group_keys: Keys, how: str = "inner"
) -> DataFrame:
    """Add the item's category or brand. Rows without one are dropped unless ``how="left"``.

    The join is skipped if the column is already present, as in an enriched log or with
    ``group_keys=ITEM_KEYS``, where each item is its own group.
    """
    if group_keys[0] in df.columns:
        return df if how == "left" else df.filter(isnotnull(*group_keys))
    return balanced_join(
        df, select_items_with_group(catalog, group_keys), ITEM_KEYS, how
    )


def aggregate_by_user_and_group(
    events: DataFrame,
    catalog: DataFrame,
    group_keys: Keys,
    *aggs: Column,
    also_by: Keys = (),
) -> DataFrame:
    """Aggregate events by user and category or brand.

    A small catalogue is broadcast and joined directly to the events. For a larger one, events are
    pre-aggregated per user-item pair so that the join shuffles far fewer rows.
    """
    keys = ("user_id", *group_keys, *also_by)
    if group_keys[0] in events.columns:
        return with_group(events, catalog, group_keys).groupBy(*keys).agg(*aggs)
    items = select_items_with_group(catalog, group_keys)
    if can_broadcast(items):
        return events.join(broadcast(items), "item_id").groupBy(*keys).agg(*aggs)
    pairs = materialize(events.groupBy(*PAIR_KEYS, *also_by).agg(*aggs))
    return (
        salted_join(pairs, items, ITEM_KEYS, "inner")
        .groupBy(*keys)
        .agg(*merge_aggregates(pairs.columns))
    )
