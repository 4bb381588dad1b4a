"""Item-level and category-level features."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    try_divide,
    when,
)

from basketcast.domain import (
    ANY_BEHAVIOR,
    BEHAVIORS,
    BUY,
    CART,
    CATEGORY_KEYS,
    ITEM_KEYS,
    PAIR_KEYS,
    Cleaning,
    Keys,
)
from basketcast.functions import rates, scores
from basketcast.functions.aggregates import (
    counts,
    first_times,
    last_times,
    summed_counts,
)
from basketcast.functions.clock import event_day
from basketcast.operators.activity import behavior_counts, group_by_pair_with_behaviors
from basketcast.operators.catalog import with_group
from basketcast.operators.cleaning import clean_summary
from basketcast.operators.skew import balanced_join
from basketcast.sources.workspace import materialize

SCHEMES_PER_GROUP = 1_000


def cleaned_pair_counts(events: DataFrame, rules: Cleaning = Cleaning()) -> DataFrame:
    """Count the four behaviours per pair, keeping only users who pass the cleaning rules."""
    pairs = events.groupBy(*PAIR_KEYS).agg(*counts(ANY_BEHAVIOR, *BEHAVIORS))
    return clean_summary(pairs, rules).drop(ANY_BEHAVIOR.count)


def item_features(pair_counts: DataFrame) -> DataFrame:
    """Compute each item's totals, per-user means, repeat buyer metrics and buyers per visitor."""
    return pair_counts.groupBy("item_id").agg(
        rates.visitors(),
        *summed_counts(*BEHAVIORS),
        *rates.per_user_means(),
        *rates.repeat_buyer_metrics(),
        rates.buyer_ratio(),
    )


def returning_customers(events: DataFrame) -> DataFrame:
    """Compute each item's buyer count, repeat buyer count and repeat buyer rate."""
    pairs = group_by_pair_with_behaviors(events, BUY, owner="item_id").agg(*counts(BUY))
    return pairs.groupBy("item_id").agg(*rates.repeat_buyer_metrics())


def category_features(user_category_counts: DataFrame) -> DataFrame:
    """Compute each category's user count, totals and per-user means."""
    return user_category_counts.groupBy("category_id").agg(
        count("*").alias("category_users"),
        *(F.sum(b.count).alias(f"{b}_total") for b in BEHAVIORS),
        *rates.per_user_means(),
    )


def category_counts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count each category's clicks, favourites, carts and purchases."""
    items = _with_category(behavior_counts(events, ITEM_KEYS), catalog)
    return items.groupBy("category_id").agg(*summed_counts(*BEHAVIORS))


def category_cart_conversion(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each category's share of carted pairs bought at or after their first add-to-cart."""
    pairs = group_by_pair_with_behaviors(events, CART, BUY, owner="item_id").agg(
        *first_times(CART), *last_times(BUY)
    )
    items = _with_category(
        pairs.groupBy("item_id").agg(*rates.cart_conversion_metrics("pairs")), catalog
    )
    carted = F.sum("carted_pairs")
    converted = F.sum("converted_pairs")
    return items.groupBy("category_id").agg(
        carted.alias("carted_pairs"),
        converted.alias("converted_pairs"),
        try_divide(converted, carted).alias("cart_conversion"),
    )


def count_purchase_days(events: DataFrame, item_keys: Keys = ITEM_KEYS) -> DataFrame:
    """Count the distinct days on which each item was purchased."""
    purchase_day = when(BUY.matches, event_day())
    return events.groupBy(*item_keys).agg(
        count_distinct(purchase_day).alias("days_sold")
    )


def score_popularity(summary: DataFrame, keys: Keys, schemes: DataFrame) -> DataFrame:
    """Score each row of counts under every weighting ``scheme``, using its ``X_weight`` columns.

    Schemes are hashed into groups for the join, so any number of them is supported.
    """
    num_groups = math.ceil(schemes.count() / SCHEMES_PER_GROUP) or 1
    grouped_schemes = schemes.withColumn(
        "group", pmod(F.hash("scheme"), lit(num_groups))
    )
    replicated = materialize(summary).withColumn(
        "group", explode(lit(list(range(num_groups))))
    )
    score = scores.weighted_counts(
        {b: col(f"{b}_weight").cast("double") for b in BEHAVIORS}
    )
    joined = balanced_join(replicated, grouped_schemes, ("group",), "inner")
    return joined.select("scheme", *keys, score.alias("popularity"))


def _with_category(items: DataFrame, catalog: DataFrame) -> DataFrame:
    return with_group(materialize(items), catalog, CATEGORY_KEYS)
