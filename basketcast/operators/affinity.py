"""User-category and user-brand affinity features.

``group_keys`` is ``CATEGORY_KEYS``, ``BRAND_KEYS`` or, for a shop without brands, ``ITEM_KEYS``.
Items with no such group are excluded. Unless stated otherwise, each function returns one row per
user and group with at least one event.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, try_divide

from basketcast.domain import (
    ANY_BEHAVIOR,
    BEHAVIORS,
    BRAND_KEYS,
    BUY,
    CART,
    CATEGORY_KEYS,
    CLICK,
    FAV,
    HALF_LIFE_DAYS,
    PAIR_KEYS,
    USER_KEYS,
    Keys,
)
from basketcast.functions import scores
from basketcast.functions.aggregates import (
    buy_age_sum,
    counts,
    first_times,
    last_times,
    mean_counts,
)
from basketcast.operators.catalog import aggregate_by_user_and_group, with_group
from basketcast.operators.cleaning import user_activity
from basketcast.operators.running import top_n_per_group
from basketcast.operators.skew import balanced_join, with_totals
from basketcast.sources.workspace import materialize


def group_counts(
    events: DataFrame, catalog: DataFrame, group_keys: Keys = CATEGORY_KEYS
) -> DataFrame:
    """Count click, favourite, cart and purchase events per user and group."""
    return aggregate_by_user_and_group(events, catalog, group_keys, *counts(*BEHAVIORS))


def like_scores(
    events: DataFrame, catalog: DataFrame, group_keys: Keys = CATEGORY_KEYS
) -> DataFrame:
    """Compute behaviour counts and the like score, weighting purchases less than at item level."""
    summary = group_counts(events, catalog, group_keys)
    return summary.select("*", scores.like_score(scores.CATEGORY_LIKE_WEIGHTS))


def group_preferences(
    summary: DataFrame, group_keys: Keys = CATEGORY_KEYS
) -> DataFrame:
    """Score each user-group count against the user's mean and add a combined weighted score.

    ``summary`` is read twice, so it should be materialised.
    """
    with_means = with_totals(
        summary, USER_KEYS, *mean_counts(*BEHAVIORS), source=summary
    )
    return with_means.select(
        "user_id",
        *group_keys,
        *scores.preference_scores(),
        scores.weighted_preference(),
    )


def purchase_share(
    events: DataFrame, catalog: DataFrame, group_keys: Keys = CATEGORY_KEYS
) -> DataFrame:
    """Compute each user's share of the group's total purchases."""
    total_col = f"{_group_name(group_keys)}_buys"
    summary = aggregate_by_user_and_group(events, catalog, group_keys, *counts(BUY))
    return with_totals(summary, group_keys, F.sum(BUY.count).alias(total_col)).select(
        "user_id",
        *group_keys,
        BUY.count,
        total_col,
        try_divide(BUY.count, total_col).alias("buy_share"),
    )


def click_share(
    events: DataFrame, catalog: DataFrame, group_keys: Keys = BRAND_KEYS
) -> DataFrame:
    """Compute each group's share of the user's total clicks, including those on ungrouped items."""
    summary = aggregate_by_user_and_group(events, catalog, group_keys, *counts(CLICK))
    activity = user_activity(events)
    user_clicks = activity.select("user_id", CLICK.count.alias("user_clicks"))
    joined = balanced_join(
        summary, user_clicks, USER_KEYS, census=activity, weight=ANY_BEHAVIOR.count
    )
    return joined.select(
        *summary.columns, "user_clicks", scores.click_share("user_clicks")
    )


def relative_deviation(
    events: DataFrame, catalog: DataFrame, group_keys: Keys = BRAND_KEYS
) -> DataFrame:
    """Compare clicks and purchases with the *user's* mean over the groups they interacted with."""
    summary = aggregate_by_user_and_group(
        events, catalog, group_keys, *counts(CLICK, BUY)
    )
    return with_totals(summary, USER_KEYS, *mean_counts(CLICK, BUY)).select(
        *summary.columns,
        *(scores.relative_deviation(b, f"{b}_mean") for b in (CLICK, BUY)),
    )


def favorite_deviation(
    events: DataFrame, catalog: DataFrame, group_keys: Keys = BRAND_KEYS
) -> DataFrame:
    """Compare favourites with the *group's* mean over the users who interacted with it."""
    mean_col = f"{_group_name(group_keys)}_mean"
    summary = aggregate_by_user_and_group(events, catalog, group_keys, *counts(FAV))
    return with_totals(summary, group_keys, avg(FAV.count).alias(mean_col)).select(
        *summary.columns, mean_col, scores.relative_deviation(FAV, mean_col)
    )


def visit_spans(
    events: DataFrame,
    catalog: DataFrame,
    as_of: date,
    group_keys: Keys = BRAND_KEYS,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Compute raw and decayed hours from first visit, favourite, cart and purchase to last visit."""
    time_aggs = [*first_times(ANY_BEHAVIOR, FAV, CART, BUY), *last_times(ANY_BEHAVIOR)]
    summary = aggregate_by_user_and_group(events, catalog, group_keys, *time_aggs)
    return summary.select("user_id", *group_keys, *scores.visit_spans(as_of, half_life))


def mean_purchase_age(
    events: DataFrame, catalog: DataFrame, as_of: date, group_keys: Keys = BRAND_KEYS
) -> DataFrame:
    """Compute the purchase count and the mean purchase age in days."""
    summary = aggregate_by_user_and_group(
        events, catalog, group_keys, *counts(BUY), buy_age_sum(as_of)
    )
    return summary.select("user_id", *group_keys, BUY.count, scores.mean_purchase_age())


def purchases_in_preferred_category(
    events: DataFrame, catalog: DataFrame, top_k: int = 1
) -> DataFrame:
    """Flag whether each purchased pair's category is in the buyer's ``top_k``, including ties."""
    category_scores = materialize(like_scores(events, catalog))
    top_categories = top_n_per_group(
        category_scores, USER_KEYS, [desc("like_score"), *CATEGORY_KEYS], top_k, "place"
    )
    thresholds = materialize(
        top_categories.groupBy("user_id").agg(F.min("like_score").alias("bar"))
    )
    preferences = balanced_join(
        category_scores.filter(BUY.count > 0), thresholds, USER_KEYS
    ).select(
        *USER_KEYS, *CATEGORY_KEYS, (col("like_score") >= col("bar")).alias("preferred")
    )

    purchased_pairs = events.filter(BUY.matches).select(*PAIR_KEYS).distinct()
    with_category = with_group(purchased_pairs, catalog, CATEGORY_KEYS, how="left")
    return balanced_join(
        with_category, materialize(preferences), USER_KEYS + CATEGORY_KEYS
    ).select(
        *PAIR_KEYS, *CATEGORY_KEYS, scores.flag(col("preferred")).alias("in_preferred")
    )


def _group_name(group_keys: Keys) -> str:
    return group_keys[0].removesuffix("_id")
