"""Features of a user-item pair."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from basketcast.domain import (
    ANY_BEHAVIOR,
    BEHAVIORS,
    BUY,
    CART,
    CLICK,
    HALF_LIFE_DAYS,
    ITEM_KEYS,
    PAIR_KEYS,
    USER_KEYS,
    Cleaning,
)
from basketcast.functions import scores
from basketcast.functions.aggregates import (
    counts,
    decayed_counts,
    first_times,
    last_times,
    mean_counts,
    summed_counts,
)
from basketcast.functions.clock import age_days
from basketcast.operators.activity import behavior_counts
from basketcast.operators.cleaning import clean, kept_users
from basketcast.operators.running import top_n_per_group
from basketcast.operators.skew import PORTION_ROWS, balanced_join, with_totals
from basketcast.sources.workspace import materialize


def cleaned_pair_features(
    events: DataFrame,
    as_of: date,
    half_life: float = HALF_LIFE_DAYS,
    rules: Cleaning = Cleaning(),
    buckets: int | None = None,
) -> DataFrame:
    """Compute pair counts, decayed counts, gaps, recency and preferences for users that pass cleaning.

    A single inner join filters out excluded users and adds the per-user means. If the output will
    be bucketed by user, pass ``buckets`` so that the join and the write share one shuffle. Each
    task then holds its bucket's means in memory, so this path is only used when there are at most
    about ``PORTION_ROWS`` users per bucket.
    """
    pairs = materialize(
        events.groupBy(*PAIR_KEYS).agg(
            *counts(ANY_BEHAVIOR, *BEHAVIORS),
            *decayed_counts(as_of, half_life),
            *first_times(*BEHAVIORS),
            *last_times(*BEHAVIORS),
        )
    )
    user_stats = materialize(
        pairs.groupBy("user_id").agg(
            *summed_counts(ANY_BEHAVIOR, CLICK, BUY), *mean_counts(*BEHAVIORS)
        )
    )
    user_means = kept_users(user_stats, rules).select(
        "user_id", *(f"{b}_mean" for b in BEHAVIORS)
    )
    if buckets and user_means.count() <= buckets * PORTION_ROWS:
        # Filter out crawlers before the shuffle, or they would skew partitions only to be dropped.
        pairs = clean(pairs, user_stats, replace(rules, min_events=0))
        pairs, user_means = (
            side.repartition(buckets, *USER_KEYS) for side in (pairs, user_means)
        )
        joined = pairs.join(user_means.hint("shuffle_hash"), "user_id")
    else:
        joined = balanced_join(
            pairs,
            user_means,
            USER_KEYS,
            "inner",
            census=user_stats,
            weight=ANY_BEHAVIOR.count,
        )
    return joined.select(
        *PAIR_KEYS,
        *(f"{b}_{statistic}" for statistic in ("count", "decayed") for b in BEHAVIORS),
        *(scores.mean_gap_hours(b) for b in BEHAVIORS),
        *scores.recency(as_of),
        *scores.preference_scores(),
    )


def like_scores(events: DataFrame) -> DataFrame:
    """Compute each pair's four behavior counts and the like score derived from them."""
    return behavior_counts(events, PAIR_KEYS).select("*", scores.like_score())


def top_liked_items(events: DataFrame, as_of: date, top_k: int = 3) -> DataFrame:
    """Return each user's ``top_k`` items by like score, with days since the last add-to-cart."""
    pairs = events.groupBy(*PAIR_KEYS).agg(*counts(*BEHAVIORS), *last_times(CART))
    scored = pairs.select(
        *PAIR_KEYS, scores.like_score(), age_days(CART.last, as_of).alias("cart_days")
    )
    ranked = top_n_per_group(
        scored, USER_KEYS, [desc("like_score"), "item_id"], top_k, "item_rank"
    )
    return ranked.select("user_id", "item_rank", "item_id", "like_score", "cart_days")


def interaction_age(events: DataFrame, as_of: date) -> DataFrame:
    """Compute the days since each pair's first and latest event."""
    pairs = events.groupBy(*PAIR_KEYS).agg(
        *first_times(ANY_BEHAVIOR), *last_times(ANY_BEHAVIOR)
    )
    return pairs.select(*PAIR_KEYS, *scores.interaction_age(as_of))


def hours_to_last_purchase(events: DataFrame) -> DataFrame:
    """Compute hours from each pair's first event to its latest purchase, in total and per purchase."""
    pairs = events.groupBy(*PAIR_KEYS).agg(
        *counts(BUY), *first_times(ANY_BEHAVIOR), *last_times(BUY)
    )
    return pairs.select(*PAIR_KEYS, BUY.count, *scores.hours_to_last_purchase())


def share_of_item_clicks(events: DataFrame) -> DataFrame:
    """Compute each user's share of an item's total clicks."""
    pairs = events.groupBy(*PAIR_KEYS).agg(*counts(CLICK))
    enriched = with_totals(pairs, ITEM_KEYS, F.sum(CLICK.count).alias("item_clicks"))
    return enriched.select(
        *PAIR_KEYS, CLICK.count, "item_clicks", scores.click_share("item_clicks")
    )


def interest_scores(events: DataFrame) -> DataFrame:
    """Compute a user's clicks on an item as a share of that user's total events."""
    pairs = events.groupBy(*PAIR_KEYS).agg(*counts(ANY_BEHAVIOR, CLICK))
    enriched = with_totals(
        pairs, USER_KEYS, F.sum(ANY_BEHAVIOR.count).alias("user_events")
    )
    return enriched.select(
        *PAIR_KEYS, CLICK.count, "user_events", scores.interest_score()
    )


def centered_preferences(events: DataFrame) -> DataFrame:
    """Center each pair's behavior counts on the user's mean count per item."""
    enriched = with_totals(
        behavior_counts(events, PAIR_KEYS), USER_KEYS, *mean_counts(*BEHAVIORS)
    )
    return enriched.select(*PAIR_KEYS, *scores.preference_scores())


def weighted_preference(events: DataFrame) -> DataFrame:
    """Compute a weighted score from each pair's mean-centered click, favorite and cart counts."""
    pairs = events.groupBy(*PAIR_KEYS).agg(*counts(*scores.PREFERENCE_WEIGHTS))
    enriched = with_totals(pairs, USER_KEYS, *mean_counts(*scores.PREFERENCE_WEIGHTS))
    return enriched.select(*PAIR_KEYS, scores.weighted_preference())
