"""Row-level feature expressions computed from summary columns."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, rint, try_divide, when

from basketcast.domain import ANY_BEHAVIOR, BEHAVIORS, BUY, CART, CLICK, FAV, Behavior
from basketcast.functions.clock import age_days, decay, hours_between, start_of_day

Weights = Mapping[Behavior, float | Column]

# Per-behaviour weights for each score.
ITEM_LIKE_WEIGHTS = {CLICK: 0.1, FAV: 1, CART: 1, BUY: 5}
CATEGORY_LIKE_WEIGHTS = {CLICK: 0.1, FAV: 1, CART: 1, BUY: 2}
PURCHASING_POWER_WEIGHTS = {CLICK: -0.01, BUY: 1}
PREFERENCE_WEIGHTS = {CLICK: 1, FAV: 2, CART: 3}


def total(terms: Iterable[Column]) -> Column:
    """Sum columns row-wise, using pairwise addition to keep the expression tree shallow."""
    terms = list(terms)
    mid = len(terms) // 2
    return total(terms[:mid]) + total(terms[mid:]) if mid else terms[0]


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def weighted_counts(weights: Weights, suffix: str = "") -> Column:
    """Return the weighted sum of the ``X_count<suffix>`` columns.

    Weights must have at most two decimal places. The sum is computed in integer hundredths and
    divided once, so scores that are equal as decimals are equal as doubles and safe to rank.
    """
    scaled_sum = total(
        col(f"{behavior}_count{suffix}") * rint(lit(weight) * 100).cast("long")
        for behavior, weight in weights.items()
    )
    return scaled_sum / 100


def like_score(weights: Weights = ITEM_LIKE_WEIGHTS) -> Column:
    """Return a user's affinity score as a weighted sum of event counts."""
    return weighted_counts(weights).alias("like_score")


def purchasing_power() -> Column:
    """Return the purchase count minus 0.01 times the click count."""
    return weighted_counts(PURCHASING_POWER_WEIGHTS).alias("purchasing_power")


def click_buy_ratio() -> Column:
    """Return clicks per purchase, or null if there are no purchases."""
    return try_divide(CLICK.count, BUY.count).alias("click_buy_ratio")


def click_share(total_col: str) -> Column:
    """Return clicks as a fraction of ``total_col``, or null if the total is 0."""
    return try_divide(CLICK.count, total_col).alias("click_share")


def interest_score() -> Column:
    """Return clicks as a fraction of ``user_events``, the user's total event count."""
    return try_divide(CLICK.count, "user_events").alias("interest")


def per_active_hour(behavior: Behavior) -> Column:
    """Return the event count per active hour, meaning a clock hour with an event of any type."""
    return (behavior.count / col("event_hours")).alias(f"{behavior}s_per_hour")


def mean_gap_hours(behavior: Behavior) -> Column:
    """Return the mean hours between consecutive events, or null if there are fewer than two.

    The gaps sum to the span between the first and last event, so no sort is needed.
    """
    span = hours_between(behavior.first, behavior.last)
    return when(behavior.count > 1, span / (behavior.count - 1)).alias(
        f"{behavior}_gap_hours"
    )


def recency(as_of: date) -> list[Column]:
    """Return elapsed hours, then calendar days, since the latest event of each behaviour."""
    as_of_ts = start_of_day(as_of)
    return [
        *(hours_between(b.last, as_of_ts).alias(f"{b}_last_hours") for b in BEHAVIORS),
        *(age_days(b.last, as_of).alias(f"{b}_last_days") for b in BEHAVIORS),
    ]


def interaction_age(as_of: date) -> list[Column]:
    """Return calendar days since the first and the latest event of any type."""
    return [
        age_days(ANY_BEHAVIOR.first, as_of).alias("first_days"),
        age_days(ANY_BEHAVIOR.last, as_of).alias("last_days"),
    ]


def hours_to_last_purchase() -> list[Column]:
    """Return hours from the first event to the latest purchase, in total and per purchase."""
    span = hours_between(ANY_BEHAVIOR.first, BUY.last)
    return [
        span.alias("span_hours"),
        try_divide(span, BUY.count).alias("hours_per_buy"),
    ]


def visit_spans(as_of: date, half_life: float) -> list[Column]:
    """Return hours from the first visit, favourite, cart and purchase to the last visit.

    The decayed variants apply exponential decay based on the age of the last visit.
    """
    start_behaviors = {"visit": ANY_BEHAVIOR, "fav": FAV, "cart": CART, "buy": BUY}
    spans = {
        name: hours_between(b.first, ANY_BEHAVIOR.last)
        for name, b in start_behaviors.items()
    }
    weight = decay(ANY_BEHAVIOR.last, as_of, half_life)
    return [
        *(span.alias(f"{name}_span") for name, span in spans.items()),
        *((span * weight).alias(f"{name}_decayed") for name, span in spans.items()),
    ]


def mean_purchase_age() -> Column:
    """Return the mean purchase age in days, or null if there are no purchases."""
    return try_divide("buy_age_sum", BUY.count).alias("mean_buy_days")


def is_cart_converted() -> Column:
    """Return whether a purchase occurred at or after the first cart event."""
    return BUY.last >= CART.first


def is_cart_abandoned() -> Column:
    """Return whether there is a cart event with no purchase at or after it."""
    return CART.last.isNotNull() & (BUY.last.isNull() | (BUY.last < CART.last))


def deviation_from_mean(behavior: Behavior) -> Column:
    """Return the event count minus the user's mean count, read from ``X_mean``."""
    return behavior.count - col(f"{behavior}_mean")


def preference_scores() -> list[Column]:
    """Return ``X_preference``, the deviation of each count from the user's mean."""
    return [deviation_from_mean(b).alias(f"{b}_preference") for b in BEHAVIORS]


def weighted_preference() -> Column:
    """Sum click, favourite and cart deviations from the user's means, weighted by intent."""
    terms = (
        weight * deviation_from_mean(b) for b, weight in PREFERENCE_WEIGHTS.items()
    )
    return total(terms).alias("preference")


def relative_deviation(behavior: Behavior, mean_col: str) -> Column:
    """Return the relative deviation of a count from ``mean_col``, or null if the mean is 0."""
    return try_divide(behavior.count - col(mean_col), mean_col).alias(
        f"{behavior}_deviation"
    )


def precision_recall_f1() -> list[Column]:
    """Compute precision, recall and F1 from ``predicted``, ``bought`` and ``correct``."""
    return [
        try_divide("correct", "predicted").alias("precision_score"),
        try_divide("correct", "bought").alias("recall_score"),
        f1_score(),
    ]


def f1_score() -> Column:
    """Return the F1 score, or null if there are neither predictions nor purchases."""
    denominator = col("predicted") + col("bought")
    return try_divide(2 * col("correct"), denominator).alias("f1_score")
