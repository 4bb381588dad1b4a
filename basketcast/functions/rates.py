"""Aggregate expressions that compute counts and rates over summary rows.

For example, grouping a user-brand summary by brand gives audience metrics for each brand, and
grouping a user-item summary by user gives item metrics for each user.
"""

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, count, count_if, try_divide

from basketcast.domain import ANY_BEHAVIOR, BEHAVIORS, BUY, CART, CLICK, Behavior
from basketcast.functions.scores import is_cart_converted

# A repeat customer has at least two actions; an active visitor has at least three clicks.
MIN_REPEAT_ACTIONS = 2
MIN_ACTIVE_CLICKS = 3


def count_with_min_actions(behavior: Behavior, min_actions: int = 1) -> Column:
    """Count rows with at least ``min_actions`` events of the given behaviour."""
    return count_if(behavior.count >= min_actions)


def visitors() -> Column:
    """Count users with at least one event."""
    return count("*").alias("visitors")


def buyer_count() -> Column:
    """Count users with at least one purchase."""
    return count_with_min_actions(BUY).alias("buyers")


def buyer_ratio() -> Column:
    """Return the ratio of buyers to visitors."""
    return (count_with_min_actions(BUY) / count("*")).alias("buyer_ratio")


def per_user_means() -> list[Column]:
    """Return ``X_per_user``, the mean event count per visitor for each behaviour."""
    return [avg(b.count).alias(f"{b}_per_user") for b in BEHAVIORS]


def bounce_rate() -> Column:
    """Return the fraction of visitors whose only event was a single click."""
    bounce_count = count_if((ANY_BEHAVIOR.count == 1) & (CLICK.count == 1))
    return (bounce_count / count("*")).alias("bounce_rate")


def active_rate(min_clicks: int = MIN_ACTIVE_CLICKS) -> Column:
    """Return the fraction of visitors with at least ``min_clicks`` clicks."""
    return (count_with_min_actions(CLICK, min_clicks) / count("*")).alias("active_rate")


def repeat_count(behavior: Behavior) -> Column:
    """Count rows with more than one event of the given behaviour."""
    return count_with_min_actions(behavior, MIN_REPEAT_ACTIONS)


def repeat_rate(behavior: Behavior) -> Column:
    """Return the ratio of rows with repeated ``behavior`` events to rows with at least one."""
    return try_divide(repeat_count(behavior), count_with_min_actions(behavior))


def repeat_buyer_metrics() -> list[Column]:
    """Return the buyer count, repeat buyer count and repeat purchase rate."""
    return [
        buyer_count(),
        repeat_count(BUY).alias("returning_buyers"),
        repeat_rate(BUY).alias("return_rate"),
    ]


def returning_user_rate(behavior: Behavior) -> Column:
    """Return the fraction of users with ``behavior`` in the window who also had it before.

    Activity before the window is read from the ``X_earlier`` column.
    """
    returning_count = count_if((behavior.count > 0) & col(f"{behavior}_earlier"))
    return try_divide(returning_count, count_with_min_actions(behavior))


def cart_conversion() -> Column:
    """Return the fraction of carted user-item pairs purchased at or after the first cart event."""
    return try_divide(count_if(is_cart_converted()), count(CART.first)).alias(
        "cart_conversion"
    )


def cart_conversion_metrics(suffix: str) -> list[Column]:
    """Return carted and converted pair counts, named with ``suffix``, and the conversion rate."""
    return [
        count(CART.first).alias(f"carted_{suffix}"),
        count_if(is_cart_converted()).alias(f"converted_{suffix}"),
        cart_conversion(),
    ]
