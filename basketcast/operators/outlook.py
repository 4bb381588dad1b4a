"""Empirical Bayes forecasts of whether each brand, category or item will sell in the next month.

Most brands have few orders, so their raw rates are 0, 1 or undefined. Each rate is therefore shrunk
towards the global rate, with more shrinkage for smaller samples. The dispersion between brands, net
of sampling noise, is estimated by the method of moments from one row of aggregates per day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    max_by,
    try_divide,
    when,
)

from basketcast.domain import BRAND_KEYS, BUY, Keys
from basketcast.functions.aggregates import counts
from basketcast.functions.clock import event_day
from basketcast.functions.scores import flag
from basketcast.operators.catalog import aggregate_by_user_and_group
from basketcast.operators.events import filter_history
from basketcast.sources.workspace import materialize

HORIZON_DAYS = 30
# Dispersion estimates are clipped to [MIN_DISPERSION, 1 - MIN_DISPERSION] to stay meaningful.
MIN_DISPERSION = 0.001
# Pseudocount added to every group's visitor count (Jeffreys prior).
VISITOR_PSEUDOCOUNT = 0.5


def forecast_group_sales(
    events: DataFrame,
    catalog: DataFrame,
    days: Sequence[date],
    group_keys: Keys = BRAND_KEYS,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast sales at each ``as_of`` in ``days`` for every group with an earlier event.

    - ``later_rate``: the share of its orders placed after the day of the buyer's first visit.
    - ``smoothed_rate``: that share smoothed with a beta prior; null if no group had a purchase.
    - ``sale_chance``: the probability of a sale in the ``horizon`` days starting at ``as_of``.
    - ``sold``: whether a sale occurred; null if the horizon includes the last of ``days``.
    """
    history = filter_history(events, max(days)).withColumn("event_day", event_day())
    visits = aggregate_by_user_and_group(
        history, catalog, group_keys, *counts(BUY), also_by=("event_day",)
    )
    visits_as_of = materialize(visits).withColumn(
        "as_of", explode(lit(sorted(set(days))))
    )
    visits_as_of = visits_as_of.withColumn("age", datediff("as_of", "event_day"))
    group_stats = materialize(_aggregate_group_stats(visits_as_of, group_keys, horizon))

    priors = fit_priors(group_stats).join(
        _effective_observed_days(visits_as_of, horizon), "as_of", "left"
    )
    smoothed_rate = (col("later_buys") + col("strength") * col("shop_rate")) / (
        BUY.count + col("strength")
    )
    is_horizon_complete = date_add("as_of", horizon) <= max(days)
    return group_stats.join(broadcast(priors), "as_of").select(
        "as_of",
        *group_keys,
        BUY.count,
        try_divide("later_buys", BUY.count).alias("later_rate"),
        smoothed_rate.alias("smoothed_rate"),
        _sale_probability(horizon).alias("sale_chance"),
        when(is_horizon_complete, col("sold")).alias("sold"),
    )


def fit_priors(group_stats: DataFrame) -> DataFrame:
    """Estimate the prior parameters for each ``as_of`` by pooling all groups.

    Later orders are beta-binomial with mean ``shop_rate`` and a prior sample size of ``strength``
    (Kleinman, 1973). Buyers are gamma-Poisson with mean ``conversion`` times the visitors, and
    ``spread`` is the squared coefficient of variation of the groups' true conversion rates.
    """
    later_rate, later_excess, later_scale = _dispersion_terms(
        "later_buys", "buy_count", binomial=True
    )
    conversion, conversion_excess, conversion_scale = _dispersion_terms(
        "buyers", "visitors", binomial=False
    )
    return group_stats.groupBy("as_of").agg(
        later_rate.alias("shop_rate"),
        (1 / _clip_dispersion(try_divide(later_excess, later_scale)) - 1).alias(
            "strength"
        ),
        conversion.alias("conversion"),
        _clip_dispersion(try_divide(conversion_excess, conversion_scale)).alias(
            "spread"
        ),
    )


def _aggregate_group_stats(
    visits_as_of: DataFrame, group_keys: Keys, horizon: int
) -> DataFrame:
    """Aggregate each group's past orders, users in the last ``horizon`` days, and ``sold`` label."""
    age, has_purchase = col("age"), BUY.count > 0
    past_buys = flag(age > 0) * BUY.count
    is_recent = age.between(1, horizon)
    user_stats = visits_as_of.groupBy("as_of", *group_keys, "user_id").agg(
        F.max(age).alias("age"),
        F.sum(past_buys).alias("buy_count"),
        (F.sum(past_buys) - max_by(past_buys, age)).alias("later_buys"),
        F.max(flag(is_recent)).alias("visitors"),
        F.max(flag(is_recent & has_purchase)).alias("buyers"),
        F.max(flag(age.between(1 - horizon, 0) & has_purchase)).alias("sold"),
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("buy_count", "later_buys", "visitors", "buyers")
    ]
    grouped = user_stats.groupBy("as_of", *group_keys)
    return grouped.agg(
        *sums, F.max("sold").alias("sold"), F.max(age).alias("age")
    ).filter(age > 0)


def _effective_observed_days(visits_as_of: DataFrame, horizon: int) -> DataFrame:
    """Estimate the effective number of recent days the log covers. Sparse days contribute little."""
    daily = (
        visits_as_of.filter(col("age").between(1, horizon))
        .groupBy("as_of", "age")
        .count()
    )
    visit_count = col("count").cast("double")
    return daily.groupBy("as_of").agg(
        (F.sum(visit_count) ** 2 / F.sum(visit_count**2)).alias("observed")
    )


def _dispersion_terms(
    successes: str, trials: str, binomial: bool
) -> tuple[Column, Column, Column]:
    """Return the pooled rate, excess Pearson chi-squared, and expected excess per unit dispersion."""
    y = col(successes).cast("double")
    n = col(trials).cast("double")
    rate = try_divide(F.sum(y), F.sum(n))
    dof = count_if(n > 0) - 1
    sum_of_squares = F.sum(try_divide(y * y, n)) - rate * F.sum(y)
    effective_trials = F.sum(n) - try_divide(F.sum(n * n), F.sum(n))
    if binomial:
        return (
            rate,
            try_divide(sum_of_squares, rate * (1 - rate)) - dof,
            effective_trials - dof,
        )
    return rate, try_divide(sum_of_squares, rate) - dof, rate * effective_trials


def _clip_dispersion(dispersion: Column) -> Column:
    """Clip dispersion to its bounds. Null becomes the minimum, which assumes groups are similar."""
    return least(greatest(dispersion, lit(MIN_DISPERSION)), lit(1 - MIN_DISPERSION))


def _sale_probability(horizon: int) -> Column:
    """Return 1 - P(no buyers) under a negative binomial with uncertain traffic and conversion."""
    prior_shape = 1 / col("spread")
    visitors = col("visitors") + VISITOR_PSEUDOCOUNT
    baseline_buyers = col("conversion") * visitors
    posterior_shape = prior_shape + col("buyers")
    expected_buyers = (
        baseline_buyers
        * posterior_shape
        / (prior_shape + baseline_buyers)
        * horizon
        / col("observed")
    )
    dispersion = (1 + 1 / visitors) * (1 + 1 / posterior_shape) - 1
    return coalesce(
        1 - F.pow(1 + expected_buyers * dispersion, -1 / dispersion), lit(0.0)
    )
