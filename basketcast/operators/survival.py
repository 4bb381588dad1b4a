"""Time to repurchase of the same item, using the Kaplan-Meier estimator.

Using only observed repurchases would underestimate the purchase cycle, so buyers who have not yet
repurchased are included as right-censored observations. All windows have at most one row per day,
so their size is bounded regardless of a user's or category's purchase volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    exp,
    lead,
    lit,
    log,
    product,
    sqrt,
    try_divide,
    when,
)

from basketcast.domain import BUY, CATEGORY_KEYS, PAIR_KEYS, Keys
from basketcast.functions.clock import event_day, add_days
from basketcast.operators.catalog import with_group
from basketcast.operators.events import filter_history
from basketcast.sources.workspace import materialize

# The standard normal quantile for two-sided 95% confidence intervals.
Z_95 = 1.959963984540054


def purchase_spells(events: DataFrame, as_of: date) -> DataFrame:
    """Return one row per pair and purchase day, with the ``gap_days`` until the next purchase.

    If there is no next purchase, ``returned`` is false and the spell is censored on the day before
    ``as_of``. Purchases on that day have no follow-up time and are excluded.
    """
    purchases = (
        filter_history(events, as_of)
        .filter(BUY.matches)
        .select(*PAIR_KEYS, event_day().alias("start"))
    )
    next_purchase_day = lead("start").over(
        Window.partitionBy(*PAIR_KEYS).orderBy("start")
    )
    gap_days = datediff(
        coalesce(next_purchase_day, lit(add_days(as_of, -1))), "start"
    ).cast("long")
    spells = purchases.distinct().withColumns(
        {"gap_days": gap_days, "returned": next_purchase_day.isNotNull()}
    )
    return spells.filter(col("gap_days") > 0)


def survival_curves(
    spells: DataFrame, catalog: DataFrame, group_keys: Keys = CATEGORY_KEYS
) -> DataFrame:
    """Compute repurchase and censoring counts and the survival probability per group and duration.

    Spells censored at a given duration still count as ``at_risk`` for repurchases at that duration.
    """
    item_counts = spells.groupBy("item_id", "gap_days").agg(
        count_if("returned").alias("repurchases"),
        count_if(~col("returned")).alias("censored"),
    )
    outcome_sums = [F.sum(name).alias(name) for name in ("repurchases", "censored")]
    by_duration = with_group(materialize(item_counts), catalog, group_keys).groupBy(
        *group_keys, "gap_days"
    )

    group_window = Window.partitionBy(*group_keys)
    spell_count = col("repurchases") + col("censored")
    conditional_survival = 1 - col("repurchases") / col("at_risk")
    return (
        by_duration.agg(*outcome_sums)
        .withColumn(
            "at_risk", F.sum(spell_count).over(group_window.orderBy(desc("gap_days")))
        )
        .withColumn(
            "survival",
            product(conditional_survival).over(group_window.orderBy("gap_days")),
        )
        .select(
            *group_keys, "gap_days", "at_risk", "repurchases", "censored", "survival"
        )
    )


def summarize_survival_curves(
    curves: DataFrame, horizon: int, group_keys: Keys = CATEGORY_KEYS
) -> DataFrame:
    """Summarize the output of ``survival_curves`` up to ``horizon`` days, in one row per group.

    ``return_share`` is the estimated share of purchases repeated within the horizon. Its 95%
    confidence interval uses Greenwood's formula on the log-log scale and is null when the share is
    0 or 1. ``cycle_days`` is the median time to repurchase among those repurchases.
    """
    in_horizon = col("gap_days") <= horizon
    repurchases = col("repurchases")
    final_survival = F.min(when(in_horizon, col("survival")).otherwise(1.0)).over(
        Window.partitionBy(*group_keys)
    )
    # Allow a tolerance, since mathematically equal products can differ by floating-point rounding.
    reached_median = (repurchases > 0) & (
        col("survival") <= (1 + col("left")) / 2 + 1e-12
    )
    greenwood_term = try_divide(
        repurchases / col("at_risk"), col("at_risk") - repurchases
    )
    summary = (
        curves.withColumn("left", final_survival)
        .groupBy(*group_keys, "left")
        .agg(
            F.max("at_risk").alias("spells"),
            F.sum(when(in_horizon, repurchases).otherwise(0)).alias("repurchases"),
            F.min(when(in_horizon & reached_median, col("gap_days"))).alias(
                "cycle_days"
            ),
            F.sum(when(in_horizon, greenwood_term)).alias("variance"),
        )
    )
    std_error = try_divide(sqrt("variance"), -log("left"))

    def confidence_bound(z_score: float) -> Column:
        return 1 - F.pow("left", exp(z_score * std_error))

    return summary.select(
        *group_keys,
        "spells",
        "repurchases",
        "cycle_days",
        (1 - col("left")).alias("return_share"),
        confidence_bound(-Z_95).alias("share_low"),
        confidence_bound(Z_95).alias("share_high"),
    )
