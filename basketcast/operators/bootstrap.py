"""Significance testing of prediction lists with a paired Poisson bootstrap over users.

A user's purchases and predictions are correlated, so users are resampled rather than pairs. Each
user gets a Poisson weight per resample, derived from a hash of the user id and resample number.
Samples are never materialised: all are computed as weighted sums in one pass over a row per list
and user. The weights are identical for every list and deterministic across reruns and task retries.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    percentile,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from basketcast.domain import PAIR_KEYS, Keys
from basketcast.operators.skew import spread
from basketcast.sources.literals import create_small_dataframe
from basketcast.sources.workspace import materialize

RESAMPLES = 1000
CONFIDENCE = 0.95
# A Poisson variable of mean 1 exceeds this with a probability below 1e-12.
MAX_WEIGHT = 14
# Maximum number of lists pivoted into one row, so that they share the user's weight computation.
LISTS_PER_ROW = 16
TALLIES = ("pairs", "correct")


def compare_lists(
    predictions: DataFrame,
    ground_truth: DataFrame,
    keys: Keys = PAIR_KEYS,
    resamples: int = RESAMPLES,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Compare lists pairwise: F1 scores, a confidence interval for the difference, and a ``winner``.

    ``predictions`` has a ``list_name`` and, like ``ground_truth``, the ``keys`` columns, which must
    include the user. Predictions are deduplicated and those with a null are ignored. The winner is
    ``a`` if the interval is entirely above 0, ``b`` if it is entirely below, otherwise ``neither``.
    """
    if resamples < 1 or not 0 < confidence < 1:
        raise ValueError(
            "an interval needs resamples, and a confidence between 0 and 1"
        )
    scores = resampled_f1(count_user_hits(predictions, ground_truth, keys), resamples)
    scores_a, scores_b = (
        scores.toDF(f"list_{side}", "resample", f"f1_{side}") for side in "ab"
    )
    is_observed = col("resample") == 0
    difference = col("f1_a") - col("f1_b")
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
    low, high = col("ends")[0], col("ends")[1]
    return (
        scores_a.join(scores_b, "resample")
        .filter(col("list_a") < col("list_b"))
        .groupBy("list_a", "list_b")
        .agg(
            *(
                F.max(when(is_observed, col(name))).alias(name)
                for name in ("f1_a", "f1_b")
            ),
            percentile(when(~is_observed, difference), quantiles).alias("ends"),
        )
        .withColumns({"f1_diff": difference, "diff_low": low, "diff_high": high})
        .withColumn(
            "winner", when(low > 0, "a").when(high < 0, "b").otherwise("neither")
        )
        .drop("ends")
    )


def count_user_hits(
    predictions: DataFrame, ground_truth: DataFrame, keys: Keys
) -> DataFrame:
    """Count ``pairs`` and ``correct`` pairs per list and user. Ground truth has a null list name."""
    actual = materialize(ground_truth.select(*keys).dropna().distinct()).withColumn(
        "hit", lit(1)
    )
    predicted = (
        predictions.filter(isnotnull("list_name")).select("list_name", *keys).distinct()
    )
    labeled = predicted.join(actual, list(keys), "left").unionByName(
        actual, allowMissingColumns=True
    )
    has_all_keys = least(lit(True), *map(isnotnull, keys))
    return labeled.groupBy("list_name", "user_id").agg(
        count_if(has_all_keys).alias("pairs"), F.count("hit").alias("correct")
    )


def resampled_f1(user_hits: DataFrame, resamples: int) -> DataFrame:
    """Compute ``f1`` per list and ``resample``. Resample 0 is the original, unweighted sample."""
    totals = materialize(_bootstrap_totals(materialize(user_hits), resamples))
    actual_totals = totals.filter(isnull("list_name")).select(
        "resample", col("pairs").alias("bought")
    )
    f1 = try_divide(2 * col("correct"), col("pairs") + coalesce("bought", lit(0)))
    return (
        totals.filter(isnotnull("list_name"))
        .join(broadcast(actual_totals), "resample", "left")
        .select("list_name", "resample", coalesce(f1, lit(0.0)).alias("f1"))
    )


def poisson_weight(draw: Column) -> Column:
    """Convert a ``draw`` that is uniform over all 64-bit integers to a Poisson(1) weight."""
    probabilities = (
        math.exp(-1) / math.factorial(count) for count in range(MAX_WEIGHT)
    )
    thresholds = [int((cdf - 0.5) * 2**64) for cdf in accumulate(probabilities)]
    cases = [
        when(draw < threshold, count) for count, threshold in enumerate(thresholds)
    ]
    return coalesce(*cases, lit(MAX_WEIGHT))


def _bootstrap_totals(user_hits: DataFrame, resamples: int) -> DataFrame:
    """Compute weighted sums of the ``TALLIES`` columns over users, per list and ``resample``.

    Each list is assigned a batch (``bundle``) and a slot within it (``seat``), then pivoted so that
    each user has one row per batch.
    """
    list_names = [
        row.list_name for row in user_hits.select("list_name").distinct().collect()
    ] or [None]
    batch_size = math.ceil(len(list_names) / math.ceil(len(list_names) / LISTS_PER_ROW))
    slot_rows = [
        (name, *divmod(index, batch_size)) for index, name in enumerate(list_names)
    ]
    slots = create_small_dataframe(
        user_hits.sparkSession, slot_rows, "name string, bundle int, seat int"
    )
    with_slots = user_hits.join(
        broadcast(slots), col("list_name").eqNullSafe(col("name"))
    )
    pivot_aggs = [
        zeroifnull(F.sum(when(col("seat") == slot, col(name)))).alias(f"{name}_{slot}")
        for slot in range(batch_size)
        for name in TALLIES
    ]

    def weighted_sums(slot: int) -> Column:
        sums = (
            F.sum(col("weight") * col(f"{name}_{slot}")).alias(name) for name in TALLIES
        )
        return struct(lit(slot).alias("seat"), *sums)

    weight = when(col("resample") == 0, 1).otherwise(poisson_weight(col("draw")))
    return (
        spread(with_slots, "user_id")
        .groupBy("bundle", "user_id")
        .agg(*pivot_aggs)
        .withColumn("resample", explode(sequence(lit(0), lit(resamples))))
        .withColumn("draw", xxhash64("user_id", "resample"))
        .withColumn("weight", weight)
        .groupBy("bundle", "resample")
        .agg(array(*map(weighted_sums, range(batch_size))).alias("sums"))
        .select("bundle", "resample", inline("sums"))
        .join(broadcast(slots), ["bundle", "seat"])
        .select(col("name").alias("list_name"), "resample", *TALLIES)
    )
