"""Model monitoring: probability calibration and feature drift."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from basketcast.operators.running import with_running_sums
from basketcast.sources.literals import create_small_dataframe
from basketcast.sources.workspace import materialize

# Purchases are rare, so the probability bins are narrow near 0.
PROBABILITY_BIN_EDGES = (0.0, 0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.3, 0.5, 1.0)
SPLITS = ("train", "test")


def calibration_curve(
    scored: DataFrame, edges: Sequence[float] = PROBABILITY_BIN_EDGES
) -> DataFrame:
    """Compute the candidate count, mean prediction and purchase rate per ``probability`` bin.

    Bins include their lower edge, and the last also includes its upper edge. Empty bins are omitted.
    """
    probability = col("probability")
    bins = [
        when(
            probability >= low,
            struct(lit(low).alias("band_from"), lit(high).alias("band_to")),
        )
        for low, high in pairwise(edges)
    ]
    return (
        scored.select(inline(array(coalesce(*reversed(bins)))), probability, "label")
        .groupBy("band_from", "band_to")
        .agg(
            count("*").alias("candidates"),
            avg(probability).alias("mean_probability"),
            avg("label").alias("share_bought"),
        )
    )


def brier_scores(
    table: DataFrame, label_column: str, *forecast_columns: str
) -> DataFrame:
    """Return one row with the Brier score (mean squared error) of each forecast of a 0/1 label.

    Null forecasts count as 0, and rows with a null label are ignored. ``constant_error`` is the
    score of the best constant forecast, a baseline that any useful forecast must beat.
    """
    label = col(label_column)
    errors = [
        avg((coalesce(name, lit(0.0)) - label) ** 2).alias(f"{name}_error")
        for name in forecast_columns
    ]
    return table.agg(
        count(label).alias("cases"),
        count_if(label == 1).alias("positives"),
        *errors,
        var_pop(label).alias("constant_error"),
    )


def feature_drift(
    table: DataFrame, features: Sequence[str], is_test: Column
) -> DataFrame:
    """Compute each feature's row count, null count and mean per split, and the drift between splits.

    ``distance`` is the exact Kolmogorov-Smirnov statistic of the non-null values. Rows are first
    aggregated by value, and the distinct values are sorted across tasks, never in a single task.
    """
    feature_structs = (
        struct(lit(name).alias("feature"), col(name).cast("double").alias("value"))
        for name in features
    )
    unpivoted = table.select(is_test.alias("is_test"), inline(array(*feature_structs)))
    split_counts = count_if(~col("is_test")).alias("train"), count_if("is_test").alias(
        "test"
    )
    value_counts = materialize(unpivoted.groupBy("feature", "value").agg(*split_counts))

    def count_non_null(split: str) -> Column:
        return F.sum(when(isnotnull("value"), col(split)).otherwise(0))

    totals = value_counts.groupBy("feature").agg(
        *(F.sum(split).alias(f"{split}_rows") for split in SPLITS),
        *(
            (F.sum(split) - count_non_null(split)).alias(f"{split}_nulls")
            for split in SPLITS
        ),
        *(
            try_divide(F.sum(col(split) * col("value")), count_non_null(split)).alias(
                f"{split}_mean"
            )
            for split in SPLITS
        ),
    )
    running_sums = {f"{split}_so_far": col(split) for split in SPLITS}
    train_cdf, test_cdf = (
        try_divide(f"{split}_so_far", col(f"{split}_rows") - col(f"{split}_nulls"))
        for split in SPLITS
    )
    distances = (
        with_running_sums(
            value_counts.filter(isnotnull("value")),
            ("feature",),
            ["value"],
            **running_sums,
        )
        .join(broadcast(totals), "feature")
        .groupBy("feature")
        .agg(F.max(F.abs(train_cdf - test_cdf)).alias("distance"))
    )
    all_features = create_small_dataframe(
        table.sparkSession, [(name,) for name in features], "feature string"
    )
    report = all_features.join(totals, "feature", "left").join(
        distances, "feature", "left"
    )
    return report.fillna(
        0, [f"{split}_{metric}" for split in SPLITS for metric in ("rows", "nulls")]
    )
