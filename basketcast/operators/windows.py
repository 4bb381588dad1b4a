"""Helpers for computing a feature over multiple trailing windows in a single scan of the log.

Each window spans a number of calendar days and ends at the start of the prediction day, so
shorter windows are nested within longer ones.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    first,
    inline,
    lit,
    struct,
    when,
)

from basketcast.domain import FEATURE_WINDOWS, Keys
from basketcast.functions.clock import start_of_day, add_days
from basketcast.operators.events import filter_history

WINDOW = "window_days"
Windows = Sequence[int]


def window_start(as_of: date, days: int) -> Column:
    """Return the start timestamp of the trailing ``days``-day window."""
    return start_of_day(add_days(as_of, -days))


def in_window(as_of: date, days: int) -> Column:
    """Return whether an event is in the last ``days`` days, assuming it precedes ``as_of``."""
    return col("ts") >= window_start(as_of, days)


def explode_windows(events: DataFrame, as_of: date, windows: Windows) -> DataFrame:
    """Explode each event into one row per window containing it, identified by ``window_days``."""
    sorted_windows = sorted(set(windows))
    matching_windows = coalesce(
        *(
            when(in_window(as_of, days), lit(sorted_windows[i:]))
            for i, days in enumerate(sorted_windows)
        )
    )
    return filter_history(events, as_of, sorted_windows[-1]).withColumn(
        WINDOW, explode(matching_windows)
    )


def aggregate_per_window(
    grouped: GroupedData,
    windows: Windows,
    build_aggs: Callable[[int], list[Column]],
    window_col: str = WINDOW,
) -> DataFrame:
    """Return one row per group and window, with the aggregates from ``build_aggs(days)``.

    All windows are aggregated in one pass and exploded into rows afterwards, so the shuffle
    carries one row per group.
    """
    window_structs = [
        struct(lit(days).alias(window_col), *build_aggs(days)) for days in windows
    ]
    summary = grouped.agg(array(*window_structs).alias("_windows"))
    return summary.select("*", inline("_windows")).drop("_windows")


def pack_windows(
    features: DataFrame, keys: Keys, windows: Windows, struct_col: str
) -> DataFrame:
    """Collapse one row per key and window into one row per key with a single nested struct column.

    For example, the 7-day ``buy_count`` is stored at ``<struct_col>.last_7d.buy_count``.
    This makes joins on tables with hundreds of features much cheaper.
    """
    feature_struct = struct(
        *(column for column in features.columns if column not in (*keys, WINDOW))
    )
    window_structs = [
        first(when(col(WINDOW) == days, feature_struct), ignorenulls=True).alias(
            f"last_{days}d"
        )
        for days in windows
    ]
    # Repartition first: with one row per key and window, map-side aggregation gains nothing.
    return (
        features.repartition(*keys)
        .groupBy(*keys)
        .agg(struct(*window_structs).alias(struct_col))
    )


def unpack_window_exprs(df: DataFrame, struct_col: str, prefix: str = "") -> list[str]:
    """Build select expressions that flatten a packed struct into columns like ``<prefix>buy_count_7d``."""
    struct_type = df.schema[struct_col].dataType
    return [
        f"{struct_col}.{window}.{feature} AS {prefix}{feature}{window.removeprefix('last')}"
        for feature in struct_type[0].dataType.names
        for window in struct_type.names
    ]


def pivot_windows(features: DataFrame, keys: Keys, windows: Windows) -> DataFrame:
    """Pivot one row per key and window into one row per key, with columns like ``buy_count_7d``."""
    packed = pack_windows(features, keys, windows, "packed")
    return packed.selectExpr(*keys, *unpack_window_exprs(packed, "packed"))


def compute_over_windows(
    events: DataFrame,
    as_of: date,
    feature_fn: Callable[[DataFrame, Keys], DataFrame],
    keys: Keys,
    windows: Windows = FEATURE_WINDOWS,
) -> DataFrame:
    """Compute ``feature_fn(events, keys)`` for each window. Empty windows yield nulls."""
    return pivot_windows(
        feature_fn(explode_windows(events, as_of, windows), (WINDOW, *keys)),
        keys,
        windows,
    )
