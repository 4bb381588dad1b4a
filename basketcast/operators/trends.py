"""The main user, pair and item features, computed for each trailing window."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    try_divide,
    when,
)

from basketcast.domain import (
    ANY_BEHAVIOR,
    BEHAVIORS,
    BUY,
    CART,
    CLICK,
    FEATURE_WINDOWS,
    ITEM_KEYS,
    PAIR_KEYS,
    USER_KEYS,
)
from basketcast.functions import rates, scores
from basketcast.functions.aggregates import (
    counts,
    first_times,
    daily_distinct_hours,
    last_times,
    summed_counts,
)
from basketcast.functions.clock import age_days, event_day
from basketcast.operators.activity import group_by_pair_with_behaviors
from basketcast.operators.events import filter_history
from basketcast.operators.items import count_purchase_days
from basketcast.operators.skew import repartition_by_row_count, with_totals
from basketcast.operators.windows import (
    WINDOW,
    Windows,
    aggregate_per_window,
    in_window,
    explode_windows,
    pivot_windows,
)
from basketcast.sources.workspace import materialize


def user_trends(
    events: DataFrame, as_of: date, windows: Windows = FEATURE_WINDOWS
) -> DataFrame:
    """Return one wide row per user: counts, click hours, clicks per purchase, repeat and conversion rates."""
    events = filter_history(events, as_of, max(windows))

    def build_volume_aggs(days: int) -> list[Column]:
        is_in_window = age_days(col("event_day"), as_of) <= days
        click_hours = F.sum(when(is_in_window, col("click_hours")).otherwise(0)).alias(
            "click_hours"
        )
        return [*summed_counts(*BEHAVIORS, where=is_in_window), click_hours]

    def build_pair_aggs(days: int) -> list[Column]:
        is_in_window = in_window(as_of, days)
        return [
            *counts(BUY, where=is_in_window),
            *first_times(CART, where=is_in_window),
            *last_times(BUY),
        ]

    daily_counts = events.groupBy("user_id", event_day().alias("event_day")).agg(
        *counts(*BEHAVIORS), *daily_distinct_hours(CLICK)
    )
    volume = aggregate_per_window(
        daily_counts.groupBy("user_id"), windows, build_volume_aggs
    )
    pairs = aggregate_per_window(
        group_by_pair_with_behaviors(events, CART, BUY), windows, build_pair_aggs
    )
    user_rates = pairs.groupBy("user_id", WINDOW).agg(
        rates.repeat_rate(BUY).alias("repeat_rate"), rates.cart_conversion()
    )
    wide_volume = pivot_windows(
        volume.select("*", scores.click_buy_ratio()), USER_KEYS, windows
    )
    return wide_volume.join(pivot_windows(user_rates, USER_KEYS, windows), "user_id")


def pair_trends(
    events: DataFrame, as_of: date, windows: Windows = FEATURE_WINDOWS
) -> DataFrame:
    """Return one wide row per pair: counts, like score, share of the item's clicks and interest score."""
    window_filters = {days: in_window(as_of, days) for days in windows}
    pairs = (
        filter_history(events, as_of, max(windows))
        .groupBy(*PAIR_KEYS)
        .agg(
            *(
                count_if(b.matches & window_filters[days]).alias(f"{b}_count_{days}d")
                for b in BEHAVIORS
                for days in windows
            )
        )
    )
    pairs = materialize(pairs)

    suffixes = [f"_{days}d" for days in windows]
    item_clicks = [F.sum(f"click_count{s}").alias(f"item_clicks{s}") for s in suffixes]
    user_events = [
        F.sum(scores.total(col(f"{b}_count{s}") for b in BEHAVIORS)).alias(
            f"user_events{s}"
        )
        for s in suffixes
    ]
    enriched = with_totals(pairs, ITEM_KEYS, *item_clicks, source=pairs)
    enriched = with_totals(enriched, USER_KEYS, *user_events, source=pairs)

    def build_click_ratios(denominator: str, name: str) -> list[Column]:
        return [
            try_divide(f"click_count{s}", denominator + s).alias(name + s)
            for s in suffixes
        ]

    return enriched.select(
        *pairs.columns,
        *(
            scores.weighted_counts(scores.ITEM_LIKE_WEIGHTS, s).alias(f"like_score{s}")
            for s in suffixes
        ),
        *build_click_ratios("item_clicks", "click_share"),
        *build_click_ratios("user_events", "interest"),
    )


def item_trends(
    events: DataFrame, as_of: date, windows: Windows = FEATURE_WINDOWS
) -> DataFrame:
    """Return totals, days sold and audience rates for each item and window with at least one event.

    ``events`` must be the full history, because a returning customer may have bought at any time.
    """

    def build_pair_aggs(days: int) -> list[Column]:
        is_in_window = in_window(as_of, days)
        has_prior_purchase = bool_or(BUY.matches & ~is_in_window).alias("buy_earlier")
        return [
            *counts(ANY_BEHAVIOR, *BEHAVIORS, where=is_in_window),
            has_prior_purchase,
        ]

    filtered = events.filter(BUY.matches | in_window(as_of, max(windows)))
    # Repartition by row count: a pair's counts for all windows take several times the memory of its events.
    day_ts = event_day().cast("timestamp_ntz").alias("ts")
    filtered = repartition_by_row_count(
        filtered.select(*PAIR_KEYS, "behavior", day_ts), PAIR_KEYS
    )
    pairs = aggregate_per_window(
        filtered.groupBy(*PAIR_KEYS), windows, build_pair_aggs
    ).filter(ANY_BEHAVIOR.count > 0)
    item_stats = pairs.groupBy("item_id", WINDOW).agg(
        *summed_counts(*BEHAVIORS),
        rates.visitors(),
        rates.buyer_count(),
        rates.bounce_rate(),
        rates.active_rate(),
        rates.repeat_rate(BUY).alias("repeat_rate"),
        rates.returning_user_rate(BUY).alias("old_rate"),
    )
    purchases = explode_windows(events.filter(BUY.matches), as_of, windows)
    return item_stats.join(
        count_purchase_days(purchases, (*ITEM_KEYS, WINDOW)),
        [*ITEM_KEYS, WINDOW],
        "left",
    ).select(
        "item_id",
        WINDOW,
        *(b.count for b in BEHAVIORS),
        coalesce("days_sold", lit(0)).alias("days_sold"),
        "visitors",
        "buyers",
        *(f"{name}_rate" for name in ("bounce", "active", "repeat", "old")),
    )
