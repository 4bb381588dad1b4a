"""Basic features at any grain, over configurable trailing windows.

Windows are computed as conditional aggregates in a single pass, so events are not duplicated per
window. Order-dependent features first aggregate each user-item pair's milestone timestamps for all
windows, then compare the relevant events against them. Each window ignores all earlier events.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when

from basketcast.domain import (
    ANY_BEHAVIOR,
    BEHAVIORS,
    BUY,
    CART,
    CATEGORY_KEYS,
    CLICK,
    FAV,
    HALF_LIFE_DAYS,
    PAIR_KEYS,
    USER_KEYS,
    Behavior,
    Keys,
)
from basketcast.functions import aggregates, rates, scores
from basketcast.functions.aggregates import counts, first_times, last_times
from basketcast.functions.clock import event_day
from basketcast.operators.catalog import with_group
from basketcast.operators.skew import balanced_join
from basketcast.operators.windows import (
    WINDOW,
    Windows,
    aggregate_per_window,
    in_window,
)
from basketcast.sources.workspace import materialize

# Maps a window length in days to the conditions to count, keyed by output column name.
Tests = Callable[[int], dict[str, Column]]


@dataclass(frozen=True)
class WindowedFeatures:
    """Feature builder whose feature methods return one row per ``keys`` value and non-empty window.

    ``events`` holds the events of the longest window. ``catalog`` is called lazily, only if needed.
    """

    events: DataFrame
    catalog: Callable[[], DataFrame]
    keys: Keys
    as_of: date
    windows: Windows

    def side_by_side(self, features: DataFrame) -> DataFrame:
        """Pivot to one row per key, with columns like ``buy_count_7d`` (null for empty windows)."""
        columns = [
            F.max(when(col(WINDOW) == days, col(name))).alias(f"{name}_{days}d")
            for name in features.drop(*self.keys, WINDOW).columns
            for days in self.windows
        ]
        return features.groupBy(*self.keys).agg(*columns)

    def counts(self) -> DataFrame:
        """Count clicks, favourites, cart adds and purchases."""
        return self._summary(
            self.events, lambda window_filter: counts(*BEHAVIORS, where=window_filter)
        )

    def decayed_counts(self) -> DataFrame:
        """Count each behaviour with exponential time decay (three-day half-life)."""
        return self._summary(
            self.events,
            lambda window_filter: aggregates.decayed_counts(
                self.as_of, HALF_LIFE_DAYS, where=window_filter
            ),
        )

    def click_buy_ratio(self) -> DataFrame:
        """Compute click count, purchase count and clicks per purchase."""
        summary = self._summary(
            self.events, lambda window_filter: counts(CLICK, BUY, where=window_filter)
        )
        return summary.select("*", scores.click_buy_ratio())

    def active_hours(self) -> DataFrame:
        """Count distinct active clock hours, overall and per behaviour."""
        return self._over_days(
            *aggregates.daily_distinct_hours(ANY_BEHAVIOR, *BEHAVIORS)
        )

    def hourly_rates(self) -> DataFrame:
        """Compute the number of active clock hours and each behaviour's events per active hour."""
        summary = self._over_days(
            *aggregates.daily_distinct_hours(ANY_BEHAVIOR), *counts(*BEHAVIORS)
        )
        return self._pick(
            summary, "event_hours", *map(scores.per_active_hour, BEHAVIORS)
        )

    def mean_gaps(self) -> DataFrame:
        """Compute each behaviour's count and the mean hours between consecutive events."""
        agg_fns = counts, first_times, last_times
        summary = self._summary(
            self.events,
            lambda window_filter: [
                c for fn in agg_fns for c in fn(*BEHAVIORS, where=window_filter)
            ],
        )
        gaps = map(scores.mean_gap_hours, BEHAVIORS)
        return self._pick(summary, *(b.count for b in BEHAVIORS), *gaps)

    def recency(self) -> DataFrame:
        """Compute the hours and days since the latest event of each behaviour."""
        summary = self._summary(
            self.events,
            lambda window_filter: last_times(*BEHAVIORS, where=window_filter),
        )
        return self._pick(summary, *scores.recency(self.as_of))

    def cart_conversion(self) -> DataFrame:
        """Count carted pairs and those bought at or after their first cart add, with the conversion rate."""
        pairs = self._summary(
            self.events,
            lambda window_filter: first_times(CART, where=window_filter)
            + last_times(BUY, where=window_filter),
            also_by=PAIR_KEYS,
        )
        return pairs.groupBy(*self.keys, WINDOW).agg(
            *rates.cart_conversion_metrics("pairs")
        )

    def repeat_rates(self) -> DataFrame:
        """Compute, among the pairs with each behaviour, the share that have it more than once."""
        pairs = self._summary(
            self.events,
            lambda window_filter: counts(*BEHAVIORS, where=window_filter),
            PAIR_KEYS,
        )
        rate_exprs = [rates.repeat_rate(b).alias(f"{b}_repeat_rate") for b in BEHAVIORS]
        return pairs.groupBy(*self.keys, WINDOW).agg(*rate_exprs)

    def direct_purchases(self) -> DataFrame:
        """Count purchases, direct ones (no prior favourite or cart add) and the clicks leading to those."""

        def is_direct(days: int) -> Column:
            return coalesce(col("ts") < col(f"intent_{days}d"), lit(True))

        first_intents = self._milestones(self._only(FAV, CART), "intent", F.min)
        buys = materialize(balanced_join(self._only(BUY), first_intents, PAIR_KEYS))
        last_direct_buys = self._milestones(buys, "last_direct", F.max, is_direct)
        clicks = balanced_join(self._only(CLICK), last_direct_buys, PAIR_KEYS, "inner")
        return self._beside_purchases(
            self._tally(buys, lambda days: {"direct_buys": is_direct(days)}),
            self._tally(
                clicks,
                lambda days: {"direct_clicks": _at_or_before("last_direct", days)},
            ),
            unbought=0,
        )

    def actions_before_first_purchase(self) -> DataFrame:
        """Count purchases, plus cart adds and favourites up to each pair's first purchase (null if none)."""

        def conditions(days: int) -> dict[str, Column]:
            return {
                f"{b}s_before": b.matches & _at_or_before("first_buy", days)
                for b in (CART, FAV)
            }

        return self._around_first_purchase(self._only(FAV, CART), conditions)

    def clicks_after_purchase(self) -> DataFrame:
        """Count purchases, plus clicks after each pair's first purchase (null if no purchases)."""
        return self._around_first_purchase(
            self._only(CLICK),
            lambda days: {"clicks_after": ~_at_or_before("first_buy", days)},
        )

    def cart_patterns(self) -> DataFrame:
        """Count cart adds before a purchase, after one or replaced, and the ``converted`` pairs.

        Only keys and windows with at least one cart add are returned.
        """
        categorized = materialize(
            with_group(self._only(CART, BUY), self.catalog(), CATEGORY_KEYS, "left")
        )
        carts = categorized.filter(CART.matches)
        buys = categorized.filter(BUY.matches)
        enriched_carts = balanced_join(
            carts, self._milestones(buys, "first_buy", F.min), PAIR_KEYS
        )
        # A purchase after a cart add is in every window that contains the cart add.
        for name, keys in {
            "own_last": PAIR_KEYS,
            "nearby_last": USER_KEYS + CATEGORY_KEYS,
        }.items():
            last_buys = buys.groupBy(*keys).agg(F.max("ts").alias(name))
            enriched_carts = balanced_join(
                enriched_carts, last_buys, keys, census=carts
            )
        is_converted = coalesce(col("ts") <= col("own_last"), lit(False))

        def conditions(days: int) -> dict[str, Column]:
            return {
                "cart_count": lit(True),
                "carts_before_buy": is_converted,
                "carts_after_buy": ~_at_or_before("first_buy", days),
                "carts_replaced": ~is_converted & (col("ts") <= col("nearby_last")),
            }

        converted_count = count_if(col("carts_before_buy") > 0).alias("converted")
        grouped_pairs = self._tally(
            enriched_carts, conditions, also_by=PAIR_KEYS
        ).groupBy(*self.keys, WINDOW)
        return grouped_pairs.agg(
            *(F.sum(name).alias(name) for name in conditions(0)), converted_count
        )

    def _summary(
        self,
        df: DataFrame,
        build_aggs: Callable[[Column], list[Column]],
        also_by: Keys = (),
    ) -> DataFrame:
        """Aggregate per key and window, passing each window's filter condition to ``build_aggs``."""
        return self._per_window(
            df, lambda days: build_aggs(self._inside(days)), also_by
        )

    def _tally(self, df: DataFrame, conditions: Tests, also_by: Keys = ()) -> DataFrame:
        def build_counts(days: int) -> list[Column]:
            window_filter = self._inside(days)
            return [
                count_if(window_filter & cond).alias(name)
                for name, cond in conditions(days).items()
            ]

        return self._per_window(df, build_counts, also_by)

    def _per_window(
        self, df: DataFrame, build_aggs: Callable[[int], list[Column]], also_by: Keys
    ) -> DataFrame:
        def with_presence_flag(days: int) -> list[Column]:
            return [bool_or(self._inside(days)).alias("present"), *build_aggs(days)]

        grouped = self._keyed(df).groupBy(*dict.fromkeys(self.keys + also_by))
        summary = aggregate_per_window(grouped, self.windows, with_presence_flag)
        return summary.filter("present").drop("present")

    def _over_days(self, *daily_aggs: Column) -> DataFrame:
        """Pre-aggregate by day, then sum the daily metrics over each window."""
        day = event_day().cast("timestamp_ntz").alias("ts")
        daily_df = self._keyed(self.events).groupBy(*self.keys, day).agg(*daily_aggs)
        metrics = daily_df.drop(*self.keys, "ts").columns
        return self._summary(
            daily_df,
            lambda window_filter: [
                F.sum(when(window_filter, col(name))).alias(name) for name in metrics
            ],
        )

    def _milestones(
        self,
        df: DataFrame,
        name: str,
        agg_fn: Callable[[Column], Column],
        condition: Callable[[int], Column] = lambda days: lit(True),
    ) -> DataFrame:
        """Apply ``agg_fn`` to each pair's matching timestamps per window, as ``<name>_<days>d``."""
        timestamp_aggs = [
            agg_fn(when(self._inside(d) & condition(d), col("ts"))).alias(
                f"{name}_{d}d"
            )
            for d in self.windows
        ]
        return materialize(df.groupBy(*PAIR_KEYS).agg(*timestamp_aggs))

    def _around_first_purchase(self, events: DataFrame, conditions: Tests) -> DataFrame:
        first_buys = self._milestones(self._only(BUY), "first_buy", F.min)
        joined = balanced_join(events, first_buys, PAIR_KEYS, "inner")
        return self._beside_purchases(self._tally(joined, conditions), unbought=None)

    def _beside_purchases(
        self, *count_dfs: DataFrame, unbought: int | None
    ) -> DataFrame:
        """Left-join ``count_dfs`` to purchase counts, using ``unbought`` where there are no purchases."""
        joined = purchases = self._summary(
            self.events, lambda window_filter: counts(BUY, where=window_filter)
        )
        for count_df in count_dfs:
            joined = joined.join(count_df, [*self.keys, WINDOW], "left")
        filled_columns = {
            name: when(BUY.count > 0, coalesce(name, lit(0))).otherwise(unbought)
            for name in joined.drop(*purchases.columns).columns
        }
        return joined.withColumns(filled_columns)

    def _keyed(self, df: DataFrame) -> DataFrame:
        """Join the category or brand from the catalogue if the grain requires it."""
        catalog_keys = tuple(key for key in self.keys if key not in PAIR_KEYS)
        return with_group(df, self.catalog(), catalog_keys) if catalog_keys else df

    def _only(self, *behaviors: Behavior) -> DataFrame:
        return self.events.filter(col("behavior").isin(*(b.code for b in behaviors)))

    def _inside(self, days: int) -> Column:
        return in_window(self.as_of, days)

    def _pick(self, summary: DataFrame, *features: str | Column) -> DataFrame:
        return summary.select(*self.keys, WINDOW, *features)


def _at_or_before(milestone: str, days: int) -> Column:
    """Return whether an event is at or before the window's milestone; null if there is none."""
    return col("ts") <= col(f"{milestone}_{days}d")
