"""Build the candidates, labels and feature table used to train the purchase model.

A day's *candidates* are the user-item pairs with an event in the preceding lookback window. Every
table here includes that day in its key as ``as_of``, so one scan of the log serves many days. Only
the label uses events from the ``as_of`` day itself.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from basketcast.domain import (
    ANY_BEHAVIOR,
    BEHAVIORS,
    BUY,
    CANDIDATE_DAYS,
    CLICK,
    HALF_LIFE_DAYS,
    NO_CLEANING,
    PAIR_KEYS,
    Cleaning,
)
from basketcast.functions import rates
from basketcast.functions.aggregates import (
    counts,
    decayed_sums,
    first_times,
    last_times,
    merge_aggregates,
    summed_counts,
)
from basketcast.functions.clock import (
    age_days,
    event_day,
    hours_between,
    start_of_day,
    add_days,
)
from basketcast.functions.scores import flag, is_cart_abandoned, total
from basketcast.operators.catalog import attach_catalog
from basketcast.operators.cleaning import clean
from basketcast.operators.events import between, filter_history, purchased_pairs
from basketcast.operators.skew import balanced_join, repartition_by_row_count
from basketcast.session import run_in_parallel
from basketcast.sources.workspace import MaterializeFn, materialize

CANDIDATE = ("as_of", *PAIR_KEYS)

FEATURE_GROUPS = {
    "counts": [f"{b}_count" for b in BEHAVIORS],
    "days": [f"{b}_days" for b in BEHAVIORS],
    "user": [f"user_{b}" for b in BEHAVIORS],
    "item": [f"item_{b}" for b in BEHAVIORS],
    "category": [f"category_{b}" for b in BEHAVIORS],
    "brand": [f"brand_{b}" for b in BEHAVIORS],
}
FEATURE_COLUMNS = [name for group in FEATURE_GROUPS.values() for name in group]

# Features that depend on event order. The effect of a cart depends on whether it is still open, so
# some features also appear as interaction terms with the open-cart flag.
FOR_OPEN_CARTS = ("cart_last_hours", "click_count", "user_cart", "user_buy")
ORDER_COLUMNS = [
    *(f"{b}_{statistic}" for statistic in ("decayed", "last_hours") for b in BEHAVIORS),
    "day_count",
    "in_cart",
    "left_yesterday",
    *(f"{name}_if_in_cart" for name in FOR_OPEN_CARTS),
]
FORECAST_COLUMNS = FEATURE_COLUMNS + ORDER_COLUMNS


@dataclass(frozen=True)
class Lookback:
    """The candidate lookback window and the half-life for time decay, both in days."""

    window: int = CANDIDATE_DAYS
    half_life: float = HALF_LIFE_DAYS


def aggregate_daily_pairs(
    events: DataFrame, days: Sequence[date], window: int, whole: bool
) -> DataFrame:
    """Aggregate counts and timestamps per pair and ``event_day`` for ``days`` and their windows.

    If ``whole`` is true, each user's older events are rolled up into one extra row with a null
    item and day.
    """
    start = add_days(min(days), -window)
    is_recent = col("ts") >= start_of_day(start)
    keys = {
        "item_id": when(is_recent, col("item_id")),
        "event_day": when(is_recent, event_day()),
    }
    events_in_range = between(
        events, None if whole else start, add_days(max(days), 1)
    ).withColumns(keys)
    aggregates = [
        *counts(ANY_BEHAVIOR, *BEHAVIORS),
        *first_times(*BEHAVIORS),
        *last_times(*BEHAVIORS),
    ]
    return materialize(
        events_in_range.groupBy(*PAIR_KEYS, "event_day").agg(*aggregates)
    )


def explode_as_of_days(
    daily: DataFrame, days: Sequence[date], age_range: range
) -> DataFrame:
    """Repeat each daily row for every ``as_of`` in ``days`` at which its age is in ``age_range``."""
    return (
        daily.withColumn("as_of", explode(lit(sorted(set(days)))))
        .withColumn("age", datediff("as_of", "event_day"))
        .filter(col("age").between(age_range[0], age_range[-1]))
    )


def build_candidates_from_daily(
    daily: DataFrame,
    days: Sequence[date],
    lookback: Lookback,
    *extra_aggregates: Column,
) -> DataFrame:
    """Build each day's labelled candidates and pair features from ``aggregate_daily_pairs`` output.

    ``extra_aggregates`` over the daily counts and ``age`` are computed in the same pass.
    Rows are repartitioned by pair before the explode, so the exploded rows are not shuffled.
    """
    in_range = col("event_day").between(
        add_days(min(days), -lookback.window), max(days)
    )
    daily = repartition_by_row_count(
        daily.filter(in_range), PAIR_KEYS, min(len(days), lookback.window)
    )
    is_history = col("age") > 0
    stat_columns = daily.drop(*PAIR_KEYS, "event_day", "event_count").columns
    masked_stats = {name: when(is_history, col(name)) for name in stat_columns}
    return (
        explode_as_of_days(daily, days, range(lookback.window + 1))
        .filter(is_history | (BUY.count > 0))
        .withColumns(masked_stats)
        .groupBy(*CANDIDATE)
        .agg(
            F.max(flag(~is_history)).alias("label"),
            count_if(is_history).alias("day_count"),
            *merge_aggregates(stat_columns),
            *decayed_sums(col("age"), lookback.half_life),
            *extra_aggregates,
        )
        .filter(col("day_count") > 0)
        .withColumns({f"{b}_days": age_days(b.last, col("as_of")) for b in BEHAVIORS})
    )


def build_labelled_candidates(
    events: DataFrame,
    days: Sequence[date],
    lookback: Lookback = Lookback(),
    rules: Cleaning = Cleaning(),
) -> DataFrame:
    """Build labelled candidates in one log scan, cleaning each day using only prior activity."""
    daily = aggregate_daily_pairs(
        events, days, lookback.window, whole=rules != NO_CLEANING
    )
    if rules == NO_CLEANING:
        return build_candidates_from_daily(daily, days, lookback)

    def activity_before(day: date) -> Column:
        is_history = isnull("event_day") | (col("event_day") < day)
        return struct(*summed_counts(ANY_BEHAVIOR, CLICK, BUY, where=is_history)).alias(
            f"{day:d%Y%m%d}"
        )

    users = daily.groupBy("user_id").agg(*map(activity_before, days))
    pairs, users = _materialize_all(
        build_candidates_from_daily(daily, days, lookback), users
    )

    def clean_day(day: date) -> DataFrame:
        activity = users.select("user_id", f"{day:d%Y%m%d}.*").filter(
            ANY_BEHAVIOR.count > 0
        )
        return clean(pairs.filter(col("as_of") == day), activity, rules)

    return reduce(DataFrame.unionByName, map(clean_day, days))


def candidates(
    events: DataFrame, as_of: date, window: int = CANDIDATE_DAYS
) -> DataFrame:
    """Return one day's candidates with counts and days since each behaviour. Supports streaming."""
    recency = [age_days(F.max(when(b.matches, col("ts"))), as_of) for b in BEHAVIORS]
    recency = [age.alias(name) for age, name in zip(recency, FEATURE_GROUPS["days"])]
    return (
        filter_history(events, as_of, window)
        .groupBy(*PAIR_KEYS)
        .agg(*counts(*BEHAVIORS), *recency)
    )


def select_forecast_columns(table: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Derive ``FORECAST_COLUMNS`` and select them with the key, label and passthrough columns."""
    as_of_ts = col("as_of").cast("timestamp_ntz")
    in_cart = flag(is_cart_abandoned())
    with_recency = table.withColumns(
        {f"{b}_last_hours": hours_between(b.last, as_of_ts) for b in BEHAVIORS}
    )
    return with_recency.withColumns(
        {
            "in_cart": in_cart,
            "left_yesterday": in_cart * flag(col("cart_days") == 1),
            **{f"{name}_if_in_cart": in_cart * col(name) for name in FOR_OPEN_CARTS},
        }
    ).select(*CANDIDATE, "label", *FORECAST_COLUMNS, *passthrough_columns)


def with_labels(pairs: DataFrame, events: DataFrame, days: Sequence[date]) -> DataFrame:
    """Add ``label``: 1 if the candidate was purchased on its ``as_of`` day, else 0."""
    purchases = purchased_pairs(events, days).withColumn("label", lit(1))
    non_key_columns = [name for name in pairs.columns if name not in CANDIDATE]
    return pairs.join(purchases, list(CANDIDATE), "left").select(
        *CANDIDATE, coalesce("label", lit(0)).alias("label"), *non_key_columns
    )


def user_totals(pairs: DataFrame) -> DataFrame:
    """Sum each user's counts in the window as ``user_X``."""
    return _aggregate_totals(pairs, "user", FEATURE_GROUPS["counts"])


def item_totals(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sum each item's counts in the window as ``item_X``, and add its category and brand."""
    items = _aggregate_totals(pairs, "item", FEATURE_GROUPS["counts"])
    return attach_catalog(items, catalog).drop("listed")


def group_totals(items: DataFrame, grain: str) -> DataFrame:
    """Roll up ``item_totals`` into ``category_X`` or ``brand_X``."""
    return _aggregate_totals(items, grain, FEATURE_GROUPS["item"])


def assemble(
    pairs: DataFrame,
    users: DataFrame,
    items: DataFrame,
    categories: DataFrame,
    brands: DataFrame,
) -> DataFrame:
    """Join the user, item, category and brand totals to each candidate.

    Category and brand totals are joined to the items first, so the much larger candidate table is
    joined twice instead of four times. All totals tables should be materialized.
    """
    enriched_items = balanced_join(items, categories, ("as_of", "category_id"))
    enriched_items = balanced_join(
        enriched_items, brands, ("as_of", "brand_id"), census=items
    )
    enriched_items = materialize(enriched_items.drop("category_id", "brand_id"))
    table = _join_totals(_join_totals(pairs, users, "user"), enriched_items, "item")
    added_columns = [name for name in FEATURE_COLUMNS if name not in pairs.columns]
    return table.select(*pairs.columns, *added_columns)


def build_feature_table(
    pairs: DataFrame, catalog: DataFrame, store: MaterializeFn = materialize
) -> DataFrame:
    """Return the candidates with all features.

    DataFrames reused by several branches of the plan are materialized first: the candidates with
    ``store``, and their much smaller totals as checkpoints.
    """
    pairs = store(pairs)
    users, items = _materialize_all(user_totals(pairs), item_totals(pairs, catalog))
    groups = _materialize_all(
        group_totals(items, "category"), group_totals(items, "brand")
    )
    return assemble(pairs, users, items, *groups)


def build_forecast_features(
    pairs: DataFrame,
    catalog: DataFrame,
    *passthrough_columns: str,
    store: MaterializeFn = materialize,
) -> DataFrame:
    """Return labelled candidates with all ``FORECAST_COLUMNS`` and any ``passthrough_columns``."""
    unused_columns = {f"{b}_first" for b in BEHAVIORS} - set(passthrough_columns)
    return select_forecast_columns(
        build_feature_table(pairs.drop(*unused_columns), catalog, store),
        *passthrough_columns,
    )


def build_forecast_table(
    events: DataFrame,
    catalog: DataFrame,
    days: Sequence[date],
    lookback: Lookback = Lookback(),
    rules: Cleaning = Cleaning(),
    store: MaterializeFn = materialize,
) -> DataFrame:
    """Build one labelled row with all ``FORECAST_COLUMNS`` per cleaned candidate of ``days``."""
    pairs = build_labelled_candidates(events, days, lookback, rules)
    return build_forecast_features(pairs, catalog, store=store)


def item_snapshots(
    events: DataFrame, days: Sequence[date], known_by_then: bool
) -> DataFrame:
    """Compute each item's counts and visitors in the window before each of ``days``.

    If ``known_by_then`` is true, each snapshot is point-in-time correct: it includes only rows
    received before that day began, matching what a job run that morning would have stored.
    """
    events_in_range = between(events, add_days(min(days), -CANDIDATE_DAYS), max(days))
    date_columns = event_day().alias("event_day"), col("received_at").cast(
        "date"
    ).alias("arrival")
    daily = events_in_range.groupBy(*PAIR_KEYS, *date_columns).agg(*counts(*BEHAVIORS))
    daily_as_of = explode_as_of_days(daily, days, range(1, CANDIDATE_DAYS + 1))
    if known_by_then:
        daily_as_of = daily_as_of.filter(col("arrival") < col("as_of"))
    pairs = daily_as_of.groupBy(*CANDIDATE).agg(*summed_counts(*BEHAVIORS))
    return pairs.groupBy("as_of", "item_id").agg(
        *summed_counts(*BEHAVIORS), rates.visitors()
    )


def _aggregate_totals(
    df: DataFrame, grain: str, source_columns: Sequence[str]
) -> DataFrame:
    sums = [
        F.sum(source).alias(name)
        for source, name in zip(source_columns, FEATURE_GROUPS[grain])
    ]
    valid_rows = df.filter(isnotnull("as_of") & isnotnull(f"{grain}_id"))
    return valid_rows.groupBy("as_of", f"{grain}_id").agg(*sums)


def _join_totals(df: DataFrame, totals: DataFrame, grain: str) -> DataFrame:
    """Join the totals for ``grain``, reusing their counts to detect hot keys."""
    event_count = total(col(name) for name in FEATURE_GROUPS[grain])
    return balanced_join(
        df, totals, ("as_of", f"{grain}_id"), census=totals, weight=event_count
    )


def _materialize_all(*tables: DataFrame) -> list[DataFrame]:
    return run_in_parallel(tables[0].sparkSession, materialize, tables)
