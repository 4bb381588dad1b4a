"""Cart conversions, substitute purchases and cart sizes over time.

These operators read only cart and purchase events and are unaffected by duplicate rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    struct,
    when,
)

from basketcast.domain import (
    BUY,
    CART,
    CART_CAP,
    CATEGORY_KEYS,
    ITEM_KEYS,
    PAIR_KEYS,
    USER_KEYS,
)
from basketcast.functions.aggregates import last_times
from basketcast.functions.clock import event_day, hours_interval
from basketcast.functions.scores import flag, is_cart_abandoned
from basketcast.operators.catalog import with_group
from basketcast.operators.events import EVENT_COLUMNS
from basketcast.operators.running import with_previous_values, with_running_sums
from basketcast.operators.skew import balanced_join
from basketcast.sources.workspace import materialize

CONVERSION_HOURS = 48


def cart_events(events: DataFrame) -> DataFrame:
    """Return deduplicated cart and purchase events."""
    return events.filter(CART.matches | BUY.matches).select(*EVENT_COLUMNS).distinct()


def label_cart_conversions(
    events: DataFrame, within_hours: int = CONVERSION_HOURS
) -> DataFrame:
    """Label each cart event with the pair's next purchase, if it occurs within ``within_hours``.

    In descending time order the next purchase is the last one seen, which avoids joining cart
    events to purchases.
    """
    descending_order = [desc("ts"), desc("behavior"), "event_id"]
    matched = with_previous_values(
        cart_events(events),
        PAIR_KEYS,
        descending_order,
        next_buy=when(BUY.matches, col("ts")),
    )
    is_converted = col("next_buy") <= col("ts") + hours_interval(within_hours)
    return matched.filter(CART.matches).select(
        "event_id",
        *PAIR_KEYS,
        col("ts").alias("cart_ts"),
        when(is_converted, col("next_buy")).alias("buy_ts"),
        flag(is_converted).alias("converted"),
    )


def replay_cart_days(
    events: DataFrame, initial_sizes: DataFrame, cap: int = CART_CAP
) -> DataFrame:
    """Compute cart size ``change``, ``peak`` and first time over ``cap`` per user and replayed day.

    ``events`` holds distinct cart and purchase events, each with ``since``, the first day to replay
    for its user. ``initial_sizes`` has each cart's ``size`` at the start of that day. An item is
    open when its latest event is a cart event, so each event changes the size by the item's new
    state minus its previous state. From earlier days, only the last state of each replayed item is
    therefore needed.
    """
    order_by = ["ts", "behavior"]
    is_replayed = event_day() >= col("since")
    last_prior_event = F.max(when(~is_replayed, struct(*order_by)))
    last_states = (
        events.groupBy(*PAIR_KEYS, "since")
        .agg(last_prior_event.alias("last"), bool_or(is_replayed).alias("used"))
        .filter(col("used") & isnotnull("last"))
        .select(*PAIR_KEYS, "since", "last.*")
    )
    is_open = flag(CART.matches)
    replay_events = events.filter(is_replayed).unionByName(last_states)
    states = with_previous_values(
        replay_events, PAIR_KEYS, order_by, was_open=is_open
    ).filter(is_replayed)
    deltas = states.groupBy("user_id", *order_by).agg(
        F.sum(is_open - coalesce("was_open", lit(0))).alias("step")
    )
    # The initial size is a delta with a null timestamp, so it sorts first.
    initial_deltas = initial_sizes.select("user_id", col("size").alias("step"))
    deltas = deltas.unionByName(initial_deltas, allowMissingColumns=True)
    sizes = with_running_sums(deltas, USER_KEYS, order_by, size=col("step")).filter(
        isnotnull("ts")
    )
    return sizes.groupBy("user_id", event_day().alias("event_day")).agg(
        F.sum("step").alias("change"),
        F.max("size").alias("peak"),
        F.min(when(col("size") > cap, col("ts"))).alias("over_ts"),
    )


def cart_sizes(cart_days: DataFrame) -> DataFrame:
    """Return current size, peak size and first time over the cap for each user with a cart."""
    sizes = cart_days.groupBy("user_id").agg(
        F.sum("change").alias("open_items"),
        F.max("peak").alias("peak_items"),
        F.min("over_ts").alias("first_over_ts"),
    )
    return sizes.filter(col("peak_items") > 0)


def cart_substitutes(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank the same-category items that were purchased next after each abandoned item.

    With a user's abandoned carts and purchases in a category in descending time order, the
    substitute is the last purchase seen, which avoids joining cart events to purchases.
    """
    carts_and_buys = materialize(cart_events(events))
    abandoned = (
        carts_and_buys.groupBy(*PAIR_KEYS)
        .agg(*last_times(CART, BUY))
        .filter(is_cart_abandoned())
    )
    last_cart_cols = lit(CART.code).alias("behavior"), CART.last.alias("ts")
    abandoned = materialize(abandoned.select(*PAIR_KEYS, *last_cart_cols))
    combined = carts_and_buys.filter(BUY.matches).unionByName(
        abandoned, allowMissingColumns=True
    )
    matched = with_previous_values(
        with_group(combined, catalog, CATEGORY_KEYS),
        USER_KEYS + CATEGORY_KEYS,
        [desc("ts"), desc("behavior"), desc("event_id"), "item_id"],
        substitute_id=when(BUY.matches, col("item_id")),
    )
    switch_counts = (
        matched.filter(CART.matches & isnotnull("substitute_id"))
        .groupBy("item_id", "substitute_id")
        .agg(count("*").alias("switchers"))
    )
    ranked = with_running_sums(
        switch_counts, ITEM_KEYS, [desc("switchers"), "substitute_id"], rank=lit(1)
    )
    abandon_counts = abandoned.groupBy("item_id").agg(count("*").alias("leavers"))
    return balanced_join(ranked, abandon_counts, ITEM_KEYS).select(
        *switch_counts.columns,
        "leavers",
        (col("switchers") / col("leavers")).alias("switch_share"),
        col("rank").cast("int").alias("substitute_rank"),
    )
