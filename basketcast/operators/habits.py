"""User retention and repurchase cycle metrics.

Data is first aggregated to one row per day or per gap length, so no window partition has more rows
than there are calendar days, however skewed a user or item is.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from basketcast.domain import (
    BEHAVIORS,
    BUY,
    CATEGORY_KEYS,
    ITEM_KEYS,
    PAIR_KEYS,
    USER_KEYS,
    Keys,
)
from basketcast.functions import rates
from basketcast.functions.aggregates import summed_counts
from basketcast.functions.clock import event_day
from basketcast.operators.activity import daily_counts
from basketcast.operators.catalog import with_group
from basketcast.operators.skew import balanced_join
from basketcast.sources.workspace import materialize

DAYS_PER_WEEK = 7


def daily_trend(events: DataFrame) -> DataFrame:
    """Compute daily event counts and exact counts of buyers and total, new and returning visitors."""
    user_window = Window.partitionBy("user_id").orderBy("event_day")
    prior_days_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    next_visit = lead("event_day").over(user_window)
    visits = daily_counts(events, USER_KEYS).withColumns(
        {
            "away": datediff("event_day", lag("event_day").over(user_window)),
            "first_buy": (BUY.count > 0)
            & (count_if(BUY.count > 0).over(prior_days_window) == 0),
            # A visit counts towards rolling 7-day visitors only until the user's next visit.
            "reach": least(datediff(next_visit, "event_day"), lit(DAYS_PER_WEEK)),
        }
    )
    daily_metrics = materialize(
        visits.groupBy("event_day").agg(
            *summed_counts(*BEHAVIORS),
            rates.visitors(),
            rates.buyer_count(),
            count_if(isnull("away")).alias("new_visitors"),
            count_if(col("away") == 1).alias("returning_visitors"),
            count_if("first_buy").alias("first_buyers"),
            count_if(col("first_buy") & isnotnull("away")).alias("won_lookers"),
            array(
                *(count_if(col("reach") > offset) for offset in range(DAYS_PER_WEEK))
            ).alias("lasting"),
        )
    )
    rolling_visitors = (
        daily_metrics.select("event_day", posexplode("lasting"))
        .groupBy(date_add("event_day", col("pos")).alias("event_day"))
        .agg(F.sum("col").alias(f"visitors_{DAYS_PER_WEEK}d"))
    )
    return daily_metrics.drop("lasting").join(rolling_visitors, "event_day")


def estimate_repurchase_dates(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the repurchase cycle and next purchase date of each purchased pair.

    The cycle is the median gap between the pair's purchase dates. It falls back to the median over
    all repeat buyers of the item, and then to the median for the item's category.
    """
    purchase_dates = (
        events.filter(BUY.matches)
        .select(*PAIR_KEYS, event_day().alias("day"))
        .distinct()
    )
    gap = datediff(
        "day", lag("day").over(Window.partitionBy(*PAIR_KEYS).orderBy("day"))
    )
    gaps = with_group(
        materialize(purchase_dates.withColumn("gap", gap)),
        catalog,
        CATEGORY_KEYS,
        how="left",
    )
    gaps = materialize(gaps)
    pairs = gaps.groupBy(*PAIR_KEYS, *CATEGORY_KEYS).agg(
        count("*").alias("buy_dates"), F.max("day").alias("last_buy_day")
    )

    estimates = []
    for grain, keys in {
        "pair": PAIR_KEYS,
        "item": ITEM_KEYS,
        "category": CATEGORY_KEYS,
    }.items():
        medians = _median_gaps(gaps, keys).toDF(
            *keys, f"{grain}_gaps", f"{grain}_cycle"
        )
        pairs = balanced_join(pairs, materialize(medians), keys, census=gaps)
        cycle_stats = struct(lit(grain), f"{grain}_gaps", f"{grain}_cycle")
        estimates.append(when(isnotnull(f"{grain}_gaps"), cycle_stats))
    estimates.append(struct(lit("none"), lit(0), lit(None)))

    cycle_schema = "struct<basis: string, gap_count: bigint, cycle_days: bigint>"
    with_cycle = pairs.withColumn(
        "cycle", coalesce(*(estimate.cast(cycle_schema) for estimate in estimates))
    )
    due_day = date_add("last_buy_day", col("cycle.cycle_days").cast("int")).alias(
        "due_day"
    )
    return with_cycle.select(
        *PAIR_KEYS, "buy_dates", "last_buy_day", "cycle.*", due_day
    )


def _median_gaps(gaps: DataFrame, keys: Keys) -> DataFrame:
    """Compute the gap count and exact lower median gap per key from a histogram."""
    histogram = gaps.dropna(subset=[*keys, "gap"]).groupBy(*keys, "gap").count()
    key_window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "all": F.sum("count").over(key_window),
            "so_far": F.sum("count").over(key_window.orderBy("gap")),
        }
    )
    return (
        cumulative.filter("2 * so_far >= `all`")
        .groupBy(*keys)
        .agg(F.max("all"), F.min("gap"))
    )
