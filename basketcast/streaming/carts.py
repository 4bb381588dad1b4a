"""Streaming jobs for cart conversion and cart size.

Both depend on event order, and a late event can change any earlier result. Keeping every history
in streaming state would put all of a heavy user's events in one task. Instead, each micro-batch
appends its cart and purchase events to a persisted journal, from which the affected keys can be
recomputed. Conversion reads back only the days it needs, and cart size only the heavy users.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, lit, unix_date

from basketcast.domain import BUY, CART, CART_CAP, PAIR_KEYS, USER_KEYS, Keys
from basketcast.functions.clock import event_day
from basketcast.operators import carts
from basketcast.operators.skew import balanced_join
from basketcast.plans.sql import with_event_views
from basketcast.sources.batches import BATCH, newest, read_batches, write_batch
from basketcast.sources.day_tables import rebalance_for_write
from basketcast.sources.files import child, list_dir
from basketcast.sources.incremental import build_key_range_filter, create_sorted_writer
from basketcast.sources.workspace import materialize, resolve_output_dir
from basketcast.streaming.cart_state import HELD_MOMENTS, track_cart_state
from basketcast.streaming.runner import Pace, run, stream_events

MOMENT = (*PAIR_KEYS, "ts", "behavior")
USER_DAY = (*USER_KEYS, "event_day")
SIZE = (*USER_KEYS, "open_items", "peak_items", "first_over_ts")
MOMENT_SCHEMA = "user_id bigint, item_id bigint, ts timestamp_ntz, behavior int"
DAY_SCHEMA = (
    "user_id bigint, event_day date, change bigint, peak bigint, over_ts timestamp_ntz"
)
OUTCOME_SCHEMA = """event_id bigint, user_id bigint, item_id bigint,
    cart_ts timestamp_ntz, buy_ts timestamp_ntz, converted int"""
SIZE_SCHEMA = (
    "user_id bigint, open_items bigint, peak_items bigint, first_over_ts timestamp_ntz"
)


def stream_cart_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Match each cart event to the next purchase within two days and write ``cart_outcomes``."""
    output_path = resolve_output_dir(spark, output_dir)
    journal_path = child(output_path, "cart_events_by_day")
    outcomes_path = child(output_path, "cart_outcomes")
    window_days = math.ceil(carts.CONVERSION_HOURS / 24)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = materialize(
            carts.cart_events(batch_df).withColumn("day", unix_date(event_day()))
        )
        # Safe to collect: there is at most one row per calendar day.
        batch_days = [row.day for row in new_events.select("day").distinct().collect()]
        if not batch_days:
            return
        # A new purchase can convert cart events up to `window_days` earlier, and a cart event needs
        # the purchases up to `window_days` later.
        affected_days = {
            day - offset for day in batch_days for offset in range(window_days + 1)
        }
        required_partitions = {
            f"day={day + offset}"
            for day in affected_days
            for offset in range(window_days + 1)
        }
        events = new_events
        if partition_paths := [
            child(journal_path, name)
            for name in required_partitions & set(list_dir(spark, journal_path))
        ]:
            stored_events = (
                spark.read.schema(new_events.schema)
                .option("basePath", journal_path)
                .parquet(*partition_paths)
            )
            stored_events = stored_events.filter(
                build_key_range_filter(new_events, "user_id")
            )
            affected_pairs = new_events.select(*PAIR_KEYS).distinct()
            events = new_events.unionByName(
                balanced_join(stored_events, affected_pairs, PAIR_KEYS, "left_semi")
            )
        outcomes = carts.label_cart_conversions(materialize(events))
        cart_day = unix_date(col("cart_ts").cast("date"))
        write_batch(
            outcomes.filter(cart_day.isin(affected_days)), outcomes_path, batch_id
        )

        # A replayed batch appends its events again, which is safe because duplicates count once.
        writer = create_sorted_writer(
            rebalance_for_write(new_events, "day"), ["day", *PAIR_KEYS]
        )
        writer.partitionBy("day").parquet(journal_path, mode="append")

    run(
        stream_events(spark, data_dir, pace),
        process_batch,
        output_path,
        "cart_outcomes",
        pace,
    )
    return newest(read_batches(spark, outcomes_path, OUTCOME_SCHEMA), ("event_id",))


STREAM_CART_OUTCOMES_SQL = with_event_views("""
    SELECT c.event_id, c.user_id, c.item_id, c.ts AS cart_ts, min(b.ts) AS buy_ts,
           (buy_ts IS NOT NULL)::INT AS converted
    FROM actions c LEFT JOIN actions b
      ON b.behavior = 4 AND b.user_id = c.user_id AND b.item_id = c.item_id
     AND b.ts BETWEEN c.ts AND c.ts + INTERVAL 48 HOUR
    WHERE c.behavior = 3 GROUP BY c.event_id, c.user_id, c.item_id, c.ts""")


def stream_cart_watch(
    spark: SparkSession,
    data_dir: str,
    cap: int = CART_CAP,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    most_held: int = HELD_MOMENTS,
) -> DataFrame:
    """Maintain each user's cart size in ``cart_sizes`` and users over the cap in ``cart_alerts``.

    Users with up to ``most_held`` cart and purchase events are computed from Spark's state store
    without reading any stored table. Heavier users are replayed from the journal, with the same
    result. An alert is retracted if a late purchase shows that the cart never exceeded the cap.
    """
    output_path = resolve_output_dir(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables = _CartWatchTables(spark, output_path, batch_id)
        materialized_df = materialize(batch_df)
        new_events = materialized_df.filter(isnotnull("ts")).select(*MOMENT).distinct()
        new_events = tables.write("cart_moments", new_events, MOMENT)
        current_sizes = materialized_df.filter(col("peak_items") > 0).select(
            *SIZE, "was_over"
        )
        heavy_users = materialized_df.filter("heavy").select("user_id", "held_since")
        if not heavy_users.isEmpty():
            current_sizes = current_sizes.unionByName(
                _replay_heavy_users(tables, new_events, heavy_users, cap)
            )
        tables.write("cart_sizes", current_sizes.select(*SIZE), USER_KEYS)
        alerts = current_sizes.filter(isnotnull("first_over_ts") | col("was_over"))
        tables.write("cart_alerts", alerts.select(*SIZE), USER_KEYS)

    events = (
        stream_events(spark, data_dir, pace)
        .filter(CART.matches | BUY.matches)
        .select(*MOMENT)
    )
    events_and_state = events.unionByName(
        track_cart_state(events, cap, most_held), allowMissingColumns=True
    )
    run(events_and_state, process_batch, output_path, "cart_watch", pace)
    return newest(
        read_batches(spark, child(output_path, "cart_sizes"), SIZE_SCHEMA), USER_KEYS
    )


STREAM_CART_WATCH_SQL = with_event_views("""
    WITH steps AS (
        SELECT *, (behavior = 3)::INT - lag((behavior = 3)::INT, 1, 0) OVER (
                   PARTITION BY user_id, item_id ORDER BY ts, behavior, event_id) AS step
        FROM (SELECT DISTINCT * FROM actions WHERE behavior >= 3)),
    sizes AS (
        SELECT *, sum(step) OVER (PARTITION BY user_id ORDER BY ts, behavior, event_id) AS size
        FROM steps)
    SELECT user_id, sum(step)::BIGINT AS open_items, max(size)::BIGINT AS peak_items,
           min(ts) FILTER (size > 50) AS first_over_ts
    FROM sizes GROUP BY user_id HAVING bool_or(behavior = 3)""")


def current_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the active alerts that ``stream_cart_watch`` wrote to ``output_dir``, one per user."""
    alerts = newest(
        read_batches(spark, child(output_dir, "cart_alerts"), SIZE_SCHEMA), USER_KEYS
    )
    return alerts.filter(isnotnull("first_over_ts"))


@dataclass(frozen=True)
class _CartWatchTables:
    """Reads and writes the ``stream_cart_watch`` tables for the micro-batch with ID ``number``."""

    spark: SparkSession
    folder: str
    number: int

    def write(self, table: str, df: DataFrame, keys: Keys) -> DataFrame:
        """Write this batch's rows sorted by ``keys`` and return the stored rows."""
        path = child(self.folder, table)
        return write_batch(df.repartitionByRange(*keys), path, self.number, keys)

    def earlier(self, table: str, schema: str) -> DataFrame:
        """Read the rows written by previous batches."""
        df = read_batches(self.spark, child(self.folder, table), schema)
        return df.filter(col(BATCH) < self.number)


def _replay_heavy_users(
    tables: _CartWatchTables, new_events: DataFrame, heavy: DataFrame, cap: int
) -> DataFrame:
    """Recompute the ``heavy`` users' cart sizes, with ``was_over`` marking any previous alert.

    Each cart is replayed from the day of its earliest new event; earlier days are read from
    ``cart_days``. A user just evicted from the state store has no rows there and is fully replayed.
    """
    replay_start_day = F.min(least("ts", "held_since")).cast("date").alias("since")
    affected_users = (
        balanced_join(new_events, heavy, USER_KEYS, "inner")
        .groupBy("user_id")
        .agg(replay_start_day)
    )
    affected_users, user_range_filter = materialize(
        affected_users
    ), build_key_range_filter(heavy, "user_id")

    def join_affected_users(df: DataFrame) -> DataFrame:
        return balanced_join(
            df.filter(user_range_filter), affected_users, USER_KEYS, "inner"
        )

    stored_events = tables.earlier("cart_moments", MOMENT_SCHEMA).drop(BATCH)
    events = join_affected_users(stored_events.unionByName(new_events))
    stored_days = join_affected_users(tables.earlier("cart_days", DAY_SCHEMA))
    unchanged_days = materialize(
        newest(stored_days.filter(col("event_day") < col("since")), USER_DAY)
    )
    initial_sizes = unchanged_days.groupBy("user_id").agg(F.sum("change").alias("size"))
    replayed_days = carts.replay_cart_days(
        materialize(events.distinct()), initial_sizes, cap
    )
    all_days = tables.write("cart_days", replayed_days, USER_DAY).unionByName(
        unchanged_days.drop("since")
    )

    alerted_users = tables.earlier("cart_alerts", SIZE_SCHEMA).filter(user_range_filter)
    alerted_users = alerted_users.select(
        "user_id", lit(True).alias("was_over")
    ).distinct()
    return materialize(
        carts.cart_sizes(all_days).join(alerted_users, "user_id", "left")
    )
