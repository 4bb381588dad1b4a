"""Track cart sizes in Spark's state store for users whose history is small enough to fit.

A late event can change any earlier cart size, so a user's state holds all their distinct cart and
purchase events. Once it exceeds the limit, the events are permanently evicted and the user is
flagged as heavy, so that the caller can run a distributed replay from stored events.

The per-group overhead of calling Python far exceeds the cost of replaying a typical cart, so users
are hashed into a fixed number of buckets. Each bucket is one group with one state row.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, timestamp_add, timestamp_diff, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from basketcast.domain import BUY

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each event takes 24 bytes of state, so this limits state to 48 kB per user.
HELD_MOMENTS = 2_000
# Changing the bucket count makes existing streaming checkpoints incompatible.
USER_BUCKETS = 2**14

# Sorting by these fields puts a cart event before a purchase with the same timestamp.
FIELDS = ["micros", "is_buy", "item_id"]
STATE_SCHEMA = "users array<bigint>, moments array<binary>, heavy array<boolean>, is_over array<boolean>"
REPORT = {
    "user_id": "bigint",
    "open_items": "bigint",
    "peak_items": "bigint",
    "first_over_ts": "bigint",
    "was_over": "boolean",
    "heavy": "boolean",
    "held_since": "bigint",
}

CartEvent = tuple[int, int, int]
# Per-user state: serialized events, the heavy flag, and whether the cart has exceeded the cap.
CartState = tuple[bytes, bool, bool]


def track_cart_state(
    events_df: DataFrame, cap: int, most_held: int = HELD_MOMENTS
) -> DataFrame:
    """Emit one row for each user in each micro-batch of a stream of cart and purchase events.

    Rows contain ``open_items``, ``peak_items``, ``first_over_ts`` and ``was_over``, which indicates
    whether the cart had exceeded ``cap`` before this batch. These are null for a ``heavy`` user,
    meaning one with more than ``most_held`` events. In the batch that first flags a user as heavy,
    ``held_since`` is the timestamp of the earliest event evicted from the state, if any.
    """
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    encoded_df = events_df.select(
        "user_id",
        timestamp_diff("MICROSECOND", epoch, "ts").alias("micros"),
        BUY.matches.cast("long").alias("is_buy"),
        "item_id",
    )
    schema = f"{encoded_df.schema.toDDL()}, overflow boolean"
    limited_df = encoded_df.mapInPandas(
        partial(_limit_rows_per_user, most_held), schema
    )
    bucket = pmod(xxhash64("user_id"), lit(USER_BUCKETS))
    grouped = limited_df.withColumn("bucket", bucket).groupBy("bucket")

    def process_bucket(_: tuple, frames: Iterable[pd.DataFrame], state: GroupState):
        reports = _update_bucket_state(state, frames, cap, most_held)
        rows = [list(map(report.get, REPORT)) for report in reports]
        yield pd.DataFrame(rows, columns=list(REPORT), dtype=object)

    schema = ", ".join(f"{name} {dtype}" for name, dtype in REPORT.items())
    reports_df = grouped.applyInPandasWithState(
        process_bucket, schema, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    ts_columns = ("first_over_ts", "held_since")
    return reports_df.withColumns(
        {c: timestamp_add("MICROSECOND", c, epoch) for c in ts_columns}
    )


def replay_cart_events(events: Iterable[CartEvent], cap: int) -> dict[str, int | None]:
    """Return the final cart size, the peak size and the time the cart first exceeded ``cap``."""
    cart, peak_items, first_over_ts = set(), 0, None
    for micros, is_buy, item_id in sorted(events):
        if is_buy:
            cart.discard(item_id)
        else:
            cart.add(item_id)
        peak_items = max(peak_items, len(cart))
        if first_over_ts is None and peak_items > cap:
            first_over_ts = micros
    return {
        "open_items": len(cart),
        "peak_items": peak_items,
        "first_over_ts": first_over_ts,
    }


def _limit_rows_per_user(
    most_held: int, frames: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Keep up to ``most_held`` rows per user in a task, plus one ``overflow`` row if more exist."""
    row_counts = Counter()
    for frame in frames:
        row_index = (
            frame["user_id"].map(row_counts) + frame.groupby("user_id").cumcount()
        )
        row_counts.update(frame["user_id"].value_counts().to_dict())
        yield frame.assign(overflow=row_index == most_held)[row_index <= most_held]


def _update_bucket_state(
    state: GroupState, frames: Iterable[pd.DataFrame], cap: int, most_held: int
) -> list[dict]:
    """Merge new events into a bucket's state and return a report for each user in the batch."""
    events_by_user = defaultdict(set)
    overflow_users = set()
    for frame in frames:
        columns = (frame[name].tolist() for name in ("user_id", "overflow", *FIELDS))
        for user_id, overflow, *event in zip(*columns):
            if overflow:
                overflow_users.add(user_id)
            if len(events_by_user[user_id]) <= most_held:
                events_by_user[user_id].add(tuple(event))

    user_states = (
        {user_id: user_state for user_id, *user_state in zip(*state.get)}
        if state.exists
        else {}
    )
    reports = []
    for user_id, events in events_by_user.items():
        max_events = 0 if user_id in overflow_users else most_held
        user_states[user_id], report = _update_user_state(
            user_states.get(user_id, (b"", False, False)), events, cap, max_events
        )
        reports.append({"user_id": user_id, **report})
    state.update((list(user_states), *map(list, zip(*user_states.values()))))
    return reports


def _update_user_state(
    state: CartState, new_events: set[CartEvent], cap: int, max_events: int
) -> tuple[CartState, dict]:
    """Merge new events into a user's state and return the updated state and report fields."""
    serialized, is_heavy, was_over = state
    if is_heavy:
        return state, {"heavy": True}
    stored_events = (
        np.frombuffer(serialized, np.int64).reshape(-1, len(FIELDS)).tolist()
    )
    events = new_events.union(map(tuple, stored_events))
    if len(events) > max_events:
        return (b"", True, False), {
            "heavy": True,
            "held_since": min(stored_events)[0] if stored_events else None,
        }
    cart_stats = replay_cart_events(events, cap)
    is_over = cart_stats["first_over_ts"] is not None
    serialized = np.array(sorted(events), np.int64).tobytes()
    return (serialized, False, is_over), {
        **cart_stats,
        "was_over": was_over,
        "heavy": False,
    }
