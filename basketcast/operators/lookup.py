"""Look up features for arbitrary user-item pairs in bucketed tables.

The requested pairs may be skewed towards one user or item, so they are never joined directly to the
stored tables. Their distinct user and item keys are semi-joined to the bucketed tables instead, and
only the matching stored rows are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr, lit

from basketcast.domain import BEHAVIORS, ITEM_KEYS, PAIR_KEYS, USER_KEYS
from basketcast.operators.skew import balanced_join
from basketcast.sources.workspace import materialize

KNOWN_FLAG_COLUMNS = [f"{grain}_known" for grain in ("pair", "user", "item")]
PAIR_COUNT_COLUMNS = [
    f"{b}_{statistic}" for statistic in ("count", "decayed") for b in BEHAVIORS
]
PAIR_RECENCY_COLUMNS = [f"{b}_last_days" for b in BEHAVIORS]
TOTAL_COLUMNS = [f"{grain}_{b}" for grain in ("user", "item") for b in BEHAVIORS]


def lookup_features(
    requested: DataFrame, pairs: DataFrame, users: DataFrame, items: DataFrame
) -> DataFrame:
    """Return one row of stored features for each distinct ``requested`` pair with non-null keys.

    ``X_known`` indicates whether the pair, user or item has a stored row. If not, its counts are 0
    and its other features are null.
    """
    key_columns = [col(key).cast("long") for key in PAIR_KEYS]
    lookup_keys = materialize(requested.select(*key_columns).dropna().distinct())
    table = lookup_keys.join(
        prefilter_pairs(pairs, lookup_keys), list(PAIR_KEYS), "left"
    )
    for stored, keys, ratio_column in (
        (users, USER_KEYS, "clicks_per_hour"),
        (items, ITEM_KEYS, "buyer_ratio"),
    ):
        grain = keys[0].removesuffix("_id")
        matched = stored.join(
            lookup_keys.select(*keys).distinct(), list(keys), "left_semi"
        ).select(
            *keys,
            lit(1).alias(f"{grain}_known"),
            *(b.count.alias(f"{grain}_{b}") for b in BEHAVIORS),
            ratio_column,
        )
        table = balanced_join(table, materialize(matched), keys, census=lookup_keys)
    features = [
        *PAIR_COUNT_COLUMNS,
        *PAIR_RECENCY_COLUMNS,
        *TOTAL_COLUMNS,
        "clicks_per_hour",
        "buyer_ratio",
    ]
    return table.select(*PAIR_KEYS, *KNOWN_FLAG_COLUMNS, *features).fillna(
        0, KNOWN_FLAG_COLUMNS + PAIR_COUNT_COLUMNS + TOTAL_COLUMNS
    )


def prefilter_pairs(pairs: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return the stored pairs in ``lookup_keys``, plus some false positives for the same users.

    Joining on both IDs would shuffle the whole table, which is bucketed by user only. Instead, a
    64-bit mask of each user's item hashes acts as a Bloom filter that rejects most other pairs.
    """
    item_bit = expr("shiftleft(1L, hash(item_id) & 63)")
    masks = lookup_keys.groupBy(col("user_id").alias("asker")).agg(
        bit_or(item_bit).alias("mask")
    )
    might_match = (col("user_id") == col("asker")) & (
        col("mask").bitwiseAND(item_bit) != 0
    )
    matched = pairs.join(masks, might_match, "left_semi")
    return matched.select(
        *PAIR_KEYS,
        lit(1).alias("pair_known"),
        *PAIR_COUNT_COLUMNS,
        *PAIR_RECENCY_COLUMNS,
    )
