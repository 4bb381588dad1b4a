"""Prefiltering to avoid shuffling large rows in a join where few of them match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from basketcast.domain import Keys

MAX_FILTER_KEYS = 2**19


def prefilter(df: DataFrame, keys_df: DataFrame, join_keys: Keys) -> DataFrame:
    """Drop rows of ``df`` that cannot match ``keys_df`` in a later join, without a shuffle.

    Uses a broadcast semi-join on key hashes if ``keys_df`` has at most ``MAX_FILTER_KEYS`` rows.
    Otherwise, returns ``df`` unchanged and leaves the filtering to the join. ``keys_df`` is counted
    first, so it should be materialized.
    """
    if keys_df.count() > MAX_FILTER_KEYS:
        return df
    key_hashes = keys_df.select(xxhash64(*join_keys).alias("_used"))
    return df.join(
        broadcast(key_hashes), xxhash64(*join_keys) == col("_used"), "left_semi"
    )
