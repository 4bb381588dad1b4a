"""Property tests for any log: no future data leakage, exact score ties, and consistent totals."""

import inspect
from datetime import date, datetime
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketcast.jobs import discover_jobs, get_reference_sql
from basketcast.plans import affinity, audience, items, pairs, users
from tests.compare import assert_same_rows, index_by_key, run_sql, run_concurrently
from tests.shops import log_rows, messy_tables, write_shop

EARLIER_DAY = date(2023, 11, 27)
FEATURE_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if inspect.getmodule(job) in (users, pairs, affinity, items, audience)
}


@pytest.fixture(scope="module")
def moved_shop(tmp_path_factory):
    """The messy shop cut off at EARLIER_DAY, shifted so the cutoff is the default as-of date."""
    tables = messy_tables()
    offset = date(2023, 12, 1) - EARLIER_DAY
    cutoff = datetime.combine(EARLIER_DAY, datetime.min.time())
    tables["behavior_log"] = [
        (*ids, ts + offset, received_at)
        for *ids, ts, received_at in tables["behavior_log"]
        if ts is not None and ts < cutoff
    ]
    return write_shop(tmp_path_factory.mktemp("moved"), **tables)


@pytest.fixture(scope="module")
def earlier_features(spark, messy_shop):
    def run_job(job):
        return job(spark, messy_shop, as_of=EARLIER_DAY).toArrow()

    return run_concurrently(
        {name: partial(run_job, job) for name, job in FEATURE_JOBS.items()}
    )


@pytest.mark.parametrize("name", FEATURE_JOBS)
def test_features_are_point_in_time_correct(earlier_features, moved_shop, name):
    actual = earlier_features[name].result()
    expected = run_sql(moved_shop, get_reference_sql(FEATURE_JOBS[name]))
    non_temporal_cols = [
        field.name for field in actual.schema if not pa.types.is_temporal(field.type)
    ]
    assert_same_rows(
        actual.select(non_temporal_cols), expected.select(non_temporal_cols)
    )


def test_equal_decimal_scores_tie(spark, tmp_path):
    # In double precision, 0.1 * 14 is greater than 0.1 * 4 + 1.
    noon = "2023-11-20 12:00"
    log = log_rows(
        *[(1, 5, 1, noon)] * 4,
        (1, 5, 2, noon),
        *[(1, 6, 1, noon)] * 14,
        *[(1, item, 4, noon) for item in (5, 6, 7, 8)],
        (1, 7, 1, noon),
    )
    catalog = [(5, "a", None), (6, "b", None), (7, "c", None), (8, "d", None)]
    shop = write_shop(tmp_path, behavior_log=log, item_catalog=catalog)

    ranked = index_by_key(pairs.top_liked_items(spark, shop), "item_rank")
    assert [ranked[rank].item_id for rank in (1, 2, 3)] == [5, 6, 7]
    assert ranked[1].like_score == ranked[2].like_score

    for top_k, expected in [
        (1, {5, 6}),
        (2, {5, 6}),
        (3, {5, 6, 7}),
        (9, {5, 6, 7, 8}),
    ]:
        flags = pairs.pair_in_preferred_category(spark, shop, top_k=top_k).collect()
        assert {row.item_id for row in flags if row.in_preferred} == expected


def test_window_counts_are_consistent_across_grains(spark, messy_shop):
    def sum_clicks(df, column="click_count"):
        return df.agg(F.sum(column)).first()[0]

    clicks_7d = sum_clicks(pairs.pair_behavior_counts(spark, messy_shop, days=7))
    assert 0 < clicks_7d < sum_clicks(pairs.pair_behavior_counts(spark, messy_shop))
    assert (
        sum_clicks(users.user_behavior_counts(spark, messy_shop, days=7)) == clicks_7d
    )
    assert sum_clicks(items.item_daily_counts(spark, messy_shop, days=7)) == clicks_7d
    multi_window_df = users.user_multi_window_features(spark, messy_shop)
    assert sum_clicks(multi_window_df, "click_count_7d") == clicks_7d
