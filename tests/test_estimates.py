"""Tests that approximate aggregates stay within their error bounds."""

from datetime import date

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from basketcast.plans import estimates
from basketcast.plans.sql import with_event_views
from tests.compare import assert_same_rows, index_by_key, run_sql

EXACT_REACH_SQL = with_event_views("""
    SELECT grain, grain_id, period_days, count(*) AS event_count,
           count(DISTINCT user_id) AS visitors,
           count(DISTINCT user_id) FILTER (behavior = 4) AS buyers
    FROM (SELECT *, 'category' AS grain, category_id AS grain_id FROM history
          UNION ALL SELECT *, 'brand', brand_id FROM history)
    JOIN periods ON age <= period_days WHERE grain_id IS NOT NULL GROUP BY ALL""")


@pytest.fixture(params=["medium_shop", "messy_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def events(shop):
    return run_sql(
        shop, with_event_views("SELECT user_id, item_id, behavior FROM history")
    ).to_pandas()


def test_approx_reach_is_close_to_exact_distinct_counts(spark, shop):
    exact = run_sql(shop, EXACT_REACH_SQL).to_pandas()
    estimated = estimates.approx_audience_reach(spark, shop).toArrow().to_pandas()
    joined = exact.merge(
        estimated, on=list(exact.columns[:4]), suffixes=("", "_estimate")
    )
    assert len(joined) == len(exact) == len(estimated)
    for metric in ("visitors", "buyers"):
        error = (joined[f"{metric}_estimate"] - joined[metric]).abs()
        assert (error <= 0.05 * joined[metric]).all()


def test_incremental_refresh_matches_full_recompute(spark, messy_shop, tmp_path):
    estimates.approx_audience_reach(
        spark, messy_shop, date(2023, 11, 30), output_dir=str(tmp_path)
    )
    refreshed_df = estimates.approx_audience_reach(
        spark, messy_shop, refresh_days=1, output_dir=str(tmp_path)
    )
    assert_same_rows(refreshed_df, run_sql(messy_shop, EXACT_REACH_SQL))


def test_reach_fails_on_missing_daily_partitions(spark, messy_shop):
    with pytest.raises(AnalysisException, match="event_day=2023-11"):
        estimates.approx_audience_reach(spark, messy_shop, refresh_days=1)


def test_quantiles_are_within_rank_error_bound(spark, shop, events):
    populations = {
        "user_events": events.groupby("user_id").size(),
        "user_clicks": (events.behavior == 1).groupby(events.user_id).sum(),
        "item_buys": events[events.behavior == 4].groupby("item_id").size(),
        "pair_events": events.groupby(["user_id", "item_id"]).size(),
    }
    rows = index_by_key(
        estimates.approx_activity_quantiles(spark, shop), "metric", "per_mille"
    )
    assert len(rows) == (28 if len(events) else 0)
    for (metric, per_mille), row in rows.items():
        values = populations[metric].to_numpy()
        assert row.population == len(values) and row.estimate in values
        assert 1000 * np.sum(values <= row.estimate) >= (per_mille - 1) * len(values)
        assert 1000 * np.sum(values < row.estimate) <= (per_mille + 1) * len(values)


def test_finds_all_heavy_hitters_with_exact_counts(spark, shop, events):
    clicks = events[events.behavior == 1]
    expected = {
        (grain, key, count, len(clicks))
        for grain in ("user", "item")
        for key, count in clicks[f"{grain}_id"].value_counts().items()
        if 500 * count >= len(clicks)
    }
    assert set(estimates.approx_heavy_clickers(spark, shop).collect()) == expected
