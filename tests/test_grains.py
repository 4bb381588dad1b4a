"""Tests that features are consistent across grains and time windows."""

import pytest

from basketcast.domain import (
    AS_OF,
    BEHAVIORS,
    CATEGORY_KEYS,
    ITEM_KEYS,
    PAIR_KEYS,
    USER_KEYS,
)
from basketcast.functions import rates
from basketcast.jobs import get_reference_sql
from basketcast.operators import activity
from basketcast.operators.windows import compute_over_windows
from basketcast.plans import audience, custom, pairs, users
from basketcast.plans.reading import read_events
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize("group", [CATEGORY_KEYS, ITEM_KEYS], ids=["category", "item"])
@pytest.mark.parametrize(
    "job",
    [
        audience.bounce_rate,
        audience.repeat_customer_rate,
        audience.old_customer_rate,
        audience.non_first_visit_order_rate,
    ],
    ids=lambda job: job.__name__,
)
def test_audience_rates_match_reference_at_other_grains(spark, messy_shop, job, group):
    expected = run_sql(messy_shop, get_reference_sql(job).replace("brand_id", group[0]))
    assert_same_rows(job(spark, messy_shop, group=group), expected)


@pytest.mark.parametrize("feature", custom.FEATURES)
def test_multi_window_features_match_single_window(
    spark, messy_shop, tmp_path, feature
):
    options = {"feature": feature, "grain": USER_KEYS + CATEGORY_KEYS}
    single_df = custom.write_feature_table(
        spark, messy_shop, days=9, output_dir=tmp_path, **options
    )
    assert (tmp_path / f"user_category_{feature}_9d" / "as_of=2023-12-01").is_dir()

    multi_df = custom.multi_window_features(
        spark, messy_shop, windows=[2, 9], **options
    )
    longest_df = multi_df.select(
        [name for name in multi_df.columns if not name.endswith("_2d")]
    )
    assert_same_rows(longest_df.toDF(*single_df.columns), single_df)


SINGLE_WINDOW_JOBS = {
    "decayed_counts": lambda events, keys: activity.decayed_counts(events, keys, AS_OF),
    "hourly_rates": lambda events, keys: activity.hourly_rates(
        events, keys, *BEHAVIORS
    ),
    "mean_gaps": lambda events, keys: activity.mean_gaps(events, keys, *BEHAVIORS),
    "recency": lambda events, keys: activity.recency(events, keys, AS_OF),
    "cart_conversion": lambda events, keys: activity.aggregate_pair_metrics(
        events, keys, *rates.cart_conversion_metrics("pairs")
    ),
}


@pytest.mark.parametrize("feature", SINGLE_WINDOW_JOBS)
def test_conditional_aggregates_match_replicating_events_per_window(
    spark, messy_shop, feature
):
    events = read_events(spark, messy_shop)
    expected = compute_over_windows(
        events, AS_OF, SINGLE_WINDOW_JOBS[feature], USER_KEYS, [2, 9]
    )
    actual = custom.multi_window_features(
        spark, messy_shop, AS_OF, feature, USER_KEYS, [2, 9]
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "job, grain",
    [
        (users.user_direct_purchases, USER_KEYS),
        (pairs.pair_actions_before_first_purchase, PAIR_KEYS),
        (pairs.pair_clicks_after_purchase, PAIR_KEYS),
        (pairs.pair_cart_patterns, PAIR_KEYS),
    ],
)
def test_sequence_features_use_only_events_within_each_window(
    large_scale, messy_shop, job, grain
):
    feature = job.__name__.partition("_")[2]
    windows = [1, 4, 30]
    multi_df = custom.multi_window_features(
        large_scale, messy_shop, AS_OF, feature, grain, windows
    )
    rows_by_key = {
        tuple(row[key] for key in grain): row for row in multi_df.toArrow().to_pylist()
    }
    for days in windows:
        expected = run_sql(
            messy_shop,
            get_reference_sql(job).replace("age >= 1", f"age BETWEEN 1 AND {days}"),
        )
        feature_cols = set(expected.schema.names) - {*grain, "first_buy"}
        assert len(expected) > 10
        for row in expected.to_pylist():
            actual = rows_by_key[tuple(row[key] for key in grain)]
            assert [actual[f"{name}_{days}d"] for name in feature_cols] == [
                row[name] for name in feature_cols
            ]
