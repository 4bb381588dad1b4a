"""Operator tests against hand-computed features for an 18-event behavior log."""

from datetime import date

import pytest

from basketcast.domain import AS_OF, PAIR_KEYS, Cleaning
from basketcast.operators import (
    activity,
    affinity,
    audits,
    cleaning,
    cohorts,
    pairs,
)
from basketcast.operators.events import filter_history
from basketcast.plans.reading import read_catalog, read_events
from tests.compare import index_by_key
from tests.shops import log_rows, write_shop

LOG = log_rows(
    (1, 10, 1, "2023-11-23 10:00"),
    (1, 10, 1, "2023-11-23 10:00"),
    (1, 10, 2, "2023-11-24 09:00"),
    # On a timestamp tie, the cart event sorts before the purchase despite its higher event ID.
    (1, 10, 4, "2023-11-25 20:00"),
    (1, 10, 3, "2023-11-25 20:00"),
    (1, 10, 1, "2023-11-28 08:00"),
    (1, 10, 4, "2023-11-29 20:00"),
    (1, 10, 3, "2023-11-30 07:00"),
    (1, 11, 1, "2023-11-30 11:00"),
    (1, 11, 4, "2023-11-30 12:00"),
    (2, 10, 3, "2023-11-26 10:00"),
    (2, 11, 4, "2023-11-27 10:00"),
    (2, 20, 1, "2023-11-30 23:00"),
    # Boundary cases: the start of the two-day window and the start of the prediction day.
    (3, 20, 1, "2023-11-29 00:00"),
    (3, 20, 4, "2023-12-01 00:00"),
    (1, 10, 4, "2023-12-01 09:00"),
    # A buyer with no history, and a purchase just after the prediction day.
    (4, 11, 4, "2023-12-01 10:00"),
    (2, 10, 4, "2023-12-02 00:00"),
)
CATALOG = [(10, "A", "X"), (11, "A", "Y"), (20, "B", "X")]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_shop(
        tmp_path_factory.mktemp("example"), behavior_log=LOG, item_catalog=CATALOG
    )


@pytest.fixture(scope="module")
def events(spark, shop):
    return read_events(spark, shop)


@pytest.fixture(scope="module")
def past(events):
    return filter_history(events, AS_OF)


@pytest.fixture(scope="module")
def catalog(spark, shop):
    return read_catalog(spark, shop)


def values(df, *key):
    """Return the non-key values of the row starting with ``key``, wrapped in ``pytest.approx``."""
    (row,) = [tuple(row) for row in df.collect() if tuple(row[: len(key)]) == key]
    return pytest.approx(row[len(key) :], abs=1e-6)


def column(df, col_name):
    """Return the values of ``col_name`` as a dict keyed by the DataFrame's first column."""
    return {key: row[col_name] for key, row in index_by_key(df, df.columns[0]).items()}


def test_cohorts(events, past):
    cleaned_df = cleaning.clean(
        past, cleaning.user_activity(past), Cleaning(top_clickers=0)
    )
    assert {row.user_id for row in cleaned_df.collect()} == {1}
    assert column(cohorts.non_buyers(past), "event_count") == {3: 1}
    assert column(cohorts.new_buyers(events, AS_OF), "day_buys") == {3: 1}


def test_cap_audits_flag_only_counts_above_cap(past):
    assert column(audits.cart_cap_audit(past, cap=1), "over_cap") == {1: 0, 2: 0, 3: 0}
    assert column(audits.cart_cap_audit(past, cap=0), "over_cap") == {1: 1, 2: 1, 3: 0}
    assert column(audits.item_purchase_cap_audit(past, cap=2), "over_cap") == {
        10: 0,
        11: 0,
        20: 0,
    }
    assert column(audits.item_purchase_cap_audit(past, cap=1), "over_cap") == {
        10: 1,
        11: 1,
        20: 0,
    }


def test_pair_features(past):
    decayed_df = activity.decayed_counts(past, PAIR_KEYS, AS_OF).select(
        *PAIR_KEYS, "click_decayed"
    )
    assert values(decayed_df, 1, 10) == (0.814980,)
    assert values(pairs.hours_to_last_purchase(past), 1, 10) == (2, 154, 77)
    assert values(pairs.like_scores(past), 1, 10) == (3, 1, 2, 2, 13.3)
    assert values(pairs.interest_scores(past), 1, 10) == (3, 10, 0.3)
    assert values(activity.recency(past, PAIR_KEYS, AS_OF), 1, 10) == (
        64,
        159,
        17,
        28,
        3,
        7,
        1,
        2,
    )
    assert values(pairs.centered_preferences(past), 1, 10) == (1, 0.5, 1, 0.5)
    assert values(pairs.weighted_preference(past), 1, 10) == (5,)


def test_category_and_brand_features(past, catalog):
    assert values(affinity.like_scores(past, catalog), 1, "A") == (4, 1, 2, 3, 9.4)
    assert values(affinity.purchase_share(past, catalog), 1, "A") == (3, 4, 0.75)
    assert values(affinity.relative_deviation(past, catalog), 1, "X") == (
        3,
        2,
        1 / 2,
        1 / 3,
    )
    assert values(affinity.favorite_deviation(past, catalog), 1, "X") == (1, 1 / 3, 2)


def test_filter_history_with_custom_date_and_window(events):
    history_df = filter_history(events, date(2023, 11, 26), days=2)
    assert sorted(row.event_id for row in history_df.collect()) == [3, 4, 5]
