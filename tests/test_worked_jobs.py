"""End-to-end job tests, with expected outputs computed by hand from the job descriptions.

The input is the log from ``test_worked_example``, plus an inactive user whose events have tied
timestamps and whose items either have a null category and brand or are missing from the catalog.
"""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from basketcast.domain import AS_OF, USER_KEYS, Cleaning
from basketcast.jobs import discover_jobs
from tests.compare import run_concurrently
from tests.shops import BEHAVIOR_CODES, MIDNIGHT, log_rows, write_shop
from tests.test_worked_example import CATALOG, LOG

IDLE_USER_EVENTS = log_rows(
    (5, 30, 4, "2023-11-10 15:00"),
    (5, 99, 4, "2023-11-20 08:00"),
    (5, 30, 1, "2023-11-20 08:00"),
    (5, 30, 1, "2023-11-10 15:00"),
    first_id=19,
)
TRACKING_EVENTS = [
    (1, MIDNIGHT, 5, "BASKET", '{"k": 7}'),
    (2, MIDNIGHT, 5, "signup", '{"k": 7}'),
    (3, MIDNIGHT, 5, "buy", "{}"),
]
DAILY_DECAY = 0.5 ** (1 / 3)


def at(day: int, hour: int) -> datetime:
    return datetime(2023, 11, day, hour)


def make_date(day: int, month: int = 11) -> date:
    return date(2023, month, day)


def per_user(*rows: tuple) -> list[tuple]:
    return [(user_id, *row) for user_id, row in zip((1, 2, 3, 5), rows, strict=True)]


def per_item(*rows: tuple) -> list[tuple]:
    return [
        (item_id, *row) for item_id, row in zip((10, 11, 20, 30, 99), rows, strict=True)
    ]


def per_pair(*rows: tuple) -> list[tuple]:
    pairs = [(1, 10), (1, 11), (2, 10), (2, 11), (2, 20), (3, 20), (5, 30), (5, 99)]
    return [(*pair, *row) for pair, row in zip(pairs, rows, strict=True)]


def per_brand_user(*rows: tuple) -> list[tuple]:
    keys = [(1, "X"), (1, "Y"), (2, "X"), (2, "Y"), (3, "X")]
    return [(*key, *row) for key, row in zip(keys, rows, strict=True)]


EXPECTED = {
    "import_tracking_events": [(1, 5, 7, 3, MIDNIGHT)],
    "attach_catalog": [
        (
            *row[:5],
            *{10: "AX", 11: "AY", 20: "BX"}.get(row[2], (None, None)),
            int(row[2] != 99),
        )
        for row in LOG + IDLE_USER_EVENTS
    ],
    "buyer_events": [row[:5] for row in LOG[:13] + IDLE_USER_EVENTS],
    "user_purchase_category_dist": [(1, "A", 3, 1), (2, "A", 1, 1)],
    "user_last_activity": per_user(
        (at(30, 12), 4, 11), (at(30, 23), 1, 20), (at(29, 0), 1, 20), (at(20, 8), 4, 99)
    ),
    "user_purchase_hour_dist": [
        (1, 12, 1, 1 / 3, 0),
        (1, 20, 2, 2 / 3, 1),
        (2, 10, 1, 1, 1),
        (5, 8, 1, 0.5, 1),
        (5, 15, 1, 0.5, 0),
    ],
    "user_click_buy_ratio": per_user((4, 3, 4 / 3), (1, 1, 1), (1, 0, None), (2, 2, 1)),
    "user_hourly_click_rate": per_user((8, 0.5), (3, 1 / 3), (1, 1), (2, 1)),
    "user_breadth": per_user(
        (2, 1, 1, 1, 1, 1), (1, 0, 1, 1, 0, 1), (1, 0, 0, 1, 0, 0), (1, 0, 0, 0, 0, 0)
    ),
    "user_mean_actions": per_user(
        (2, 0.5, 1, 4, 1, 2),
        (1 / 3, 0, 1 / 3, 0.5, 0, 0.5),
        (1, 0, 0, 1, 0, 0),
        (1, 0, 0, None, None, None),
    ),
    "user_recent_breadth": per_user((2, 1), (1, 1), (1, 1), (0, 0)),
    "user_recent_activity_ratio": per_user(
        (0.25, 0, 0.5, 2 / 3, 0.4),
        (1, None, 0, 0, 1 / 3),
        (1, None, None, None, 1),
        [None] * 5,
    ),
    "user_purchase_desire": per_user([11.1], [0.1], [0.1], [0]),
    "pair_hourly_rates": per_pair(
        (6, 0.5, 1 / 6),
        (2, 0.5, 0),
        *[(1, 0, 0)] * 2,
        *[(1, 1, 0)] * 2,
        (2, 1, 0),
        (1, 0, 0),
    ),
    "pair_interaction_age": per_pair(
        (8, 1), (1, 1), (5, 5), (4, 4), (1, 1), (2, 2), (21, 11), (11, 11)
    ),
    "pair_click_buy_ratio": per_pair(
        (3, 2, 1.5),
        (1, 1, 1),
        (0, 0, None),
        (0, 1, 0),
        *[(1, 0, None)] * 2,
        (2, 1, 2),
        (0, 1, 0),
    ),
    "pair_share_of_item_clicks": per_pair(
        (3, 3, 1),
        (1, 1, 1),
        (0, 3, 0),
        (0, 1, 0),
        *[(1, 2, 0.5)] * 2,
        (2, 2, 1),
        (0, 0, None),
    ),
    "user_category_preference": [
        (1, "A", 0, 0, 0, 0, 0),
        (2, "A", -0.5, 0, 0.5, 0.5, 1),
        (2, "B", 0.5, 0, -0.5, -0.5, -1),
        (3, "B", 0, 0, 0, 0, 0),
    ],
    "user_brand_span": per_brand_user(
        (
            165,
            142,
            107,
            107,
            165 * DAILY_DECAY,
            142 * DAILY_DECAY,
            107 * DAILY_DECAY,
            107 * DAILY_DECAY,
        ),
        (1, None, None, 0, DAILY_DECAY, None, None, 0),
        (109, None, 109, None, 109 * DAILY_DECAY, None, 109 * DAILY_DECAY, None),
        (0, None, None, 0) * 2,
        (0, None, None, None) * 2,
    ),
    "user_brand_mean_purchase_age": per_brand_user(
        (2, 4), (1, 1), (0, None), (1, 4), (0, None)
    ),
    "user_brand_clicks_before_first_purchase": per_brand_user(
        (at(25, 20), 2), (at(30, 12), 1), (None, None), (at(27, 10), 0), (None, None)
    ),
    "item_click_buy_ratio": per_item(
        (3, 2, 1.5), (1, 2, 0.5), (2, 0, None), (2, 1, 2), (0, 1, 0)
    ),
    "item_purchase_days": per_item([2], [2], [0], [1], [1]),
    "item_popularity": [
        ("like", *row) for row in per_item([14.3], [10.1], [0.2], [5.2], [5])
    ],
    "item_per_user_means": per_item(
        (1.5, 0.5, 1.5, 1), (0.5, 0, 0, 1), (1, 0, 0, 0), (2, 0, 0, 1), (0, 0, 0, 1)
    ),
    "item_returning_customers": per_item(
        (1, 1, 1), (2, 0, 0), (0, 0, None), (1, 0, 0), (1, 0, 0)
    ),
    "item_buyer_visitor_ratio": per_item(
        (2, 1, 0.5), (2, 2, 1), (2, 0, 0), (1, 1, 1), (1, 1, 1)
    ),
    "item_daily_counts": [
        (10, make_date(23), 2, 0, 0, 0),
        (10, make_date(24), 0, 1, 0, 0),
        (10, make_date(25), 0, 0, 1, 1),
        *((10, make_date(day), 0, 0, 1, 0) for day in (26, 30)),
        *(
            (item_id, make_date(day), 1, 0, 0, 0)
            for item_id, day in [(10, 28), (20, 29), (20, 30), (30, 20)]
        ),
        *(
            (item_id, make_date(day), 0, 0, 0, 1)
            for item_id, day in [(10, 29), (11, 27), (99, 20)]
        ),
        *(
            (item_id, make_date(day), 1, 0, 0, 1)
            for item_id, day in [(11, 30), (30, 10)]
        ),
    ],
    "category_behavior_counts": [("A", 4, 1, 3, 4), ("B", 2, 0, 0, 0)],
    "category_per_user_means": [("A", 2, 0.5, 1.5, 2), ("B", 1, 0, 0, 0)],
    "category_popularity": [("like", "A", 24.4), ("like", "B", 0.2)],
    "category_cart_conversion": [("A", 2, 1, 0.5), ("B", 0, 0, None)],
    "per_capita_actions": [("X", 5 / 3, 1 / 3, 1, 2 / 3), ("Y", 0.5, 0, 0, 1)],
    "training_table": [
        (AS_OF, 1, 10, 1, *(1, 1, 2, 2), *(3, 7, 1, 2), *(2, 1, 2, 3, 1, 1, 2, 2) * 2),
        (
            AS_OF,
            1,
            11,
            0,
            *(1, 0, 0, 1),
            *(1, None, None, 1),
            *(2, 1, 2, 3, 1, 0, 0, 1) * 2,
        ),
    ],
    "cart_substitutes": [(10, 11, 2, 2, 1, 1)],
    "repurchase_due_dates": [
        (1, 10, 2, make_date(29), "pair", 1, 4, make_date(3, 12)),
        (1, 11, 1, make_date(30), "category", 1, 4, make_date(4, 12)),
        (2, 11, 1, make_date(27), "category", 1, 4, make_date(1, 12)),
        (5, 30, 1, make_date(10), "none", 0, None, None),
        (5, 99, 1, make_date(20), "none", 0, None, None),
    ],
}

# Each case is (job name, non-default options, columns to compare, expected rows).
CASES_WITH_OPTIONS = [
    ("purchase_labels", {"window": 1}, "user_id item_id", [(1, 10), (1, 11), (2, 20)]),
    (
        "training_table",
        {"window": 1, "rules": Cleaning(top_clickers=0, min_events=3)},
        "as_of user_id item_id",
        [(make_date(30), 1, 10), (AS_OF, 1, 10), (AS_OF, 1, 11), (AS_OF, 2, 20)],
    ),
    (
        "user_feature_job",
        {"rules": Cleaning(1, 3, strict=True), "half_life": 1},
        "user_id click_decayed",
        [(2, 0.5), (5, 0.5**11 + 0.5**21)],
    ),
    (
        "user_item_feature_job",
        {"half_life": 1},
        "item_id buy_decayed",
        [(10, 17 / 64), (11, 0.5)],
    ),
    (
        "item_feature_job",
        {"rules": Cleaning(min_events=4)},
        "item_id",
        [[10], [11], [30], [99]],
    ),
    ("remove_low_activity", {"min_events": 4}, "user_id", [[1]] * 10 + [[5]] * 4),
    (
        "active_user_rate",
        {"min_clicks": 1},
        "brand_id active_rate",
        [("X", 1), ("Y", 0.5)],
    ),
    (
        "brand_audience_job",
        {"periods": [1], "min_clicks": 1},
        "brand_id period_days active_rate",
        [("X", 1, 0), ("Y", 1, 1)],
    ),
    (
        "old_customer_rate",
        {"periods": [1]},
        "brand_id behavior old_rate",
        [("X", 1, 0), ("X", 3, 1), ("Y", 1, 0), ("Y", 4, 0)],
    ),
    (
        "multi_window_features",
        {"feature": "cart_conversion", "grain": USER_KEYS, "windows": [1, 6]},
        "user_id cart_conversion_1d cart_conversion_6d",
        [(1, 0, 1), (2, None, 0), (3, None, None)],
    ),
    (
        "top_liked_items",
        {"top_k": 5_000},
        "user_id item_id item_rank",
        per_pair([1], [2], [2], [1], [3], [1], [1], [2]),
    ),
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_shop(
        tmp_path_factory.mktemp("worked"),
        behavior_log=LOG + IDLE_USER_EVENTS,
        item_catalog=[*CATALOG, (30, None, None)],
        events=TRACKING_EVENTS,
        behavior_codes=BEHAVIOR_CODES,
        popularity_weights=[("like", *map(Decimal, ("0.10", "1", "1", "5")))],
    )


@pytest.fixture(scope="module")
def results(spark, shop):
    def run_job(name: str) -> list:
        return discover_jobs()[name](spark, shop).collect()

    return run_concurrently({name: partial(run_job, name) for name in EXPECTED})


def assert_rows(actual: list, expected: list) -> None:
    for row, expected_row in zip(
        sorted(map(tuple, actual)), sorted(expected), strict=True
    ):
        assert [pytest.approx(v) if isinstance(v, float) else v for v in row] == list(
            expected_row
        )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert_rows(results[name].result(), EXPECTED[name])


@pytest.mark.parametrize("case", CASES_WITH_OPTIONS, ids=lambda case: case[0])
def test_job_with_custom_options_returns_expected_rows(spark, shop, case):
    name, options, columns, expected = case
    result_df = discover_jobs()[name](spark, shop, **options)
    assert_rows(result_df.select(*columns.split()).collect(), expected)
