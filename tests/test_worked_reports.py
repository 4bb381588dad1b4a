"""Behavior log report tests with hand-computed expected outputs.

All rows are synthetic, and the invalid ones are intentional.
"""

from datetime import date, datetime, timedelta

from basketcast.plans.ingest import log_quality_report
from basketcast.plans.insights import shop_daily_trend
from basketcast.plans.preprocessing import cleaning_threshold_sweep
from tests.shops import TICK, log_rows, write_shop


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_quality_report_counts_issues_by_ingestion_date(spark, tmp_path):
    noon = datetime(2023, 11, 5, 12)
    one_day = timedelta(days=1)
    log = [
        *[(1, 1, 10, 1, noon, noon)] * 3,
        (2, 1, 10, 4, noon - one_day, noon),
        (3, 1, 99, 4, noon - one_day - TICK, noon),
        (4, None, None, None, None, noon),
        (5, None, 99, 5, noon + TICK, noon),
        (6, 2, 10, 0, noon, datetime(2023, 11, 6)),
    ]
    shop = write_shop(tmp_path, behavior_log=log, item_catalog=[(10, None, None)])
    assert collect_sorted_rows(log_quality_report(spark, shop)) == [
        (date(2023, 11, 5), 7, 2, 2, 1, 1, 2, 2, 1, 1, 5),
        (date(2023, 11, 6), 1, 0, 0, 0, 0, 1, 0, 0, 0, 0),
    ]


def test_daily_trend_distinguishes_new_and_returning_users_across_date_gap(
    spark, tmp_path
):
    log = log_rows(
        *[(1, 10, 1, "2023-11-01 23:59:59")] * 2,
        (2, 10, 4, "2023-11-01"),
        (1, 10, 3, "2023-11-02"),
        (1, 10, 4, "2023-11-02"),
        (4, None, 4, "2023-11-03"),
        (3, 10, 2, "2023-11-07"),
        (3, 11, 1, "2023-11-08"),
        (2, 11, 4, "2023-11-09"),
    )
    assert collect_sorted_rows(
        shop_daily_trend(spark, write_shop(tmp_path, behavior_log=log))
    ) == [
        (date(2023, 11, 1), 2, 0, 0, 1, 2, 1, 2, 0, 1, 0, 2),
        (date(2023, 11, 2), 0, 0, 1, 1, 1, 1, 0, 1, 1, 1, 2),
        (date(2023, 11, 7), 0, 1, 0, 0, 1, 0, 1, 0, 0, 0, 3),
        (date(2023, 11, 8), 1, 0, 0, 0, 1, 0, 0, 1, 0, 0, 2),
        (date(2023, 11, 9), 0, 0, 0, 1, 1, 1, 0, 0, 0, 0, 2),
    ]


def test_threshold_sweep_counts_purchases_lost_from_removed_users(spark, tmp_path):
    clicks_by_user = {1: 5, 2: 4, 3: 4, 4: 1}
    buyer_ids = (2, 4)
    log = log_rows(
        *(
            (user_id, 10, 1, "2023-11-20")
            for user_id, count in clicks_by_user.items()
            for _ in range(count)
        ),
        *((user_id, 10, 4, "2023-11-21") for user_id in buyer_ids),
        *((user_id, 10, 4, "2023-12-01") for user_id in (1, 3, 4, 4, 5)),
        (4, 11, 4, "2023-12-01 23:59:59"),
        (2, 11, 4, "2023-12-02"),
    )
    shop = write_shop(tmp_path, behavior_log=log)
    options = {"top_clicker_options": (0, 2), "min_event_options": (2, 3)}
    assert collect_sorted_rows(cleaning_threshold_sweep(spark, shop, **options)) == [
        (0, 2, 0, 0, 0, 4, 0, 0, 16, 5, 0),
        (0, 2, 1, 2, 0, 2, 9, 0, 7, 5, 2),
        (0, 3, 0, 0, 1, 3, 0, 2, 14, 5, 2),
        (0, 3, 1, 2, 1, 1, 9, 2, 5, 5, 4),
        (2, 2, 0, 1, 0, 3, 5, 0, 11, 5, 1),
        (2, 2, 1, 3, 0, 1, 14, 0, 2, 5, 2),
        (2, 3, 0, 1, 1, 2, 5, 2, 9, 5, 3),
        (2, 3, 1, 3, 1, 0, 14, 2, 0, 5, 4),
    ]
