"""Edge cases of the crawler and low-activity filters."""

import pytest

from basketcast.plans import preprocessing
from tests.shops import log_rows, write_shop

NOON = "2023-11-20 12:00"

# User n clicks 60 - n times, except that user 21 ties with user 20 at the top-clicker cutoff.
CLICKS_BY_USER = {user: 60 - user for user in range(1, 26)} | {21: 40, 30: 9, 31: 8}
NON_BUYERS = {2, 20, 21, 25}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    clicks = [
        (user, 1, 1, NOON)
        for user, count in CLICKS_BY_USER.items()
        for _ in range(count)
    ]
    buys = [(user, 1, 4, NOON) for user in CLICKS_BY_USER if user not in NON_BUYERS]
    after_cutoff = [(2, 1, 4, "2023-12-01 00:00"), (31, 1, 1, "2023-12-01 00:00")]
    log = log_rows(*clicks, *buys, *after_cutoff)
    return write_shop(tmp_path_factory.mktemp("crawlers"), behavior_log=log)


def get_removed_users(result) -> set[int]:
    return set(CLICKS_BY_USER) - {row.user_id for row in result.collect()}


def test_only_top_clickers_without_a_purchase_are_crawlers(spark, shop):
    assert get_removed_users(preprocessing.remove_crawlers(spark, shop)) == {2, 20}


def test_strict_mode_removes_all_top_clickers_and_non_buyers(large_scale, shop):
    result = preprocessing.remove_crawlers(large_scale, shop, strict=True)
    assert get_removed_users(result) == set(range(1, 21)) | NON_BUYERS


def test_removes_users_with_fewer_than_ten_events(spark, shop):
    assert get_removed_users(preprocessing.remove_low_activity(spark, shop)) == {31}


def test_cleaning_report_counts_all_users_and_records(spark, shop, tmp_path):
    cleaned_df = preprocessing.clean_behavior_log(spark, shop, output_dir=str(tmp_path))
    report = spark.read.parquet(str(tmp_path / "cleaning_report")).first()
    assert (report.crawler_users, report.crawler_records) == (2, 58 + 40)
    assert (report.low_activity_users, report.low_activity_records) == (1, 9)
    assert (report.kept_users, report.kept_records) == (
        len(CLICKS_BY_USER) - 3,
        cleaned_df.count(),
    )
