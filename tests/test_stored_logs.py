"""Test that jobs produce the same results from logs written by upstream jobs as from raw logs."""

from datetime import date

import pytest

from basketcast.domain import Cleaning
from basketcast.jobs import get_reference_sql
from basketcast.plans import exports, ingest, items, pairs, preprocessing, users
from basketcast.sources.inputs import InputError
from tests.compare import assert_same_rows, run_sql
from tests.shops import BEHAVIOR_CODES, log_rows, messy_tables, write_shop


def test_features_from_intermediate_tables_match_raw_log(spark, tmp_path):
    tables = messy_tables()
    behavior_names = {code: name for name, code in BEHAVIOR_CODES}
    log = [
        (*row[:4], row[4].replace(microsecond=0), row[5])
        for row in tables["behavior_log"]
        if None not in row and min(row[:3]) >= 0 and row[3] in behavior_names
    ]
    csv_lines = [
        f"{event},{user},{item},{behavior_names[code]},{ts}"
        for event, user, item, code, ts, _ in log
    ]
    log_lines = [
        (line_number, "export.csv", line) for line_number, line in enumerate(csv_lines)
    ]
    raw_shop = write_shop(tmp_path / "raw", **tables | {"behavior_log": log})
    shop = write_shop(
        tmp_path / "shop", **tables | {"behavior_log": [], "log_lines": log_lines}
    )

    output = str(tmp_path / "output")
    ingest.ingest_log_lines(spark, shop, output)
    ingest.attach_catalog(spark, shop, output, log_dir=f"{output}/ingested_log")
    enriched_dir = f"{output}/enriched_log"
    cleaned_dir = f"{output}/cleaned_log"
    preprocessing.clean_behavior_log(
        spark, shop, output_dir=output, log_dir=enriched_dir
    )
    # These rules would filter out every user if the cleaned log were cleaned again.
    options = {"log_dir": cleaned_dir, "rules": Cleaning(min_events=10**6)}
    for job in (
        pairs.user_item_feature_job,
        items.item_feature_job,
        items.category_feature_job,
    ):
        assert_same_rows(
            job(spark, shop, **options), run_sql(raw_shop, get_reference_sql(job))
        )

    with pytest.raises(InputError, match="cleaned for 2023-11-30"):
        users.user_feature_job(spark, shop, date(2023, 11, 30), log_dir=cleaned_dir)


def test_rerunning_each_stage_on_new_input_leaves_no_stale_data(spark, tmp_path):
    def make_shop(name: str, *csv_lines: str) -> str:
        return write_shop(
            tmp_path / name,
            log_lines=[
                (line_number, "export.csv", line)
                for line_number, line in enumerate(csv_lines)
            ],
            behavior_log=log_rows((1, 10, 1, "2023-11-30")),
            behavior_codes=BEHAVIOR_CODES,
            item_catalog=[(10, "A", "X")],
        )

    output = tmp_path / "output"
    options = {"output_dir": str(output), "rules": Cleaning(0, 2), "half_life": 1}
    old_shop = make_shop("old", "7,1,11,buy,2023-11-05 09", "made-up debris")
    exports.exports_to_features_run(spark, old_shop, **options)
    new_shop = make_shop("new", "7,1,10,buy,2023-11-29 09", "8,2,10,buy,2023-11-29 09")
    for stage in exports.STAGES:
        result = exports.exports_to_features_run(
            spark, new_shop, stages=[stage], **options
        )

    assert result.collect() == [
        (1, 10, 1, 0, 0, 1, 0.5, 0, 0, 0.25, 1, 1, 0, "A", 1, 0)
    ]
    row_counts = {
        "exported_log": 2,
        "export_quarantine": 0,
        "enriched_log": 3,
        "cleaned_log": 2,
    }
    assert {
        name: spark.read.parquet(str(output / name)).count() for name in row_counts
    } == row_counts
