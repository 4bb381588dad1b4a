"""Test that jobs reuse earlier results instead of rescanning tables. All data is synthetic."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrameWriter

from basketcast.domain import Cleaning
from basketcast.plans import exports
from basketcast.plans.csv_exchange import load_csv_files
from basketcast.sources.inputs import ITEM_CATALOG
from tests.compare import assert_same_rows, run_sql
from tests.shops import log_rows, write_shop
from tests.test_csv_files import HEADER, TIMES, write_lines, read_quarantined_rows
from tests.test_query_plans import get_executed_plan


@pytest.fixture
def plans(large_scale, monkeypatch):
    """Record the physical plan of every checkpoint, count and Parquet write during a test."""
    recorded_plans = []

    def with_plan_recording(method: Callable) -> Callable:
        def wrapper(obj, *args, **kwargs):
            recorded_plans.append(
                get_executed_plan(obj._df if isinstance(obj, DataFrameWriter) else obj)
            )
            return method(obj, *args, **kwargs)

        return wrapper

    df_class = type(large_scale.range(0))
    for cls, name in (
        (df_class, "checkpoint"),
        (df_class, "count"),
        (DataFrameWriter, "parquet"),
    ):
        monkeypatch.setattr(cls, name, with_plan_recording(getattr(cls, name)))
    large_scale.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield recorded_plans
    large_scale.conf.unset("spark.sql.maxMetadataStringLength")


def test_exports_pipeline_has_no_redundant_scans(large_scale, messy_shop, plans):
    overview_df = exports.exports_to_features_run(large_scale, messy_shop)
    assert_same_rows(
        overview_df, run_sql(messy_shop, exports.EXPORTS_TO_FEATURES_RUN_SQL)
    )

    expected_scans = {"cleaned_log": 3, "user_item_features": 1}
    actual_scans = {
        name: len(re.findall(f"FileScan .*/{name}", "".join(plans)))
        for name in expected_scans
    }
    assert actual_scans == expected_scans
    assert not [plan for plan in plans if plan.startswith("*(1) Scan ExistingRDD")]


def test_overview_keeps_uncategorized_items_and_original_run_categories(
    large_scale, tmp_path
):
    actions = (1, 10, 1), (1, 11, 4), (1, 12, 1), (1, None, 1), (None, 10, 1)
    log = log_rows(*((*action, "2023-11-30") for action in actions)) * 2
    options = {"output_dir": str(tmp_path / "output"), "rules": Cleaning(0, 2)}

    def collect_overview(
        name: str, catalog: list[tuple], stages=exports.STAGES
    ) -> list[tuple]:
        shop = write_shop(tmp_path / name, behavior_log=log, item_catalog=catalog)
        overview_df = exports.exports_to_features_run(
            large_scale, shop, stages=stages, **options
        )
        columns = (
            "item_id",
            "item_visitors",
            "item_returning",
            "category_id",
            "category_users",
        )
        return sorted(overview_df.select(*columns).collect())

    expected = [(10, 1, 0, "", 1), (11, 1, 1, None, None), (12, 1, 0, None, None)]
    catalog = [(10, "", "X"), (11, None, "X"), (13, "unseen", None), (None, "A", "X")]
    assert collect_overview("first", catalog) == expected
    assert collect_overview("changed", [(10, "B", "X")], ["item_features"]) == expected


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_catalog_is_deduplicated_once_and_only_if_needed(
    large_scale, tmp_path, plans, copies
):
    csv_dir = tmp_path / "csv"
    output = tmp_path / "output"
    write_lines(csv_dir / "behavior_log.csv", HEADER)
    catalog_header = ",".join(ITEM_CATALOG.columns)
    write_lines(
        csv_dir / "item_catalog.csv",
        catalog_header,
        *['3,"",'] * copies,
        ",c,b",
        ",c,b",
    )
    assert load_csv_files(large_scale, str(csv_dir), str(output)).collect() == []

    assert sum("max(struct(" in plan for plan in plans) == (copies > 1)
    assert (
        ITEM_CATALOG.read(large_scale, str(output)).collect()
        == [(3, "", None)][:copies]
    )
    assert read_quarantined_rows(large_scale, output, "item_catalog") == [
        *[(",c,b", "missing", "item_catalog.csv")] * 2,
        *[('3,"",', "repeated_item", "item_catalog.csv")] * (copies - 1),
    ]


@pytest.mark.parametrize(
    "lines", [[], [f"1,2,3,4,{TIMES}", f"1,2,3,4,{TIMES}", f"2,,3,4,{TIMES}"]]
)
def test_parsed_lines_are_rescanned_only_for_writes(
    large_scale, tmp_path, plans, lines
):
    write_lines(tmp_path / "csv" / "behavior_log.csv", *lines)
    records_df = load_csv_files(
        large_scale, str(tmp_path / "csv"), str(tmp_path / "output")
    )
    verdicts = sorted(row.verdict for row in records_df.collect())
    assert verdicts == ["accepted", "accepted", "missing"][: len(lines)]
    assert len(re.findall(r"Scan ExistingRDD\[.*verdict", "".join(plans))) == 2
