"""Tests that the CLI exposes every job with its own parameters."""

from datetime import date

import pytest

from basketcast import cli
from basketcast.domain import Cleaning
from basketcast.jobs import discover_jobs
from basketcast.plans.users import user_feature_job, user_recency
from tests.compare import assert_same_rows


def test_help_lists_every_job_with_description():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())
    assert "List the users who interacted" in help_text


def test_job_rejects_unknown_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["new_buyers", "shop", "--days", "3"])
    assert "--days" in capsys.readouterr().err


def test_passes_options_to_job_and_saves_result(spark, messy_shop, tmp_path):
    path = str(tmp_path / "result")
    cli.main(
        [
            "user_recency",
            messy_shop,
            "--as-of",
            "2023-11-25",
            "--days",
            "3",
            "--save",
            path,
        ]
    )
    expected = user_recency(spark, messy_shop, date(2023, 11, 25), days=3)
    assert_same_rows(spark.read.parquet(path), expected)


def test_config_fields_are_exposed_as_separate_options(spark, messy_shop, tmp_path):
    path = str(tmp_path / "result")
    options = [
        "--top-clickers",
        "2",
        "--min-events",
        "30",
        "--strict",
        "--half-life",
        "1.5",
    ]
    cli.main(["user_feature_job", messy_shop, *options, "--save", path])
    expected = user_feature_job(
        spark, messy_shop, rules=Cleaning(2, 30, True), half_life=1.5
    )
    assert_same_rows(spark.read.parquet(path), expected)
    args = cli.build_parser().parse_args(
        ["daily_forecast_run", "shop", "--window", "3"]
    )
    assert (args.window, args.half_life) == (3, 3)


def test_feature_grain_and_windows_are_configurable(spark, messy_shop, capsys):
    options = ["--feature", "counts", "--grain", "user_category", "--windows", "5,1"]
    cli.main(["multi_window_features", messy_shop, *options])
    assert (
        "|user_id|category_id|click_count_1d|click_count_5d|" in capsys.readouterr().out
    )


def test_files_per_batch_limits_micro_batch_size(spark, messy_shop, tmp_path, capsys):
    options = ["--output-dir", str(tmp_path), "--files-per-batch", "1"]
    cli.main(["stream_pair_features", messy_shop, *options])
    assert (tmp_path / "live_pair_features" / "batch=1").is_dir()
    assert "like_score" in capsys.readouterr().out
