"""Spark session and data directory fixtures shared by all tests."""

import os

import pytest
from pyspark.sql import SparkSession

from basketcast.operators import skew
from basketcast.session import SQL_DEFAULTS, build_session
from tests import shops


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        **SQL_DEFAULTS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_scale(spark):
    """Yield a session that uses large-table query plans even for tiny tables.

    Automatic broadcast joins and partition coalescing are disabled, and a few rows are enough to
    make a hot key. The time zone observes daylight saving, which must not affect results.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold", "0"
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MIN_SHARD_ROWS", 5)
        yield session


@pytest.fixture(scope="session")
def small_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("messy"), **shops.messy_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("empty"))
