"""Fixtures for the sample corpus directories."""

import os

import pytest


@pytest.fixture(scope="session")
def tiny_corpus() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_corpus(small_shop) -> str:
    return small_shop


@pytest.fixture(scope="session")
def medium_corpus(medium_shop) -> str:
    return medium_shop
