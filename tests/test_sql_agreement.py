"""Test that every job with a reference SQL query returns the same rows as that query."""

from functools import cache, partial

import pytest

from basketcast.jobs import discover_jobs, get_reference_sql
from tests.compare import assert_same_rows, run_sql, run_concurrently

JOBS = {name: job for name, job in discover_jobs().items() if get_reference_sql(job)}
SESSION_FIXTURE_BY_SHOP = {
    "small_shop": "spark",
    "messy_shop": "large_scale",
    "empty_shop": "spark",
}


@pytest.fixture(scope="module")
def results(request):
    """Return a function that runs all selected jobs for a shop on first use and caches results."""

    @cache
    def get_results(shop: str):
        session, data_dir = map(
            request.getfixturevalue, (SESSION_FIXTURE_BY_SHOP[shop], shop)
        )
        selected_jobs = [
            test.callspec.params["name"]
            for test in request.session.items
            if test.module is request.module and test.callspec.params["shop"] == shop
        ]

        def run_job(name: str):
            return JOBS[name](session, data_dir).toArrow()

        return run_concurrently(
            {name: partial(run_job, name) for name in selected_jobs}
        )

    return get_results


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("shop", SESSION_FIXTURE_BY_SHOP)
def test_job_matches_reference_sql(request, results, shop, name):
    expected = run_sql(request.getfixturevalue(shop), get_reference_sql(JOBS[name]))
    assert expected.num_rows > 0 or shop == "empty_shop"
    assert_same_rows(results(shop)[name].result(), expected)
