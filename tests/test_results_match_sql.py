"""Compare each job that has reference SQL against that query on generated, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import assert_matches_sql

MODULES = (
    "trees",
    "documents",
    "search",
    "quality",
    "billing",
    "delivery",
    "media_reports",
)


def discover_documented_jobs() -> dict[str, tuple]:
    jobs_by_name = {}
    for module in MODULES:
        jobs, queries = (
            vars(import_module(f"tallyhouse.plans.{module}{suffix}"))
            for suffix in ("", "_sql")
        )
        names_with_sql = [
            name
            for name, job in jobs.items()
            if callable(job) and name.upper() in queries
        ]
        jobs_by_name |= {
            name: (jobs[name], queries[name.upper()]) for name in names_with_sql
        }
    return jobs_by_name


JOBS = discover_documented_jobs()


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single small job leaves most cores idle."""
    input_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(job, sql: str) -> None:
        assert_matches_sql(job(spark, input_dir), input_dir, sql)

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(compare, *JOBS[name])
        for name in JOBS
        if name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql(comparisons, name):
    comparisons[name].result()
