"""Tests that every job with a SQL specification returns the same rows as that specification."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from eventwarden.cli import list_jobs
from eventwarden.plans.sql import list_statement_names
from eventwarden.sources.scratch import scratch_scope
from tests.building import write_tables
from tests.comparing import assert_matches_spec

JOBS = list_jobs()
SPECIFIED = [name for name in JOBS if name in list_statement_names()]


@pytest.fixture(scope="module")
def comparisons(request, session, unruly, tmp_path_factory):
    """Yield a future per selected comparison, run concurrently as a small job uses only one core."""
    sources = {
        "unruly": unruly,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
    if sample_dir := os.environ.get("TEST_DATA_DIR"):
        sources["sample"] = os.path.join(sample_dir, "sf0.01")

    def compare_to_spec(job_name, dataset):
        with scratch_scope(session):
            return assert_matches_spec(
                JOBS[job_name](session, sources[dataset]), job_name, sources[dataset]
            )

    selected_items = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(compare_to_spec, *case)
        for case in cases
        if case[1] in sources
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "unruly", "empty"])
@pytest.mark.parametrize("name", SPECIFIED)
def test_job_matches_sql_specification(comparisons, name, tables):
    if (name, tables) not in comparisons:
        pytest.skip("TEST_DATA_DIR is not set")
    rows_compared = comparisons[name, tables].result()
    assert rows_compared > 0 or tables == "empty"
