"""Tests that each job with a SQL definition matches it on typical, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from hallscope.cli import JOBS
from hallscope.definitions import has_sql_definition
from tests.helpers import assert_matches_definition, write_tables

JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if has_sql_definition(name)]


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["small_data", "awkward_data", "empty_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outputs(request, spark, data):
    """Run the selected jobs concurrently, since a single job on a small dataset leaves most cores idle."""
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:

        def submit_job(name: str) -> Future:
            return pool.submit(lambda: JOBS[name](spark, data).toArrow())

        yield {name: submit_job(name) for name in dict.fromkeys(selected_jobs)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_definition(outputs, data, name):
    assert_matches_definition(outputs[name].result(), name, data)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITH_SQL_DEFINITION]
)
def test_job_without_sql_definition_runs(outputs, data, name):
    assert outputs[name].result().num_rows > 0 or "empty" in data
