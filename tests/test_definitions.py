"""Check that each job with a SQL definition returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbflow.catalog import get_table_jobs
from kerbflow.definitions import load_sql, has_definition
from tests.compare import assert_same_rows, collect_dicts, run_sql

JOBS = {name: job for name, job in get_table_jobs().items() if has_definition(name)}
DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected tests' jobs. Jobs share a session, so they can run concurrently."""
    paths = {folder: request.getfixturevalue(folder) for folder in DATA_DIR_FIXTURES}

    def run_job(folder: str, name: str) -> list[dict]:
        return collect_dicts(JOBS[name](spark, paths[folder]))

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["folder"], case["name"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_job_matches_sql_definition(request, results, folder, name):
    expected = run_sql(request.getfixturevalue(folder), load_sql(name))
    assert_same_rows(results.pop((folder, name)).result(), expected)
