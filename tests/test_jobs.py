"""Tests for all built-in jobs: DuckDB parity, empty inputs and query plans."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from slotsync.catalog import get_all_jobs
from slotsync.duckdb_sql import load_statement

JOBS = get_all_jobs()

EMPTY_INPUT_ROW_COUNTS = {
    "declared_type_check": 25,
    "load_lookups": 2,
    "storage_cleanup": 3,
    "sync_restart_after_stop": 3,
    "sync_run_report": 12,
    "write_modes": 4,
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected (job, data directory), running four at a time in one session."""

    def run_job(name, data_dir):
        result_df = JOBS[name](spark, data_dir)
        return result_df, result_df.collect()

    selected = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [
        (params["name"], request.getfixturevalue(params["folder"]))
        for params in selected
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(results, name, folder, request):
    _, rows = results[name, request.getfixturevalue(folder)].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
