"""Test that every job with a SQL specification returns the same result as its DuckDB query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from monthwise.cli import discover_jobs
from monthwise.plans import load_specification_sql
from tests.support import HOT_KEY_SETTINGS, assert_matches_sql, configured

SQL_DIR = resources.files("monthwise.plans") / "sql"
JOBS_WITH_SQL_SPEC = {
    name: job
    for name, job in discover_jobs().items()
    if (SQL_DIR / f"{name}.sql").is_file()
}


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def results(spark, request):
    """Run all jobs concurrently on one dataset, since a single job leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    settings = HOT_KEY_SETTINGS if request.param == "awkward_dir" else {}
    with configured(spark, settings), ThreadPoolExecutor(6) as pool:
        return data_dir, {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for name, job in JOBS_WITH_SQL_SPEC.items()
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_job_matches_sql_spec(results, name):
    data_dir, futures = results
    assert_matches_sql(futures[name].result(), data_dir, load_specification_sql(name))
