"""Check that every deterministic job exactly matches its DuckDB reference query.

Each job is checked on sample data, on edge-case data with broadcast joins disabled, and on empty
datasets. Inputs this small leave most cores idle, so several jobs run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tagloom import jobs
from tagloom.statements import has_statement
from tests.comparison import assert_matches_reference
from tests.conftest import BROADCAST_LIMITS

JOBS_WITH_REFERENCE_SQL = [name for name in jobs.__all__ if has_statement(name)]
CASES = [
    *[("sample", name) for name in JOBS_WITH_REFERENCE_SQL],
    *[("awkward", name) for name in JOBS_WITH_REFERENCE_SQL],
    *[("empty", name) for name in jobs.__all__],
]
MAX_CONCURRENT_JOBS = 6


def assert_job_result(spark, data_dir: str, name: str) -> None:
    result_df = getattr(jobs, name)(spark, data_dir)
    if name in JOBS_WITH_REFERENCE_SQL:
        assert_matches_reference(result_df, name, data_dir)
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def running_checks(request, spark, sample_data, awkward_data, empty_data):
    """Submit the selected test cases to a thread pool and yield their futures, keyed by case."""
    no_broadcast_session = spark.newSession()
    for config_key in BROADCAST_LIMITS:
        no_broadcast_session.conf.set(config_key, "-1")
    inputs = {
        "sample": (spark, str(sample_data / "sf0.01")),
        "awkward": (no_broadcast_session, awkward_data),
        "empty": (spark, empty_data),
    }
    items = [item for item in request.session.items if item.module is request.module]
    selected_cases = [
        (item.callspec.params["data"], item.callspec.params["name"]) for item in items
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        (data, name): pool.submit(assert_job_result, *inputs[data], name)
        for data, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_job_returns_expected_result(running_checks, data, name):
    running_checks[data, name].result()
