"""Test that every job with reference SQL matches it in column names, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_DATA_CONF, assert_matches_sql, settings
from wayledger.cli import find_jobs
from wayledger.plain_sql import has_sql


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Run the selected comparisons on one dataset, concurrently because each job is small."""
    folder = request.getfixturevalue(request.param)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    jobs = [
        case["job"] for case in selected_cases if case["comparisons"] == request.param
    ]
    with settings(spark, LARGE_DATA_CONF if request.param == "awkward" else {}):
        pool = ThreadPoolExecutor(6)
        yield {job: pool.submit(assert_matches_sql, spark, job, folder) for job in jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [job for job in find_jobs().values() if has_sql(job)])
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
