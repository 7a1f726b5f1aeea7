"""Tests that every job with a reference SQL query returns the same result as that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, sample_dir
from tillbook.plans.catalog import Job, all_jobs, get_reference_sql

JOBS_WITH_SQL = {
    name: job for name, job in all_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    awkward_dir: str,
    empty_dir: str,
) -> Iterator[dict[str, Future]]:
    """Yield futures for the selected comparisons, keyed by test ID.

    Comparisons run concurrently because query planning dominates their runtime. The edge-case
    (``awkward``) tables exercise the large-data code paths.
    """
    large_data_session = spark.newSession()
    for name, value in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(name, value)
    inputs = {
        "sample": (spark, sample_dir("sf0.001")),
        "awkward": (large_data_session, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def compare(job: Job, tables: str) -> None:
        session, data_dir = inputs[tables]
        assert_matches_sql(job(session, data_dir), data_dir, get_reference_sql(job))

    selected = (item for item in request.session.items if item.module is request.module)
    with ThreadPoolExecutor(5) as pool:
        yield {
            item.nodeid: pool.submit(compare, **item.callspec.params)
            for item in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL.values(), ids=JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, comparisons, job, tables):
    comparisons[request.node.nodeid].result()
