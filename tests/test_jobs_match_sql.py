"""Compare every job that has a reference SQL query with that query, in four input scenarios."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from coursecast.cli import discover_jobs
from coursecast.plans import sql
from tests.made_up import write_tables
from tests.support import LARGE_SCALE_CONF, assert_same_table, run_sql, spark_settings

NON_UTC_CONF = {"spark.sql.session.timeZone": "Asia/Kathmandu"}


@pytest.fixture(scope="module", params=["sample", "odd", "odd_at_large_scale", "empty"])
def outcomes(request, spark, medium_dir, odd_dir, tmp_path_factory):
    """Run jobs concurrently to save time; return the input directory and completed futures."""
    data_dir, conf = {
        "sample": (medium_dir, {}),
        "odd": (odd_dir, NON_UTC_CONF),
        "odd_at_large_scale": (odd_dir, LARGE_SCALE_CONF),
        "empty": (write_tables(tmp_path_factory.mktemp("empty"), {}), {}),
    }[request.param]
    jobs = discover_jobs()

    def run_job(name):
        return jobs[name](spark, data_dir).toArrow()

    with spark_settings(spark, conf), ThreadPoolExecutor(6) as pool:
        return data_dir, {
            name: pool.submit(run_job, name) for name in reversed(sql.names())
        }


@pytest.mark.parametrize("job", sql.names())
def test_job_matches_reference_sql(outcomes, job):
    data_dir, futures = outcomes
    assert_same_table(futures[job].result(), run_sql(data_dir, sql.statement(job)))
