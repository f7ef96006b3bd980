"""Run the jobs of parametrized tests concurrently, since a single job leaves most cores idle."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from gustline.catalog import JOBS


def run_selected_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> dict[str, Future[pa.Table]]:
    """Run the job of each selected test using the calling fixture. Return futures by ``name``."""

    def run_job(name: str) -> pa.Table:
        return JOBS[name](spark, data_dir).toArrow()

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    job_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}
