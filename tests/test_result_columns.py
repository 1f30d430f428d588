"""Output schema tests for jobs without a SQL definition. Other jobs' schemas are checked in the SQL parity tests."""

from concurrent.futures import ThreadPoolExecutor

from starmart.catalog import JOBS
from starmart.sql_definitions import get_job_sql
from tests.support import assert_matches_expected_schema


def test_jobs_without_sql_return_expected_schema(spark, empty_dir):
    def check_schema(name):
        assert_matches_expected_schema(JOBS[name](spark.newSession(), empty_dir), name)

    with ThreadPoolExecutor(max_workers=5) as pool:
        list(
            pool.map(
                check_schema,
                [name for name, job in JOBS.items() if not get_job_sql(job)],
            )
        )
