"""Check that every job with a SQL definition matches the DuckDB result and uses scalable physical plans.

Query planning dominates run time on small tables, so jobs run concurrently, each in its own session.
"""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from starmart.catalog import JOBS
from starmart.sql_definitions import get_job_sql
from tests.support import (
    NO_BROADCAST,
    assert_matches_expected_schema,
    assert_matches_sql,
    connect_duckdb,
    get_physical_plan,
)

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]

# These jobs also run with broadcast joins disabled, to exercise the join strategies used at scale.
JOBS_WITH_JOINS = [
    "star_flat_export",
    "landing_upsert",
    "landing_refresh_diff",
    "manager_portfolio",
    "manager_alias_suggestions",
    "alias_chain_closure",
    "contractor_variants",
    "contractor_golden_records",
    "amount_outliers",
    "unit_contractor_concentration",
    "unit_name_merges",
    "stream_fact_load",
    "stream_unit_totals",
]

CASES = [
    (name, dataset, "any_join")
    for name in JOBS_WITH_SQL
    for dataset in ("sample", "awkward", "empty")
]
CASES += [(name, "awkward", "no_broadcast") for name in JOBS_WITH_JOINS]

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)


@pytest.fixture(scope="module")
def runs(request, spark, sample_dir, awkward_dir, empty_dir):
    """Yield a future per selected case that validates the job's result and returns the plans of its writes and result."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    written_dfs = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        written_dfs[writer._df.sparkSession].append(writer._df)
        original_write(writer, *args, **kwargs)

    def run_case(name, dataset, join_mode):
        session = spark.newSession()
        if join_mode == "no_broadcast":
            session.conf.set(*NO_BROADCAST)
        result_df = JOBS[name](session, data_dirs[dataset])
        plans = [
            get_physical_plan(df) for df in (*written_dfs.pop(session, []), result_df)
        ]
        assert_matches_sql(result_df, JOBS[name], connect_duckdb(data_dirs[dataset]))
        assert_matches_expected_schema(result_df, name)
        return plans

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield {case: pool.submit(run_case, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_sql_definition(runs, case):
    for plan in runs[case].result():
        assert not UNSCALABLE_OPERATOR_PATTERN.search(plan), plan


def test_detects_unscalable_operators(spark):
    df = spark.range(100, numPartitions=2)
    assert UNSCALABLE_OPERATOR_PATTERN.search(
        get_physical_plan(df.selectExpr("row_number() OVER (ORDER BY -id)"))
    )
    assert UNSCALABLE_OPERATOR_PATTERN.search(
        get_physical_plan(df.join(df.toDF("other")).filter("id < other"))
    )
    assert not UNSCALABLE_OPERATOR_PATTERN.search(
        get_physical_plan(
            df.selectExpr("rank() OVER (PARTITION BY id % 9 ORDER BY id)")
        )
    )
