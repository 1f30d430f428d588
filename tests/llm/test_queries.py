"""Tests that corpus jobs match their SQL definitions and run from the command line."""

import runpy
import sys

import duckdb
import pytest

from starmart.llm.queries import JOBS
from starmart.sql_definitions import get_job_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize("job", [job for job in JOBS.values() if get_job_sql(job)])
def test_job_matches_sql_definition(spark, sample_dir, job):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{sample_dir}/{table}.parquet')"
        )
    assert_matches_sql(job(spark, sample_dir), job, connection)


def test_job_runs_from_cli(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        sys,
        "argv",
        ["llm", "document_shards", sample_dir, f"--out-dir={tmp_path}", "--shards=3"],
    )
    runpy.run_module("starmart.llm", run_name="__main__")
    assert {shard_dir.name for shard_dir in tmp_path.rglob("shard=*")} == {
        "shard=0",
        "shard=1",
        "shard=2",
    }
