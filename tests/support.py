"""Test helpers for building input directories and comparing results."""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.sources import tables
from starmart.sql_definitions import get_job_sql, get_omitted_columns, prepend_ctes

TABLES = {
    "collaborazione": tables.COLLABORAZIONE_LANDING,
    "conferiti": tables.CONFERITI_LANDING,
    "aliases": tables.MANAGER_ALIASES,
    "updates": tables.COLLABORAZIONE_UPDATES,
    "lines": tables.EXPORT_LINES,
    "files": tables.SOURCE_FILES,
    "responses": tables.MODEL_RESPONSES,
}

# Spark config that disables automatic broadcast joins.
NO_BROADCAST = ("spark.sql.autoBroadcastJoinThreshold", "-1")


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config, restoring it on exit."""
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate an expression on the ``value`` column and return the results in input order."""
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.coalesce(1).select(expression).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``df.explain()``."""
    return df._jdf.queryExecution().simpleString()


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan of ``df``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file using an input table's schema; missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table].schema)), path
    )


def write_tables(data_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` and return its path; unspecified tables are empty."""
    for short_name, table in TABLES.items():
        write_rows(
            data_dir / f"{table.name}.parquet",
            short_name,
            rows_by_table.pop(short_name, []),
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Return all rows of an input table."""
    return pq.read_table(f"{data_dir}/{TABLES[table].name}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in TABLES.values():
        path = Path(data_dir, f"{table.name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_duckdb_query(data_dir: str, query: str, uses: str = "fact_rows") -> list[tuple]:
    """Run a DuckDB query with the library SQL definition named by ``uses`` available as a CTE."""
    return connect_duckdb(data_dir).execute(prepend_ctes(query, [uses])).fetchall()


def _normalize_for_comparison(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_for_comparison, value))
    return value


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order: floats to nine significant digits, everything else exactly."""
    collected = (
        rows.collect() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    actual_counts, expected_counts = (
        Counter(map(_normalize_for_comparison, rows)) for rows in collected
    )

    def get_sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    extra, missing = (
        sorted(rows.elements(), key=get_sort_key)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(
        missing
    ), f"{len(extra)} unexpected: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}\nnot {expected_row}"


def assert_matches_expected_schema(result_df: DataFrame, job_name: str) -> None:
    """Assert that a job's column names, types and order match the schema that stored results and consumers rely on."""
    expected_schemas = (
        Path(__file__)
        .with_name("result_columns.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    assert (
        f"{job_name}: {', '.join(map(' '.join, result_df.dtypes))}" in expected_schemas
    )


def assert_matches_sql(
    result_df: DataFrame, job: Callable, connection: duckdb.DuckDBPyConnection
) -> None:
    """Assert that a result matches the job's SQL definition, ignoring columns the definition omits."""
    comparable_df = result_df.drop(*get_omitted_columns(job))
    cursor = connection.execute(get_job_sql(job))
    assert comparable_df.columns == [column[0] for column in cursor.description]
    assert_same_rows(comparable_df, cursor.fetchall())
