"""Scratch tables stored in the shared directory set by ``spark.checkpoint.dir``.

A scratch table survives executor loss, truncates the lineage of a long plan, and has a known size that Spark can
use to choose a join strategy.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmart.session import parquet_codec
from starmart.sources.folders import create_temporary_folder, remove_folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Scratch tables are read in full and only a few times. Disabling dictionary encoding and statistics makes writes
# about twice as fast, and makes the on-disk size a better estimate of the in-memory size.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_scope_tables: ContextVar[list[str] | None] = ContextVar(
    "scratch tables of the current scope", default=None
)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors. It is deleted when the application exits."""
    return f"{_get_application_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(
    df: DataFrame, label: str = "table", *, lasting: bool = False
) -> DataFrame:
    """Compute ``df`` once, write it to a scratch table and return a DataFrame that reads it back.

    The table is deleted when the enclosing ``scratch_scope`` exits. If there is no scope, or ``lasting`` is true, it
    is kept until the application exits.
    """
    path = (
        scratch_path(df.sparkSession, label)
        if lasting
        else _allocate_scoped_path(df.sparkSession, label)
    )
    df.write.options(**_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_compact(
    df: DataFrame, label: str = "table", *, buckets: tuple[int, str] | None = None
) -> DataFrame:
    """Like ``materialize``, but for large tables where storage size matters more than encoding time.

    ``buckets`` is a ``(num_buckets, column)`` pair. A join on the bucket column shuffles only the other side.
    """
    spark = df.sparkSession
    path = _allocate_scoped_path(df.sparkSession, label)
    writer = df.write.option("compression", parquet_codec(spark)).option(
        "parquet.writer.version", "v2"
    )
    if buckets is None:
        writer.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    # Bucketing requires a catalog table. Dropping it leaves the files and the DataFrame's bucket spec intact.
    table_name = f"scratch_{uuid.uuid4().hex}"
    try:
        writer.bucketBy(*buckets).saveAsTable(table_name, format="parquet", path=path)
        return spark.table(table_name).select(*df.columns)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _allocate_scoped_path(spark: SparkSession, label: str) -> str:
    path = scratch_path(spark, label)
    if (scoped_paths := _scope_tables.get()) is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. DataFrames used after the block must not depend on them."""
    scoped_paths: list[str] = []
    token = _scope_tables.set(scoped_paths)
    try:
        yield
    finally:
        _scope_tables.reset(token)
        for path in scoped_paths:
            remove_folder(spark, path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` for the duration of the block and unpersist it on exit.

    Partitions are recomputed after executor loss, so unlike a scratch table this requires a deterministic ``df``.
    """
    df.persist()
    try:
        df.select().write.format("noop").mode("append").save()
        yield df
    finally:
        df.unpersist()


def _get_application_folder(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = f"file://{tempfile.gettempdir()}"
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = create_temporary_folder(spark, shared_dir)
    return _application_folders[cache_key]
