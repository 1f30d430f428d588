"""End-to-end load from the publishers' raw export files to the published mart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.functions.money import total_or_zero
from starmart.operators.dimensions import SOURCE
from starmart.operators.rows import literal_rows, union_all
from starmart.plans import assignments as A
from starmart.plans.landing.exports import (
    QUARANTINE_TABLE,
    read_export_lines,
    land_feed,
    filter_data_lines,
)
from starmart.plans.warehouse.errors import error_table_name
from starmart.plans.warehouse.mart import MART_FACT
from starmart.plans.warehouse.refresh import Warehouse
from starmart.sources.tables import MANAGER_ALIASES

# Possible load outcomes for an exported record.
RECORD_OUTCOMES = ("rejected", "without_amount", "published")


def warehouse_from_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest both feeds, rebuild the warehouse from them, and reconcile record counts against the exports.

    Each outcome is counted from a different stored table: the quarantine, error and mart fact tables. As a result,
    ``unaccounted`` is 0 only if no record was dropped or duplicated during the load.
    """
    lines = read_export_lines(spark, data_dir, export_dir)
    snapshots = run_concurrently(
        spark,
        *[partial(land_feed, lines, source, out_dir, strict) for source in A.SOURCES],
    )
    snapshots_by_source = dict(zip(A.SOURCES, snapshots, strict=True))
    tables = {
        source: snapshot.read(source.table.name).drop("file_name")
        for source, snapshot in snapshots_by_source.items()
    }

    warehouse = Warehouse.at(spark, out_dir)
    mart = warehouse.refresh(A.Landing(tables, MANAGER_ALIASES.read(spark, data_dir)))
    integration = warehouse.integration.current()

    tagged_dfs = [
        mart.read(MART_FACT).select(SOURCE, F.lit("published").alias("step"), A.AMOUNT)
    ]
    for source, snapshot in snapshots_by_source.items():
        steps = {
            "records": filter_data_lines(lines, source),
            "rejected": snapshot.read(QUARANTINE_TABLE),
            "without_amount": integration.read(error_table_name(source)).filter(
                F.col("error_code") == A.MISSING_AMOUNT
            ),
        }
        tagged_dfs += [
            df.select(F.lit(source.label), F.lit(step)).toDF(SOURCE, "step")
            for step, df in steps.items()
        ]
    sources_df = literal_rows(
        spark, [(source.label,) for source in A.SOURCES], f"{SOURCE} string"
    )

    counts = [
        F.count_if(F.col("step") == step).alias(step)
        for step in ("records", *RECORD_OUTCOMES)
    ]
    summary_df = (
        union_all([*tagged_dfs, sources_df])
        .groupBy(SOURCE)
        .agg(*counts, total_or_zero(A.AMOUNT).alias(A.AMOUNT))
    )
    return summary_df.withColumn(
        "unaccounted", F.col("records") - sum(map(F.col, RECORD_OUTCOMES))
    )
