"""Primary and foreign key checks for the star schema, run after each load because Parquet enforces no constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.audit import FOREIGN_KEY, PRIMARY_KEY, check_keys
from starmart.operators.rows import literal_rows, union_all
from starmart.plans import star_schema as S
from starmart.plans.warehouse.mart import (
    MART_FACT,
    unpivot_fact_keys,
    union_dimension_members,
)
from starmart.plans.warehouse.refresh import Warehouse
from starmart.sources.layers import Snapshot, replace_table
from starmart.sources.scratch import materialize

VIOLATIONS_TABLE = "key_violations"


def check_constraints(mart: Snapshot, out_dir: str | None = None) -> DataFrame:
    """Summarise all fourteen constraint checks on a stored mart, and write invalid keys to the violations table."""
    keys_df = check_keys(
        union_dimension_members(mart),
        unpivot_fact_keys(mart.read(MART_FACT)),
        "key",
        by=["dimension"],
    )
    # Aggregate each constraint's valid keys into one row, so the materialized data grows only with the violations.
    results_df = keys_df.groupBy(
        "dimension",
        "kind",
        "violates",
        F.when(keys_df.violates, keys_df.key).alias("offender"),
    ).agg(F.sum("row_count").alias("row_count"), F.count("key").alias("keys"))
    results_df = materialize(results_df, "keys")
    violations_df = results_df.filter("violates").selectExpr(
        "dimension", "kind", "offender AS key", "row_count"
    )
    replace_table(violations_df, out_dir, VIOLATIONS_TABLE)

    constraints = [
        (dimension.name, kind)
        for dimension in S.DIMENSIONS
        for kind in (PRIMARY_KEY, FOREIGN_KEY)
    ]
    return (
        union_all(
            [
                results_df,
                literal_rows(mart.spark, constraints, "dimension string, kind string"),
            ]
        )
        .groupBy("dimension", "kind")
        .agg(
            F.sum("row_count").alias("rows_checked"),
            F.sum("keys").alias("distinct_keys"),
            F.sum(F.when(F.col("violates"), F.col("row_count"))).alias("violations"),
        )
        .fillna(0)
    )


def mart_constraint_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mart_dir: str | None = None,
) -> DataFrame:
    """Check the mart's seven primary and seven foreign keys, loading the mart first if it does not exist."""
    return check_constraints(
        Warehouse.at(spark, out_dir, mart_dir=mart_dir).ensure_mart(data_dir), out_dir
    )
