"""Compare two published marts by their natural keys, since a full refresh may reassign every surrogate key."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.functions.money import TOTAL_TYPE
from starmart.operators.dimensions import UNKNOWN_KEY, Dimension
from starmart.operators.rows import union_all
from starmart.plans import assignments as A
from starmart.plans import star_schema as S
from starmart.plans.landing.changes import apply_changes, get_latest_changes
from starmart.plans.warehouse.integration import load_integration
from starmart.plans.warehouse.mart import (
    MART_FACT,
    aggregate_key_usage,
    mart_table_name,
    publish_mart,
)
from starmart.plans.warehouse.refresh import Warehouse
from starmart.sources.layers import Snapshot
from starmart.sources.scratch import materialize_compact
from starmart.sources.tables import COLLABORAZIONE_UPDATES


def compare_marts(earlier: Snapshot, later: Snapshot) -> DataFrame:
    """Return the members that were added or removed, or whose attributes, fact row count or total amount changed.

    Members are diffed first, so their attributes are shuffled once and only the diff is joined to the fact aggregates.
    """
    diff_df = union_all(
        _diff_members(
            _select_members(earlier, dimension),
            _select_members(later, dimension),
            dimension,
        ).select(F.lit(dimension.name).alias("dimension"), "*")
        for dimension in S.DIMENSIONS
    )
    for side, mart in (("before", earlier), ("after", later)):
        usage_df = aggregate_key_usage(mart.read(MART_FACT)).toDF(
            "dimension", "key", f"rows_{side}", f"total_{side}"
        )
        # Fall back to the other side's key to avoid skew: nulls would send all added or removed members to one task.
        join_key = F.coalesce(f"key_{side}", "key_before", "key_after")
        diff_df = diff_df.withColumn("key", join_key).join(
            usage_df, ["dimension", "key"], "left"
        )

    def measure_or_zero(name: str, side: str) -> Column:
        return F.zeroifnull(F.when(F.isnotnull(f"key_{side}"), F.col(f"{name}_{side}")))

    comparison_df = diff_df.select(
        "dimension",
        "member",
        "outcome",
        "changed_attributes",
        measure_or_zero("rows", "before").alias("rows_before"),
        measure_or_zero("rows", "after").alias("rows_after"),
        (measure_or_zero("total", "after") - measure_or_zero("total", "before"))
        .cast(TOTAL_TYPE)
        .alias("importo_delta"),
    )
    has_changes = "size(changed_attributes) > 0 OR rows_before != rows_after OR importo_delta != 0"
    return comparison_df.filter(f"outcome != 'changed' OR {has_changes}")


def _select_members(mart: Snapshot, dimension: Dimension) -> DataFrame:
    dimension_df = mart.read(mart_table_name(dimension))
    attributes = F.struct(*dimension_df.drop(dimension.key).columns)
    return dimension_df.select(
        F.col(dimension.key).alias("key"), attributes.alias("attributes")
    )


def _diff_members(
    before_df: DataFrame, after_df: DataFrame, dimension: Dimension
) -> DataFrame:
    in_before = F.isnotnull("before.attributes")
    in_after = F.isnotnull("after.attributes")
    old_natural_key, new_natural_key = (
        F.when(
            F.col(f"{side}.key") != UNKNOWN_KEY,
            F.col(f"{side}.attributes.{dimension.natural_key}").cast("string"),
        )
        for side in ("before", "after")
    )
    changed_attributes = [
        F.when(
            in_before
            & in_after
            & ~F.expr(f"before.attributes.{name} <=> after.attributes.{name}"),
            name,
        )
        for name in before_df.schema["attributes"].dataType.names
    ]
    return (
        before_df.alias("before")
        .join(
            after_df.alias("after"), old_natural_key.eqNullSafe(new_natural_key), "full"
        )
        .select(
            F.coalesce(old_natural_key, new_natural_key).alias("member"),
            F.when(~in_before, "added")
            .when(~in_after, "removed")
            .otherwise("changed")
            .alias("outcome"),
            F.array_compact(F.array(*changed_attributes)).alias("changed_attributes"),
            F.col("before.key").alias("key_before"),
            F.col("after.key").alias("key_after"),
        )
    )


def mart_release_diff(
    spark: SparkSession,
    data_dir: str,
    earlier_dir: str | None = None,
    later_dir: str | None = None,
) -> DataFrame:
    """Return the differences in members, attributes and amounts between the marts of two stored warehouses.

    Existing marts are not modified. A missing earlier mart is first built from the landing tables, and a missing later
    one from the landing tables with the change log applied.
    """

    def ensure_later_mart() -> Snapshot:
        warehouse = Warehouse.at(spark, later_dir)
        if warehouse.mart.is_loaded():
            return warehouse.mart.current()
        landing = A.Landing.read(spark, data_dir)
        changes_df = get_latest_changes(COLLABORAZIONE_UPDATES.read(spark, data_dir))
        merged_df = materialize_compact(
            apply_changes(landing.tables[A.COLLABORAZIONE], changes_df), "merged"
        )
        landing = replace(
            landing, tables={**landing.tables, A.COLLABORAZIONE: merged_df}
        )
        return publish_mart(
            load_integration(landing, warehouse.integration), warehouse.mart
        )

    earlier = Warehouse.at(spark, earlier_dir)
    return compare_marts(
        *run_concurrently(
            spark, lambda: earlier.ensure_mart(data_dir), ensure_later_mart
        )
    )
