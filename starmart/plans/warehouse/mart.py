"""The mart: a narrow fact table, dimensions pruned to the referenced members, and the amount reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import to_amount, total
from starmart.operators.audit import check_keys
from starmart.operators.dimensions import SOURCE, UNKNOWN_KEY, Dimension
from starmart.operators.rows import union_all
from starmart.operators.star import prune_dimension, star_join
from starmart.plans import assignments as A
from starmart.plans import star_schema as S
from starmart.plans.warehouse.integration import (
    INTEGRATION,
    WIDE_FACT,
    integration_table_name,
)
from starmart.sources.layers import Layer, Snapshot
from starmart.sources.scratch import materialize, scratch_scope

LANDING = "landing"
MART = "dwh"
MART_FACT = "fact_incarichi"
AMOUNT_CHECK = "check_importo"


def mart_table_name(dimension: Dimension) -> str:
    """Return the name of a dimension's table in the mart."""
    return f"dim_{dimension.name}"


def build_star_tables(integration: Snapshot) -> dict[str, DataFrame]:
    """Build the mart's fact table and pruned dimensions from an integration snapshot, keyed by table name."""
    fact_df = integration.read(WIDE_FACT).select(*S.MART_FACT_COLUMNS)
    referenced_keys = split_keys_by_dimension(
        materialize(
            unpivot_fact_keys(fact_df).select("dimension", "key").distinct(), "keys"
        )
    )
    dimensions = {
        mart_table_name(dimension): prune_dimension(
            integration.read(integration_table_name(dimension)), keys_df, dimension.key
        )
        for dimension, keys_df in referenced_keys.items()
    }
    return {MART_FACT: fact_df, **dimensions}


def split_keys_by_dimension(keys_df: DataFrame) -> dict[Dimension, DataFrame]:
    """Split ``(dimension, key)`` rows into one DataFrame per dimension, renaming ``key`` to its key column."""
    return {
        dimension: keys_df.filter(F.col("dimension") == dimension.name).select(
            F.col("key").alias(dimension.key)
        )
        for dimension in S.DIMENSIONS
    }


def publish_mart(
    integration: Snapshot, layer: Layer, reconcile_with: A.Landing | None = None
) -> Snapshot:
    """Rebuild the mart from ``integration``. If ``reconcile_with`` is given, also write the amount reconciliation."""
    with scratch_scope(layer.spark), layer.replace(built_from=integration) as mart:
        mart.write_all(build_star_tables(integration))
        if reconcile_with:
            mart.write(AMOUNT_CHECK, reconcile(reconcile_with, integration, mart))
    return mart


def reconcile(landing: A.Landing, integration: Snapshot, mart: Snapshot) -> DataFrame:
    """Sum the amounts per source in each layer, from that layer's own tables. Mismatches are reported, not raised.

    The mart total reflects a join to all seven dimensions, so a missing member lowers it and a duplicate inflates it.
    A single pass over the keys finds the dimensions with such violations. Only those need to be joined to the fact
    table, since a join to any other is guaranteed to return each fact row exactly once.
    """
    fact_df = mart.read(MART_FACT)
    key_checks_df = check_keys(
        union_dimension_members(mart),
        unpivot_fact_keys(fact_df),
        "key",
        by=["dimension"],
    )
    invalid_dimensions = (
        key_checks_df.filter("violates OR key IS NULL")
        .agg(F.collect_set("dimension"))
        .first()[0]
    )
    dimensions = {
        d: mart.read(mart_table_name(d)).select(d.key)
        for d in S.DIMENSIONS
        if d.name in invalid_dimensions
    }
    facts_by_layer = {
        INTEGRATION: integration.read(WIDE_FACT),
        MART: star_join(fact_df, dimensions),
    }
    landing_totals = [
        landing_df.select(
            total(to_amount(source.columns[A.AMOUNT])),
            F.lit(source.label),
            F.lit(LANDING),
        )
        for source, landing_df in landing.tables.items()
    ]
    fact_totals = [
        fact_df.groupBy(SOURCE)
        .agg(total(A.AMOUNT).alias(A.AMOUNT))
        .select(A.AMOUNT, SOURCE, F.lit(layer))
        for layer, fact_df in facts_by_layer.items()
    ]
    return union_all(
        totals_df.toDF(A.AMOUNT, SOURCE, "layer")
        for totals_df in landing_totals + fact_totals
    )


def union_dimension_members(mart: Snapshot) -> DataFrame:
    """Return the members of all dimensions as ``dimension``, ``key`` and ``member`` (the natural key as a string).

    ``member`` is null for an unknown member.
    """
    members_df = union_all(
        mart.read(mart_table_name(dimension))
        .select(
            F.lit(dimension.name),
            dimension.key,
            F.col(dimension.natural_key).cast("string"),
        )
        .toDF("dimension", "key", "member")
        for dimension in S.DIMENSIONS
    )
    return members_df.withColumn(
        "member", F.when(F.col("key") != UNKNOWN_KEY, F.col("member"))
    )


def unpivot_fact_keys(fact_df: DataFrame) -> DataFrame:
    """Unpivot the foreign keys into rows of amount, ``dimension`` and ``key``, so that one scan covers all seven."""
    key_columns = [
        F.col(dimension.key).alias(dimension.name) for dimension in S.DIMENSIONS
    ]
    return fact_df.unpivot(A.AMOUNT, key_columns, "dimension", "key")


def aggregate_key_usage(fact_df: DataFrame) -> DataFrame:
    """Return the fact row count and total amount for each ``dimension`` and ``key``."""
    grouped = unpivot_fact_keys(fact_df).groupBy("dimension", "key")
    return grouped.agg(F.count("*").alias("fact_rows"), total(A.AMOUNT).alias(A.AMOUNT))


def aggregate_member_usage(mart: Snapshot) -> DataFrame:
    """Return every published member with the count and total amount of the fact rows that reference it."""
    usage_df = aggregate_key_usage(mart.read(MART_FACT))
    return (
        union_dimension_members(mart)
        .join(usage_df, ["dimension", "key"], "left")
        .fillna(0, ["fact_rows"])
        .drop("key")
    )
