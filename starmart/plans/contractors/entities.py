"""Contractor entity resolution: group legal names linked by a shared tax identifier, directly or transitively."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import most_frequent
from starmart.functions.money import total
from starmart.functions.tax_ids import normalize_identifier
from starmart.functions.text import has_text
from starmart.operators.graphs import connected_components
from starmart.operators.joins import lookup_join
from starmart.plans import assignments as A
from starmart.sources.scratch import materialize

ENTITY = "entity_name"


def build_contractor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by raw non-blank name and tax identifiers, then normalize the names and identifiers."""
    assignments = A.fact_rows(spark, data_dir, [A.COLLABORAZIONE]).filter(
        has_text(A.CONTRACTOR)
    )
    spend_by_variant = assignments.groupBy(A.CONTRACTOR, *A.TAX_IDENTIFIERS).agg(
        *A.spend_aggregates()
    )
    normalized_ids = {
        column: normalize_identifier(column) for column in A.TAX_IDENTIFIERS
    }
    return A.title_case_names(spend_by_variant).withColumns(normalized_ids)


def resolve_entities(records: DataFrame) -> DataFrame:
    """Return each name that is linked to another, with its entity's minimum name and ``entity_size``.

    Each name is linked only to the minimum name for each of its identifiers. This gives the same connected components
    as linking all pairs, with at most one edge per name and identifier.
    """
    name_ids = records.select(
        A.CONTRACTOR, F.explode(F.array(*A.TAX_IDENTIFIERS)).alias("identifier")
    )
    name_ids = A.filter_not_null(name_ids, "identifier").withColumnRenamed(
        A.CONTRACTOR, "a"
    )
    shared_ids = (
        name_ids.groupBy("identifier")
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter("b != last")
    )
    edges = (
        lookup_join(name_ids, shared_ids.drop("last"), ["identifier"], "inner")
        .filter("a != b")
        .select("a", "b")
    )

    components = connected_components(edges.distinct())
    entities = components.groupBy("component").agg(
        F.min("node").alias(ENTITY), F.count("*").alias("entity_size")
    )
    resolved = lookup_join(components, entities, ["component"], "inner")
    return resolved.select(F.col("node").alias(A.CONTRACTOR), ENTITY, "entity_size")


def contractor_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every legal name to its entity. A name with no shared identifier forms a singleton entity."""
    records = materialize(build_contractor_records(spark, data_dir), "contractors")
    names = (
        records.select(A.CONTRACTOR)
        .distinct()
        .join(resolve_entities(records), A.CONTRACTOR, "left")
    )
    return names.withColumn(ENTITY, F.coalesce(ENTITY, A.CONTRACTOR)).fillna(
        1, ["entity_size"]
    )


def contractor_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a golden record per entity: its most frequent name and identifiers, and total spend across its names."""
    records = materialize(build_contractor_records(spark, data_dir), "contractors")
    entity_lookup = materialize(
        resolve_entities(records).drop("entity_size"), "entities"
    )
    identity_fields = (A.CONTRACTOR, *A.TAX_IDENTIFIERS)
    value_stats = (
        lookup_join(records, entity_lookup, [A.CONTRACTOR])
        .withColumn(ENTITY, F.coalesce(ENTITY, A.CONTRACTOR))
        .unpivot(
            [ENTITY, "assignments", A.AMOUNT], list(identity_fields), "field", "value"
        )
        .filter(F.isnotnull("value"))
        .groupBy(ENTITY, "field", "value")
        .agg(*A.spend_rollup_aggregates())
    )

    most_frequent_values = [
        most_frequent(
            F.when(F.col("field") == field, F.col("value")), "assignments"
        ).alias(field)
        for field in identity_fields
    ]
    is_name = F.col("field") == A.CONTRACTOR
    return value_stats.groupBy(ENTITY).agg(
        *most_frequent_values,
        F.count_if(is_name).alias("names"),
        F.sum(F.when(is_name, F.col("assignments"))).alias("assignments"),
        total(F.when(is_name, F.col(A.AMOUNT))).alias(A.AMOUNT),
    )
