"""Build and maintain dimensions: one member per natural key, surrogate keys, and an unknown member."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_on
from starmart.operators.numbering import next_number, number_rows
from starmart.operators.rows import union_all
from starmart.sources.scratch import materialize

SOURCE = "source_system"
SOURCE_RANK = "source_rank"
GENERATED_SOURCE = "etl"
UNKNOWN_KEY = -1


@dataclass(frozen=True, eq=False)
class Dimension:
    """The definition of a dimension.

    Attributes:
        name: The dimension name used in table names and reports.
        key: The surrogate key column, in both the dimension and fact tables.
        natural_key: The column that identifies a member in the source rows.
        unknown: Column values for the unknown member. Unspecified columns are null.
        attributes: Descriptive columns. Each independently takes its maximum non-null value across the member's rows.
        sources: Source systems in priority order. A member's attributes come only from its highest-priority source.
        null_is_member: Whether rows with a null natural key form a member.
        numbered_in_order: Whether surrogate keys are assigned in natural key order, which requires a sort.
    """

    name: str
    key: str
    natural_key: str
    unknown: Mapping[str, object]
    attributes: tuple[str, ...] = ()
    sources: tuple[str, ...] = ()
    null_is_member: bool = False
    numbered_in_order: bool = False


def with_source_rank(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Filter to the dimension's source systems and add each row's 1-based source priority."""
    rank = F.array_position(F.lit(list(dimension.sources)), F.col(SOURCE)).cast("int")
    return df.filter(F.col(SOURCE).isin(*dimension.sources)).withColumn(
        SOURCE_RANK, rank
    )


def distinct_member_versions(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate on the natural key and attributes, keeping the highest-priority source.

    The resulting members are unchanged. Unlike a plain ``distinct``, this is not optimised away before an aggregation.
    """
    best_source = F.element_at(
        F.lit(list(dimension.sources)), F.min(SOURCE_RANK)
    ).alias(SOURCE)
    return (
        with_source_rank(df, dimension)
        .groupBy(dimension.natural_key, *dimension.attributes)
        .agg(best_source)
    )


def deduplicate_members(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate rows tagged with ``source_system`` to one per natural key, in a single aggregation."""
    best_rank = F.min(SOURCE_RANK)

    def resolve_attribute(attribute: str) -> Column:
        ranks = range(1, len(dimension.sources) + 1)
        max_per_source = [
            F.max(F.when(F.col(SOURCE_RANK) == rank, F.col(attribute)))
            for rank in ranks
        ]
        return F.element_at(F.array(*max_per_source), best_rank).alias(attribute)

    # Filter on a count so Spark does not re-evaluate an expensive natural key expression just for the null check.
    is_member = (
        F.lit(True) if dimension.null_is_member else F.count(dimension.natural_key) > 0
    )
    return (
        with_source_rank(df, dimension)
        .groupBy(dimension.natural_key)
        .agg(
            *map(resolve_attribute, dimension.attributes),
            F.element_at(F.lit(list(dimension.sources)), best_rank).alias(SOURCE),
            is_member.alias("_is_member"),
        )
        .filter("_is_member")
        .drop("_is_member")
    )


def with_unknown_member(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Append the unknown member, which facts reference when their natural key is null or unmatched."""
    values = {**dimension.unknown, dimension.key: UNKNOWN_KEY, SOURCE: GENERATED_SOURCE}
    one_row = members.sparkSession.range(0, 1, numPartitions=1).drop("id")
    return union_all(
        [
            members,
            one_row.withColumns(
                {column: F.lit(value) for column, value in values.items()}
            ),
        ]
    )


def build_dimension(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate members, assign consecutive surrogate keys from 1 and append the unknown member."""
    return with_unknown_member(
        _generate_surrogate_keys(
            deduplicate_members(df, dimension), dimension, start=1
        ),
        dimension,
    )


def assign_surrogate_keys(
    members: DataFrame, existing: DataFrame, dimension: Dimension, first_new_key: int
) -> DataFrame:
    """Reuse surrogate keys from ``existing`` and generate keys for new members, starting at ``first_new_key``."""
    key_map = existing.filter(F.col(dimension.key) != UNKNOWN_KEY).select(
        dimension.natural_key, dimension.key
    )
    joined = materialize(
        join_on(members, key_map, [dimension.natural_key], "left", match_nulls=True),
        "members",
    )
    unmatched = joined.filter(F.isnull(dimension.key)).drop(dimension.key)
    new_members = _generate_surrogate_keys(unmatched, dimension, start=first_new_key)
    return new_members.unionByName(joined.filter(F.isnotnull(dimension.key)))


def upsert_dimension(
    existing: DataFrame, updates: DataFrame, dimension: Dimension
) -> DataFrame:
    """Upsert rows into an existing dimension, preserving all its members and their surrogate keys.

    Within a source, attribute values can only increase. Each existing member already aggregates the rows it was built
    from, so those are not read again.
    """
    members = deduplicate_members(union_all([existing, updates]), dimension)
    return with_unknown_member(
        assign_surrogate_keys(
            members, existing, dimension, next_number(existing, dimension.key)
        ),
        dimension,
    )


def _generate_surrogate_keys(
    members: DataFrame, dimension: Dimension, start: int
) -> DataFrame:
    sort_cols = (
        [F.asc_nulls_last(dimension.natural_key)] if dimension.numbered_in_order else []
    )
    return number_rows(members, dimension.key, order_by=sort_cols, start=start)
