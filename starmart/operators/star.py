"""Joins between a fact table and its dimensions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.dimensions import UNKNOWN_KEY, Dimension
from starmart.operators.joins import HotKeys, lookup_join
from starmart.operators.numbering import POSITION
from starmart.operators.rows import union_all
from starmart.operators.sizing import can_broadcast
from starmart.sources.scratch import materialize


def lookup_keys(
    sources: Sequence[DataFrame], dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Union the sources and look up each dimension's surrogate key by its natural key.

    Null or unmatched values get the unknown member's key. So do the rows of a source without the natural key column,
    which skip that join.

    Rows from ``number_and_place_rows`` keep their partitioning. For a dimension too large to broadcast, only the
    position and natural key are shuffled for the lookup, and only the position and surrogate key are shuffled back.
    """

    def add_surrogate_keys(source: DataFrame) -> DataFrame:
        source_dimensions = [
            dimension
            for dimension in dimensions
            if dimension.natural_key in source.columns
        ]
        joined = source
        hot_keys = HotKeys(
            source, *[[dimension.natural_key] for dimension in source_dimensions]
        )
        for dimension in source_dimensions:
            join_keys = [dimension.natural_key]
            lookup = dimensions[dimension].select(*join_keys, dimension.key)
            if POSITION in source.columns and not can_broadcast(lookup):
                matched = lookup_join(
                    source.select(POSITION, *join_keys),
                    lookup,
                    join_keys,
                    "inner",
                    hot_keys=hot_keys,
                )
                joined = joined.join(matched.drop(*join_keys), POSITION, "left")
            else:
                joined = lookup_join(joined, lookup, join_keys, hot_keys=hot_keys)
        return joined.drop(POSITION)

    return union_all(map(add_surrogate_keys, sources)).fillna(
        UNKNOWN_KEY, [dimension.key for dimension in dimensions]
    )


def prune_dimension(members: DataFrame, used_keys: DataFrame, key: str) -> DataFrame:
    """Keep the members whose key is in ``used_keys``, the distinct keys referenced by a fact table.

    If nearly all of a large dimension is referenced, the few unused keys are broadcast to avoid shuffling attributes.
    """
    used_keys = used_keys.select(key)
    if not can_broadcast(used_keys) and not can_broadcast(members):
        unused_keys = materialize(
            members.select(key).join(used_keys, key, "left_anti"), "unused"
        )
        if can_broadcast(unused_keys):
            return members.filter(F.isnotnull(key)).join(unused_keys, key, "left_anti")
    return members.join(used_keys, key, "left_semi")


def star_join(fact: DataFrame, dimensions: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Inner-join the fact table to its dimensions, whose non-key columns must have unique names.

    A missing member drops fact rows and a duplicate member multiplies them, which reconciliation relies on.

    Dimensions that need a shuffle are joined first, in the given order, so broadcast attributes are never shuffled.
    """
    joined = fact
    hot_keys = HotKeys(fact, *[[dimension.key] for dimension in dimensions])
    for dimension in sorted(
        dimensions, key=lambda dimension: can_broadcast(dimensions[dimension])
    ):
        joined = lookup_join(
            joined, dimensions[dimension], [dimension.key], "inner", hot_keys=hot_keys
        )
    attributes = [
        column
        for dimension, members in dimensions.items()
        for column in members.drop(dimension.key).columns
    ]
    return joined.select(*fact.columns, *attributes)
