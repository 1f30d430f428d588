"""Partition the pairwise comparisons within arbitrarily large cells into size-bounded tiles."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tasks import prepare_executors
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize


def compare_in_tiles(
    members: DataFrame,
    capacity: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    returns: str,
) -> DataFrame:
    """Compare each core member of a cell with every other member, covering each pair in exactly one ``compare`` call.

    ``members`` is a materialized table with ``cell``, ``node`` (unique within its cell), ``is_core``, ``load`` and any
    payload columns. Core and non-core members are hashed separately into chunks with a load of about ``capacity``. A
    tile pairs a core chunk with any chunk. When a chunk is paired with itself, ``compare`` gets the same table twice.
    """
    prepare_executors(members.sparkSession)
    is_core, load = F.col("is_core"), F.col("load")
    cells = members.groupBy("cell").agg(
        F.ceil(F.sum(F.when(is_core, load).otherwise(0)) / capacity).alias(
            "core_chunks"
        ),
        F.ceil(F.sum(F.when(is_core, 0).otherwise(load)) / capacity).alias(
            "other_chunks"
        ),
    )
    core_chunks = F.col("core_chunks")
    other_chunks = F.col("other_chunks")
    node_hash = F.xxhash64("node")
    chunk = F.when(is_core, F.pmod(node_hash, core_chunks)).otherwise(
        core_chunks + F.pmod(node_hash, other_chunks)
    )
    partner_chunks = F.sequence(
        F.lit(0), core_chunks + F.when(is_core, other_chunks).otherwise(0) - 1
    )
    tiled = (
        lookup_join(
            members,
            materialize(cells.filter(core_chunks > 0), "cells"),
            ["cell"],
            "inner",
        )
        .select(
            *members.columns,
            chunk.alias("chunk"),
            F.explode(partner_chunks).alias("partner")
        )
        .withColumns(
            {"low": F.least("chunk", "partner"), "high": F.greatest("chunk", "partner")}
        )
    )

    def compare_chunks(tile: pa.Table) -> pa.Table:
        if tile["low"][0] == tile["high"][0]:
            return compare(tile, tile)
        return compare(
            *(
                tile.filter(pc.field("chunk") == pc.field(side))
                for side in ("low", "high")
            )
        )

    return tiled.groupBy("cell", "low", "high").applyInArrow(compare_chunks, returns)
