"""Cluster near-duplicate embeddings using an exact metric range join.

Pivots partition the vectors into cells. A vector near a boundary is replicated to every cell where the triangle
inequality cannot rule out a match, and each cell is then joined independently.
"""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import fingerprint
from starmart.llm.kernels.metric_space import PivotCells, link_vectors
from starmart.llm.tasks import prepare_executors
from starmart.llm.tiles import compare_in_tiles
from starmart.operators.graphs import connected_components
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize, scratch_scope

# Limits on the broadcast pivots: the number of pivots and the total number of elements across them.
MAX_PIVOTS = 2048
MAX_PIVOT_VALUES = 1 << 22

# For tile sizing, a vector of up to this dimension is one unit of load; longer vectors count as several.
_TYPICAL_DIMENSION = 512


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    cell_vectors: int = 4096,
    tile_vectors: int = 8192,
) -> DataFrame:
    """Link and cluster rows whose ``embedding`` cosine similarity, in double precision, is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of directly linked rows), ``component_id``
    (the smallest id in its connected component) and ``kept``, which flags that smallest id.

    Pivots are sampled to give cells of about ``cell_vectors`` vectors, and each task compares two blocks of about
    ``tile_vectors`` vectors. Neither setting affects the result. Identical vectors are deduplicated before comparison,
    and pairs are never materialized. Pruning is effective on clustered data; for uniformly distributed
    high-dimensional vectors, any exact join is quadratic.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, and neither are
    vectors of different dimensions. Repeated rows count as duplicates. Rows with a null id are linked normally but
    never kept. Other columns are ignored, and empty input produces empty output.
    """
    embeddings = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").alias("vector")
    )
    is_valid = _is_valid_vector(F.col("vector"))
    deduplicated = (
        embeddings.filter(is_valid)
        .groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    )
    key_cols = {"node": F.monotonically_increasing_id(), "key": fingerprint("vector")}
    compare = partial(link_vectors, threshold)
    link_schema = "node bigint, links bigint, root bigint"
    with scratch_scope(vectors.sparkSession):
        nodes = materialize(deduplicated.withColumns(key_cols), "vectors")
        cell_members = _assign_cells(nodes, threshold, cell_vectors)
        links = materialize(
            compare_in_tiles(cell_members, tile_vectors, compare, link_schema), "links"
        )
        link_summary = materialize(
            _summarize_links(nodes, links), "groups", lasting=True
        )

    keyed = embeddings.select(
        "vec_id", fingerprint("vector").alias("key"), is_valid.alias("usable")
    )
    component_id = F.when(F.col("usable"), F.col("component_id")).otherwise(
        F.col("vec_id")
    )
    return lookup_join(keyed, link_summary, ["key"]).select(
        "vec_id",
        F.when(F.col("usable"), F.col("n_links")).otherwise(0).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: F.isnotnull(value) & (F.abs(value) < math.inf)
    )
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def _assign_cells(nodes: DataFrame, threshold: float, cell_vectors: int) -> DataFrame:
    """Assign each distinct vector to its own cell as a core member and replicate it to cells where it may match."""
    num_vectors, max_dim = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_pivots = max(
        min(
            math.ceil(num_vectors / cell_vectors),
            MAX_PIVOTS,
            MAX_PIVOT_VALUES // (max_dim or 1),
        ),
        1,
    )
    sampled = nodes.filter(
        F.pmod("key.high", F.lit(max(num_vectors // (4 * num_pivots), 1))) == 0
    )
    pivots = (
        sampled.orderBy("key.low")
        .limit(num_pivots)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )

    prepare_executors(nodes.sparkSession)
    cells = nodes.sparkSession.sparkContext.broadcast(PivotCells(pivots, threshold))

    @F.arrow_udf("array<bigint>")
    def find_cells(vectors: pa.Array) -> pa.Array:
        return cells.value.cells_of(vectors)

    assignments = materialize(
        nodes.select("node", "copies", "vector", find_cells("vector").alias("cells")),
        "placed",
    )
    return assignments.select(
        "node", "copies", "vector", F.posexplode("cells").alias("visit", "cell")
    ).withColumns(
        {
            "is_core": F.col("visit") == 0,
            "load": F.ceil(F.size("vector") / _TYPICAL_DIMENSION),
        }
    )


def _summarize_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each distinct vector; its duplicates share these values."""
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(
        links.filter("node != root").selectExpr("node AS a", "root AS b")
    )
    labeled_nodes = (
        nodes.drop("vector")
        .join(degrees, "node", "left")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    labeled_nodes = materialize(labeled_nodes, "components")
    min_ids = labeled_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    n_links = F.zeroifnull("links") + F.col("copies") - 1
    return lookup_join(labeled_nodes, min_ids, ["component"]).select(
        "key", n_links.alias("n_links"), "component_id"
    )
