"""Weighted PageRank on a bipartite graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import HotKeys, lookup_join
from starmart.operators.sizing import estimate_num_partitions
from starmart.sources.scratch import cached, materialize

# Number of steps between materializing scores. Bounds both the query plan size and recomputation after executor loss.
_STEPS_PER_TABLE = 7

# A node's edges are split into salt buckets, sized so that this many fit in an average partition.
_SLICES_PER_PARTITION = 4


def bipartite_pagerank(
    edges: DataFrame,
    sides: tuple[str, str],
    weight: str,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Run PageRank from uniform initial scores, following each edge in both directions in proportion to its weight.

    ``edges`` has one row per connected pair, with the two nodes in the columns named by ``sides``. Returns each
    ``node`` with its ``side``, total ``weight`` and ``score``.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    edges = materialize(
        edges.select(*sides, F.col(weight).alias("link_weight")), "links"
    )
    degrees = (
        edges.unpivot("link_weight", list(sides), "side", "node")
        .groupBy("side", "node")
        .agg(F.sum("link_weight").alias("weight"), F.count("*").alias("degree"))
    )
    nodes = materialize(
        degrees.withColumn("id", F.monotonically_increasing_id()), "nodes"
    )
    node_count, edge_count = nodes.agg(F.count("*"), F.sum("degree") / 2).first()
    if not node_count:
        return nodes.select("side", "node", "weight", F.lit(0.0).alias("score"))

    num_partitions = estimate_num_partitions(edges)
    endpoints = _describe_edge_endpoints(
        edges,
        nodes,
        sides,
        links_per_slice=max(edge_count / num_partitions / _SLICES_PER_PARTITION, 1),
    )
    with cached(
        _build_transitions(endpoints, "a", "b", num_partitions)
    ) as a_to_b, cached(
        _build_transitions(endpoints, "b", "a", num_partitions)
    ) as b_to_a:
        scores = _propagate_scores([a_to_b, b_to_a], node_count, iterations, damping)
    return nodes.join(scores, "id").select("side", "node", "weight", "score")


def _describe_edge_endpoints(
    edges: DataFrame, nodes: DataFrame, sides: tuple[str, str], links_per_slice: float
) -> DataFrame:
    """Replace each edge's endpoints with structs ``a`` and ``b`` holding the node ID, weight and salt bucket count."""
    num_salts = F.ceil(F.col("degree") / links_per_slice).cast("int")
    endpoints = edges
    for side, endpoint_col in zip(sides, "ab", strict=True):
        node_struct = F.struct("id", "weight", num_salts.alias("slices")).alias(
            endpoint_col
        )
        side_nodes = nodes.filter(F.col("side") == side).select(
            F.col("node").alias(side), node_struct
        )
        endpoints = lookup_join(
            endpoints, side_nodes, [side], "inner", hot_keys=HotKeys(edges, [side])
        )
    return materialize(endpoints.drop(*sides), "link-ends")


def _build_transitions(
    endpoints: DataFrame, src: str, dst: str, num_partitions: int
) -> DataFrame:
    """Return each edge's transition probability as ``share``, pre-partitioned so later joins shuffle only scores.

    Edges of high-degree nodes are split into salt buckets, each of which receives a copy of the node's score.
    """
    transitions = endpoints.selectExpr(
        f"{src}.id",
        f"pmod(hash({dst}.id), {src}.slices) AS slice",
        f"link_weight / {src}.weight AS share",
        f"{dst}.id AS receiver",
        f"{dst}.slices",
    )
    return transitions.repartition(num_partitions, "id", "slice").sortWithinPartitions(
        "id", "slice"
    )


def _propagate_scores(
    transitions: Sequence[DataFrame], node_count: int, iterations: int, damping: float
) -> DataFrame:
    """Propagate scores along the two ``transitions`` tables in turn and materialize the final ``score`` per ``id``.

    Each side's scores depend only on the other side's previous scores. Each step therefore propagates two consecutive
    iterations, ``previous`` and ``latest``, in one direction, which is half the work of propagating in both.
    """
    score_aggs = [
        (
            (1 - damping) / node_count + damping * F.sum(F.col("share") * F.col(column))
        ).alias(column)
        for column in ("previous", "latest")
    ]

    def aggregate_scores(contributions: DataFrame) -> DataFrame:
        return (
            contributions.groupBy("receiver", "slices")
            .agg(*score_aggs)
            .withColumnRenamed("receiver", "id")
        )

    def propagate(scores: DataFrame, step: int) -> DataFrame:
        salted_scores = scores.selectExpr(
            "id", "previous", "latest", "explode(sequence(0, slices - 1)) AS slice"
        )
        return aggregate_scores(
            salted_scores.join(transitions[step % 2], ["id", "slice"])
        )

    initial = F.lit(1 / node_count)
    scores = aggregate_scores(
        transitions[0].withColumns({"previous": initial, "latest": initial})
    ).withColumn("previous", initial)
    for step in range(1, iterations):
        scores = propagate(
            materialize(scores, "scores") if step % _STEPS_PER_TABLE == 0 else scores,
            step,
        )

    side_scores = materialize(scores, "scores")
    other_side_scores = materialize(
        propagate(side_scores, iterations).selectExpr("id", "previous AS score"),
        "scores",
    )
    return side_scores.selectExpr("id", "latest AS score").union(other_side_scores)
