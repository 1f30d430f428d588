"""Graph algorithms as iterative joins. Each iteration is materialized, so executor loss recomputes only one step."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import HotKeys, lookup_join
from starmart.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a representative node of its ``component``.

    Repeatedly merges each node into its minimum neighbour until no edges remain. The first iteration compares node
    IDs, which immediately resolves components whose nodes are all adjacent to their smallest node. Later iterations
    compare reseeded hashes, so the graph is expected to shrink by a constant factor and even a long chain needs only
    O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(edges.select("a", "b"), "edges")
    merges = []
    for iteration in count():
        merges.append(materialize(_choose_merge_targets(edges, iteration), "merges"))
        edges = materialize(_contract_edges(edges, merges[-1]), "edges")
        if edges.isEmpty():
            break

    labels = merges.pop()
    for previous_labels in reversed(merges):
        joined = lookup_join(
            previous_labels, labels.toDF("component", "final"), ["component"]
        )
        labels = materialize(
            joined.select("node", F.coalesce("final", "component").alias("component")),
            "labels",
        )
    return labels


def _choose_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, by ID in the first iteration and by hash after."""
    candidates = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, candidate)"
    )
    target = (
        F.min_by("candidate", F.xxhash64(F.lit(iteration), "candidate"))
        if iteration
        else F.min("candidate")
    )
    return candidates.groupBy("node").agg(target.alias("component"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their merge targets, dropping self-loops and duplicate edges."""
    relabelled = edges
    hot_keys = HotKeys(edges, ["a"], ["b"])
    for column in ("a", "b"):
        relabelled = lookup_join(
            relabelled,
            merges.toDF(column, f"new_{column}"),
            [column],
            "inner",
            hot_keys=hot_keys,
        )
    endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
        "new_a", "new_b"
    ).alias("b")
    return relabelled.filter("new_a != new_b").select(*endpoints).distinct()


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve pointers ``(start, target)``, one per start, to a terminal node that has no pointer or points to itself.

    Returns ``start``, ``end``, ``hops`` and ``in_cycle``; end and hops are null if the chain reaches a cycle. Pointer
    jumping doubles the distance covered in each iteration. If an iteration resolves no chains, only cycles remain.
    """
    has_next = F.col("start") != F.col("target")
    first_hops = pointers.select(
        "start", "target", has_next.cast("bigint").alias("hops"), has_next.alias("open")
    )
    chains = materialize(first_hops, "chains")
    previous_count = None
    while (unresolved_count := chains.filter("open").count()) not in (
        0,
        previous_count,
    ):
        previous_count = unresolved_count
        successors = chains.toDF("target", "next_target", "next_hops", "next_open")
        extended_chains = lookup_join(chains, successors, ["target"]).select(
            "start",
            F.coalesce("next_target", "target").alias("target"),
            (F.col("hops") + F.zeroifnull("next_hops")).alias("hops"),
            F.coalesce("next_open", F.lit(False)).alias("open"),
        )
        chains = materialize(extended_chains, "chains")

    is_resolved = ~F.col("open")
    return chains.select(
        "start",
        F.when(is_resolved, F.col("target")).alias("end"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
        F.col("open").alias("in_cycle"),
    )
