"""An exact, size-aware Jaccard self-join (after Deng, Tao and Li, "Overlap set similarity joins", 2018).

Two similar sets share at least two elements of their *prefixes*, the rarest few elements of each. Small sets are
matched by enumerating the two-element subsets of their prefixes. This is selective even when every element is
frequent, but the number of subsets is quadratic in the set size. Large sets therefore scan the posting lists of their
prefix elements instead, and match the sets that appear there twice. The size boundary between small and large is
chosen from the estimated cost of the two strategies.

In both cases a *signature* (a subset or an element) maps to a posting list of sets. Short lists yield candidate pairs.
Long lists, caused by near-duplicate clusters, are never expanded; ``_find_long_list_edges`` resolves them exactly.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.kernels.set_overlaps import link_sets
from starmart.llm.kernels.shingle_counts import CLASSES_PER_DOUBLING, HASH_BITS
from starmart.llm.tiles import compare_in_tiles
from starmart.operators.joins import HotKeys, lookup_join
from starmart.sources.scratch import materialize

# Maximum length of a posting list that is expanded directly into pairs.
SHORT_POSTING_LIST_SIZE = 12

# Target number of elements per tile side. Each set counts as at least _MIN_LOAD elements.
TILE_ELEMENTS = 1 << 19
_MIN_LOAD = 1 << 9

# Cost of scanning one posting list entry, relative to shuffling one signature.
_STEP_COST = 1 / 200


def find_similarity_edges(
    sets: DataFrame, threshold: Fraction, large_from: int | None = None
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs with similarity >= ``threshold``.

    ``sets`` is a materialized table of distinct sets: a unique ``node``, the size ``n_shingles`` and the elements
    ``shared`` with other sets, sorted ascending. ``large_from`` overrides the cost-based size boundary.
    """
    unshared_count = F.col("n_shingles") - F.size("shared")
    prefix_length = F.size("shared") - _min_overlap(threshold) + 2
    prefixes = sets.select(
        "node",
        "n_shingles",
        (unshared_count / F.col("n_shingles")).alias("own_share"),
        F.slice("shared", 1, F.greatest(prefix_length, F.lit(0)).cast("int")).alias(
            "prefix"
        ),
    )
    large_from = choose_size_boundary(prefixes) if large_from is None else large_from
    postings = materialize(_build_postings(prefixes, threshold, large_from), "postings")

    list_stats = postings.groupBy("signature").agg(
        F.count("*").alias("length"),
        F.max("scans").alias("is_scanned"),
        # Sets in a long list are compared with two representatives: its most typical set and an arbitrary one.
        F.min_by(
            "node",
            F.col("own_share") + F.pmod(F.xxhash64("node"), F.lit(1 << 30)) / 2.0**50,
        ).alias("leader"),
        F.min_by("node", F.xxhash64("node", F.lit(1))).alias("deputy"),
    )
    list_stats = materialize(list_stats.filter("length > 1 AND is_scanned"), "lists")
    entries = materialize(
        lookup_join(postings.drop("own_share"), list_stats, ["signature"], "inner"),
        "listed",
    )

    is_short = F.col("length") <= SHORT_POSTING_LIST_SIZE
    long_lists = materialize(
        entries.filter(~is_short).select("node", "leader", "deputy").distinct(),
        "crowds",
    )
    representative_pairs = long_lists.selectExpr(
        "node AS a", "explode(array(leader, deputy)) AS b"
    )
    candidates = _candidates(entries.filter(is_short), threshold).union(
        representative_pairs
    )
    links = materialize(_verify_pairs(candidates, sets, threshold), "links")
    return links.union(
        _find_long_list_edges(long_lists, links, sets, threshold)
    ).filter("a != b")


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the minimum size of a large set, chosen to minimize the total enumeration and scan cost."""
    length = F.size("prefix").cast("double")
    list_lengths = F.transform(
        "prefix",
        lambda element: 2 ** (F.shiftright(element, HASH_BITS) / CLASSES_PER_DOUBLING),
    )
    # Bucket set sizes on a log scale, with four buckets per doubling.
    size_buckets = (
        prefixes.groupBy(F.floor(4 * F.log2("n_shingles")))
        .agg(
            F.max("n_shingles").alias("largest"),
            F.sum(length * (length - 1) / 2).alias("enumerating"),
            F.sum(
                length
                + _STEP_COST * F.aggregate(list_lengths, F.lit(0.0), lambda x, y: x + y)
            ).alias("scanning"),
        )
        .collect()
    )
    choices = [(0.0, 0)]
    for bucket in sorted(size_buckets):
        choices.append(
            (choices[-1][0] + bucket.enumerating - bucket.scanning, bucket.largest + 1)
        )
    return min(choices)[1]


def _min_overlap(threshold: Fraction) -> Column:
    return F.expr(
        f"(n_shingles * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    )


def _build_postings(
    prefixes: DataFrame, threshold: Fraction, large_from: int
) -> DataFrame:
    """Return each set's signatures, whether it ``scans`` their posting lists, and the ``votes`` a match contributes."""
    is_large = F.col("n_shingles") >= large_from
    # A set small enough to match on a single common element must scan like a large one.
    one_match_suffices = _min_overlap(threshold) <= 1
    may_match_large = (
        F.col("n_shingles") * threshold.denominator >= large_from * threshold.numerator
    )
    set_columns = ["node", "n_shingles", "own_share"]

    subset_postings = (
        prefixes.filter(~is_large)
        .select("*", F.posexplode("prefix").alias("place", "second"))
        .select(
            *set_columns,
            "second",
            F.explode(F.slice("prefix", 1, F.col("place"))).alias("first"),
        )
        .select(*set_columns, F.xxhash64("first", "second"), F.lit(True), F.lit(2))
    )
    element_postings = prefixes.filter(may_match_large | one_match_suffices).select(
        *set_columns,
        F.explode("prefix"),
        is_large | one_match_suffices,
        F.when(one_match_suffices, 2).otherwise(1),
    )
    return subset_postings.union(element_postings).toDF(
        *set_columns, "signature", "scans", "votes"
    )


def _candidates(short_lists: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs that pass the size filter and may share two prefix elements.

    A pair needs two votes. Pairs with one vote here and another in a long list are handled with that long list.
    """
    members = F.sort_array(
        F.collect_list(F.struct("n_shingles", "node", "scans", "votes"))
    )
    return (
        short_lists.groupBy("signature")
        .agg(members.alias("members"))
        .select("members", F.posexplode("members").alias("place", "larger"))
        .filter("larger.scans")
        .select(
            "larger", F.explode(F.slice("members", 1, F.col("place"))).alias("smaller")
        )
        .filter(
            F.col("smaller.n_shingles") * threshold.denominator
            >= F.col("larger.n_shingles") * threshold.numerator
        )
        .groupBy(F.col("smaller.node").alias("a"), F.col("larger.node").alias("b"))
        .agg(F.sum("larger.votes").alias("votes"))
        .filter("votes >= 2")
        .select("a", "b")
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    joined = materialize(pairs.distinct(), "pairs")
    hot_keys = HotKeys(joined, ["a"], ["b"])
    for side in ("a", "b"):
        side_sets = sets.select("node", "n_shingles", "shared").toDF(
            side, f"size_{side}", f"shared_{side}"
        )
        joined = lookup_join(joined, side_sets, [side], "inner", hot_keys=hot_keys)
    overlap = F.size(F.array_intersect("shared_a", "shared_b")).cast("bigint")
    total_size = F.col("size_a") + F.col("size_b")
    is_similar = (
        overlap * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )
    return joined.filter(is_similar).select("a", "b")


def _find_long_list_edges(
    long_lists: DataFrame, links: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find edges within long posting lists that could still merge two components.

    Lists with the same ``leader`` form a cell. Sets that matched the same set are already connected, so comparisons
    within a cell's largest such cluster are skipped. All other sets are compared with the whole cell in tiles.
    """
    in_degrees = materialize(links.groupBy("b").count(), "followers")
    edges_by_node = lookup_join(links, in_degrees, ["b"], "inner").groupBy(
        F.col("a").alias("node")
    )
    members = (
        long_lists.select("node", F.col("leader").alias("cell"))
        .distinct()
        .join(
            edges_by_node.agg(F.max(F.struct("count", "b"))["b"].alias("party")),
            "node",
            "left",
        )
        .withColumn("party", F.coalesce("party", "node"))
    )
    members = materialize(members, "members")
    multi_cluster_cells = (
        members.groupBy("cell", "party")
        .count()
        .groupBy("cell")
        .agg(
            F.max_by("party", "count").alias("majority"), F.count("*").alias("parties")
        )
        .filter("parties > 1")
    )
    unresolved = (
        lookup_join(
            members, materialize(multi_cluster_cells, "divided"), ["cell"], "inner"
        )
        .select("cell", "node", (F.col("party") != F.col("majority")).alias("is_core"))
        .join(sets.select("node", "n_shingles", "shared"), "node")
        .withColumn("load", F.greatest(F.size("shared"), F.lit(_MIN_LOAD)))
    )
    unresolved = materialize(unresolved, "unsettled")
    return compare_in_tiles(
        unresolved, TILE_ELEMENTS, partial(link_sets, threshold), "a bigint, b bigint"
    )
