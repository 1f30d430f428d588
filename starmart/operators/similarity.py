"""Find each text's best-ranked fuzzy match without approximation, at a per-text cost independent of the row count.

The matchers take a materialized table of ``rank`` (unique; lower is better) and ``text``, and return ``rank`` with the
``partner`` rank of a better-ranked match. A rank may be returned several times; its lowest partner is the best.
Only ``find_all_fuzzy_matches`` returns all better-ranked matches, so its cost also grows with the number of matches.
"""

from collections.abc import Callable
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import fingerprint
from starmart.operators.joins import lookup_join
from starmart.operators.sizing import estimate_num_partitions
from starmart.sources.scratch import materialize

_SEGMENTS = 4


def within_two_edits(left: Column, right: Column) -> Column:
    """True if the Levenshtein distance between the two strings is at most 2."""
    return F.levenshtein(left, right, 2) >= 0


def match_within_blocks(blocks: DataFrame) -> DataFrame:
    """Match each ``rank`` with the best rank in the same ``block``, without generating all pairs."""
    best = (
        blocks.groupBy("block")
        .agg(F.min("rank").alias("partner"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return (
        lookup_join(blocks, best, ["block"], "inner")
        .filter("partner < rank")
        .select("rank", "partner")
    )


def match_reordered_words(texts: DataFrame) -> DataFrame:
    """Match texts that have the same space-separated words with the same frequencies, in any order."""
    return match_within_blocks(
        texts.select(
            "rank",
            F.sort_array(F.array_remove(F.split("text", " "), "")).alias("block"),
        )
    )


def find_best_fuzzy_matches(texts: DataFrame) -> DataFrame:
    """Match each text with the best-ranked text within edit distance 2. Other matches may be omitted."""
    return _find_fuzzy_matches(texts, _match_best_by_pattern)


def find_all_fuzzy_matches(texts: DataFrame) -> DataFrame:
    """Match each text with every better-ranked text within edit distance 2."""
    return _find_fuzzy_matches(texts, _match_all_by_pattern)


def _find_fuzzy_matches(
    texts: DataFrame, match_patterns: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Match texts within edit distance 2 of each other.

    Candidate pairs are generated by blocking on segment signatures and then verified individually. Texts with a hot
    signature are matched by wildcard patterns instead, which needs no verification. A signature is hot if its row
    count exceeds the maximum number of patterns per text, which bounds the cost of both strategies.
    """
    texts = texts.select("rank", "text").repartition(
        estimate_num_partitions(texts), "rank"
    )
    signatures = _build_segment_signatures(texts)
    patterns_per_text = 2 * F.pow(F.max(F.length("text")) + 1, 2)
    skew_flags = signatures.groupBy("signature").agg(
        (F.count("*") > patterns_per_text).alias("crowded")
    )
    hot_signatures = materialize(
        skew_flags.filter("crowded").select("signature"), "crowded"
    )
    if hot_signatures.isEmpty():
        return _verify_candidates(signatures)

    wildcard_spans = (
        lookup_join(signatures, hot_signatures, ["signature"], "left_semi")
        .groupBy("rank", "text")
        .agg(
            F.min("head_end").alias("head_end"), F.max("tail_start").alias("tail_start")
        )
    )
    unskewed = lookup_join(signatures, hot_signatures, ["signature"], "left_anti")
    return _verify_candidates(unskewed).union(
        match_patterns(_build_wildcard_patterns(wildcard_spans))
    )


def _build_segment_signatures(texts: DataFrame) -> DataFrame:
    """Build signatures by hashing each text with two of its segments removed.

    Two edits affect at most two segments, so the others appear unchanged in any match, offset by the change in
    length. Each text gets a signature for every possible offset; those with no offset are flagged as ``own``.
    """
    cut_exprs = []
    for first, second in combinations(range(_SEGMENTS), 2):
        adjacent = second == first + 1
        length_deltas = (
            product([0], range(-2, 3)) if adjacent else product(range(-1, 2), repeat=2)
        )
        cut_exprs += [
            f"struct({first}, {second}, {delta_1}, {delta_2})"
            for delta_1, delta_2 in length_deltas
        ]
    return (
        texts.selectExpr("*", "length(text) AS own_length")
        .selectExpr(
            "*",
            f"inline(array({', '.join(cut_exprs)})) AS (cut_1, cut_2, growth_1, growth_2)",
        )
        .selectExpr("*", "own_length - growth_1 - growth_2 AS size")
        .selectExpr(
            "*",
            f"cut_1 * size DIV {_SEGMENTS} AS head_end",
            f"(cut_1 + 1) * size DIV {_SEGMENTS} + growth_1 AS middle_start",
            f"cut_2 * size DIV {_SEGMENTS} + growth_1 AS middle_end",
            f"(cut_2 + 1) * size DIV {_SEGMENTS} + growth_1 + growth_2 AS tail_start",
        )
        .selectExpr(
            "rank",
            "text",
            "head_end",
            "tail_start",
            "growth_1 = 0 AND growth_2 = 0 AS own",
            """xxhash64(
                size, cut_1, cut_2,
                substr(text, 1, head_end),
                substr(text, middle_start + 1, middle_end - middle_start),
                substr(text, tail_start + 1)
            ) AS signature""",
        )
    )


def _verify_candidates(signatures: DataFrame) -> DataFrame:
    candidates = signatures.filter("own").selectExpr(
        "signature", "rank AS partner", "text AS partner_text"
    )
    is_match = (F.col("partner") < F.col("rank")) & within_two_edits(
        F.col("text"), F.col("partner_text")
    )
    # Force a sort-merge join: Spark's size estimate ignores the dozens of signatures per text, so it might broadcast.
    return (
        signatures.join(candidates.hint("merge"), "signature")
        .filter(is_match)
        .select("rank", "partner")
    )


def _build_wildcard_patterns(texts: DataFrame) -> DataFrame:
    """Hash each text's two-wildcard patterns, where a wildcard matches zero or one character.

    Two texts share a pattern if and only if they are within edit distance 2. The number of texts per pattern is
    bounded by the alphabet, not the data size. Wildcards are needed only between ``head_end`` and ``tail_start``,
    the span removed by the text's hot signatures.
    """
    # Even slots are the gaps around the characters, odd slots the characters themselves.
    slots = (
        texts.filter("head_end <= tail_start")
        .selectExpr("*", "explode(sequence(2 * head_end, 2 * tail_start)) AS slot_1")
        .selectExpr("*", "substr(text, 1, slot_1 DIV 2) AS head")
        .selectExpr(
            "*", "explode(sequence(slot_1 + slot_1 % 2, 2 * tail_start)) AS slot_2"
        )
    )
    patterns = slots.selectExpr(
        "rank",
        "head",
        "substr(text, (slot_1 + 1) DIV 2 + 1, slot_2 DIV 2 - (slot_1 + 1) DIV 2) AS middle",
        "substr(text, (slot_2 + 1) DIV 2 + 1) AS tail",
    )
    return patterns.withColumn("pattern", fingerprint("head", "middle", "tail")).select(
        "rank", "pattern.*"
    )


def _match_best_by_pattern(patterns: DataFrame) -> DataFrame:
    best_rank = F.min("rank").over(Window.partitionBy("high", "low"))
    return patterns.select("rank", best_rank.alias("partner")).filter("partner < rank")


def _match_all_by_pattern(patterns: DataFrame) -> DataFrame:
    # Force a sort-merge join: as with the signatures, Spark greatly underestimates the size and might broadcast.
    candidates = patterns.withColumnRenamed("rank", "partner").hint("merge")
    return (
        patterns.join(candidates, ["high", "low"])
        .filter("partner < rank")
        .select("rank", "partner")
    )
