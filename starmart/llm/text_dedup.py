"""Group near-duplicate documents by the exact Jaccard similarity of their word n-grams."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import fingerprint
from starmart.llm.set_join import find_similarity_edges
from starmart.llm.shingles import build_shingle_sets
from starmart.operators.graphs import connected_components
from starmart.operators.joins import lookup_join
from starmart.operators.rows import latest_per_key
from starmart.sources.scratch import freeing_shuffles, materialize, scratch_scope


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    large_from: int | None = None,
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the connected component) for each row.
    The join is exact, with shingles identified by 52-bit hashes. ``large_from`` overrides the size boundary between
    the two join strategies, which affects only performance.

    Words are split on ASCII whitespace and compared with A-Z lowercased. A text shorter than ``width`` words is one
    shingle. A null or wordless text has no shingles and matches nothing. Repeated rows are duplicates of each other,
    and rows with a null id are matched like any other. Other columns are ignored, and empty input gives empty output.
    """
    rows = _with_components(docs, width, threshold, large_from)
    min_ids = materialize(
        rows.groupBy("component").agg(F.min("doc_id").alias("component_id")),
        "first-ids",
    )
    return lookup_join(rows, min_ids, ["component"]).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) from each ``find_near_duplicate_groups`` group.

    Rows with the same id and text are deduplicated even if the text has no words.
    """
    key_columns = ["doc_id", "text_hash"]
    rows = _with_components(docs, width, threshold)
    canonical = rows.groupBy("component").agg(
        F.min(F.struct(F.isnull("doc_id"), *key_columns)).alias("first")
    )
    key_stats = (
        rows.select(*key_columns, F.lit(1).alias("copies"), F.lit(False).alias("stays"))
        .union(
            canonical.select("first.doc_id", "first.text_hash", F.lit(0), F.lit(True))
        )
        .groupBy(fingerprint(*key_columns).alias("key"))
        .agg(F.sum("copies").alias("copies"), F.max("stays").alias("stays"))
    )
    # List only the keys with rows to drop, so a corpus with few duplicates is filtered without a shuffle.
    duplicate_keys = materialize(
        key_stats.filter("copies > 1 OR NOT stays").select("key", "stays"), "copies"
    )

    keyed = docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text"), F.struct("*")
    ).toDF(*key_columns, "doc")
    keyed = keyed.select(fingerprint(*key_columns).alias("key"), "doc")
    deduplicated = lookup_join(keyed, duplicate_keys, ["key"], "left_anti")
    if not (repeated := duplicate_keys.filter("stays")).isEmpty():
        copies = lookup_join(keyed, repeated, ["key"], "left_semi").withColumn(
            "content", F.xxhash64(F.to_json("doc"))
        )
        deduplicated = deduplicated.union(
            latest_per_key(copies, ["key"], ["content"]).drop("content")
        )
    return deduplicated.select("doc.*")


def _with_components(
    docs: DataFrame, width: int, threshold: float, large_from: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles`` and the connected ``component`` label for each row."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    with scratch_scope(docs.sparkSession):
        rows, sets = _rows_and_distinct_sets(docs, width, threshold)
        edges = find_similarity_edges(
            sets, Fraction(threshold).limit_denominator(1_000_000), large_from
        )
        components = sets.join(connected_components(edges), "node", "left")
        components = materialize(
            components.select(
                "key", F.coalesce("component", "node").alias("component")
            ),
            "sets",
        )

        component = F.coalesce("component", "row").alias("component")
        grouped = lookup_join(rows, components, ["key"]).select(
            "doc_id", "text_hash", "n_shingles", component
        )
        return materialize(grouped, "groups", lasting=True)


def _rows_and_distinct_sets(
    docs: DataFrame, width: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their set's ``key``, and one ``node`` per distinct set that may be similar to another."""
    # Identical sets have all their shingles shared. Any other set gets a unique key.
    all_shared = F.size("shared") == F.greatest("n_shingles", F.lit(1))
    rows = build_shingle_sets(docs, width, threshold).withColumn(
        "apart", F.when(~all_shared, F.col("row"))
    )
    aggs = (
        F.min("row").alias("node"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("shared").alias("shared"),
    )
    with freeing_shuffles(docs.sparkSession):
        rows = materialize(
            rows.withColumn("key", fingerprint("shared", "apart")), "shingles"
        )
        return rows, materialize(
            rows.filter(F.size("shared") > 0).groupBy("key").agg(*aggs), "sets"
        )
