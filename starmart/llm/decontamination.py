"""Detect evaluation benchmark contamination in a corpus using Wu-Manber multi-pattern search."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import fingerprint, unique_column_name
from starmart.llm.kernels.wu_manber import WindowIndex
from starmart.llm.tasks import map_texts, text_or_empty
from starmart.operators.joins import lookup_join
from starmart.operators.rows import filter_without_pushdown, union_all
from starmart.sources.scratch import materialize


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shard_bytes: int = 16 << 20
) -> DataFrame:
    """Flag the words in each document that are part of a ``window``-word n-gram from a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared with A-Z lowercased. An item shorter than
    ``window`` is a single n-gram, and a null or wordless item has none. N-grams never cross text boundaries.

    Adds or replaces ``n_words``, ``n_hit``, ``hit_spans`` (0-based word offsets, end exclusive), the sorted
    ``item_ids`` of the matched n-grams and ``contaminated``. All rows and other columns are preserved; null text has
    no words. Benchmark rows with the same ``item_id``, including null, count as one item.

    The benchmark is broadcast in shards of about ``shard_bytes`` of text. Each shard takes one pass over the corpus,
    and a single-shard benchmark needs no shuffle.
    """
    hits_col, prior_hits_col, hit_words_col = (
        unique_column_name(stem, docs)
        for stem in ("found", "found_earlier", "hit_words")
    )
    *prior_shards, last_shard = _split_benchmark(benchmark, shard_bytes)
    annotated = (
        _with_hits(docs, prior_shards, window, prior_hits_col) if prior_shards else docs
    )

    def merge_hits(field: str) -> Column:
        values = F.col(hits_col)[field]
        if prior_shards:
            values = F.coalesce(F.concat(values, F.col(prior_hits_col)[field]), values)
        return F.sort_array(F.array_distinct(values))

    output_cols = {
        "n_words": F.col(hits_col)["n_words"],
        "n_hit": F.size(hit_words_col).cast("bigint"),
        "hit_spans": _merge_spans(F.col(hit_words_col)),
        "item_ids": merge_hits("item_ids"),
        "contaminated": F.size(hit_words_col) > 0,
    }
    annotated = annotated.withColumn(
        hits_col, _search_shard(last_shard, window)
    ).withColumn(hit_words_col, merge_hits("hit_words"))
    return annotated.withColumns(output_cols).drop(
        hits_col, prior_hits_col, hit_words_col
    )


def _split_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[DataFrame]:
    """Bisect the distinct items by hash until each shard's measured size fits ``shard_bytes`` or it has one item."""
    items = benchmark.select("item_id", text_or_empty()).distinct()
    item_hash = F.xxhash64("item_id", "text")
    pending = [(items, 0)]
    while pending:
        shard, bit = pending.pop()
        size, is_splittable = shard.agg(
            F.sum(F.octet_length("text") + 8), F.min(item_hash) < F.max(item_hash)
        ).first()
        if is_splittable and size > shard_bytes:
            pending += [
                (shard.filter(F.getbit(item_hash, F.lit(bit)) == bit_value), bit + 1)
                for bit_value in (0, 1)
            ]
        else:
            yield shard


def _search_shard(shard: DataFrame, window: int) -> Column:
    item_ids, texts = (column.combine_chunks() for column in shard.toArrow().columns)
    index = shard.sparkSession.sparkContext.broadcast(
        WindowIndex(item_ids, texts, window)
    )
    id_type = shard.schema["item_id"].dataType.simpleString()
    return_type = (
        f"struct<n_words: bigint, hit_words: array<bigint>, item_ids: array<{id_type}>>"
    )
    return map_texts(
        shard.sparkSession, lambda block: index.value.search(block), return_type
    )


def _with_hits(
    docs: DataFrame, shards: list[DataFrame], window: int, output_col: str
) -> DataFrame:
    """Search the shards sequentially, so a task holds only one in memory, and join the hits back to ``docs``."""
    join_key = fingerprint("text").alias("key")

    def find_hits(shard: DataFrame) -> DataFrame:
        search_results = docs.select(
            join_key, _search_shard(shard, window).alias("found")
        )
        return materialize(
            filter_without_pushdown(search_results, F.size("found.hit_words") > 0),
            "hits",
        )

    agg_exprs = [
        F.flatten(F.collect_set(f"found.{field}")).alias(field)
        for field in ("hit_words", "item_ids")
    ]
    hits = materialize(
        union_all(map(find_hits, shards))
        .groupBy("key")
        .agg(F.struct(*agg_exprs).alias(output_col)),
        "hits",
    )
    return lookup_join(
        docs.select(join_key, F.struct("*").alias("doc")), hits, ["key"]
    ).select("doc.*", output_col)


def _merge_spans(positions: Column) -> Column:
    starts = F.filter(
        positions,
        lambda position, index: ~F.get(positions, index - 1).eqNullSafe(position - 1),
    )
    ends = F.filter(
        positions,
        lambda position, index: ~F.get(positions, index + 1).eqNullSafe(position + 1),
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )
