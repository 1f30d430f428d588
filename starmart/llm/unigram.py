"""Score texts with a unigram model (exact counts, add-one smoothing), the baseline for stronger language models."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import unique_column_name
from starmart.llm.kernels.arrays import list_array, owners, struct_array
from starmart.llm.kernels.words import WHITE_SPACE, split_words
from starmart.llm.tasks import map_blocks, map_texts
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize

# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = b""

# Per-entry overhead in the broadcast table, on top of the token's own bytes.
_ENTRY_BYTES = 12

_LOOKUP_SCHEMA = (
    "struct<tokens: bigint, known: bigint, log_counts: double, rare: array<binary>>"
)


@dataclass(frozen=True)
class UnigramModel:
    """Token counts, split into a broadcast table of ``frequent`` tokens and a DataFrame of ``rare`` tokens."""

    frequent: Broadcast
    rare: DataFrame
    tokens: int
    vocabulary: int

    @classmethod
    def fit(cls, docs: DataFrame, broadcast_bytes: int = 12 << 20) -> "UnigramModel":
        """Count tokens in ``text``, splitting on ASCII whitespace, lowercasing A-Z and appending an end-of-text token.

        The most frequent tokens are broadcast, up to ``broadcast_bytes``. This limit does not affect scores.
        """
        partial_counts = map_blocks(
            docs.select("text"), _token_counts, "token binary, count bigint"
        )
        counts = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count")), "tokens"
        )
        # Build a histogram of token counts with power-of-two buckets.
        bucket = F.length(F.bin("count"))
        aggs = F.sum(F.length("token") + _ENTRY_BYTES), F.sum("count"), F.count("*")
        histogram = np.array(
            sorted(counts.groupBy(bucket).agg(*aggs).collect(), reverse=True), np.int64
        ).reshape(-1, 4)
        is_frequent = bucket >= int(
            histogram[histogram[:, 1].cumsum() <= broadcast_bytes, 0].min(initial=64)
        )

        frequent = docs.sparkSession.sparkContext.broadcast(
            counts.filter(is_frequent).toArrow().combine_chunks()
        )
        return cls(
            frequent,
            counts.filter(~is_frequent),
            *histogram[:, 2:].sum(axis=0).tolist(),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known`` (the in-vocabulary token count) and ``base_score``.

        ``base_score`` sums log10((count + 1) / (tokens + vocabulary + 1)) over the tokens. Only rare tokens are
        shuffled. All rows and other columns are preserved. A null or empty text has only the end-of-text token.
        """
        frequent = self.frequent
        lookup = map_texts(
            docs.sparkSession,
            lambda texts: _look_up(frequent.value, texts),
            _LOOKUP_SCHEMA,
        )
        id_col, common_col, rare_col = (
            unique_column_name(stem, docs) for stem in ("row", "common", "rare")
        )
        df = (
            docs.withColumn(common_col, lookup)
            .drop("text")
            .withColumn(id_col, F.monotonically_increasing_id())
        )
        df = materialize(df, "scored")

        rare_tokens = df.select(id_col, F.explode(f"{common_col}.rare").alias("token"))
        sums = F.struct(
            F.count("*").alias("known"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_counts"),
        )
        rare_sums = (
            lookup_join(rare_tokens, self.rare, ["token"], "inner")
            .groupBy(id_col)
            .agg(sums.alias(rare_col))
        )

        token_count = F.col(f"{common_col}.tokens")
        log_counts = F.col(f"{common_col}.log_counts") + F.zeroifnull(
            f"{rare_col}.log_counts"
        )
        scores = {
            "n_tokens": token_count,
            "n_known": F.col(f"{common_col}.known") + F.zeroifnull(f"{rare_col}.known"),
            "base_score": log_counts
            - token_count * math.log10(self.tokens + self.vocabulary + 1),
        }
        return (
            df.join(rare_sums, id_col, "left")
            .withColumns(scores)
            .drop(id_col, common_col, rare_col)
        )


def _token_counts(block: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(block["text"], WHITE_SPACE)
    tokens = pa.concat_arrays([words.distinct, pa.array([_END_TOKEN])])
    return pa.record_batch(
        {"token": tokens, "count": np.append(np.bincount(words.codes), len(block))}
    )


def _look_up(frequent: pa.Table, texts: pa.Array) -> pa.StructArray:
    words = split_words(texts, WHITE_SPACE)
    distinct_tokens = pa.concat_arrays([words.distinct, pa.array([_END_TOKEN])])
    token_ids = np.insert(words.codes, words.bounds[1:], len(words.distinct))
    offsets = words.bounds + np.arange(len(words.bounds))
    counts = (
        frequent["count"]
        .take(pc.index_in(distinct_tokens, frequent["token"]))
        .fill_null(0)
        .to_numpy()
    )

    rare_indices = np.flatnonzero((counts == 0)[token_ids])
    rare_offsets = np.searchsorted(rare_indices, offsets)
    return struct_array(
        tokens=np.diff(offsets),
        known=np.diff(offsets) - np.diff(rare_offsets),
        log_counts=np.bincount(owners(offsets), np.log10(counts + 1)[token_ids]),
        rare=list_array(distinct_tokens.take(token_ids[rare_indices]), rare_offsets),
    )
