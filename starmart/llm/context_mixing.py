"""Score texts with a byte-level language model that mixes hashed contexts. See ``kernels.mixing`` for the math."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import unique_column_name
from starmart.llm.kernels import mixing
from starmart.llm.kernels.arrays import splitmix64_hash
from starmart.llm.tasks import map_blocks, map_texts, text_or_empty
from starmart.sources.scratch import materialize, scratch_scope

# The count table is built in stripes of 2 ** _STRIPE_BITS buckets, one stripe per group.
_STRIPE_BITS = 14
_STRIPE_CELLS = mixing.BUCKET_SIZE << _STRIPE_BITS

# Target number of distinct n-grams that each learner trains on.
_GRAMS_PER_LEARNER = 250_000


@dataclass
class BitCounts:
    """The bit count table, stored as compressed stripes (None if empty) and decompressed lazily on each worker."""

    stripes: list[bytes | None]

    @cached_property
    def states(self) -> np.ndarray:
        """The decompressed slots of all buckets as a flat array."""
        states = np.zeros((len(self.stripes), _STRIPE_CELLS), np.uint16)
        for stripe, compressed in zip(states, self.stripes):
            if compressed:
                stripe[:] = np.frombuffer(
                    pa.decompress(compressed, stripe.nbytes, "zstd"), np.uint16
                )
        return states.ravel()


@dataclass(frozen=True)
class ContextMixingModel:
    """A broadcast table of bit counts and the mixer parameters used to combine them."""

    counts: Broadcast
    parameters: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_bucket_bits: int = 21) -> "ContextMixingModel":
        """Train on every byte of ``text``, with A-Z lowercased. Nulls are treated as empty; duplicate rows all count.

        The bit counts of all contexts are aggregated over the corpus into a hash table. The table grows with the
        corpus up to ``2 ** max_bucket_bits`` buckets of 32 bytes, which caps the broadcast size; beyond that, hash
        collisions increase. Independent learners then train the mixer online, each in one pass over a random shard of
        the corpus, and their parameters are averaged. With an empty corpus, every bit has probability 0.5.
        """
        partial_counts = map_blocks(
            docs.select("text"), _gram_counts, "gram bigint, count bigint"
        )
        with scratch_scope(docs.sparkSession):
            grams = materialize(
                partial_counts.groupBy("gram").agg(F.sum("count").alias("count")),
                "grams",
            )
            num_grams = grams.count()
            bucket_bits = max(
                min((4 * num_grams).bit_length(), max_bucket_bits), _STRIPE_BITS
            )
            counts = docs.sparkSession.sparkContext.broadcast(
                _count_bits(grams, bucket_bits)
            )
            return cls(
                counts,
                _train_mixer(
                    grams, counts, max(math.ceil(num_grams / _GRAMS_PER_LEARNER), 1)
                ),
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` and ``bits_per_byte`` columns, without a shuffle.

        ``score`` is the log10 probability of the whole text plus an end-of-text marker, which counts as one byte.
        The final mixer adapts online within each text and is reset between texts, so rows are scored independently.
        All rows and other columns are preserved, and null text is treated as empty.
        """

        def compute_bits(texts: pa.Array) -> pa.Array:
            return pa.array(
                mixing.Mixer(self.counts.value.states, self.parameters).code_lengths(
                    texts
                )
            )

        bits_col = unique_column_name("bits", docs)
        num_bytes = F.octet_length(text_or_empty()) + 1
        scores = {
            "score": F.col(bits_col) * -math.log10(2),
            "bits_per_byte": F.col(bits_col) / num_bytes,
        }
        return (
            docs.withColumn(
                bits_col, map_texts(docs.sparkSession, compute_bits, "double")
            )
            .withColumns(scores)
            .drop(bits_col)
        )


def _gram_counts(block: pa.RecordBatch) -> pa.RecordBatch:
    grams, codes, _ = mixing.split_grams(block["text"])
    return pa.record_batch({"gram": grams.view(np.int64), "count": np.bincount(codes)})


def _cell_counts(
    bucket_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = batch["gram"].to_numpy().view(np.uint64)
        counts = batch["count"].to_numpy()
        yield pa.record_batch(
            list(mixing.cell_counts(grams, counts, bucket_bits)), ["cell", "count"]
        )


def _stripe_states(stripe: pa.Table) -> pa.Table:
    cell_counts = np.bincount(
        stripe["cell"].to_numpy() % _STRIPE_CELLS,
        stripe["count"].to_numpy(),
        _STRIPE_CELLS,
    )
    compressed = pa.compress(mixing.bit_states(cell_counts), "zstd", asbytes=True)
    return pa.table({"stripe": stripe["stripe"][:1], "states": [compressed]})


def _count_bits(grams: DataFrame, bucket_bits: int) -> BitCounts:
    stripes = (
        grams.mapInArrow(partial(_cell_counts, bucket_bits), "cell int, count bigint")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .withColumn("stripe", F.expr(f"cell DIV {_STRIPE_CELLS}"))
        .groupBy("stripe")
        .applyInArrow(_stripe_states, "stripe bigint, states binary")
    )
    states_by_stripe = dict(stripes.collect())
    return BitCounts(
        [
            states_by_stripe.get(stripe)
            for stripe in range(1 << (bucket_bits - _STRIPE_BITS))
        ]
    )


def _train_mixer(
    grams: DataFrame, bit_counts: Broadcast, num_learners: int
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard_grams = shard["gram"].to_numpy().view(np.uint64)
        counts = shard["count"].to_numpy()
        order = np.argsort(splitmix64_hash(shard_grams))
        mixer = mixing.Mixer(bit_counts.value.states, mixing.initial_parameters())
        mixer.learn(shard_grams[order], counts[order])
        return pa.table(
            {"place": np.arange(len(mixer.parameters)), "value": mixer.parameters}
        )

    shards = grams.withColumn(
        "learner", F.pmod(F.xxhash64("gram"), F.lit(num_learners))
    ).groupBy("learner")
    means = (
        shards.applyInArrow(train_shard, "place bigint, value float")
        .groupBy("place")
        .avg("value")
        .toArrow()
    )
    parameters = mixing.initial_parameters()
    parameters[means[0].to_numpy()] = means[1].to_numpy()
    return parameters
