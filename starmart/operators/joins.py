"""Equi-joins between a large, possibly skewed table and a lookup table with about one row per key."""

from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.sizing import estimate_size_bytes, can_broadcast
from starmart.session import shuffle_partitions

_KEY_NUMBER = "_key_number"
_SLICES = "_slices"
_SALT = "_salt"

# The sample for hot key detection is sized so that this many sampled rows represent half a shuffle partition.
_SAMPLES_PER_SLICE = 100

# Maximum bitmap filter size, in 64-bit words. The filter only supports types whose equal values have equal hashes.
_MAX_SIEVE_WORDS = 1 << 19
_BITMAP_FILTER_TYPES = {"int", "bigint", "string"}


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join on columns with matching names, keeping the left side's join keys and column order."""
    right_keys = {key: f"_right_{key}" for key in on}
    equality_op = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"`{key}` {equality_op} `{right_key}`" for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


class HotKeys:
    """A table's skewed join key values, detected lazily in a single pass and reusable across joins.

    A key value, including null, is hot if it has more rows than half an average shuffle partition. There are therefore
    fewer hot keys than twice the number of shuffle partitions, and the sample size is also independent of the data
    size. Hot keys only affect how a join is partitioned, never its result.
    """

    def __init__(self, rows: DataFrame, *keys: Sequence[str]) -> None:
        self.rows = rows
        self.keys = [tuple(key) for key in keys]

    def of(self, key: Sequence[str]) -> DataFrame | None:
        """Return the hot values of ``key`` with the number of salt buckets for each, or None if there are none."""
        hot_values = self._found.filter(
            pc.field(_KEY_NUMBER) == self.keys.index(tuple(key))
        )
        if not len(hot_values):
            return None
        # Cast to restore the column's collation, under which different strings may compare equal.
        columns = [
            F.col(column).cast(self.rows.schema[column].dataType) for column in key
        ]
        return self.rows.sparkSession.createDataFrame(
            hot_values.select([*key, _SLICES])
        ).select(*columns, _SLICES)

    @cached_property
    def _found(self) -> pa.Table:
        sample_size = (
            2 * shuffle_partitions(self.rows.sparkSession) * _SAMPLES_PER_SLICE
        )
        sample = self.rows.sample(
            min(sample_size / max(self.rows.count(), 1), 1.0), seed=0
        )
        exploded_sample = sample.withColumn(
            _KEY_NUMBER, F.explode(F.lit(list(range(len(self.keys)))))
        )

        def mask_if_unused(column: str) -> Column:
            key_indices = [
                index for index, key in enumerate(self.keys) if column in key
            ]
            return F.when(F.col(_KEY_NUMBER).isin(key_indices), F.col(column)).alias(
                column
            )

        groups = exploded_sample.groupBy(
            _KEY_NUMBER, *map(mask_if_unused, dict.fromkeys(sum(self.keys, ())))
        )
        num_salts = F.ceil(F.count("*") / _SAMPLES_PER_SLICE).cast("int").alias(_SLICES)
        return groups.agg(num_salts).filter(F.col(_SLICES) > 1).toArrow()


def lookup_join(
    rows: DataFrame,
    members: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to the lookup table ``members`` (left, inner, semi or anti), handling skewed join keys.

    If ``members`` is small enough, Spark broadcasts it and ``rows`` is not shuffled. Otherwise hot keys are salted,
    and their matching rows in ``members`` are replicated once per salt bucket.

    Detecting hot keys requires a scan of the join key columns. Chained joins can share that scan by passing the
    ``hot_keys`` of the first table in the chain.
    """
    hot_df = None if can_broadcast(members) else (hot_keys or HotKeys(rows, on)).of(on)
    if hot_df is None:
        return join_on(rows, members, on, how, match_nulls=match_nulls)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_on(df, F.broadcast(hot_df), on, "left", match_nulls=True)
            .withColumn(_SALT, salt)
            .drop(_SLICES)
        )

    num_salts = F.col(_SLICES)
    # Salt by partition ID: unlike a random value it is stable on task retry, and unlike a hash it spreads duplicates.
    row_salt = F.zeroifnull(F.spark_partition_id() % num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), F.zeroifnull(num_salts - 1)))
    joined = join_on(
        add_salt(rows, row_salt),
        add_salt(members, all_salts),
        [*on, _SALT],
        how,
        match_nulls=match_nulls,
    )
    return joined.drop(_SALT)


def bitmap_filtered_join(
    rows: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Run a ``left_semi`` or ``left_anti`` ``lookup_join`` where most ``rows`` have no match in ``keys``.

    If ``keys`` is too large to broadcast, a bitmap of its hashes is broadcast instead. Rows whose bit is unset cannot
    match and skip the shuffle. The remaining candidates go through the join, so the result is exact. ``rows`` is
    evaluated more than once and must be deterministic.
    """
    types = rows.select(*on).dtypes
    if (
        can_broadcast(keys)
        or types != keys.select(*on).dtypes
        or not _BITMAP_FILTER_TYPES.issuperset(dict(types).values())
    ):
        return lookup_join(rows, keys, on, how, match_nulls=match_nulls)
    num_words = min(estimate_size_bytes(keys) // 4 + 1, _MAX_SIEVE_WORDS)
    word_index = F.pmod(F.shiftright(F.xxhash64(*on), 6), F.lit(num_words))
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.pmod(F.xxhash64(*on), F.lit(64)).cast("int"),
    )
    bitmap = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    candidates = rows.join(bitmap, is_set, "left_semi")
    joined = lookup_join(
        candidates, keys, on, how, match_nulls=match_nulls, hot_keys=HotKeys(rows, on)
    )
    return (
        joined
        if how == "left_semi"
        else rows.join(bitmap, is_set, "left_anti").union(joined)
    )
