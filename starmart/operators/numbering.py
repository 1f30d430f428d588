"""Assign consecutive row numbers without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import ColumnOrName, literal_array
from starmart.operators.sizing import estimate_num_buckets, can_broadcast
from starmart.sources.scratch import materialize, materialize_compact

POSITION = "_position"

# Number of low bits in ``monotonically_increasing_id`` that store the row's offset within its partition.
_ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame, name: str, *, order_by: Sequence[ColumnOrName] = (), start: int = 1
) -> DataFrame:
    """Prepend a column ``name`` that numbers all rows, including duplicates, consecutively from ``start``.

    Rows are first materialized with their partition ID and offset. Row numbers are derived from those stored values,
    so they are stable across scans even after executor loss. Only one count per partition is collected to the driver,
    and rows are not shuffled unless ``order_by`` is given.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    indexed_df = materialize_compact(
        ordered.withColumn(POSITION, F.monotonically_increasing_id()), "numbered"
    )
    return _with_row_numbers(indexed_df, name, start).drop(POSITION)


def number_and_place_rows(df: DataFrame, name: str, *, start: int = 1) -> DataFrame:
    """Like ``number_rows``, but keep the unique ``POSITION`` and bucket large tables by it for shuffle-free joins."""
    num_buckets = estimate_num_buckets(df)
    indexed_df = df.withColumn(POSITION, F.monotonically_increasing_id())
    indexed_df = materialize_compact(
        indexed_df,
        "numbered",
        buckets=(num_buckets, POSITION) if num_buckets > 1 else None,
    )
    return _with_row_numbers(indexed_df, name, start)


def _with_row_numbers(indexed_df: DataFrame, name: str, start: int) -> DataFrame:
    row_offset = F.pmod(POSITION, F.lit(1 << _ROW_OFFSET_BITS))
    return indexed_df.select(
        (start + _partition_offset(indexed_df) + row_offset).alias(name), "*"
    )


def _partition_offset(indexed_df: DataFrame) -> Column:
    if can_broadcast(indexed_df) and len(indexed_df.inputFiles()) == 1:
        return F.lit(0)
    partition_id = F.shiftright(POSITION, _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    return F.get(literal_array(offsets, "bigint"), partition_id)


def next_number(df: DataFrame, name: str) -> int:
    """Return the column's maximum value plus one, or 1 if it has no positive values."""
    return max(df.agg(F.max(name)).first()[0] or 0, 0) + 1
