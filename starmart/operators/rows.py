"""Create, union, filter and deduplicate rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.columns import ColumnOrName, literal_array


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, this starts no Python workers."""
    row_type = StructType.fromDDL(schema)
    records = literal_array(
        (dict(zip(row_type.names, row, strict=True)) for row in rows),
        row_type.simpleString(),
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(records))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns, such as parse results, without predicate pushdown.

    Spark would push a plain ``where`` below the projections by inlining their expressions, evaluating them twice.
    A generator that yields zero or one row is not pushed down.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values.

    Partial aggregation shuffles only one row per key per task, however often a key occurs.
    """
    value_columns = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Keep the first ``limit`` rows of each group and number them from 1 in the column ``place``.

    Spark applies a ``row_number`` limit in every task before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)
