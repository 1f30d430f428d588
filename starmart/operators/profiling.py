"""Profile columns and candidate keys.

Every metric uses two-stage aggregation, first by value and then across values, so a skewed value that fills a
third of a table costs no more than any other.
"""

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.functions.columns import fingerprint
from starmart.operators.joins import HotKeys
from starmart.operators.rows import literal_rows
from starmart.operators.sizing import estimate_size_bytes
from starmart.session import shuffle_partitions

# Each stored row expands into dozens of value pairs, so keep task input small enough to count them in memory.
_BYTES_PER_PAIR_TASK = 2 << 20
_MAX_PAIR_TASKS_PER_PARTITION = 64

_LEADING_COLUMNS = ["a", "a_high", "a_low"]


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``value`` (as a string, including null) and ``row_count`` for ``columns`` in one scan."""
    as_strings = df.selectExpr(
        *[f"CAST(`{column}` AS string) AS `{column}`" for column in columns]
    )
    unpivoted = as_strings.unpivot([], list(columns), "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and distinct counts per column, plus blank counts and maximum length for string columns."""
    value = F.col("value")
    row_count = F.col("row_count")
    metrics = (
        value_counts(df, df.columns)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(F.isnull(value), row_count)).alias("null_rows"),
            F.count(value).alias("distinct_values"),
            F.sum(F.when(value == "", row_count)).alias("empty_rows"),
            F.sum(F.when((value != "") & (F.trim(value) == ""), row_count)).alias(
                "space_rows"
            ),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    string_flags = [
        (field.name, isinstance(field.dataType, StringType)) for field in df.schema
    ]
    string_metrics = ("empty_rows", "space_rows", "max_length")
    return (
        literal_rows(
            df.sparkSession, string_flags, "column_name string, is_text boolean"
        )
        .join(metrics, "column_name", "left")
        .fillna(
            0, ["row_count", "null_rows", "distinct_values", "empty_rows", "space_rows"]
        )
        .withColumns(
            {
                metric: F.when(F.col("is_text"), F.col(metric))
                for metric in string_metrics
            }
        )
        .drop("is_text")
    )


def profile_key(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Compare the distinct count of ``key`` with that of ``key`` plus ``attributes``, counting null as a value.

    Returns one row. If the two counts are equal, the key functionally determines the attributes.
    """
    variants = df.select(key, *attributes).distinct().groupBy(key).count()
    counts = variants.agg(
        F.count("*").alias("key_count"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("wider_count"),
    )
    return counts.withColumn("key_suffices", F.col("key_count") == F.col("wider_count"))


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return null and duplicate keys with their row count, distinct row count and violation type."""
    row_counts = df.groupBy(key, fingerprint(*df.columns)).count()
    key_counts = row_counts.groupBy(key).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    violation = (
        F.when(F.isnull(key), "null_key")
        .when(F.col("distinct_rows") == 1, "repeated_row")
        .otherwise("conflicting_rows")
    )
    return key_counts.filter(F.isnull(key) | (F.col("row_count") > 1)).withColumn(
        "violation", violation
    )


def profile_functional_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count functional dependency violations for every ordered pair of ``columns``.

    ``violating_keys`` counts determinant values with multiple dependent values. ``violating_rows`` counts the rows
    that would be dropped if each kept only its most frequent one. Values are shuffled as fingerprints.

    In each pair, the higher-cardinality column is the leading column. A row is shuffled once per leading column, not
    once per pair, and its pairs are generated and counted in the leading value's partition. One direction then needs
    no further shuffle; the other has fewer keys, so partial aggregation shrinks it before its shuffle. Hot keys are
    partitioned by value pair instead.
    """
    cardinalities = df.agg(
        *[F.approx_count_distinct(F.xxhash64(column)) for column in columns]
    ).first()
    columns = sorted(columns, key=dict(zip(columns, cardinalities)).get, reverse=True)
    positions = range(len(columns))
    hashed = df.select(
        *[
            fingerprint(column).alias(f"v{index}")
            for index, column in enumerate(columns)
        ]
    )
    exprs = [
        f"{a}, v{a}.high, v{a}.low, array({', '.join(f'v{b}' for b in positions[a + 1 :])})"
        for a in positions[:-1]
    ]
    stacked = hashed.selectExpr(
        f"stack({len(exprs)}, {', '.join(exprs)}) AS ({', '.join(_LEADING_COLUMNS)}, others)"
    )

    hot_keys = HotKeys(stacked, _LEADING_COLUMNS).of(_LEADING_COLUMNS)
    unskewed = (
        stacked
        if hot_keys is None
        else stacked.join(F.broadcast(hot_keys), _LEADING_COLUMNS, "left_anti")
    )
    pair_counts = _count_value_pairs(
        unskewed.repartition(
            _estimate_pair_tasks(df.select(*columns)), *_LEADING_COLUMNS
        )
    )
    to_shuffle = pair_counts.select("b", "a", "b_high", "b_low", "row_count")
    if hot_keys is not None:
        hot_pair_counts = _count_value_pairs(
            stacked.join(F.broadcast(hot_keys), _LEADING_COLUMNS, "left_semi")
        )
        both_directions = "stack(2, a, b, a_high, a_low, b, a, b_high, b_low)"
        to_shuffle = to_shuffle.union(
            hot_pair_counts.selectExpr(both_directions, "row_count")
        )
    per_key = _aggregate_by_determinant(
        pair_counts.select("a", "b", "a_high", "a_low", "row_count")
    ).union(_aggregate_by_determinant(to_shuffle))
    metrics = per_key.groupBy("a", "b").agg(
        F.count("*").alias("key_count"),
        F.sum("dependents").alias("pair_count"),
        F.count_if(F.col("dependents") > 1).alias("violating_keys"),
        F.sum("minority_rows").alias("violating_rows"),
    )
    column_pairs = [
        (a, b, columns[a], columns[b]) for a, b in permutations(positions, 2)
    ]
    column_pairs_df = literal_rows(
        df.sparkSession,
        column_pairs,
        "a int, b int, determinant string, dependent string",
    )
    return column_pairs_df.join(metrics, ["a", "b"], "left").drop("a", "b").fillna(0)


def _estimate_pair_tasks(df: DataFrame) -> int:
    min_tasks = shuffle_partitions(df.sparkSession)
    return min(
        max(estimate_size_bytes(df) // _BYTES_PER_PAIR_TASK, min_tasks),
        min_tasks * _MAX_PAIR_TASKS_PER_PARTITION,
    )


def _count_value_pairs(stacked: DataFrame) -> DataFrame:
    exploded = stacked.select(*_LEADING_COLUMNS, F.posexplode_outer("others"))
    pairs = exploded.selectExpr(
        *_LEADING_COLUMNS, "a + pos + 1 AS b", "col.high AS b_high", "col.low AS b_low"
    )
    return pairs.groupBy(pairs.columns).agg(F.count("*").alias("row_count"))


def _aggregate_by_determinant(value_pairs: DataFrame) -> DataFrame:
    return (
        value_pairs.toDF("a", "b", "high", "low", "row_count")
        .groupBy("a", "b", "high", "low")
        .agg(
            F.count("*").alias("dependents"),
            (F.sum("row_count") - F.max("row_count")).alias("minority_rows"),
        )
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the ``value_counts`` of the non-null values that occur in at least ``min_share`` of the rows."""
    total_rows = df.groupBy().count().scalar()
    return value_counts(df, columns).filter(
        F.isnotnull("value") & (F.col("row_count") / total_rows >= min_share)
    )
