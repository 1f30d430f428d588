"""Helpers for writing column expressions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def literal_array(values: Iterable[object], element_type: str) -> Column:
    """Return an array literal, sent to the JVM in one call instead of the several per element that ``lit`` makes."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating the expensive ``value`` expression only once.

    Spark does not eliminate common subexpressions between the condition and the branches of a ``when``.
    """
    return F.get(F.transform(F.array(value), func), 0)


def fingerprint(*columns: str) -> Column:
    """Return a null-safe 128-bit hash of the columns, for use in place of wide values in equality comparisons."""
    hash_inputs = [*columns, *map(F.isnull, columns)]
    return F.struct(
        F.xxhash64(*hash_inputs).alias("high"),
        F.xxhash64(F.lit(1), *hash_inputs).alias("low"),
    )


def most_frequent(value: ColumnOrName, frequency: ColumnOrName) -> Column:
    """Aggregate to the non-null value with the highest ``frequency``, breaking ties by the smallest value."""
    sort_key = F.struct(F.negative(frequency), as_column(value).alias("value"))
    return F.min(F.when(F.isnotnull(value), sort_key))["value"]
