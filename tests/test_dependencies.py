"""Tests for functional dependency profiling against a pure-Python reference."""

from collections import Counter, defaultdict
from itertools import permutations

import pytest

from starmart.operators.profiling import profile_functional_dependencies
from tests.support import assert_same_rows, get_shuffled_columns


def compute_expected_dependencies(rows, columns):
    for determinant, dependent in permutations(columns, 2):
        value_counts = defaultdict(Counter)
        for row in rows:
            value_counts[row[determinant]][row[dependent]] += 1
        groups = value_counts.values()
        num_violating_rows = sum(
            group.total() - max(group.values()) for group in groups
        )
        yield determinant, dependent, len(value_counts), sum(map(len, groups)), sum(
            len(g) > 1 for g in groups
        ), num_violating_rows


@pytest.mark.parametrize("rare", ["id % 900", "IF(id % 5 = 0, id, NULL)"])
def test_dependency_counts_are_exact_with_and_without_skew(spark, rare):
    df = spark.range(6000).selectExpr(
        "id % 3 AS few", f"{rare} AS rare", "string(id % 300) AS some", "1 AS one"
    )
    assert_same_rows(
        profile_functional_dependencies(df, df.columns),
        compute_expected_dependencies(df.collect(), df.columns),
    )


def test_value_pairs_are_counted_without_being_shuffled(spark):
    df = spark.range(6000).selectExpr("id % 700 AS x", "id % 900 AS y", "id AS z")
    shuffles = get_shuffled_columns(profile_functional_dependencies(df, df.columns))
    assert shuffles and not any({"a_high", "b_high"} <= columns for columns in shuffles)
