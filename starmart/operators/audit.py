"""Validate rows against data quality rules and check primary and foreign key constraints."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"


def violates_any_rule(rules: Mapping[str, Column]) -> Column:
    """Return a predicate that is true for rows violating at least one rule, and false or null otherwise."""
    return reduce(operator.or_, rules.values())


def audit(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return each row once per rule it violates, with the rule name in ``error_code``.

    A rule is a predicate that is true for invalid rows. All rules are evaluated in a single scan, with their
    disjunction pushed down as a filter. Also supports streaming DataFrames.
    """
    codes = F.array(*[F.when(is_violated, code) for code, is_violated in rules.items()])
    return (
        df.filter(violates_any_rule(rules))
        .withColumn("error_code", F.explode(codes))
        .filter(F.isnotnull("error_code"))
    )


def check_keys(
    parent: DataFrame, child: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Check ``key`` as the primary key of ``parent`` and as a foreign key of ``child``, in one aggregation.

    Returns one row per key value and table, with the constraint ``kind``, the ``row_count`` in that table and a
    ``violates`` flag. Null or duplicate primary keys are violations, as are non-null foreign keys missing from the
    parent. ``by`` lists grouping columns for checking several unioned parent/child pairs at once.
    """
    all_keys = parent.select(*by, key, F.lit(True).alias("in_parent")).union(
        child.select(*by, key, F.lit(False))
    )
    key_counts = all_keys.groupBy(*by, key).agg(
        F.count_if("in_parent").alias("parents"),
        F.count_if(~F.col("in_parent")).alias("children"),
    )
    checks_sql = f"""stack(
        2,
        '{PRIMARY_KEY}', parents, `{key}` IS NULL OR parents > 1,
        '{FOREIGN_KEY}', children, `{key}` IS NOT NULL AND parents = 0
    ) AS (kind, row_count, violates)"""
    return key_counts.select(*by, key, F.expr(checks_sql)).filter("row_count > 0")
