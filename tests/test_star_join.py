"""Tests for the order in which dimensions are joined to a fact table."""

from starmart.operators.dimensions import Dimension
from starmart.operators.star import star_join
from tests.support import assert_same_rows, setting, get_shuffled_columns


def test_small_dimension_attributes_are_not_shuffled(spark):
    small_dim, large_dim = (
        Dimension(name, f"{name}_key", name, unknown={}) for name in ("small", "large")
    )
    fact_df = spark.range(4000).selectExpr("id % 3 AS small_key", "id AS large_key")
    dimension_dfs = {
        small_dim: spark.range(3).selectExpr("id AS small_key", "string(id) AS small"),
        large_dim: spark.range(4000).selectExpr(
            "id AS large_key", "string(id) AS large"
        ),
    }
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1k"):
        joined_df = star_join(fact_df, dimension_dfs).select("small", "large")
        shuffled_columns = get_shuffled_columns(joined_df)
        assert shuffled_columns and not any(
            "small" in columns for columns in shuffled_columns
        )
        assert_same_rows(joined_df, [(str(n % 3), str(n)) for n in range(4000)])
