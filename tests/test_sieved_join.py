"""Tests for bitmap-filtered semi and anti joins, which shuffle only rows that may match."""

import pytest

from starmart.operators import joins
from starmart.plans.landing.changes import apply_changes
from tests.support import assert_same_rows


@pytest.mark.parametrize(("match_nulls", "words"), [(False, 2), (True, 1000)])
@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_bitmap_filtered_join_matches_plain_join_regardless_of_saturation(
    spark, no_broadcast, monkeypatch, how, match_nulls, words
):
    monkeypatch.setattr(joins, "_MAX_SIEVE_WORDS", words)
    df = spark.range(3000).selectExpr(
        "nullif(id % 1000, 10) AS key", "string(id % 2) AS kind"
    )
    keys_df = spark.range(0, 1500, 5).selectExpr(
        "nullif(id % 1200, 10) AS key", "'0' AS kind"
    )
    actual = joins.bitmap_filtered_join(
        df, keys_df, df.columns, how, match_nulls=match_nulls
    )
    assert_same_rows(
        actual, joins.join_on(df, keys_df, df.columns, how, match_nulls=match_nulls)
    )


def test_join_keys_of_different_types_match(spark, no_broadcast):
    keys_df = spark.range(10).selectExpr("int(id) AS id")
    assert_same_rows(
        joins.bitmap_filtered_join(spark.range(20), keys_df, ["id"], "left_anti"),
        zip(range(10, 20)),
    )


def test_most_unchanged_rows_bypass_join_with_large_change_log(
    spark, no_broadcast, monkeypatch
):
    input_counts = []
    original_join = joins.lookup_join

    def count_and_join(df, *args, **kwargs):
        input_counts.append(df.count())
        return original_join(df, *args, **kwargs)

    monkeypatch.setattr(joins, "lookup_join", count_and_join)
    merged = apply_changes(
        spark.range(5000), spark.range(500).selectExpr("id", "'delete' AS op")
    )
    assert_same_rows(merged, zip(range(500, 5000)))
    assert 500 <= sum(input_counts) < 1000
