"""Tests for sketch-based reports against exact results, and PageRank against a pure-Python reference."""

import random
from bisect import bisect_left, bisect_right
from decimal import Decimal

from starmart.plans import quality, reports
from tests import brute_force
from tests.support import assert_same_rows, run_duckdb_query, write_tables


def test_approx_distinct_member_counts_are_within_five_percent(spark, data_dir):
    exact_rows = run_duckdb_query(
        data_dir,
        """
        SELECT coalesce(source_system, 'all'), dimension, count(member), count(DISTINCT member)
        FROM fact_members GROUP BY dimension, ROLLUP (source_system)
        """,
        uses="fact_members",
    )
    exact_counts = {row[:2]: row[2:] for row in exact_rows}
    estimates = quality.approx_key_profile(spark, data_dir).collect()
    assert len({row[:2] for row in estimates}) == len(estimates) == 15
    for row in estimates:
        non_null_count, distinct_count = exact_counts.get(row[:2], (0, 0))
        assert row.filled_rows == non_null_count
        assert abs(row.members - distinct_count) <= 0.05 * distinct_count


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    check_quantiles(spark, data_dir)


def test_approx_quantiles_for_large_unit_with_amounts_exceeding_float_precision(
    spark, tmp_path
):
    rng = random.Random(6)
    rows = [
        {"importo": Decimal(rng.randrange(1 - 10**18, 10**18)) / 100}
        for _ in range(200_000)
    ]
    check_quantiles(spark, write_tables(tmp_path, collaborazione=rows))


def check_quantiles(spark, data_dir):
    amounts_by_unit = dict(
        run_duckdb_query(
            data_dir,
            "SELECT unit_member, list(importo ORDER BY importo) FROM fact_rows GROUP BY 1",
        )
    )
    estimates = reports.approx_amount_quantiles(spark, data_dir).collect()
    assert sorted(row.nome_struttura for row in estimates) == sorted(amounts_by_unit)
    for row in estimates:
        amounts = amounts_by_unit[row.nome_struttura]
        assert (row.assignments, row.min_importo, row.max_importo) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in amounts
            assert bisect_left(amounts, value) / len(amounts) <= quantile + 0.005
            assert bisect_right(amounts, value) / len(amounts) >= quantile - 0.005


def test_merged_sketches_do_not_double_count_contractors(spark, data_dir):
    exact_rows = run_duckdb_query(
        data_dir,
        """
        SELECT ['unit_year', 'unit', 'year', 'all'][1 + grouping(nome_struttura, year(giorno_inizio))],
            nome_struttura, year(giorno_inizio), count(*), count(DISTINCT ragione_sociale)
        FROM fact_rows WHERE nome_struttura || ragione_sociale || giorno_inizio IS NOT NULL
        GROUP BY CUBE (nome_struttura, year(giorno_inizio)) HAVING count(*) > 0
        """,
    )
    exact_counts = {row[:4]: row[4] for row in exact_rows}
    estimates = reports.approx_contractor_reach(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in estimates], exact_counts)
    assert all(
        abs(row.contractors - exact_counts[row[:4]]) <= 0.05 * exact_counts[row[:4]]
        for row in estimates
    )


def test_pagerank_matches_reference_after_twenty_iterations(spark, data_dir):
    edges_query = (
        "SELECT nome_struttura, ragione_sociale, assignments FROM award_totals"
    )
    edges = run_duckdb_query(data_dir, edges_query, uses="award_totals")
    expected = brute_force.pagerank({row[:2]: row[2] for row in edges}, iterations=20)
    assert_same_rows(reports.award_network_rank(spark, data_dir), expected)
