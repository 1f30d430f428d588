"""Tests for column pruning, predicate pushdown and shuffles in physical plans."""

import re

import pytest

from starmart.operators.dimensions import deduplicate_members
from starmart.plans import assignments as A
from starmart.plans import code_study, reports
from starmart.plans import star_schema as S
from starmart.plans.code_study.responses import parse_analyses
from starmart.plans.warehouse.dimensions import select_member_rows
from starmart.plans.warehouse.errors import build_error_rows
from starmart.sources.tables import MODEL_RESPONSES
from tests.support import get_physical_plan, setting


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        yield


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_all_audit_rules_share_one_filtered_scan(spark, sample_dir):
    plan = get_physical_plan(
        build_error_rows(A.CONFERITI, A.CONFERITI.table.read(spark, sample_dir))
    )
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan


def test_report_prunes_columns_and_pushes_down_amount_filter(spark, sample_dir):
    plan = get_physical_plan(reports.spend_by_unit_and_source(spark, sample_dir))
    assert get_scanned_columns(plan) == [
        {source.columns[A.AMOUNT], source.columns[A.UNIT]} for source in A.SOURCES
    ]
    assert all(
        f"PushedFilters: [IsNotNull({source.columns[A.AMOUNT]})]" in plan
        for source in A.SOURCES
    )


def test_dimension_scans_only_required_columns(spark, sample_dir):
    df = select_member_rows(
        A.fact_rows(spark, sample_dir, [A.COLLABORAZIONE]), S.CONTRACTORS
    )
    assert get_scanned_columns(get_physical_plan(df)) == [
        {"importo", "ragione_sociale", "partita_iva", "codice_fiscale"}
    ]


def test_unit_names_are_title_cased_only_after_deduplication(spark, sample_dir):
    plan = get_physical_plan(
        deduplicate_members(
            select_member_rows(A.fact_rows(spark, sample_dir), S.UNITS), S.UNITS
        )
    )
    assert plan.count("Exchange") == 2
    assert "initcap" not in plan[plan.rindex("Exchange") :]


def test_ranking_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(reports.top_contractors_per_unit(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [code_study.repository_analysis_coverage, code_study.recommended_reading_ranking],
)
def test_progress_reports_do_not_scan_content_column(spark, sample_dir, job):
    assert all(
        "content" not in columns
        for columns in get_scanned_columns(get_physical_plan(job(spark, sample_dir)))
    )


def test_each_response_json_field_is_parsed_once(spark, sample_dir):
    json_inputs = ["body", "arguments", "braces within the arguments", "content"]
    assert get_physical_plan(
        parse_analyses(MODEL_RESPONSES.read(spark, sample_dir))
    ).count("parseJson") == len(json_inputs)
