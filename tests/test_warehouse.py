"""Warehouse tests on eight assignments with hand-computed results and on the edge-case tables. All names are fictional."""

import shutil
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starmart.operators.dimensions import SOURCE
from starmart.plans import assignments as A
from starmart.plans import landing as landing_jobs
from starmart.plans import star_schema as S
from starmart.plans import warehouse as jobs
from starmart.plans.warehouse import mart as M
from starmart.plans.warehouse.constraints import VIOLATIONS_TABLE
from starmart.plans.warehouse.errors import error_table_name
from starmart.plans.warehouse.export import flatten_star
from starmart.plans.warehouse.incremental import merge_change_log
from starmart.plans.warehouse.integration import (
    LOOKUP_DIMENSIONS,
    WIDE_FACT,
    integration_table_name,
    load_integration,
)
from starmart.plans.warehouse.refresh import Warehouse
from starmart.sources.layers import Layer
from starmart.sources.scratch import scratch_path
from starmart.sources.tables import (
    COLLABORAZIONE_UPDATES,
    MANAGER_ALIASES,
    MissingColumnsError,
)
from starmart.sql_definitions import get_job_sql
from tests.awkward_rows import NEW_YEAR
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    setting,
    write_tables,
)

FIRST, SECOND = (source.label for source in A.SOURCES)
JAN = date(2024, 1, 1)
LEAP = date(2024, 2, 29)
MAR = date(2024, 3, 1)

COLUMNS = (A.ID, A.ACT, A.ACT_YEAR, A.CODE, A.AMOUNT, A.UNIT, A.MANAGER, A.START, A.END)
DETAIL_COLUMNS = (A.SUBJECT, A.CODE_DESCRIPTION, A.CONTRACTOR, A.VAT_NUMBER, A.TAX_CODE)
COLLABORAZIONE = [
    (
        1,
        100,
        2023,
        "z5",
        Decimal("1000.50"),
        "AREA CULTURA",
        "dott.ssa anna verdi",
        JAN,
        MAR,
    )
    + ("studio", "altro", "d'amico srl", "111", None),
    (2, 100, 2024, "z1", Decimal("200.25"), "area cultura", "VERDI ANNA", MAR, JAN)
    + ("analisi", "vecchio", "D'AMICO SRL", None, "CF1"),
    (
        3,
        101,
        2024,
        "z2",
        None,
        "area scarti",
        "",
        MAR,
        JAN,
        "perizia",
        "tecnico",
        "beta spa",
        "222",
        "CF2",
    ),
    (4, None, None, None, Decimal(50), None, "   ", None, None),
    (5, 102, 2024, "z2", Decimal(0), "area lavori", "ing. luca neri a.i.", LEAP, LEAP)
    + ("collaudo", "tecnico", "gamma snc", "333", "CF3"),
]
CONFERITI = [
    (
        1,
        100,
        2025,
        "z1",
        Decimal(300),
        "Area Cultura",
        "Luca Neri",
        date(2024, 12, 31),
        date(2025, 1, 1),
    ),
    (2, 200, 2024, "z9", Decimal("99.99"), "area sport", "avv. sara blu", JAN, None),
    (3, 201, 2024, "z2", None, "area sport", None, JAN, MAR),
]


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    def to_landing_rows(source, rows):
        return [
            {
                source.columns[column]: value
                for column, value in zip(COLUMNS + DETAIL_COLUMNS, row)
            }
            for row in rows
        ]

    return write_tables(
        tmp_path_factory.mktemp("worked"),
        collaborazione=to_landing_rows(A.COLLABORAZIONE, COLLABORAZIONE),
        conferiti=to_landing_rows(A.CONFERITI, CONFERITI),
        aliases=[
            {"rule_no": 1, "variant_name": "verdi anna", "canonical_name": "anna verdi"}
        ],
        updates=[
            {
                "update_id": 1,
                "op": "delete",
                "changed_at": NEW_YEAR,
                "received_at": NEW_YEAR,
                "id": 1,
            }
        ],
    )


@pytest.fixture(scope="module")
def landing(spark, worked_dir):
    return A.Landing.read(spark, worked_dir)


@pytest.fixture(scope="module")
def loaded_dir(spark, landing, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    Warehouse.at(spark, str(warehouse_dir)).refresh(landing)
    return warehouse_dir


@pytest.fixture
def warehouse(spark, loaded_dir, tmp_path):
    """Return a copy of the example warehouse that a test can safely modify."""
    shutil.copytree(loaded_dir, tmp_path, dirs_exist_ok=True)
    return Warehouse.at(spark, str(tmp_path))


def test_dimensions_keep_max_values_from_first_source(warehouse):
    expected = {
        S.ACTS: [
            (100, 2024, "studio", None, FIRST),
            (102, 2024, "collaudo", None, FIRST),
            (200, 2024, None, None, SECOND),
            (None, None, "*** atto fittizio", None, "etl"),
        ],
        S.CLASSIFICATIONS: [
            ("z1", "vecchio", FIRST),
            ("z2", "tecnico", FIRST),
            ("z5", "altro", FIRST),
            (None, None, FIRST),
            (None, "*** classificazione fittizia", "etl"),
        ],
        S.CONTRACTORS: [
            ("D'Amico Srl", "111", "CF1", FIRST),
            ("Gamma Snc", "333", "CF3", FIRST),
            (None, None, None, FIRST),
            ("*** soggetto fittizio", None, None, "etl"),
        ],
    }
    for dimension, members in expected.items():
        dimension_df = warehouse.integration.current().read(
            integration_table_name(dimension)
        )
        assert_same_rows(dimension_df.drop(dimension.key), members)
        assert sorted(row[0] for row in dimension_df.collect()) == [
            -1,
            *range(1, len(members)),
        ]


def test_fact_rows_reference_correct_dimension_members(warehouse):
    unknown_unit, unknown_contractor, unknown_manager = (
        dim.unknown[dim.natural_key] for dim in (S.UNITS, S.CONTRACTORS, S.MANAGERS)
    )
    flat_df = flatten_star(warehouse.mart.current())
    assert_same_rows(
        flat_df.select(
            SOURCE, A.ID, A.ACT, A.CODE, A.UNIT, A.CONTRACTOR, A.MANAGER, S.DURATION
        ),
        [
            (FIRST, 1, 100, "z5", "Area Cultura", "D'Amico Srl", "Anna Verdi", 60),
            (FIRST, 2, 100, "z5", "Area Cultura", "D'Amico Srl", "Anna Verdi", None),
            (
                FIRST,
                4,
                None,
                None,
                unknown_unit,
                unknown_contractor,
                unknown_manager,
                None,
            ),
            (FIRST, 5, 102, "z2", "Area Lavori", "Gamma Snc", "Luca Neri", 0),
            (SECOND, 1, 100, "z5", "Area Cultura", unknown_contractor, "Luca Neri", 1),
            (SECOND, 2, 200, None, "Area Sport", unknown_contractor, "Sara Blu", None),
        ],
    )


def test_rows_are_numbered_per_source_and_share_load_timestamp(warehouse):
    fact_df = warehouse.mart.current().read(M.MART_FACT)
    assert len(fact_df.columns) == 13
    assert_same_rows(
        fact_df.select(SOURCE, A.ROW_NUMBER),
        [*((FIRST, n) for n in range(1, 5)), (SECOND, 1), (SECOND, 2)],
    )
    assert fact_df.select(A.LOADED_AT).distinct().count() == 1


def test_checks_detect_duplicate_and_missing_dimension_members(
    spark, warehouse, landing, tmp_path
):
    integration = warehouse.integration.current()
    tables = M.build_star_tables(integration)
    tables["dim_responsabile"] = tables["dim_responsabile"].filter(
        "nominativo_responsabile != 'Sara Blu'"
    )
    tables["dim_tempo_fine"] = tables["dim_tempo_fine"].union(
        tables["dim_tempo_fine"].filter("mese_fine = 3")
    )
    with warehouse.mart.replace() as corrupted_mart:
        corrupted_mart.write_all(tables)

    reconciliation_rows = M.reconcile(landing, integration, corrupted_mart).collect()
    totals = {
        (row.layer, row.source_system): row.importo for row in reconciliation_rows
    }
    assert (
        totals["landing", FIRST] == totals["integration", FIRST] == Decimal("1250.75")
    )
    assert (totals["dwh", FIRST], totals["dwh", SECOND]) == (
        Decimal("2251.25"),
        Decimal(300),
    )

    failed_checks_df = jobs.mart_constraint_check(
        spark, "no landing here", str(tmp_path)
    ).filter("violations > 0")
    assert_same_rows(
        failed_checks_df,
        [
            ("tempo_fine", "primary_key", 6, 5, 2),
            ("responsabile", "foreign_key", 6, 4, 1),
        ],
    )
    violations_df = (
        Layer(spark, f"{tmp_path}/{VIOLATIONS_TABLE}").current().read(VIOLATIONS_TABLE)
    )
    assert_same_rows(
        violations_df,
        [
            ("tempo_fine", "primary_key", 20240301, 2),
            ("responsabile", "foreign_key", 3, 1),
        ],
    )


def test_full_refresh_is_idempotent(spark, warehouse, worked_dir, tmp_path):
    inventory_before = warehouse.inventory().collect()
    assert len(inventory_before) == 20
    assert_same_rows(
        jobs.warehouse_full_refresh(spark, worked_dir, str(tmp_path)), inventory_before
    )


def test_publish_requires_only_integration_layer(
    spark, warehouse, worked_dir, tmp_path
):
    published_df = jobs.mart_publish(spark, "no landing here", str(tmp_path))
    assert_matches_sql(published_df, jobs.mart_publish, connect_duckdb(worked_dir))


def test_resume_rebuilds_only_partial_mart(spark, warehouse, worked_dir, tmp_path):
    integration = warehouse.integration.current()
    inventory_before = warehouse.inventory().collect()
    with pytest.raises(InterruptedError), warehouse.mart.replace(
        built_from=integration
    ) as partial_snapshot:
        partial_snapshot.write(
            M.MART_FACT, M.build_star_tables(integration)[M.MART_FACT]
        )
        raise InterruptedError

    resumed_df = jobs.warehouse_resume(spark, worked_dir, str(tmp_path))
    assert_same_rows(
        resumed_df, [(*row, row.layer == "dwh") for row in inventory_before]
    )
    original_fact_df = integration.read(WIDE_FACT).select(*S.MART_FACT_COLUMNS)
    assert_same_rows(warehouse.mart.current().read(M.MART_FACT), original_fact_df)
    assert (
        jobs.warehouse_resume(spark, worked_dir, str(tmp_path))
        .filter("rewritten")
        .isEmpty()
    )


def test_resume_replaces_complete_but_stale_mart(warehouse, landing):
    load_integration(landing, warehouse.integration)
    assert warehouse.resume(landing) == ["dwh"]


def test_resume_reloads_partial_integration_layer(spark, warehouse, landing):
    with pytest.raises(
        InterruptedError
    ), warehouse.integration.replace() as partial_snapshot:
        partial_snapshot.write(WIDE_FACT, spark.range(1))
        raise InterruptedError
    assert warehouse.resume(landing) == ["integration", "dwh"]


def test_custom_layer_dirs_are_used_and_merge_preserves_name_rules(
    spark, worked_dir, tmp_path
):
    layer_dirs = {
        "integration_dir": str(tmp_path / "inner"),
        "mart_dir": str(tmp_path / "outer"),
    }
    jobs.warehouse_full_refresh(
        spark, worked_dir, **layer_dirs, title_rule="prefix", match_case=True
    )
    jobs.mart_incremental_merge(spark, worked_dir, **layer_dirs)

    managers_sql = (
        f"SELECT {A.MANAGER} FROM dim_responsabile WHERE {S.MANAGERS.key} > 0"
    )
    assert_same_rows(
        jobs.mart_query(
            spark, "no landing here", mart_dir=layer_dirs["mart_dir"], sql=managers_sql
        ),
        zip(["Verdi Anna", "Ing. Luca Neri A.I.", "Luca Neri", "Avv. Sara Blu"]),
    )


def test_rejects_landing_table_missing_amount_column(
    spark, warehouse, landing, tmp_path
):
    original_snapshot_name = warehouse.mart.current().name
    for source, landing_df in landing.tables.items():
        landing_df.drop("compenso_previsto").write.parquet(
            source.table.path_in(str(tmp_path))
        )
    with pytest.raises(MissingColumnsError, match="compenso_previsto"):
        jobs.warehouse_full_refresh(spark, str(tmp_path), str(tmp_path))
    assert warehouse.mart.current().name == original_snapshot_name


@pytest.mark.parametrize(
    "column",
    [
        "compenso_previsto",
        "id",
        "anno_pg_atto",
        "durata_incarico",
        "data_fine_incarico",
    ],
)
def test_rejects_landing_table_when_one_file_is_missing_a_column(
    spark, landing, tmp_path, column
):
    table = A.CONFERITI.table
    landing_df = landing.tables[A.CONFERITI]
    landing_df.repartition(2).write.parquet(table.path_in(str(tmp_path)))
    assert table.read_checked(spark, str(tmp_path)).count() == len(CONFERITI)
    pq.write_table(
        landing_df.drop(column).toArrow(),
        f"{table.path_in(str(tmp_path))}/the last file.parquet",
    )
    with pytest.raises(
        MissingColumnsError, match=f"the last file.parquet lacks the columns {column}"
    ):
        table.read_checked(spark, str(tmp_path))


def test_amounts_are_cast_and_malformed_values_raise_or_are_quarantined(
    spark, landing, tmp_path
):
    amount_exprs = {
        A.COLLABORAZIONE: "array(' +.505\\t', '1,5', NULL, '1e3', '')[id - 1]",
        A.CONFERITI: "array(2.675F, float('NaN'), -0.125F)[id - 1]",
    }
    for source, landing_df in landing.tables.items():
        raw_df = landing_df.withColumn(
            source.columns[A.AMOUNT], F.expr(amount_exprs[source])
        )
        raw_df.write.parquet(source.table.path_in(str(tmp_path)))
    landing.aliases.write.parquet(MANAGER_ALIASES.path_in(str(tmp_path)))

    with pytest.raises(A.MalformedAmountError, match="'1,5' at id 2"):
        jobs.warehouse_full_refresh(spark, str(tmp_path))
    outcomes_df = jobs.warehouse_cast_amounts(
        spark, str(tmp_path), str(tmp_path), quarantine=True
    )
    published_rows = [
        (FIRST, 1, "0.51"),
        (FIRST, 4, "1000"),
        (SECOND, 1, "2.68"),
        (SECOND, 3, "-0.13"),
    ]
    malformed_rows = [(FIRST, 2, "1,5"), (FIRST, 5, ""), (SECOND, 2, "NaN")]
    assert_same_rows(
        outcomes_df,
        [(*row[:2], "published", Decimal(row[2]), None) for row in published_rows]
        + [(*row[:2], "malformed", None, row[2]) for row in malformed_rows]
        + [(FIRST, 3, "missing", None, None)],
    )
    totals_sql = "SELECT source_system, importo FROM check_importo"
    totals_df = jobs.mart_query(spark, str(tmp_path), str(tmp_path), sql=totals_sql)
    assert_same_rows(
        totals_df, [(FIRST, Decimal("1000.51")), (SECOND, Decimal("2.55"))] * 3
    )


def test_query_that_builds_mart_can_read_all_three_layers(spark, worked_dir):
    tables = ["check_importo", "et_incarichi_conferiti", "lt_incarichi_conferiti"]
    count_subqueries = ", ".join(f"(SELECT count(*) FROM {table})" for table in tables)
    assert_same_rows(
        jobs.mart_query(
            spark.newSession(), worked_dir, sql=f"SELECT {count_subqueries}"
        ),
        [(6, 2, 3)],
    )


def test_integration_query_links_audit_errors_to_managers(spark, warehouse, tmp_path):
    result_df = jobs.integration_query(
        spark, "no landing here", str(tmp_path), schema="inner_layer"
    )
    assert_same_rows(
        result_df, [(FIRST, A.INVERTED_DATES, "Anna Verdi", 1, Decimal("200.25"), 1)]
    )
    assert spark.table("inner_layer.it_fact_incarichi").count() == 6


def test_audit_returns_one_row_per_rule_violation(spark, worked_dir):
    assert_same_rows(
        jobs.audit_collaborazione(spark, worked_dir).select("id", "error_code"),
        [
            (2, A.INVERTED_DATES),
            (3, A.INVERTED_DATES),
            (3, A.MISSING_MANAGER),
            (3, A.MISSING_AMOUNT),
        ],
    )
    conferiti_errors_df = jobs.audit_conferiti(spark, worked_dir).select(
        "id", "error_code"
    )
    assert_same_rows(
        conferiti_errors_df, [(3, A.MISSING_MANAGER), (3, A.MISSING_AMOUNT)]
    )


def test_release_diff_compares_dimension_members(
    spark, warehouse, worked_dir, tmp_path
):
    amount_delta = Decimal("-1000.50")
    later_dir = str(tmp_path / "later")
    expected = [
        ("atto", "100", "changed", [A.SUBJECT], 3, 2, amount_delta),
        ("classificazione_incarico", "z5", "removed", [], 3, 0, Decimal("-1500.75")),
        ("classificazione_incarico", None, "changed", [], 2, 4, Decimal("500.25")),
        ("struttura", "Area Cultura", "changed", [], 3, 2, amount_delta),
        (
            "soggetto_incaricato",
            "D'Amico Srl",
            "changed",
            [A.VAT_NUMBER],
            2,
            1,
            amount_delta,
        ),
        ("responsabile", "Anna Verdi", "changed", [], 2, 1, amount_delta),
        ("tempo_inizio", "2024-01-01", "changed", [], 2, 1, amount_delta),
        ("tempo_fine", "2024-03-01", "removed", [], 1, 0, amount_delta),
    ]
    for data_dir in (worked_dir, "no landing here"):
        assert_same_rows(
            jobs.mart_release_diff(spark, data_dir, str(tmp_path), later_dir), expected
        )


def test_refresh_without_broadcast_limits_fact_scans_and_cleans_up_scratch(
    spark, landing, no_broadcast, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    scratch_dir = Path(scratch_path(spark, "unused").removeprefix("file://")).parent
    entries_before = set(scratch_dir.iterdir())
    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    with setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        Warehouse.at(spark, str(tmp_path)).refresh(landing)
    # One scan to prune, one to publish, and one for each layer's total.
    assert sum(plan.count("fact_incarichi]") for plan in plans) == 4
    assert "Join" not in plans[-1]
    assert set(scratch_dir.iterdir()) == entries_before


def test_merge_rewrites_only_affected_files(spark, warehouse, landing, worked_dir):
    def get_second_source_files():
        tables = [(warehouse.integration, WIDE_FACT), (warehouse.mart, M.MART_FACT)]
        second_source_dfs = (
            layer.current().read(table).filter(F.col(SOURCE) == SECOND)
            for layer, table in tables
        )
        return [
            df.select("_metadata.file_path").distinct().collect()
            for df in second_source_dfs
        ]

    files_before = get_second_source_files()
    mart = merge_change_log(
        warehouse,
        landing,
        COLLABORAZIONE_UPDATES.read(spark, worked_dir).withColumn("id", F.lit(5)),
    )
    assert get_second_source_files() == files_before
    assert mart.read(M.MART_FACT).count() == 5


def test_merging_change_logs_sequentially_matches_merging_their_union(
    spark, awkward_dir, tmp_path
):
    landing = A.Landing.read(spark, awkward_dir)
    updates_df = COLLABORAZIONE_UPDATES.read(spark, awkward_dir)
    warehouse = Warehouse.at(spark, str(tmp_path))
    warehouse.refresh(landing)
    for remainder in (0, 1):
        merge_change_log(
            warehouse, landing, updates_df.filter(F.col("update_id") % 2 == remainder)
        )
    assert_matches_full_refresh(warehouse, awkward_dir)


def test_layers_require_separate_directories(warehouse):
    with pytest.raises(ValueError, match="separate folders"):
        replace(warehouse, mart=warehouse.integration)


def test_deleting_last_row_with_a_code_reclassifies_unmodified_rows(
    spark, warehouse, landing, worked_dir
):
    flat_df = flatten_star(
        merge_change_log(
            warehouse, landing, COLLABORAZIONE_UPDATES.read(spark, worked_dir)
        )
    )
    assert_same_rows(
        flat_df.filter(F.col(A.ACT) == 100).select(
            SOURCE, A.ID, A.CODE, A.SUBJECT, A.VAT_NUMBER
        ),
        [(FIRST, 2, None, "analisi", None), (SECOND, 1, None, "analisi", None)],
    )


def test_incremental_merge_matches_full_refresh_and_preserves_surrogate_keys(
    spark, data_dir, tmp_path
):
    check_incremental_merge(spark, data_dir, tmp_path)


def test_incremental_merge_without_broadcast(
    spark, awkward_dir, no_broadcast, tmp_path
):
    check_incremental_merge(spark, awkward_dir, tmp_path)


def assert_matches_full_refresh(warehouse, data_dir):
    conn = connect_duckdb(data_dir)
    conn.execute(f"CREATE TABLE merged AS {get_job_sql(landing_jobs.landing_upsert)}")
    conn.execute(f"CREATE OR REPLACE VIEW {A.COLLABORAZIONE.table.name} AS FROM merged")
    integration = warehouse.integration.current()
    mart = warehouse.mart.current()
    assert_matches_sql(M.aggregate_member_usage(mart), jobs.mart_publish, conn)
    assert_matches_sql(flatten_star(mart), jobs.star_flat_export, conn)
    assert_matches_sql(mart.read(M.AMOUNT_CHECK), jobs.amount_reconciliation, conn)
    assert_matches_sql(warehouse.inventory(), jobs.warehouse_full_refresh, conn)
    assert_matches_sql(
        integration.read(error_table_name(A.COLLABORAZIONE)),
        jobs.audit_collaborazione,
        conn,
    )
    assert_matches_sql(
        integration.read(error_table_name(A.CONFERITI)), jobs.audit_conferiti, conn
    )
    assert (
        integration.read(WIDE_FACT)
        .groupBy(SOURCE, A.ROW_NUMBER)
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def check_incremental_merge(spark, data_dir, tmp_path):
    warehouse = Warehouse.at(spark, str(tmp_path))
    snapshot_before = load_integration(
        A.Landing.read(spark, data_dir), warehouse.integration
    )
    member_usage_df = jobs.mart_incremental_merge(spark, data_dir, str(tmp_path))
    assert_same_rows(
        member_usage_df, M.aggregate_member_usage(warehouse.mart.current())
    )
    assert_matches_full_refresh(warehouse, data_dir)

    snapshot_after = warehouse.integration.current()
    for dimension in LOOKUP_DIMENSIONS:
        old_keys, new_keys = (
            {
                row[1]: row[0]
                for row in snapshot.read(integration_table_name(dimension)).collect()
                if row[0] > 0
            }
            for snapshot in (snapshot_before, snapshot_after)
        )
        assert len(set(new_keys.values())) == len(new_keys)
        assert all(
            key == old_keys[member] if member in old_keys else key > len(old_keys)
            for member, key in new_keys.items()
        )


def test_replaying_change_log_leaves_dimension_members_unchanged(
    spark, awkward_dir, tmp_path
):
    mart = Warehouse.at(spark, str(tmp_path)).mart
    first_run_df = jobs.mart_incremental_merge(spark, awkward_dir, str(tmp_path))
    first_snapshot = mart.current()
    assert_same_rows(
        jobs.mart_incremental_merge(spark, awkward_dir, str(tmp_path)), first_run_df
    )
    assert_same_rows(
        M.union_dimension_members(mart.current()),
        M.union_dimension_members(first_snapshot),
    )


def test_contractor_upsert_assigns_sequential_keys_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    first_run_rows = jobs.dim_contractor_upsert(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    assert sorted(row[0] for row in first_run_rows) == [
        -1,
        *range(1, len(first_run_rows)),
    ]
    assert all(
        row.previous_key == (None if row.outcome == "inserted" else row[0])
        for row in first_run_rows
    )

    second_run_df = jobs.dim_contractor_upsert(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        second_run_df,
        [(row[0], row[0], *row[2:5], "unchanged") for row in first_run_rows],
    )


def test_export_is_partitioned_by_start_year(spark, worked_dir, tmp_path):
    jobs.star_flat_export(spark, worked_dir, str(tmp_path))
    assert {partition_dir.name for partition_dir in tmp_path.rglob("anno=*")} == {
        "anno=1900",
        "anno=2024",
    }
