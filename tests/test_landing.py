"""Tests for loading exports into the landing layer and merging the change log. Malformed records are synthetic."""

from decimal import Decimal

import pytest

from starmart.plans import assignments as A
from starmart.plans import landing, reports, warehouse
from starmart.plans.landing import changes, exports
from starmart.sources.layers import Layer
from starmart.sources.tables import COLLABORAZIONE_UPDATES
from tests import brute_force
from tests.support import assert_same_rows, read_rows

HEADER = ";".join(A.CONFERITI.table.schema.names)


def parse_expected_records(data_dir, source):
    lines = [
        line
        for line in read_rows(data_dir, "lines")
        if line["feed"] == source.feed and line["line_no"] > 1
    ]
    return [
        (line, *brute_force.parse_export_record(line["line_text"], source.table.schema))
        for line in lines
    ]


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (landing.landing_load_collaborazione, A.COLLABORAZIONE),
        (landing.landing_load_conferiti, A.CONFERITI),
    ],
)
def test_every_record_is_either_loaded_or_quarantined(
    spark, data_dir, tmp_path, job, source
):
    parsed = parse_expected_records(data_dir, source)
    landing_df = job(spark, data_dir, str(tmp_path))
    quarantine_df = (
        Layer(spark, f"{tmp_path}/{source.table.name}")
        .current()
        .read(exports.QUARANTINE_TABLE)
    )
    assert_same_rows(
        landing_df,
        [(line["file_name"], *values) for line, values, _ in parsed if values],
    )
    assert_same_rows(
        quarantine_df, [(*line.values(), *error) for line, _, error in parsed if error]
    )


def test_rejects_include_both_feeds(spark, data_dir):
    parsed = [
        record
        for source in A.SOURCES
        for record in parse_expected_records(data_dir, source)
    ]
    expected = [(*line.values(), *error) for line, _, error in parsed if error]
    assert_same_rows(landing.landing_load_rejects(spark, data_dir), expected)


def test_loads_export_files_from_directory(spark, tmp_path):
    lines = [
        f"\N{BYTE ORDER MARK}{HEADER}",
        '1;;;"";"a;""b""";;;;-1.005; x ;',
        "",
        HEADER,
    ]
    (tmp_path / "conferiti_1.csv").write_text("\n".join(lines), encoding="utf-8")
    (tmp_path / "notes.txt").write_text("not\nan export")

    landing_df = landing.landing_load_conferiti(
        spark, "unused", export_dir=str(tmp_path)
    )
    rejected_df = landing.landing_load_rejects(
        spark, "unused", export_dir=str(tmp_path)
    )
    assert_same_rows(
        landing_df,
        [
            (
                "conferiti_1.csv",
                1,
                None,
                None,
                "",
                'a;"b"',
                None,
                None,
                None,
                Decimal("-1.01"),
                " x ",
                None,
            )
        ],
    )
    assert_same_rows(
        rejected_df.select("file_name", "line_no", "reason", "bad_column"),
        [
            ("conferiti_1.csv", 3, "shape", None),
            ("conferiti_1.csv", 4, "value", "id"),
            ("notes.txt", 1, "feed", None),
        ],
    )


def test_misnamed_export_is_reported_and_does_not_truncate_landing_table(
    spark, tmp_path
):
    def load_exports(subdir, file_names):
        (tmp_path / subdir).mkdir()
        for file_name in file_names:
            (tmp_path / subdir / file_name).write_text(f"{HEADER}\n1;;;;;;;;5;;")
        landing.landing_load_conferiti(
            spark, "unused", str(tmp_path), str(tmp_path / subdir)
        )

    load_exports("first", ["conferiti.csv", "_conferiti.csv", "other.csv", "_SUCCESS"])
    with pytest.raises(exports.UnknownExportError, match="incarichi_conferiti.csv"):
        load_exports("second", ["incarichi_conferiti.csv", "collaborazione.csv"])

    current = Layer(spark, f"{tmp_path}/{A.CONFERITI.table.name}").current()
    assert current.read(A.CONFERITI.table.name).count() == 1
    assert_same_rows(
        current.read(exports.QUARANTINE_TABLE).select("file_name"),
        [("_conferiti.csv",), ("other.csv",)],
    )


def test_long_field_with_escaped_quotes_is_not_truncated(spark, tmp_path):
    escaped = '""x;' * 200_000
    (tmp_path / "conferiti.csv").write_text(
        f'{HEADER}\n1;;;;"{escaped}";;;;5;;\n2;;;;"{escaped};;;;5;;'
    )
    landing_df = landing.landing_load_conferiti(
        spark, "unused", export_dir=str(tmp_path)
    )
    assert_same_rows(
        landing_df.select("id", "descrizione_incarico"), [(1, '"x;' * 200_000)]
    )


def test_strict_load_fails_on_malformed_amount_and_keeps_previous_snapshot(
    spark, tmp_path
):
    export_path = tmp_path / "exports" / "conferiti.csv"
    export_path.parent.mkdir()
    options = {
        "out_dir": str(tmp_path),
        "export_dir": str(export_path.parent),
        "strict": True,
    }

    export_path.write_text(f"{HEADER}\n1;;;;;;;;5;;\nbad id;;;;;;;;5;;")
    assert landing.landing_load_conferiti(spark, "unused", **options).count() == 1

    export_path.write_text(f"{HEADER}\n2;;;;;;;;5;;\nbad id;;;;;;;;1,5;;")
    with pytest.raises(A.MalformedAmountError, match="conferiti.csv, line 3"):
        landing.landing_load_conferiti(spark, "unused", **options)
    table = A.CONFERITI.table.name
    assert_same_rows(
        Layer(spark, f"{tmp_path}/{table}").current().read(table).select("id"), [(1,)]
    )


def test_upsert_is_idempotent_and_quarantines_null_ids(spark, awkward_dir, tmp_path):
    merged = landing.landing_upsert(spark, awkward_dir, str(tmp_path))
    updates = COLLABORAZIONE_UPDATES.read(spark, awkward_dir)
    assert_same_rows(
        changes.apply_changes(merged, changes.get_latest_changes(updates)), merged
    )

    unapplied = (
        Layer(spark, f"{tmp_path}/{A.COLLABORAZIONE.table.name}")
        .current()
        .read(changes.UNAPPLIED_TABLE)
    )
    null_id_updates = {
        (row["update_id"],)
        for row in read_rows(awkward_dir, "updates")
        if row["id"] is None
    }
    assert null_id_updates
    assert_same_rows(unapplied.select("update_id"), null_id_updates)


def test_downstream_jobs_read_latest_landing_snapshot(spark, tmp_path):
    export_dir = tmp_path / "exports"
    landing_dir = str(tmp_path / "landing")
    export_dir.mkdir()
    landing.landing_load_collaborazione(spark, "unused", landing_dir, str(export_dir))
    for amount in (5, 7):
        (export_dir / "conferiti.csv").write_text(f"{HEADER}\n1;;;;;;;;{amount};sport;")
        landing.landing_load_conferiti(spark, "unused", landing_dir, str(export_dir))
        assert_same_rows(
            reports.spend_by_unit_and_source(spark, landing_dir),
            [("Sport", A.CONFERITI.label, 1, amount)],
        )


def test_load_from_exports_reconciles_counts_and_amounts(spark, data_dir):
    expected = []
    for source in A.SOURCES:
        parsed, amount_idx = parse_expected_records(
            data_dir, source
        ), source.table.schema.names.index(source.columns[A.AMOUNT])
        loaded = [values[amount_idx] for _, values, _ in parsed if values]
        amounts = [amount for amount in loaded if amount is not None]
        outcome_counts = (
            len(parsed) - len(loaded),
            len(loaded) - len(amounts),
            len(amounts),
        )
        expected.append((source.label, len(parsed), *outcome_counts, sum(amounts), 0))
    assert_same_rows(warehouse.warehouse_from_exports(spark, data_dir), expected)
