"""Tests for suggested data repairs against hand-computed results. All names and identifiers are synthetic."""

from datetime import date
from decimal import Decimal

from starmart.plans import contractors, quality
from tests.support import assert_same_rows, write_tables

VALID_VAT = "12345678903"
MISTYPED_VAT = "12345678913"
OTHER_VAT = "00000000018"


def assignments(data_dir, columns, rows):
    defaults = {"importo": Decimal(10), "durata_dal": date(2024, 5, 1)}
    return write_tables(
        data_dir,
        collaborazione=[
            defaults | dict(zip(columns, row, strict=True)) for row in rows
        ],
    )


def test_unit_name_variants_map_to_most_frequent_spelling(spark, tmp_path):
    names = [
        "Area Città",
        "AREA CITTÀ",
        "area - citta\N{COMBINING GRAVE ACCENT}",
        "area citta'",
        "area città 2",
        None,
    ]
    merges = quality.unit_name_merges(
        spark, assignments(tmp_path, ["settore_dipartimento_area"], zip(names))
    )
    assert_same_rows(
        merges,
        [
            ("Area - Citta\N{COMBINING GRAVE ACCENT}", "Area Città", 1, 10),
            ("Area Citta'", "Area Città", 1, 10),
        ],
    )


def test_missing_manager_is_inferred_from_rows_of_same_unit(spark, tmp_path):
    sport_rows = [
        ("sport", name)
        for name in (
            None,
            " ",
            "dott.",
            "ing. luca neri",
            "LUCA NERI",
            "luca neri",
            "anna blu",
        )
    ]
    other_rows = [
        ("casa", None),
        ("scuola", "anna blu"),
        (None, None),
        (None, "anna blu"),
    ]
    data_dir = assignments(
        tmp_path, ["settore_dipartimento_area", "responsabile"], sport_rows + other_rows
    )
    assert_same_rows(
        quality.missing_manager_suggestions(spark, data_dir),
        [
            ("Sport", 2024, 3, 30, "Luca Neri", 0.75),
            *((unit, 2024, 1, 10, None, None) for unit in ("Casa", None)),
        ],
    )


def test_title_merges_are_validated_against_tax_identifiers(spark, tmp_path):
    rows = [("avv. anna blu", VALID_VAT), ("anna blu", VALID_VAT)]
    rows += [("ing. ugo neri", VALID_VAT), ("ugo neri", OTHER_VAT)]
    rows += [("dr. eva rosa", None), ("eva rosa", VALID_VAT), ("arch. solo", VALID_VAT)]
    rows += [("spaziata srl", VALID_VAT), (" spaziata srl ", VALID_VAT)]
    merges = contractors.contractor_title_merges(
        spark, assignments(tmp_path, ["ragione_sociale", "partita_iva"], rows)
    )
    assert_same_rows(
        merges.select("ragione_sociale", "untitled_name", "verdict"),
        [(title + "Anna Blu", "Anna Blu", "confirmed") for title in ("", "Avv. ")]
        + [(title + "Ugo Neri", "Ugo Neri", "conflicting") for title in ("", "Ing. ")]
        + [(title + "Eva Rosa", "Eva Rosa", "unconfirmed") for title in ("", "Dr. ")],
    )


def test_mistyped_identifier_chosen_by_survivorship_is_counted_and_repaired(
    spark, tmp_path
):
    rows = [
        ("beta", VALID_VAT),
        ("BETA", VALID_VAT),
        ("beta", MISTYPED_VAT),
        ("beta", None),
        ("gamma", MISTYPED_VAT),
    ]
    data_dir = assignments(tmp_path, ["ragione_sociale", "partita_iva"], rows)
    assert_same_rows(
        contractors.tax_identifier_repairs(spark, data_dir),
        [("Beta", "partita_iva", MISTYPED_VAT, "bad_check", VALID_VAT, 2)],
    )
    assert_same_rows(
        quality.survivorship_losses(spark, data_dir).filter("overruled_rows > 0"),
        [("soggetto_incaricato", "partita_iva", 2, 1, 2, 20)],
    )
