"""Check report, profiling and history jobs against hand-computed results for a few assignments. All names are fictional."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from starmart.catalog import JOBS
from starmart.operators.intervals import accrue_by_month
from starmart.plans import assignments as A
from tests.support import assert_same_rows, create_df, write_tables

FIRST, SECOND = (source.label for source in A.SOURCES)
NO_UNIT = "*** struttura fittizia"
NO_MANAGER = "*** responsabile fittizio"
VAT = "12345678903"


def jan(day):
    return date(2024, 1, day)


def feb(day):
    return date(2024, 2, day)


def at(hour):
    return datetime(2024, 6, 1, hour, tzinfo=UTC)


LATER_DATE = date(2025, 1, 21)
COLUMNS = (
    A.ID,
    A.ACT,
    A.ACT_YEAR,
    A.CODE,
    A.AMOUNT,
    A.UNIT,
    A.MANAGER,
    A.START,
    A.END,
    A.CONTRACTOR,
    A.VAT_NUMBER,
)
COLLABORAZIONE = [
    (
        1,
        10,
        2023,
        "z2",
        Decimal(200),
        "sport",
        "anna blu",
        jan(22),
        feb(10),
        "alfa",
        VAT,
    ),
    (
        2,
        10,
        2024,
        "z2",
        Decimal(100),
        "SPORT",
        "blu anna",
        feb(11),
        feb(20),
        "ALFA",
        None,
    ),
    (
        3,
        11,
        2024,
        "z1",
        Decimal(600),
        "sport",
        None,
        LATER_DATE,
        LATER_DATE,
        "alfa",
        VAT,
    ),
    (
        4,
        11,
        2024,
        "z2",
        Decimal(100),
        "sport",
        "dott. anna blu",
        feb(5),
        feb(1),
        "alfa srl",
        VAT,
    ),
    (5, 12, 2024, "z3", None, "casa", " ", jan(1), jan(2), "beta", None),
]
CONFERITI = [(1, 10, 2022, "z9", Decimal(50), None, "ugo neri", None, None)]
ALIASES = [
    (1, "blu anna", "anna blu"),
    (2, "BLU ANNA", "other"),
    (3, "nobody", "anybody"),
]
UPDATES = [
    (
        1,
        "upsert",
        at(1),
        (*COLLABORAZIONE[0][:4], Decimal(250), *COLLABORAZIONE[0][5:]),
    ),
    (2, "upsert", at(5), (9,)),
    (3, "delete", at(3), (9,)),
    (4, "upsert", at(1), (9,)),
    (4, "upsert", at(1), (9,)),
    (5, "delete", at(2), (2,)),
]

EXPECTED = {
    "spend_by_unit_and_source": [("Sport", FIRST, 4, 1000), (NO_UNIT, SECOND, 1, 50)],
    "spend_by_classification": [
        ("z2", 3, 400, 2, 14.0, 9, 19),
        (None, 2, 650, 1, 0.0, 0, 0),
    ],
    "spend_calendar_rollup": [
        ("month", 2024, "q1", 1, 1, 200, 0, 200),
        ("month", 2024, "q1", 2, 2, 200, 0, 200),
        ("month", 2025, "q1", 1, 1, 600, 0, 600),
        ("month", 1900, "*** trimestre fittizio", 1, 1, 0, 50, 50),
        ("quarter", 2024, "q1", None, 3, 400, 0, 400),
        ("quarter", 2025, "q1", None, 1, 600, 0, 600),
        ("quarter", 1900, "*** trimestre fittizio", None, 1, 0, 50, 50),
        ("year", 2024, None, None, 3, 400, 0, 400),
        ("year", 2025, None, None, 1, 600, 0, 600),
        ("year", 1900, None, None, 1, 0, 50, 50),
        ("all", None, None, None, 5, 1000, 50, 1050),
    ],
    "act_spend_summary": [
        (10, 3, 350, 200, 2, 1, 1, jan(22), feb(20)),
        (11, 2, 700, 600, 1, 1, 2, feb(5), LATER_DATE),
    ],
    "top_contractors_per_unit": [
        ("Sport", 1, "Alfa", 3, 900),
        ("Sport", 2, "Alfa Srl", 1, 100),
    ],
    "unit_contractor_concentration": [("Sport", 2, 1000, 0.9, 0.82, 1)],
    "unit_spend_year_over_year": [
        ("Sport", 2024, 400, None, None, 400),
        ("Sport", 2025, 600, 400, 0.5, 1000),
    ],
    # The first assignment starts 365 days before the last, so it falls just outside the trailing-year window.
    "repeat_awards_trailing_year": [
        ("Sport", "Alfa", feb(11), 100, 2, 300),
        ("Sport", "Alfa", LATER_DATE, 600, 2, 700),
    ],
    "contractor_engagement_periods": [
        ("Alfa", jan(22), feb(20), 30, 2, 300),
        ("Alfa", LATER_DATE, LATER_DATE, 1, 1, 600),
    ],
    "unit_active_assignments": [
        ("Sport", jan(22), 1, 1),
        ("Sport", feb(21), 0, -1),
        ("Sport", LATER_DATE, 1, 1),
        ("Sport", date(2025, 1, 22), 0, -1),
    ],
    "monthly_accrued_spend": [
        (FIRST, jan(1), 1, 100.0),
        (FIRST, feb(1), 2, 200.0),
        (FIRST, date(2025, 1, 1), 1, 600.0),
    ],
    "natural_key_profile": [
        ("atto", 2, 3, False),
        ("soggetto_incaricato", 2, 3, False),
    ],
    "audit_scorecard": [
        (FIRST, "Sport", 4, 1, 1, 0, 2, 4),
        (FIRST, "Casa", 1, 0, 0, 1, 0, 0),
        (SECOND, None, 1, 0, 0, 0, 1, 1),
    ],
    "source_overlap": [
        ("atto", 1, 0, 1),
        ("classificazione_incarico", 2, 1, 0),
        ("struttura", 1, 0, 0),
        ("responsabile", 1, 1, 0),
    ],
    "orphan_classification_codes": [(FIRST, "z5", 1, 600), (SECOND, "z9", 1, 50)],
    "act_year_collisions": [
        (10, 2022, 1, 50, False),
        (10, 2023, 1, 200, False),
        (10, 2024, 1, 100, True),
    ],
    "alias_rule_usage": [
        (*ALIASES[0], 1, 1, "used"),
        (*ALIASES[1], 0, 0, "shadowed"),
        (*ALIASES[2], 0, 0, "unused"),
    ],
    "manager_portfolio": [
        ("Anna Blu", 3, 400, 3, 1, 2, jan(22), feb(11)),
        ("Ugo Neri", 1, 50, 1, 0, 0, None, None),
        (NO_MANAGER, 1, 600, 0, 1, 1, LATER_DATE, LATER_DATE),
    ],
    "contractor_golden_records": [("Alfa", "Alfa", VAT, None, 2, 4, 1000)],
    "landing_refresh_diff": [
        (1, "changed", 1, 1, 50, ["importo"]),
        (2, "removed", 1, 0, -100, []),
        (9, "added", 0, 1, 0, []),
    ],
    "assignment_history": [
        (
            1,
            1,
            1,
            at(1),
            None,
            True,
            250,
            "sport",
            "anna blu",
            "alfa",
            jan(22),
            feb(10),
        ),
        (4, 9, 1, at(1), at(3), False, *[None] * 6),
        (2, 9, 2, at(5), None, True, *[None] * 6),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    def to_landing_row(source, row):
        return {source.columns[column]: value for column, value in zip(COLUMNS, row)}

    return write_tables(
        tmp_path_factory.mktemp("examples"),
        collaborazione=[
            to_landing_row(A.COLLABORAZIONE, row) for row in COLLABORAZIONE
        ],
        conferiti=[to_landing_row(A.CONFERITI, row) for row in CONFERITI],
        aliases=[
            dict(zip(("rule_no", "variant_name", "canonical_name"), rule))
            for rule in ALIASES
        ],
        updates=[
            {
                "update_id": update_id,
                "op": op,
                "changed_at": timestamp,
                "received_at": timestamp,
            }
            | to_landing_row(A.COLLABORAZIONE, row)
            for update_id, op, timestamp, row in UPDATES
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, worked_dir, name):
    assert_same_rows(JOBS[name](spark, worked_dir), EXPECTED[name])


def test_column_profile_distinguishes_nulls_blanks_and_spelling_variants(
    spark, worked_dir
):
    profile_df = JOBS["landing_column_profile"](spark, worked_dir).filter(
        "column_name IN ('responsabile', 'importo')"
    )
    assert_same_rows(
        profile_df,
        [
            (FIRST, "responsabile", 5, 1, 4, 0, 1, 14),
            (FIRST, "importo", 5, 1, 3, *[None] * 3),
        ],
    )


def test_reports_amounts_attributed_to_unknown_members(spark, worked_dir):
    rates_df = JOBS["unknown_member_rates"](spark, worked_dir).filter(
        "unknown_rows > 0"
    )
    second_source_dimensions = (
        "classificazione_incarico",
        "struttura",
        "soggetto_incaricato",
        "tempo_inizio",
        "tempo_fine",
    )
    assert_same_rows(
        rates_df,
        [
            (FIRST, dimension, 4, 1, 600)
            for dimension in ("classificazione_incarico", "responsabile")
        ]
        + [(SECOND, dimension, 1, 1, 50) for dimension in second_source_dimensions],
    )


def test_max_amounts_accrue_without_overflow_or_rounding_residue(spark):
    max_amount = Decimal("9999999999999999.99")
    periods = [("a", jan(31), jan(31), max_amount)] * 1000 + [
        ("a", jan(31), feb(9), Decimal("-0.01"))
    ]
    periods_df = create_df(
        spark, periods, "key string, first date, last date, amount decimal(18,2)"
    )
    accrued_df = accrue_by_month(periods_df, *periods_df.columns)
    assert_same_rows(accrued_df, [("a", jan(1), 1001, 1e19), ("a", feb(1), 1, -0.009)])
