"""Tests for column expressions against hand-computed cases. All names, identifiers and invalid bytes are synthetic."""

import random
from datetime import date
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql import functions as F

from starmart.functions import dates, money, strict_json, tax_ids, text
from starmart.functions.columns import fingerprint
from starmart.plans.warehouse.dimensions import MONTHS, WEEKDAYS
from tests.support import evaluate_expression, create_df


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, expression, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


def test_title_case_capitalizes_after_any_separator(spark):
    cases = {
        "d'amico-NERI x.y. 2B ÈVA": "D'Amico-Neri X.Y. 2b Èva",
        "ǆemal ǆ aǄ": "Ǆemal Ǆ Aǆ",
        "pioⅫ": "PioⅫ",
        "  two  spaces ": "  Two  Spaces ",
        "a_ b__c._d_": "A_ B__C._D_",
        "tab\tbreak\nhard\N{NO-BREAK SPACE}space": "Tab\tBreak\nHard\N{NO-BREAK SPACE}Space",
        "e\N{COMBINING GRAVE ACCENT}va": "E\N{COMBINING GRAVE ACCENT}Va",
        "a\N{GRINNING FACE}b $1\\x": "A\N{GRINNING FACE}B $1\\X",
        "İLKER-ALİ": "İlker-Ali",
        "ALİ": "Ali",
        "I\N{COMBINING DOT ABOVE}l": "I\N{COMBINING DOT ABOVE}L",
        "": "",
        None: None,
    }
    assert_expression_results(spark, text.title_case("value"), cases)


def test_title_case_capitalizes_every_alphanumeric_run(spark):
    rng = random.Random(5)
    characters = "aBz09    èÀñ.'-_$\\\t\n\N{EN DASH}\N{NO-BREAK SPACE}\N{COMBINING GRAVE ACCENT}\N{GRINNING FACE}"
    names = [
        "".join(rng.choices(characters, k=rng.randrange(9))) for _ in range(20_000)
    ] + ["a- " * 50_000 + "b'c"]
    expected = [
        "".join("".join(run).capitalize() for _, run in groupby(name, str.isalnum))
        for name in names
    ]
    assert evaluate_expression(spark, text.title_case("value"), names) == expected


def test_distinguishes_missing_from_blank_values(spark):
    assert_expression_results(
        spark, text.is_missing("value"), {None: True, "": True, "  ": False, "x": False}
    )
    assert_expression_results(
        spark, text.has_text("value"), {None: None, "": False, "  ": False, "\t": True}
    )


def test_tokens_are_removed_longest_first_in_one_pass(spark):
    cases = {
        "Dott.Ssa Anna": "Anna",
        "Anna DOTT. Blu dott.": "Anna  Blu",
        "dodott.tt.": "dott.",
        "dottx": "dottx",
    }
    assert_expression_results(
        spark, text.strip_tokens("value", ["dott.", "dott.ssa"]), cases
    )


def test_prefix_and_suffix_are_removed_once(spark):
    prefix_cases = {"Dr. Dr. A": "Dr. A", "dr.ssa A": "ssa A", " dr.": "dr."}
    assert_expression_results(
        spark, text.strip_prefix("value", ["dr.", "dr.ssa"]), prefix_cases
    )
    assert_expression_results(
        spark,
        text.strip_suffix("value", ["a.i", "a.i."]),
        {"B A.I.": "B", "B a.i a.i": "B a.i", "a.i\n": "a.i\n"},
    )
    assert_expression_results(
        spark,
        text.strip_suffix("value", ["a.i"], ignore_case=False),
        {"B A.I": "B A.I", "B a.i": "B"},
    )


def test_remap_replaces_whole_values_without_chaining(spark):
    assert_expression_results(
        spark,
        text.remap("value", {"a": "b", "b": "c"}),
        {"a": "b", "b": "c", "A": "A", "ab": "ab", None: None},
    )


def test_decode_utf8_drops_only_invalid_bytes(spark):
    rng = random.Random(1)
    byte_sequences = [
        bytes([byte])
        for byte in b"~01a\x00\x80\x8f\x90\x9f\xa0\xbd\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xf5\xff"
    ]
    byte_sequences += [
        character.encode()
        for character in "è\N{REPLACEMENT CHARACTER}\N{GRINNING FACE}"
    ]
    contents = [
        b"".join(rng.choices(byte_sequences, k=rng.randrange(12)))
        for _ in range(20_000)
    ]
    assert evaluate_expression(
        spark, text.decode_utf8("value"), contents, "binary"
    ) == [content.decode(errors="ignore") for content in contents]


def test_to_amount_rounds_to_cents_and_raises_on_malformed_input(spark):
    assert_expression_results(
        spark,
        money.to_amount("value"),
        {"12.56": Decimal("12.56"), "-1.005": Decimal("-1.01"), None: None},
    )
    with pytest.raises(NumberFormatException):
        evaluate_expression(spark, money.to_amount("value"), ["1,5"])


def test_try_to_amount_returns_null_for_malformed_or_out_of_range_input(spark):
    valid = {"+.5": "0.5", "5.": "5", "\t1E3\n": "1000", "-0.005": "-0.01"}
    valid |= dict.fromkeys(["0e99", "1e-99999999999", "12e-50"], "0")
    valid |= {
        "9999999999999999.994": "9999999999999999.99",
        "0" * 50 + "1": "1",
        "0." + "3" * 60: "0.33",
    }
    malformed = ["", ".", "1,5", "NaN", "1 000", "1e", "--1", "1d", "٣", "\xa01"]
    malformed += ["9999999999999999.995", "1e99999999999"]
    cases = {
        raw_value: Decimal(amount) for raw_value, amount in valid.items()
    } | dict.fromkeys([*malformed, None])
    assert_expression_results(spark, money.try_to_amount("value"), cases)


def test_calendar_attributes(spark):
    attributes = F.struct(
        dates.date_key("value"),
        dates.month_name("value", MONTHS),
        dates.quarter_label("value"),
        dates.weekday_name("value", WEEKDAYS),
    )
    cases = {
        date(2024, 2, 29): (20240229, "febbraio", "q1", "giovedì"),
        date(2023, 12, 31): (20231231, "dicembre", "q4", "domenica"),
        None: (None, None, None, None),
    }
    assert_expression_results(spark, attributes, cases, "date")


def test_duration_is_null_when_end_precedes_start(spark):
    cases = {
        date(2024, 3, 1): 60,
        date(2024, 1, 1): 0,
        date(2023, 12, 31): None,
        None: None,
    }
    assert_expression_results(
        spark, dates.duration_days(F.lit(date(2024, 1, 1)), "value"), cases, "date"
    )


def test_checksum_validation_rejects_mistyped_tax_ids(spark):
    assert_expression_results(
        spark,
        tax_ids.has_valid_check_digit("value"),
        {"12345678903": True, "12345678913": False},
    )
    assert_expression_results(
        spark,
        tax_ids.has_valid_check_letter("value"),
        {"RSSMRA85T10A562S": True, "RSSMRA85T01A562S": False},
    )
    cases = {
        " rssmra85t10a562s": "RSSMRA85T10A562S",
        "rßmra85t10a562s": None,
        "0" * 11: None,
        "12345678903\n": None,
    }
    assert_expression_results(spark, tax_ids.normalize_identifier("value"), cases)


def test_parse_strict_requires_exactly_one_json_value(spark):
    cases = {' {"a": 1, "a": 2}\n': '{"a":2}', "null": "null", None: None}
    cases |= dict.fromkeys(
        [
            "",
            "{'a': 1}",
            '{"a": 1} x',
            '{"a": 1}]',
            '{"a": 1},2]',
            "1,2",
            "[1",
            '{"a": NaN}',
        ]
    )
    assert_expression_results(
        spark, F.to_json(strict_json.parse_strict("value")), cases
    )


def test_json_values_are_not_coerced(spark):
    value = strict_json.parse_strict("value")
    assert_expression_results(
        spark,
        strict_json.as_string(value),
        {'"1"': "1", "1": None, "{}": None, "null": None},
    )
    assert_expression_results(
        spark,
        strict_json.as_integer(value),
        {"-3": -3, "3.0": None, '"3"': None, "true": None, "3e0": None},
    )
    cases = {
        '["a", ""]': ["a", ""],
        "[]": [],
        '["a", 1]': None,
        '["a", null]': None,
        '"a"': None,
        None: None,
    }
    assert_expression_results(spark, strict_json.as_string_array(value), cases)


def test_fingerprint_distinguishes_null_positions(spark):
    pairs = [("a", None), (None, "a"), (None, None), ("", None), ("a", ""), ("", "a")]
    df = create_df(spark, pairs, "x string, y string")
    assert df.select(fingerprint("x", "y")).distinct().count() == 6
