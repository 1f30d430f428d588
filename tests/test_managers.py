"""Tests for cleansing and matching manager names. All names are synthetic."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from starmart.functions.text import title_case
from starmart.plans import assignments as A
from starmart.plans.managers import matching
from starmart.plans.managers.cleansing import ORIGINAL, NameRules, cleanse_names
from starmart.sources.scratch import materialize
from tests.support import assert_same_rows, create_df, read_rows

MODES = [
    NameRules("regex", True),
    NameRules("prefix", True),
    NameRules("regex", False),
    NameRules("prefix", False),
]

EXPECTED_CLEAN_NAMES = {
    "dott.ssa anna verdi": [
        "Anna Verdi",
        "Anna Verdi",
        "Anna Verdi",
        "Dott.Ssa Anna Verdi",
    ],
    "dott. ing. luca neri": [
        "Luca Neri",
        "Ing. Luca Neri",
        "Luca Neri",
        "Dott. Ing. Luca Neri",
    ],
    "sara blu avv.": ["Sara Blu", "Sara Blu Avv.", "Sara Blu", "Sara Blu Avv."],
    "luca neri a.i": ["Luca Neri", "Luca Neri", "Luca Neri A.I", "Luca Neri A.I"],
    "VERDI ANNA": ["Anna Verdi", "Anna Verdi", "Verdi Anna", "Verdi Anna"],
    "verdi anna a.i.": [
        "Verdi Anna",
        "Verdi Anna",
        "Verdi Anna A.I.",
        "Verdi Anna A.I.",
    ],
    "dott.": ["", "", "", "Dott."],
}


@pytest.mark.parametrize("mode", range(len(MODES)))
def test_cleanses_names_in_every_mode(spark, mode):
    names = create_df(spark, zip(EXPECTED_CLEAN_NAMES), "landed string").withColumn(
        ORIGINAL, title_case("landed")
    )
    aliases = create_df(
        spark,
        [(2, "verdi anna", "hidden"), (1, "verdi anna", "anna verdi")],
        "rule_no bigint, variant_name string, canonical_name string",
    )
    cleansed = cleanse_names(names, aliases, MODES[mode]).select("landed", A.MANAGER)
    assert_same_rows(
        cleansed,
        [
            (raw_name, expected[mode])
            for raw_name, expected in EXPECTED_CLEAN_NAMES.items()
        ],
    )


def test_rejects_unknown_title_rule():
    with pytest.raises(ValueError, match="title_rule"):
        NameRules("suffix")


def test_matcher_is_accurate_on_held_out_corrections(spark, sample_dir):
    examples = matching.build_training_pairs(
        *matching.load_matching_inputs(spark, sample_dir)
    )
    held_out = F.pmod(F.xxhash64("name"), F.lit(4)) == 0
    scored = matching.score_pairs(
        examples.filter(held_out), matching.fit_matcher(examples.filter(~held_out))
    ).collect()
    for label in (0, 1):
        is_correct = [
            (row.match_probability >= 0.5) == label
            for row in scored
            if row.label == label
        ]
        assert len(is_correct) >= 30
        assert sum(is_correct) / len(is_correct) >= 0.95


def test_candidate_pairs_have_high_recall_on_known_corrections(spark, sample_dir):
    names, candidates, rules = matching.load_matching_inputs(spark, sample_dir)
    used_names = {row.name for row in names.filter("name_rows > 0").collect()}
    corrections = rules.select("start", "target").collect()
    known_pairs = {
        (start, target)
        for start, target in corrections
        if target in used_names and start not in used_names
    }
    assert len(known_pairs) >= 100
    candidate_pairs = {(pair.name, pair.candidate) for pair in candidates.collect()}
    assert len(known_pairs & candidate_pairs) >= 0.9 * len(known_pairs)

    token_sets = {pair: [set(name.split()) for name in pair] for pair in known_pairs}
    partial_matches = {
        pair
        for pair, (left, right) in token_sets.items()
        if left < right or right < left
    }
    assert len(partial_matches) >= 20 and partial_matches <= candidate_pairs


def test_pairs_partial_names_with_all_matches_but_not_full_names_by_surname(spark):
    first_names = [
        "".join(chr(97 + int(digit)) * 3 for digit in f"{number:03d}")
        for number in range(100, 700)
    ]
    names = [
        "mario rossi",
        "annalisa rossi",
        *(f"{first} rossi" for first in first_names),
        "a. rossi",
        "rossi",
    ]
    ranked = create_df(spark, enumerate(names), "rank bigint, name string").withColumn(
        "name_rows", F.lit(1)
    )
    pairs = matching.generate_candidate_pairs(materialize(ranked)).select(
        "name", "candidate"
    )
    assert_same_rows(
        pairs,
        [("a. rossi", "annalisa rossi"), *(("rossi", name) for name in names[:-1])],
    )


def test_only_unambiguous_best_match_is_marked_same_person(spark):
    expected = [
        ("a. rossi", "annalisa rossi", 0.9, 5, True, False),
        ("a. rossi", "rossi annalisa", 0.9, 1, False, False),
        ("a. rossi", "mario rossi", 0.6, 9, False, False),
        ("rossi", "annalisa rossi", 0.8, 5, False, True),
        ("rossi", "mario rossi", 0.85, 9, False, True),
        ("maria russo", "mario rossi", 0.3, 9, False, False),
    ]
    schema = (
        "name string, candidate string, match_probability double, candidate_rows int"
    )
    assert_same_rows(
        matching.with_match_decisions(
            create_df(spark, [row[:4] for row in expected], schema)
        ),
        expected,
    )


def test_high_frequency_surname_does_not_change_candidates_or_decisions(spark):
    similar_names = ["maria rossi", "mario rossi", "narip rossi"]
    unrelated_names = [
        "".join(letters) + " rossi" for letters in product("bcdf", repeat=5)
    ]

    def get_match_decisions(names):
        rows = [(rank, name, 10_000 - rank) for rank, name in enumerate(names)]
        pairs = matching.generate_candidate_pairs(
            materialize(
                create_df(spark, rows, "rank bigint, name string, name_rows bigint")
            )
        )
        scored = pairs.filter(F.col("name").isin(similar_names)).withColumn(
            "match_probability", F.lit(0.9)
        )
        return matching.with_match_decisions(scored).select(
            "name", "candidate", "same_person", "ambiguous"
        )

    expected = [
        ("mario rossi", "maria rossi", True, False),
        ("narip rossi", "maria rossi", False, True),
        ("narip rossi", "mario rossi", False, True),
    ]
    assert_same_rows(get_match_decisions(similar_names), expected)
    assert_same_rows(get_match_decisions(similar_names + unrelated_names), expected)


def test_only_names_without_alias_rule_are_scored(spark, data_dir):
    known_variants = {
        rule["variant_name"].lower() for rule in read_rows(data_dir, "aliases")
    }
    for pair in matching.manager_match_model(spark, data_dir).collect():
        assert pair.name not in known_variants
        assert 0 < pair.name_rows <= pair.candidate_rows
        assert pair.match_probability is None or 0 <= pair.match_probability <= 1
