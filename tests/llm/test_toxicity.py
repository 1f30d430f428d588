"""Tests for fuzzy lexicon matching against a reference edit distance, context rules, and held-out accuracy.

All abusive sentences here are synthetic test data.
"""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.kernels.fuzzy_lexicon import (
    CHARACTERS_PER_EDIT,
    NO_TERM,
    FuzzyLexicon,
)
from starmart.llm.toxicity import ToxicityModel
from tests.llm import plain
from tests.support import create_df

LABEL_SCHEMA = "doc_id bigint, toxic int"


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@settings(deadline=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=9), max_size=8),
    st.lists(st.text("abéz", max_size=10), max_size=40),
    st.integers(0, 2),
)
def test_fuzzy_lexicon_finds_nearest_term_within_tolerance(terms, words, max_edits):
    words = (
        words
        + [term[1:] for term in terms]
        + [term[:2] + "z" + term[3:] + "a" for term in terms]
    )

    def find_nearest_term(word):
        distances = [
            (edit_distance(word, term), index) for index, term in enumerate(terms)
        ]
        tolerances = [
            min(len(term) // CHARACTERS_PER_EDIT, max_edits) for term in terms
        ]
        candidates = [
            (edits, index) for edits, index in distances if edits <= tolerances[index]
        ]
        return min(candidates, default=(0, NO_TERM))

    term_indices, edits = FuzzyLexicon(terms, max_edits).match(
        pa.array(words, pa.string())
    )
    assert list(zip(edits.tolist(), term_indices.tolist())) == list(
        map(find_nearest_term, words)
    )


def score_texts(spark, model, texts):
    return (
        model.score(plain.create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )


@pytest.fixture(scope="module")
def seeded(spark):
    return ToxicityModel.fit(
        plain.create_documents_df(spark, []),
        create_df(spark, [], LABEL_SCHEMA),
        ["Idiot", "worthless", "crétin"],
    )


def test_detects_misspelled_terms(spark, seeded):
    abusive = [
        "You IDIOT!",
        "you id1ot",
        "what a worthles idiiot",
        "CRÉTIN, tu es nul",
        "worth1ess, you are",
    ]
    assert [
        row.predicted for row in score_texts(spark, seeded, [*abusive, "you idealist"])
    ] == [1] * len(abusive) + [0]


def test_words_with_two_edits_or_embedded_symbols_match_once(spark, seeded):
    # The obfuscated spellings are synthetic test data.
    expected = {
        "w0rthl3ss": [(0, "w0rthl3ss", 2)],
        "so worhtless": [(1, "worhtless", 2)],
        "ID!OT, cr*tin!": [(0, "id!ot", 1), (1, "cr*tin", 1)],
        "well,w*rthl*ss-looking wor**less": [(1, "w*rthl*ss", 2), (3, "wor**less", 2)],
        "id\N{BULLET}ot": [(0, "id'ot", 1)],
        "idiot/worthless's": [(0, "idiot", 0), (1, "worthless", 0)],
        "1d1ot i*i*t id ot worth -less worth- less id!": [],
        "ot": [],
    }
    explained = seeded.explain(
        plain.create_documents_df(spark, enumerate(expected)).coalesce(1)
    ).collect()
    assert {
        row.text: [(hit.place, hit.spelling, hit.edits) for hit in row.findings]
        for row in explained
    } == expected


def test_embedded_symbols_produce_same_features_as_other_misspellings(seeded):
    texts = ['an id1ot "id1ot" id1ot', "", "id1ot one two three you", "he said id1ot"]
    masked = [text.replace("1", "!") for text in texts]
    assert (
        seeded.meter.features(pa.array(masked)).tolist()
        == seeded.meter.features(pa.array(texts)).tolist()
    )


def test_benign_word_with_embedded_symbol_is_allowlisted(spark):
    model = ToxicityModel.fit(
        plain.create_documents_df(spark, [(0, "he'll come")]),
        create_df(spark, [(0, 0)], LABEL_SCHEMA),
        ["hell"],
    )
    assert [
        row.abuse > 0 for row in score_texts(spark, model, ["he'll", "he’ll", "h*ll"])
    ] == [False, False, True]


def test_quoted_or_reported_term_counts_as_mention(spark, seeded):
    mentions = [
        'The post read "you worthless idiot" and went.',
        "Il lit « crétin » là.",
        "Someone called me an idiot.",
    ]
    direct_uses = [
        '"Fine", you idiot, "go".',
        'A 5" nail, you idiot',
        "I said you are an idiot",
        f'"{"so " * 40}you idiot"',
    ]
    scored = score_texts(spark, seeded, mentions + direct_uses)
    assert [(row.predicted, row.mentions > 0) for row in scored] == [(0, True)] * 3 + [
        (1, False)
    ] * 4


def test_learned_terms_exclude_near_matches_and_words_from_one_duplicated_text(spark):
    rng = random.Random(1)
    clean = [f"{plain.generate_text(rng, 50, 100)} crown" for _ in range(300)]
    toxic = [
        f"{plain.generate_text(rng, 50, 100)} clown {rng.choice(['nitwit', 'numskull'])}"
        for _ in range(40)
    ]
    toxic += [f"gardening {toxic[0]}"] * 200
    labels = [
        *enumerate([0] * len(clean) + [1] * len(toxic)),
        (0, None),
        (None, 1),
        (-1, 1),
    ]
    model = ToxicityModel.fit(
        plain.create_documents_df(spark, enumerate(clean + toxic)),
        create_df(spark, labels, LABEL_SCHEMA),
    )

    assert sorted(model.terms) == ["clown", "nitwit", "numskull"]
    scored = score_texts(
        spark, model, ["nitwitt and numbskull", "crown crown", "gardening"]
    )
    assert [row.predicted for row in scored] == [1, 0, 0]


def test_term_exceeding_max_look_alikes_requires_exact_match(spark):
    clean = ["a crown", "it has flown", "it was blown", "an idiom"]
    docs_df = plain.create_documents_df(spark, enumerate(clean))
    labels_df = create_df(spark, [(doc_id, 0) for doc_id in range(4)], LABEL_SCHEMA)
    model = ToxicityModel.fit(docs_df, labels_df, ["clown", "idiot"], max_look_alikes=2)

    assert model.meter.harmless.to_pylist() == ["idiom"]
    scored = score_texts(spark, model, [*clean, "clowm", "clown", "id1ot"])
    assert [row.abuse > 0 for row in scored] == [False] * 5 + [True] * 2


def test_findings_list_each_match_and_sum_to_feature_values(spark, seeded):
    texts = [
        'He wrote "Crétin" on the wall of the old house, you id1ot',
        *plain.EDGE_CASE_TEXTS,
        "calm, worthless",
    ]
    docs_df = plain.create_documents_df(spark, enumerate(texts)).selectExpr(
        "*", "'own' AS findings"
    )
    first, *edge_case_rows, last = (
        seeded.explain(seeded.score(docs_df)).orderBy("doc_id").collect()
    )

    misspelled = (11, "id1ot", "idiot", 1, pytest.approx(1.2), False)
    assert list(map(tuple, first.findings)) == [
        (2, "crétin", "crétin", 0, 1.0, True),
        misspelled,
    ]
    assert (first.mentions, first.abuse) == pytest.approx((1.0, 1.2))
    assert [row.findings for row in edge_case_rows] == [[]] * len(plain.EDGE_CASE_TEXTS)
    assert list(map(tuple, last.findings)) == [
        (1, "worthless", "worthless", 0, 1.0, False)
    ]
    assert seeded.explain(plain.create_documents_df(spark, [])).collect() == []


def test_scores_every_row_on_its_full_text(spark, seeded):
    rows = [
        *enumerate(plain.EDGE_CASE_TEXTS),
        (None, "calm"),
        (1, ""),
        (99, "calm " * 1_500_000 + "you worthless idiot"),
    ]
    docs_df = plain.create_documents_df(spark, rows).selectExpr(
        "*", "'own' AS score", "1 AS _features"
    )
    scored = seeded.score(docs_df).drop("text").collect()
    assert len(scored) == len(rows) and all(
        0 < row.score < 1 and row["_features"] == 1 for row in scored
    )
    assert [row.doc_id for row in scored if row.predicted] == [99]
    assert score_texts(spark, seeded, []) == []


def test_toxicity_scores_precision_and_recall_on_held_out_labels(spark, larger_dir):
    labels = dict(plain.table(larger_dir, "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, larger_dir).collect()
    assert all(
        row.held_out == (plain.assign_fold(row.doc_id, 5) == 0) for row in scored
    )
    assert all(row.predicted == (row.score >= 0.5) for row in scored)

    predictions_and_labels = [
        (row.predicted, labels[row.doc_id])
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    true_positives = predictions_and_labels.count((1, 1))
    assert (
        true_positives / (true_positives + predictions_and_labels.count((1, 0))) > 0.95
    )
    assert (
        true_positives / (true_positives + predictions_and_labels.count((0, 1))) > 0.9
    )
