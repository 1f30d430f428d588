"""Tests for context-mixing normalization and learning, and for unigram scores against a pure Python reference."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import queries
from starmart.llm.context_mixing import ContextMixingModel
from starmart.llm.kernels import mixing
from starmart.llm.unigram import UnigramModel
from tests.llm import plain
from tests.support import assert_same_rows


def compute_unigram_scores(train_texts, rows):
    def tokenize(text):
        return [*plain.split_on_whitespace(text), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1
    doc_counts = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            math.fsum(math.log10((count + 1) / denominator) for count in freqs),
        )
        for doc_id, freqs in doc_counts
    ]


@pytest.fixture(scope="module")
def texts(sample_dir):
    return list(
        dict.fromkeys(text for (text,) in plain.table(sample_dir, "documents", "text"))
    )


@pytest.fixture(scope="module")
def model(spark, texts):
    return ContextMixingModel.fit(
        plain.create_documents_df(spark, enumerate(texts[100:]))
    )


def bits_per_byte(states, parameters, texts):
    return mixing.Mixer(states, parameters).code_lengths(pa.array(texts)).sum() / len(
        "".join(texts).encode()
    )


def compute_static_code_length(mixer, texts):
    """Return the total code length of the texts in bits, without online adaptation."""
    grams, codes, _ = mixing.split_grams(pa.array(texts))
    return np.log2(1 + np.exp(-mixer.opinions(grams)[0, codes])).sum()


def test_ngrams_cover_every_byte_and_end_of_text():
    grams, codes, bounds = mixing.split_grams(pa.array(["Ab", "", "a"]))
    decoded = [int(gram).to_bytes(6).lstrip(b"\xff") for gram in grams[codes]]
    assert (decoded, bounds.tolist(), len(grams)) == (
        [b"a", b"ab", b"ab\xff", b"", b"a", b"a\xff"],
        [0, 3, 4, 6],
        5,
    )


@pytest.mark.parametrize("history", [b" the ", b"\xff" * 5, b"qqqqq"])
def test_next_byte_probabilities_sum_to_one(model, history):
    grams = np.uint64(int.from_bytes(history) << 8) + np.arange(256, dtype=np.uint64)
    mixer = mixing.Mixer(model.counts.value.states, model.parameters)
    log_odds = np.tensordot([0.7, 0.2], mixer.opinions(grams), axes=1)
    assert (1 / (1 + np.exp(-log_odds))).prod(axis=1).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_mixer_scores_each_batch_before_adapting(model, texts):
    mixer = mixing.Mixer(model.counts.value.states, model.parameters)

    def adaptive_to_static_ratio(text):
        return mixer.code_lengths(pa.array([text]))[0] / compute_static_code_length(
            mixer, [text]
        )

    prose = " ".join(texts[:10])
    assert adaptive_to_static_ratio(
        prose[: -mixing.READ_BATCH_SIZE // 2 : -1]
    ) == pytest.approx(1, abs=1e-4)
    assert adaptive_to_static_ratio(prose[::-1]) < 0.8
    assert adaptive_to_static_ratio(prose) < 1.005


def test_adapted_weights_compress_unseen_text_better_than_static_weights(model, texts):
    adapted_bpb = bits_per_byte(
        model.counts.value.states, model.parameters, texts[:100]
    )
    static_bits = compute_static_code_length(
        mixing.Mixer(model.counts.value.states, mixing.initial_parameters()),
        texts[:100],
    )
    assert adapted_bpb < 0.95 * static_bits / len("".join(texts[:100]).encode())
    assert adapted_bpb < 2.4


def test_scrambled_text_has_higher_bits_per_byte_than_unseen_prose(model, texts):
    # The texts are intentionally scrambled.
    scrambled = [
        "".join(random.Random(0).sample(text, len(text))) for text in texts[:100]
    ]
    prose_bpb, scrambled_bpb = (
        bits_per_byte(model.counts.value.states, model.parameters, batch)
        for batch in (texts[:100], scrambled)
    )
    assert scrambled_bpb > 2.5 * prose_bpb


def test_score_depends_only_on_text(spark, model):
    edge_cases = [*plain.EDGE_CASE_TEXTS, "long " * 1_500_000]
    docs = plain.create_documents_df(
        spark, [*enumerate(edge_cases), (None, "one"), (3, "one")]
    ).selectExpr("*", "'own' AS score")
    mixer = mixing.Mixer(model.counts.value.states, model.parameters)
    scored = model.score(docs).collect()
    assert len(scored) == len(edge_cases) + 2
    for row in scored:
        (bits,) = mixer.code_lengths(pa.array([row.text or ""]))
        assert row.score == pytest.approx(-bits * math.log10(2), rel=1e-5)
        assert row.bits_per_byte == pytest.approx(
            bits / (len((row.text or "").encode()) + 1), rel=1e-5
        )


def test_empty_training_set_gives_uniform_probabilities(spark):
    empty_df = plain.create_documents_df(spark, [])
    docs = plain.create_documents_df(spark, [(1, "two words")])
    mixer = ContextMixingModel.fit(empty_df)
    baseline = UnigramModel.fit(empty_df)
    assert mixer.score(docs).first().bits_per_byte == pytest.approx(8)
    assert_same_rows(baseline.score(docs), [(1, 3, 0, 0.0)])
    assert baseline.score(mixer.score(empty_df)).collect() == []


@pytest.mark.parametrize("broadcast_bytes", [0, 300, 1 << 20])
def test_unigram_scores_match_reference_for_any_broadcast_size(
    spark, no_broadcast, broadcast_bytes
):
    rng = random.Random(1)
    train_texts = [
        *plain.EDGE_CASE_TEXTS,
        *(plain.generate_text(rng, 200, vocab_size) for vocab_size in (3, 30, 300)),
    ]
    rows = [
        *enumerate([*train_texts, plain.generate_text(rng, 500, 600)]),
        (None, "one w1"),
        (3, "one"),
    ]
    baseline = UnigramModel.fit(
        plain.create_documents_df(spark, enumerate(train_texts)), broadcast_bytes
    )
    docs = plain.create_documents_df(spark, rows).selectExpr(
        "'own' AS _rare", "*", "'own' AS n_tokens"
    )
    assert_same_rows(
        baseline.score(docs),
        [("own", *scores) for scores in compute_unigram_scores(train_texts, rows)],
    )


def test_job_excludes_held_out_documents_from_training(spark, sample_dir):
    rows = plain.table(sample_dir, "documents", "doc_id", "text")
    held_out_ids = {doc_id for doc_id, _ in rows if plain.assign_fold(doc_id, 7) == 2}
    train_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    scored = queries.language_model_scores(spark, sample_dir).collect()

    unigram_scores = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored
    ]
    assert_same_rows(unigram_scores, compute_unigram_scores(train_texts, rows))
    assert {row.doc_id for row in scored if row.held_out} == held_out_ids
    assert {row.train_tokens for row in scored} == {
        sum(len(plain.split_on_whitespace(text)) + 1 for text in train_texts)
    }
    expected_df = ContextMixingModel.fit(
        plain.create_documents_df(spark, enumerate(train_texts))
    ).score(plain.create_documents_df(spark, rows))
    assert {row.doc_id: row.score for row in scored} == pytest.approx(
        dict(expected_df.select("doc_id", "score").collect())
    )
