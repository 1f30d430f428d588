"""Tests for per-word tokenization, bin packing by differencing, and packed sequence round trips."""

import json
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import queries
from starmart.llm.kernels import token_ids
from starmart.llm.kernels.differencing import difference, pack_windows
from starmart.llm.packing import assemble_sequences, pack_documents
from starmart.llm.tokenization import tokenizer_path
from tests.llm import plain
from tests.support import assert_same_rows, create_df, get_physical_plan

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [*"aAsé=Σß1.,'! \n\t\r\x1c\x85\xa0 　̸́数🙂", "ll", " the", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def tokenizers(request):
    definition = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    reference = Tokenizer.from_str(definition)
    reference.encode_special_tokens = True
    return token_ids.TokenEncoder(definition), reference


def encode_texts(encoder, texts):
    ids, bounds = encoder.encode(pa.array(texts), end_id=1)
    return [tokens[:-1].tolist() for tokens in np.split(ids, bounds[1:-1])]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizers, texts):
    encoder, reference = tokenizers
    assert encoder.word_by_word
    assert encode_texts(encoder, texts) == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(tokenizers, monkeypatch):
    monkeypatch.setattr(token_ids, "_MEMORY_BYTES", 2000)
    encoder, reference = tokenizers
    for seed in range(4):
        text = plain.generate_text(random.Random(seed), 400, vocabulary=300)
        assert encode_texts(encoder, [text]) == [
            reference.encode(text, add_special_tokens=False).ids
        ]


def test_incompatible_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(
        Path(tokenizer_path(BYTE_LEVEL_TOKENIZER)).read_text(encoding="utf-8")
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    encoder = token_ids.TokenEncoder(json.dumps(definition))
    text = "Hello, there.\nAgain"
    assert not encoder.word_by_word
    assert encode_texts(encoder, [text]) == [
        Tokenizer.from_str(encoder.definition).encode(text).ids
    ]


def test_differencing_matches_textbook_partitions():
    assert sorted(load for load, _ in difference([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(load for load, _ in difference([8, 7, 6, 5, 4], 3)) == [8, 11, 11]


def test_window_count_increases_until_all_items_fit():
    assert len(pack_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(pack_windows([8, 7, 6, 5, 4], 15)) == 3
    assert len(pack_windows([6] * 10, 10)) == 10


@given(st.lists(st.integers(1, 50), max_size=80))
def test_packs_each_item_once_without_exceeding_capacity(lengths):
    windows = pack_windows(lengths, 50)
    assert sorted(item for window in windows for item in window) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[item] for item in window) <= 50 for window in windows)


def validate_sequence_lengths(chunks):
    """Assert that the chunks in each sequence are contiguous, and return the sequence lengths."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


@pytest.mark.parametrize("filler_every", [None, 3])
def test_documents_can_be_reconstructed_from_chunks(spark, filler_every):
    rng = random.Random(1)
    texts = [
        *plain.EDGE_CASE_TEXTS,
        plain.generate_text(rng, 150_000),
        *(plain.generate_text(rng, length) for length in range(60)),
    ]
    docs = plain.create_documents_df(spark, enumerate(texts)).selectExpr(
        "*", "0 AS row", "1 AS start", "2 AS ids"
    )
    packed_df = pack_documents(
        docs,
        tokenizer_path(BYTE_LEVEL_TOKENIZER),
        end_id=1,
        capacity=64,
        filler_every=filler_every,
    )
    chunks = packed_df.collect()
    reconstructed = [[] for _ in texts]
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(reconstructed[chunk.doc_id])
        reconstructed[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()

    assert reconstructed == plain.tokenize_texts(BYTE_LEVEL_TOKENIZER, texts, 1)
    assert max(validate_sequence_lengths(chunks)) == 64
    assert filler_every or all(chunk.start % 64 == 0 for chunk in chunks)
    assert "Exchange" not in get_physical_plan(packed_df)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def to_bytes(*values):
        return np.array(values, "<u4").tobytes()

    chunks = [
        (7, 2, 1, 11, to_bytes(255)),
        (7, 0, 2, 12, to_bytes(50_000, 1)),
        (8, 0, 4, None, to_bytes(4, 3, 2, 1)),
    ]
    chunks = create_df(
        spark,
        chunks,
        "sequence_id bigint, offset bigint, length bigint, doc_id bigint, ids binary",
    )
    assert_same_rows(
        assemble_sequences(chunks, pad_id=9, capacity=6),
        [
            (7, 3, to_bytes(50_000, 1, 255, 9, 9, 9), [12, 11], [0, 2]),
            (8, 4, to_bytes(4, 3, 2, 1), [None], [0]),
        ],
    )


def test_packing_handles_duplicates_null_ids_and_empty_input(spark):
    def get_packed_doc_ids(rows):
        return [
            chunk.doc_id
            for chunk in queries.build_training_pieces(
                plain.create_documents_df(spark, rows)
            ).collect()
        ]

    assert get_packed_doc_ids([(1, "a"), (None, "b"), (1, "a")]) == [None, 1, 1]
    assert get_packed_doc_ids([]) == []


def test_job_packs_sample_data_with_low_padding_overhead(spark, sample_dir):
    doc_ids, texts = zip(*plain.table(sample_dir, "documents", "doc_id", "text"))
    tokens_by_doc = dict(
        zip(doc_ids, plain.tokenize_texts(BYTE_LEVEL_TOKENIZER, texts, 1))
    )
    packed_df = queries.packed_sequences(spark, sample_dir)
    chunks = packed_df.collect()
    packed_counts = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        tokens = np.array(tokens_by_doc[chunk.doc_id], "<u4")
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(tokens),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            tokens[chunk.start : chunk.start + chunk.length]
        )
        packed_counts[chunk.doc_id] += chunk.length

    lengths = validate_sequence_lengths(chunks)
    assert {dtype for _, dtype in packed_df.dtypes} == {"bigint"}
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(lengths) == 2048 and sum(lengths) > 0.98 * 2048 * len(lengths)
