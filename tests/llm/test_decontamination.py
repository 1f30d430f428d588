"""Test Wu-Manber search against brute-force n-gram matching."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.decontamination import find_contamination
from starmart.llm.kernels.wu_manber import PatternTable, WindowIndex
from tests.llm import plain
from tests.support import assert_same_rows, create_df, get_physical_plan

ITEM_SCHEMA = "item_id string, text string"
TEXTS_STRATEGY = st.lists(st.text("abB .é", max_size=40), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS_STRATEGY, TEXTS_STRATEGY, st.integers(1, 6))
def test_index_search_matches_brute_force(texts, items, window_size):
    actual = WindowIndex(
        pa.array(range(len(items))), pa.array(items), window_size
    ).search(pa.array(texts))
    expected = plain.contamination(enumerate(texts), enumerate(items), window_size)
    assert [
        (doc_id, *result.values()) for doc_id, result in enumerate(actual.to_pylist())
    ] == expected


def test_block_absent_from_patterns_has_max_shift():
    table = PatternTable(np.arange(1, 11, dtype=np.uint32), np.array([0]), 10)
    assert sorted(table.shifts.tolist())[:10] == [0, 1, 2, 3, 4, 5, 6, 7, 8, 8]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 700])
def test_spans_and_item_ids_are_independent_of_shard_size(
    spark, no_broadcast, shard_bytes
):
    rng = random.Random(1)
    items = [(f"item-{i}", plain.generate_text(rng, 25)) for i in range(10)]
    items += [
        ("short", "Two, words!"),
        ("twin", items[0][1]),
        items[1],
        ("item-2", "one"),
    ]
    items += [("none", None), ("dots", "...")]
    texts = [
        *plain.EDGE_CASE_TEXTS,
        " ".join(items[3][1].split()[:5]),
        " ".join(items[3][1].split()[5:14]),
    ]
    for _, passage in items[:10]:
        texts.append(
            f"{plain.generate_text(rng, 300)} {plain.replace_random_words(rng, passage, 1).upper()}; {plain.generate_text(rng, 3)}"
        )
    texts.append(
        f"{items[4][1]} {plain.generate_text(rng, 1_200_000)}\n{items[5][1].replace(' ', ', ')}"
    )
    rows = [*enumerate(texts), (None, items[0][1]), (3, "one")]

    docs_df = plain.create_documents_df(spark, rows).selectExpr(
        "*", "'own' AS n_hit", "7 AS _found"
    )
    results = (
        find_contamination(
            docs_df, create_df(spark, items, ITEM_SCHEMA), shard_bytes=shard_bytes
        )
        .drop("text")
        .collect()
    )
    hit_positions = [
        [position for span in row.hit_spans for position in range(*span)]
        for row in results
    ]
    actual = [
        (row.doc_id, row.n_words, hits, row.item_ids)
        for row, hits in zip(results, hit_positions)
    ]
    assert_same_rows(actual, plain.contamination(rows, items, 10))
    assert [(row.n_hit, row.contaminated) for row in results] == [
        (len(hits), bool(hits)) for hits in hit_positions
    ]
    assert {row["_found"] for row in results} == {7}


def test_handles_empty_inputs_and_avoids_shuffle(spark):
    items_df = create_df(spark, [("a", "one")], ITEM_SCHEMA)
    docs_df = plain.create_documents_df(spark, [(1, "one")])
    assert [
        row.contaminated
        for row in find_contamination(
            docs_df, create_df(spark, [], ITEM_SCHEMA)
        ).collect()
    ] == [False]
    assert (
        find_contamination(plain.create_documents_df(spark, []), items_df).collect()
        == []
    )
    assert "Exchange" not in get_physical_plan(find_contamination(docs_df, items_df))


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = plain.table(sample_dir, "documents", "doc_id", "text")
    items = plain.table(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            num_words,
            len(hits),
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, num_words, hits, ids in plain.contamination(rows, items, 10)
    ]
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 4 + [
        "string",
        "boolean",
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(result_df, expected)
