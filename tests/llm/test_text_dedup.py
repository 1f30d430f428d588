"""Tests for the n-gram Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.llm import queries, set_join, shingles, tasks
from starmart.llm.kernels.set_overlaps import link_sets
from starmart.llm.kernels.shingle_counts import CLASSES_PER_DOUBLING, HASH_BITS
from starmart.llm.kernels.words import WHITE_SPACE, hash_shingles, split_words
from starmart.llm.text_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm import plain
from tests.support import assert_same_rows, create_df, setting


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus of edge cases, duplicates, edit chains, near-threshold clusters and short boilerplate texts."""
    rng = random.Random(1)
    texts = plain.EDGE_CASE_TEXTS * 2 + [plain.generate_text(rng, 30_000)]
    texts.append(plain.replace_random_words(rng, texts[-1], 100))
    for length in (12, 40, 90, 400):
        base = plain.generate_text(rng, length)
        texts += [
            base,
            base.upper(),
            *(
                plain.replace_random_words(rng, base, edits)
                for edits in (1, 1, 2, 3, 5, 9)
            ),
        ]
    texts.append(plain.generate_text(rng, 100))
    for _ in range(25):
        texts.append(plain.replace_random_words(rng, texts[-1], 1))
    base = plain.generate_text(rng, 150)
    texts += [
        plain.replace_random_words(rng, base, rng.randint(1, 3), vocabulary=2)
        for _ in range(250)
    ]
    texts += [
        plain.generate_text(rng, rng.randint(1, 14), vocabulary=2) for _ in range(250)
    ]
    return list(zip(rng.sample(range(-500, 5000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "threshold", "large_from"),
    [(4, "0.85", None), (4, "0.85", 0), (5, "0.8", 500), (3, "0.3", 20)],
)
def test_groups_match_reference_for_any_size_boundary(
    spark, corpus, width, threshold, large_from
):
    groups = find_near_duplicate_groups(
        plain.create_documents_df(spark, corpus), width, float(threshold), large_from
    )
    assert_same_rows(
        groups, plain.group_by_jaccard_similarity(corpus, width, threshold)
    )


def test_groups_match_reference_across_many_buckets_and_tiles(
    spark, corpus, no_broadcast, monkeypatch
):
    monkeypatch.setattr(shingles, "_BUCKET_TEXT_BYTES", 10_000)
    monkeypatch.setattr(set_join, "TILE_ELEMENTS", 20_000)
    filler_rows = [(10_000 + i, f"filler {i}") for i in range(9000)]
    groups = find_near_duplicate_groups(
        plain.create_documents_df(spark, corpus + filler_rows), 4, 0.85
    )
    assert_same_rows(
        groups,
        plain.group_by_jaccard_similarity(corpus, 4, "0.85")
        + [(doc_id, 1, doc_id) for doc_id, _ in filler_rows],
    )


def test_shingle_sets_are_consistent_after_shuffle_output_loss(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(tasks, "_LEAST_PARTITION_BYTES", 1)
    monkeypatch.setattr(shingles, "_BUCKET_TEXT_BYTES", 50_000)
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        sets_df = shingles.build_shingle_sets(
            plain.create_documents_df(spark, corpus).repartition(6), 4, 0.85
        )
        expected = sets_df.collect()
        row_iterator = sets_df.select("*").toLocalIterator()
        first_row = next(row_iterator)
        spark._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
            spark.conf.get("spark.executor.id")
        )
        assert_same_rows([first_row, *row_iterator], expected)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    assert_same_rows(
        find_near_duplicate_groups(plain.create_documents_df(spark, rows), 1, 0.85),
        [(1, 20, 1), (2, 17, 1), (3, 16, 3)],
    )


def test_large_near_duplicate_cluster_avoids_quadratic_pair_count(spark, monkeypatch):
    rng = random.Random(2)
    row_counts = {}
    original_materialize = set_join.materialize
    base = plain.generate_text(rng, 200)

    def materialize_and_count(df, label):
        materialized_df = original_materialize(df, label)
        row_counts[label] = materialized_df.count()
        return materialized_df

    monkeypatch.setattr(set_join, "materialize", materialize_and_count)
    docs = plain.create_documents_df(
        spark,
        [(doc_id, plain.replace_random_words(rng, base, 1)) for doc_id in range(3000)],
    )
    assert {row.component_id for row in find_near_duplicate_groups(docs).collect()} == {
        0
    }
    assert row_counts["pairs"] < 20 * 3000
    assert row_counts["unsettled"] == 0


def test_size_boundary_increases_with_posting_list_cost(spark):
    def compute_boundary(log2_frequency):
        prefix = [CLASSES_PER_DOUBLING * log2_frequency << HASH_BITS]
        sets = [(size, prefix * (size // 5)) for size in (40, 400, 40_000)]
        return set_join.choose_size_boundary(
            create_df(spark, sets, "n_shingles bigint, prefix array<bigint>")
        )

    assert [compute_boundary(log2_frequency) for log2_frequency in (1, 11, 16)] == [
        0,
        41,
        401,
    ]


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = plain.generate_text(random.Random(3), 60)
    expected = [
        (1, text, "a", 1),
        (4, None, "b", 2),
        (5, "", "c", 3),
        (None, "no id", None, 4),
        (2, "other", "d", 5),
    ]
    duplicates = [
        (1, text, "a", 1),
        (2, text + " more", "e", 6),
        (None, text, "f", 7),
        (5, "", "c", 3),
    ]
    docs = create_df(
        spark, duplicates + expected, "doc_id bigint, text string, key string, doc int"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(deduplicated_df, expected)


def test_empty_input_returns_no_groups(spark):
    assert (
        find_near_duplicate_groups(plain.create_documents_df(spark, [])).collect() == []
    )


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    docs = create_df(
        spark, [(1, b"a \xff b"), (2, "a � b".encode())], "doc_id int, text binary"
    )
    groups = find_near_duplicate_groups(
        docs.withColumn("text", F.col("text").cast("string"))
    )
    assert_same_rows(groups, [(1, 1, 1), (2, 1, 1)])


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    groups = queries.text_duplicate_groups(spark, sample_dir)
    assert (
        groups.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint>"
    )
    assert_same_rows(
        groups,
        plain.group_by_jaccard_similarity(
            plain.table(sample_dir, "documents", "doc_id", "text"), 4, "0.85"
        ),
    )


@given(
    st.lists(st.text("aAb \n ", max_size=20), min_size=1, max_size=6), st.integers(1, 4)
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashes, bounds = hash_shingles(split_words(pa.array(texts), WHITE_SPACE), width)
    hash_sets = [
        set(hashes[start:end].tolist()) for start, end in zip(bounds, bounds[1:])
    ]
    shingle_sets = [
        plain.build_shingles(plain.split_on_whitespace(text), width) for text in texts
    ]
    assert [len(x & y) for x in hash_sets for y in hash_sets] == [
        len(x & y) for x in shingle_sets for y in shingle_sets
    ]


def test_tile_edges_preserve_connected_components_of_similar_pairs():
    rng = random.Random(4)
    sets = [
        set(rng.sample(range(30), 20)) | set(rng.sample(range(100, 900), 5))
        for _ in range(120)
    ]
    tile = pa.table(
        {
            "node": range(120),
            "n_shingles": [25] * 120,
            "shared": [sorted(elements) for elements in sets],
        }
    )
    edges = link_sets(Fraction(11, 20), tile[:50], tile[50:])
    pairs = [(x, y) for x in range(50) for y in range(50, 120)]
    pairs = [
        (x, y)
        for x, y in pairs
        if 20 * len(sets[x] & sets[y]) >= 11 * len(sets[x] | sets[y])
    ]
    assert 0 < len(edges) <= len(pairs)
    components = plain.find_connected_components(
        range(120), zip(*edges.to_pydict().values())
    )
    assert components == plain.find_connected_components(range(120), pairs)
