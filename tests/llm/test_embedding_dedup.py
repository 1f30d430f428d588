"""Test the metric range join against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import queries
from starmart.llm.embedding_dedup import find_near_duplicate_vectors
from starmart.llm.kernels.metric_space import PivotCells
from tests.llm import plain
from tests.support import assert_same_rows, create_df

SCHEMA = "vec_id bigint, embedding array<double>"


def deduplicate_brute_force(rows, threshold):
    ids = [row[0] for row in rows]
    matrix = np.array([row[1] for row in rows], float)
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= threshold) & ~np.eye(
        len(rows), dtype=bool
    )
    component_ids = plain.find_connected_components(
        ids, np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(degree), component_id, vec_id == component_id)
        for vec_id, degree, component_id in zip(
            ids, adjacency.sum(axis=1), component_ids
        )
    ]


@pytest.mark.parametrize(("dimensions", "threshold"), [(3, 0.995), (8, 0.9), (64, 0.9)])
def test_matches_brute_force_across_cells_and_tiles(
    spark, no_broadcast, dimensions, threshold
):
    rng = np.random.default_rng(dimensions)
    random_vectors = rng.normal(size=(700, dimensions))
    dense_cluster = random_vectors[0] + rng.normal(scale=0.33, size=(400, dimensions))
    vectors = np.vstack(
        [
            random_vectors,
            dense_cluster,
            random_vectors[[1] * 50],
            random_vectors[2:9] * 3,
        ]
    )
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist()))
    groups_df = find_near_duplicate_vectors(
        create_df(spark, rows, SCHEMA), threshold, cell_vectors=60, tile_vectors=150
    )
    assert_same_rows(groups_df, deduplicate_brute_force(rows, threshold))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = list(enumerate(invalid_vectors, 100)) + [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [1e300, -0.0]),
        (2, [1e-320, 0.0]),
        (3, [-1.0, 0.0]),
        (4, [1.0, 0.0, 0.0, 0.0]),
        # The cosine similarity of this pair is exactly 0.9.
        (5, [3.0, 1.0, 0.0]),
        (6, [3.0, 0.0, 1.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (3, 4, *range(100, 112))]
    expected += [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (None, 3, 1, False),
        (2, 3, 1, False),
    ]
    expected += [(5, 1, 5, True), (6, 1, 5, False)]
    colliding_columns_df = create_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS vector", "2 AS node", "3 AS n_links"
    )
    assert_same_rows(find_near_duplicate_vectors(colliding_columns_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(create_df(spark, [], SCHEMA)).collect() == []


def test_vectors_far_from_cell_boundaries_are_not_replicated():
    rng = np.random.default_rng(0)
    centres = np.eye(16)
    vectors = np.repeat(centres, 20, axis=0) + rng.normal(scale=0.02, size=(320, 16))
    cell_assignments = (
        PivotCells(pa.array(centres.tolist()), 0.9)
        .cells_of(pa.array(vectors.tolist()))
        .to_pylist()
    )
    assert {len(cells) for cells in cell_assignments} == {1}
    assert len({cells[0] for cells in cell_assignments}) == 16


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    groups_df = queries.embedding_duplicate_groups(spark, sample_dir)
    assert (
        groups_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert_same_rows(
        groups_df,
        deduplicate_brute_force(
            plain.table(sample_dir, "embeddings", "vec_id", "embedding"), 0.9
        ),
    )
