"""Tests for the balance and stability of the Maglev lookup table, and for shard file round trips."""

from collections import Counter

import pytest

from starmart.llm import queries
from starmart.llm.sharding import (
    ShardTable,
    assign_shards,
    find_moved_rows,
    read_shards,
    write_shards,
)
from tests.llm import plain
from tests.support import assert_same_rows, get_physical_plan


def test_slots_are_assigned_round_robin_by_shard_preference(monkeypatch):
    # Worked example from the Maglev paper: offsets and strides for three shards in a seven-slot table.
    monkeypatch.setattr(
        ShardTable, "_preference", lambda self, shard: [(3, 4), (0, 2), (3, 1)][shard]
    )
    assert ShardTable.even(3, slots=7).owners() == [1, 0, 1, 0, 2, 2, 0]
    assert ShardTable({0: 1, 2: 1}, slots=7).owners() == [0, 0, 0, 0, 2, 2, 2]


def test_slot_counts_are_proportional_to_weights_within_one_slot():
    assert set(Counter(ShardTable.even(64).owners()).values()) == {1024, 1025}
    assert Counter(ShardTable({0: 1, 5: 2, 9: 7}, slots=101).owners()) == {
        0: 10,
        5: 20,
        9: 71,
    }


@pytest.mark.parametrize(
    ("weights", "slots"), [({}, 7), ({0: 0}, 7), ({0: 1}, 9), ({0: 1, 1: 1, 2: 1}, 2)]
)
def test_rejects_invalid_weights_or_slot_count(weights, slots):
    with pytest.raises(ValueError):
        ShardTable(weights, slots)


def test_adding_shard_rebalances_with_little_extra_movement(spark):
    moved_df = find_moved_rows(
        spark.range(100_000), ShardTable.even(19), ShardTable.even(20), key="id"
    )
    moves_by_target = Counter(row.new_shard for row in moved_df.collect())
    assert 4700 < moves_by_target.pop(19) < 5300
    assert moves_by_target.total() < 1000


def test_shard_assignment_uses_broadcast_join_without_python_udfs(spark, no_broadcast):
    plan = get_physical_plan(
        assign_shards(spark.range(10**12), ShardTable.even(4, slots=7), key="id")
    )
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *enumerate(plain.EDGE_CASE_TEXTS),
            (None, "a"),
            (None, "b"),
            (1, ""),
            (2, "x" * 10**6),
        ],
    ],
)
def test_shard_round_trip_preserves_all_rows(spark, tmp_path, rows):
    docs = plain.create_documents_df(spark, rows).selectExpr(
        "*", "'own' AS _slot", "'own' AS shard"
    )
    write_shards(docs, str(tmp_path), ShardTable.even(3))
    stored = read_shards(spark, str(tmp_path)).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row["_slot"]) for row in stored],
        [(*row, "own") for row in rows],
    )
    assert len({(row.doc_id, row.shard) for row in stored}) == len(
        {doc_id for doc_id, _ in rows}
    )


def test_job_shard_assignments_match_lookup_table(spark, sample_dir):
    assignments = queries.document_shards(spark, sample_dir).collect()
    shard_by_slot = ShardTable.even(64).owners()
    assert_same_rows(
        [(row.doc_id,) for row in assignments],
        plain.table(sample_dir, "documents", "doc_id"),
    )
    assert all(row.shard == shard_by_slot[row.slot] for row in assignments)
