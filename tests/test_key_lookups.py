"""Key lookups, dimension pruning and mart comparisons avoid unnecessary shuffles of wide rows."""

from starmart.operators import sizing
from starmart.operators.dimensions import Dimension
from starmart.operators.numbering import number_and_place_rows
from starmart.operators.star import lookup_keys, prune_dimension
from starmart.plans import star_schema as S
from starmart.plans.warehouse.refresh import Warehouse
from starmart.plans.warehouse.releases import compare_marts
from starmart.sources.scratch import materialize
from tests.support import NO_BROADCAST, assert_same_rows, setting, get_shuffled_columns


def test_key_lookup_does_not_shuffle_payload_columns(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(sizing, "_BYTES_PER_BUCKET", 1000)
    colours, shapes = (
        Dimension(name, f"{name}_key", name, unknown={}) for name in ("colour", "shape")
    )
    members = {
        colours: spark.range(50).selectExpr("id AS colour", "id + 1 AS colour_key"),
        shapes: spark.range(5).selectExpr("id AS shape", "id + 100 AS shape_key"),
    }
    fact_df = spark.range(3000).selectExpr(
        "id AS payload", "id % 2 * id AS colour", "nullif(id % 7, 0) AS shape"
    )
    tables_before = spark.sql("SHOW TABLES").collect()
    resolved = lookup_keys(
        [number_and_place_rows(fact_df.union(fact_df), "number")], members
    )

    shuffles = get_shuffled_columns(resolved)
    assert shuffles and not any("payload" in columns for columns in shuffles)
    expected = [
        (
            n,
            n % 2 * n + 1 if n % 2 * n < 50 else -1,
            n % 7 + 100 if 0 < n % 7 < 5 else -1,
        )
        for n in range(3000)
    ]
    assert_same_rows(
        resolved.select("payload", "colour_key", "shape_key"), expected * 2
    )
    assert_same_rows(resolved.select("number"), zip(range(1, 6001)))
    assert spark.sql("SHOW TABLES").collect() == tables_before


def test_mostly_referenced_dimension_is_pruned_without_shuffle(spark):
    members = materialize(
        spark.range(20_000).selectExpr("nullif(id, 7) AS key", "string(id) AS name")
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10k"):
        pruned = prune_dimension(members, spark.range(3, 30_000).toDF("key"), "key")
        assert get_shuffled_columns(pruned) == []
        assert_same_rows(pruned, [(n, str(n)) for n in range(3, 20_000) if n != 7])


def test_compare_marts_shuffles_attributes_once_per_mart(spark, awkward_dir, tmp_path):
    mart = Warehouse.at(spark, str(tmp_path)).ensure_mart(awkward_dir)
    with setting(spark, *NO_BROADCAST):
        diff_df = compare_marts(mart, mart)
        shuffles = [
            columns
            for columns in get_shuffled_columns(diff_df)
            if columns & {"attributes", "source_system"}
        ]
        assert len(shuffles) == 2 * len(S.DIMENSIONS)
        assert diff_df.collect() == []
