"""Check that streaming results are independent of micro-batch boundaries and restarts."""

import time
from pathlib import Path

import pytest

from starmart import streaming
from starmart.sources import folders
from starmart.streaming import sinks
from starmart.streaming.repeats import deduplicate_stream
from starmart.streaming.sinks import AppendTable, UpsertTable
from tests import awkward_rows, brute_force
from tests.support import (
    TABLES,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    create_df,
    read_rows,
    write_rows,
)


def run_with_interruption(spark, job, table_name: str, base_dir: Path):
    """Stream a table as three files, simulating a restart after the second batch is written but not checkpointed."""
    rows_by_table = awkward_rows.tables()
    data_dir = base_dir / "data"
    out_dir = base_dir / "out"
    for name in rows_by_table.keys() - {table_name}:
        write_rows(data_dir / f"{TABLES[name].name}.parquet", name, rows_by_table[name])

    def write_input_file(part: int) -> None:
        write_rows(
            data_dir / f"{TABLES[table_name].name}.parquet" / f"{part}.parquet",
            table_name,
            rows_by_table[table_name][part::3],
        )

    write_input_file(0)
    write_input_file(1)
    job(spark, str(data_dir), str(out_dir), files_per_batch=1)
    commit_files = list(out_dir.glob("*/checkpoint/commits/*1*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    write_input_file(2)
    return job(spark, str(data_dir), str(out_dir), files_per_batch=1)


def test_skewed_key_is_partially_deduplicated_before_final_shuffle(spark, tmp_path):
    skewed_df = spark.range(8000, numPartitions=4).selectExpr(
        "if(id % 1000 = 0, id, 1) AS update_id"
    )
    skewed_df.write.parquet(f"{tmp_path}/log")
    deduplicated_df = deduplicate_stream(
        spark.readStream.schema(skewed_df.schema).parquet(f"{tmp_path}/log"),
        ["update_id"],
    )
    query = deduplicated_df.writeStream.trigger(availableNow=True).start(
        f"{tmp_path}/distinct", checkpointLocation=f"{tmp_path}/checkpoint"
    )
    query.awaitTermination()

    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/distinct"), zip([1, *range(0, 8000, 1000)])
    )
    final_operator = query.lastProgress.stateOperators[0]
    assert (
        final_operator.numRowsTotal == 9
        and final_operator.customMetrics["numDroppedDuplicateRows"] < 4
    )


def get_expected_analyses(data_dir):
    latest_analyses = brute_force.get_latest_analyses(
        read_rows(data_dir, "responses")
    ).values()
    return [
        (
            row["file_id"],
            row["response_id"],
            row["received_at"],
            row["status"],
            *row["fields"],
        )
        for row in latest_analyses
    ]


def test_latest_analyses_match_brute_force(spark, data_dir):
    assert_same_rows(
        streaming.stream_latest_analysis(spark, data_dir),
        get_expected_analyses(data_dir),
    )


def test_ignores_late_arriving_older_response(spark, awkward_dir, tmp_path):
    result_df = run_with_interruption(
        spark, streaming.stream_latest_analysis, "responses", tmp_path
    )
    assert_same_rows(result_df, get_expected_analyses(awkward_dir))


def test_append_table_ignores_replayed_and_uncommitted_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), spark.range(0).schema)
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    spark.range(9).write.parquet(f"{tmp_path}/batch2-stopped")
    assert_same_rows(table.read(), [(0,), (1,)])


def test_upsert_table_supports_time_travel_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "MERGE_FROM_PARTS", 3)
    batches = [
        create_df(spark, [("every", n), (f"only {n}", n)], "key string, value int")
        for n in range(5)
    ]
    table = UpsertTable(spark, str(tmp_path), batches[0].schema, keys=["key"])
    for batch_id, batch_df in enumerate(batches):
        table.write(batch_df, batch_id)

    assert_same_rows(
        table.read(), [("every", 4), *((f"only {n}", n) for n in range(5))]
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert_same_rows(
        table.read(before=3, matching=batches[0]), [("every", 2), ("only 0", 0)]
    )


def test_table_with_many_batches_is_compacted_and_read_without_listing_commits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "MERGE_FROM_PARTS", 2)
    monkeypatch.delattr(folders, "list_names")
    table = AppendTable(spark, str(tmp_path), spark.range(0).schema)
    for batch_id in range(21):
        table.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert_same_rows(table.read(), zip(range(21)))
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 5


@pytest.mark.parametrize(
    "job", [streaming.stream_fact_load, streaming.stream_unit_totals]
)
def test_small_batch_scans_small_fraction_of_stored_rows(
    spark, sample_dir, tmp_path, monkeypatch, job
):
    scanned_dfs = []
    original_scan = AppendTable._scan
    original_write = AppendTable.write

    def scan_and_record(table, subdirs):
        scanned_dfs.append(original_scan(table, subdirs))
        return scanned_dfs[-1]

    def write_and_clear_initial_scans(table, df, batch_id):
        original_write(table, df, batch_id)
        if batch_id < 1:
            scanned_dfs.clear()

    for name in ("collaborazione", "conferiti", "aliases"):
        (tmp_path / f"{TABLES[name].name}.parquet").symlink_to(
            TABLES[name].path_in(sample_dir)
        )
    updates = read_rows(sample_dir, "updates")
    monkeypatch.setattr(sinks, "BUCKET_ROWS", 100)
    monkeypatch.setattr(UpsertTable, "_scan", scan_and_record)
    monkeypatch.setattr(AppendTable, "write", write_and_clear_initial_scans)
    for part, rows in enumerate([updates[:-3], updates[-3:]]):
        write_rows(
            tmp_path / f"{TABLES['updates'].name}.parquet" / f"{part}.parquet",
            "updates",
            rows,
        )
        result_df = job(spark, str(tmp_path), str(tmp_path / "out"))

    assert_matches_sql(result_df, job, connect_duckdb(sample_dir))
    assert (
        0
        < sum(df.count() for df in scanned_dfs)
        < len(read_rows(sample_dir, "collaborazione")) / 4
    )
