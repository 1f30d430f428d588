"""Tests for storage layers, scratch space, and file and directory readers."""

from pathlib import Path

import pytest

from starmart.concurrency import run_concurrently
from starmart.session import RUNTIME_DEFAULTS, apply_defaults
from starmart.sources.layers import Layer
from starmart.sources.revisions import replace_rows
from starmart.sources.scratch import CHECKPOINT_DIR, cached, materialize, scratch_scope
from starmart.sources.sql_catalog import register_schema
from starmart.sources.text_lines import read_numbered_lines
from tests.support import assert_same_rows, setting


def test_new_load_starts_from_empty_snapshot(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    with layer.replace() as first:
        first.write_all({"kept": spark.range(3), "obsolete": spark.range(1)})
    with layer.replace() as second:
        second.write("kept", spark.range(5))

    assert list(layer.current().schemas) == ["kept"]
    assert layer.current().read("kept").count() == 5
    assert layer.superseded() == [first.path]
    assert first.read("kept").count() == 3


def test_interrupted_load_keeps_previous_snapshot_current(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    with layer.replace() as first:
        first.write_all({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(InterruptedError), layer.replace() as second:
        second.write("a", spark.range(9))
        raise InterruptedError

    assert layer.last_attempt() is None
    assert layer.current().read("a").count() == 1


def test_load_interrupted_before_first_write_counts_as_attempt(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    with layer.replace() as first:
        first.write("a", spark.range(1))
    with pytest.raises(InterruptedError), layer.replace():
        raise InterruptedError
    assert layer.last_attempt() is None


def test_unloaded_layer_has_no_current_snapshot(spark, tmp_path):
    layer = Layer(spark, str(tmp_path / "absent"))
    assert not layer.is_loaded()
    with pytest.raises(FileNotFoundError):
        layer.current()


def test_scratch_tables_use_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR, str(tmp_path))
    assert all(
        str(tmp_path) in file for file in materialize(session.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(1))
        retained_df = materialize(spark.range(1), lasting=True)
        (thread_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
    files = [
        Path(df.inputFiles()[0].removeprefix("file:"))
        for df in (outer_df, scoped_df, retained_df, thread_df)
    ]
    assert [file.exists() for file in files] == [True, False, True, False]


def test_replace_rows_rewrites_only_affected_files(spark, tmp_path):
    layer = Layer(spark, str(tmp_path / "a layer"))
    for _ in range(2):
        with layer.replace() as before:
            before.write("numbers", spark.range(40, numPartitions=4))
    with layer.replace() as after:
        replace_rows(before, after, "numbers", spark.range(5, 7), spark.range(100, 101))

    expected = [(n,) for n in (*range(5), *range(7, 40), 100)]
    current = layer.current()
    assert_same_rows(current.read("numbers"), expected)
    assert (
        len(
            set(current.read("numbers").inputFiles())
            & set(before.read("numbers").inputFiles())
        )
        == 3
    )
    assert before.path not in layer.superseded() and len(layer.superseded()) == 1
    register_schema(current, "revised")
    assert_same_rows(spark.table("revised.numbers"), expected)


def test_cached_dataframe_is_unpersisted_on_error(spark):
    with pytest.raises(InterruptedError), cached(spark.range(7)) as cached_df:
        assert cached_df.storageLevel.useDisk
        raise InterruptedError
    assert not cached_df.storageLevel.useDisk


def test_schema_points_to_last_registered_snapshot(spark, tmp_path):
    for row_count in (2, 3):
        with Layer(spark, str(tmp_path / "a layer")).replace() as snapshot:
            snapshot.write("numbers", spark.range(row_count))
        register_schema(snapshot, "published")
        assert (
            spark.sql("SELECT count(*) FROM published.numbers").first()[0] == row_count
        )


def test_defaults_do_not_override_user_config(spark):
    session = spark.newSession()
    overridden_key, *unset_keys = RUNTIME_DEFAULTS
    session.conf.set(overridden_key, "true")
    apply_defaults(session)
    assert (
        session.conf.get(overridden_key) == "true" != RUNTIME_DEFAULTS[overridden_key]
    )
    assert all(session.conf.get(key) == RUNTIME_DEFAULTS[key] for key in unset_keys)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path: Path):
    files = {
        "long a+b.csv": [f"line {n}" * (n % 3) for n in range(2000)],
        "inner/short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(
            "".join(f"{line}\r\n" for line in lines), encoding="utf-8"
        )

    with setting(spark, "spark.sql.files.maxPartitionBytes", "3000"):
        numbered = read_numbered_lines(spark, str(tmp_path))
    expected = [
        (Path(name).name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    assert_same_rows(numbered.drop("line_id"), expected)
