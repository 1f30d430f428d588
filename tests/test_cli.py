"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from starmart.catalog import JOBS
from starmart.cli import build_parser, main


def test_help_lists_every_job():
    usage = build_parser().format_help()
    assert all(name in usage for name in JOBS)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_option_types_match_job_parameters():
    parse = build_parser().parse_args
    assert parse(["stream_audit", "in", "--files-per-batch", "2"]).files_per_batch == 2
    assert parse(["frequent_natural_keys", "in", "--share", "0.5"]).share == 0.5
    assert parse(["landing_load_conferiti", "in", "--strict"]).strict is True
    with pytest.raises(SystemExit):
        parse(["dim_unit", "in", "--strict"])


def test_prints_or_saves_result(spark, awkward_dir, tmp_path, capsys):
    main(["spend_by_unit_and_source", awkward_dir])
    assert "Area Città" in capsys.readouterr().out

    main(
        [
            "top_contractors_per_unit",
            awkward_dir,
            "--places",
            "1",
            "--save",
            str(tmp_path / "top"),
        ]
    )
    assert {
        row.place for row in spark.read.parquet(str(tmp_path / "top")).collect()
    } == {1}
