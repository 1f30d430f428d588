"""Write one Markdown study report per repository from its code files and the stored model responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.functions.text import strip_white_space
from starmart.operators.joins import lookup_join
from starmart.operators.rows import union_all
from starmart.plans.code_study.corpus import code_files, read_source_files
from starmart.plans.code_study.prompts import (
    EXERCISES,
    EXPLANATION,
    READING,
    build_requests,
    resolve_prompt,
    write_requests,
)
from starmart.plans.code_study.responses import parse_analyses, get_latest_responses
from starmart.sources.layers import Snapshot, output_layer
from starmart.sources.scratch import materialize
from starmart.sources.tables import MODEL_RESPONSES

REPORT_LAYER = "code_report"
SECTIONS_TABLE = "sections"
REPORTS_FOLDER = "reports"
FOLDERS_TABLE = "report_folders"

EMPTY_REPORT = "No .py or .sql files found to analyze."

# The 255-byte file system limit on directory names, minus the "repo_name=" partition prefix.
_MAX_NAME_BYTES = 245


def render_sections(code_files: DataFrame, analyses: DataFrame) -> DataFrame:
    """Render a newline-terminated Markdown ``section`` for each code file. Expects at most one analysis per file."""
    subsections = [
        (
            "Code Explanation",
            strip_white_space(EXPLANATION),
            "No explanation provided.",
        ),
        (
            "Suggested Exercises",
            _format_numbered_list(EXERCISES),
            "No exercises suggested.",
        ),
        (
            "Recommended Documentation",
            _format_numbered_list(READING),
            "No documentation suggested.",
        ),
    ]
    blocks = [
        F.concat(
            F.lit(f"\n### {heading}\n"),
            F.when(text != "", text).otherwise(placeholder),
            F.lit("\n"),
        )
        for heading, text, placeholder in subsections
    ]
    error_message = F.concat(F.lit("Error reading file: "), "read_error")
    body = F.coalesce(error_message, F.concat(*blocks, F.lit("\n---")))
    section = F.concat(F.lit("## "), "name", F.lit("\n"), body, F.lit("\n"))
    return code_files.join(analyses, "file_id", "left").select(
        "file_id", "repo_name", "path", section.alias("section")
    )


def _format_numbered_list(column: str) -> Column:
    return F.array_join(
        F.transform(column, lambda item, index: F.concat_ws(". ", index + 1, item)),
        "\n",
    )


def write_reports(sections: DataFrame, repositories: DataFrame, path: str) -> None:
    """Write each repository's sections to ``repo_name=<name>/``, sorted by path and separated by blank lines.

    A report may span several part files; concatenate them in file name order to read it. A repository name that is
    not a valid directory name is replaced by its SHA-256 hash.
    """
    sort_key = F.struct("path", "file_id")
    first_sort_keys = materialize(
        sections.groupBy("repo_name").agg(F.min(sort_key).alias("first_place")),
        "reports",
    )
    # The text writer appends a newline to every row, so drop each section's own trailing newline.
    separator = F.when(sort_key == F.col("first_place"), "").otherwise("\n")
    report_rows = lookup_join(sections, first_sort_keys, ["repo_name"], "inner").select(
        "repo_name",
        sort_key.alias("place"),
        F.concat(separator, F.left("section", F.length("section") - 1)).alias("text"),
    )
    empty_repos = (
        repositories.select("repo_name")
        .distinct()
        .join(first_sort_keys, "repo_name", "left_anti")
    )
    (
        union_all([report_rows, empty_repos.withColumn("text", F.lit(EMPTY_REPORT))])
        .withColumn("repo_name", _folder_name("repo_name"))
        .repartitionByRange("repo_name", "place")
        .sortWithinPartitions("repo_name", "place")
        .select("repo_name", "text")
        .write.partitionBy("repo_name")
        .text(path)
    )


def _folder_name(repo_column: str) -> Column:
    # Spark percent-encodes some punctuation in partition paths, turning one character into three.
    max_encoded_bytes = F.octet_length(repo_column) + 2 * F.regexp_count(
        repo_column, F.lit(r"\p{Punct}")
    )
    is_valid = F.col(repo_column).rlike(r"\A\P{Cntrl}+\z") & (
        max_encoded_bytes <= _MAX_NAME_BYTES
    )
    return F.when(is_valid, F.col(repo_column)).otherwise(F.sha2(repo_column, 256))


def write_report_snapshot(
    files: DataFrame, analyses: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Write the sections, the reports and the repository-to-folder mapping; return the sections."""
    repositories = (
        files.select("repo_name")
        .distinct()
        .withColumn("filed_under", _folder_name("repo_name"))
    )
    tables = {
        SECTIONS_TABLE: render_sections(code_files(files), analyses),
        FOLDERS_TABLE: repositories,
    }
    sections, repositories = snapshot.write_all(tables).values()
    write_reports(sections, repositories, snapshot.path_of(REPORTS_FOLDER))
    return sections


def code_report_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tree_dir: str | None = None,
    responses_dir: str | None = None,
) -> DataFrame:
    """Write the requests, sections and per-repository reports, overwriting previous output; return the sections."""
    files = read_source_files(spark, data_dir, tree_dir)
    requests = build_requests(code_files(files), resolve_prompt(spark, out_dir))
    analyses = parse_analyses(
        get_latest_responses(MODEL_RESPONSES.read(spark, responses_dir or data_dir))
    )
    with output_layer(spark, out_dir, REPORT_LAYER).replace() as snapshot:
        run_concurrently(
            spark,
            lambda: write_requests(requests, snapshot),
            lambda: write_report_snapshot(files, analyses, snapshot),
        )
    return snapshot.read(SECTIONS_TABLE)
