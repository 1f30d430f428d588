"""The whole study in one run: from code files through the model's answers to the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.code_study.calls import CONCURRENCY, send_requests, read_responses
from starmart.plans.code_study.corpus import code_files, read_source_files
from starmart.plans.code_study.prompts import (
    DEFAULT_PROMPT,
    Prompt,
    build_requests,
    resolve_prompt,
)
from starmart.plans.code_study.report import REPORT_LAYER, write_report_snapshot
from starmart.plans.code_study.responses import parse_analyses, get_latest_responses
from starmart.plans.code_study.services import HttpModel, Service, create_replay_service
from starmart.sources.layers import output_layer, output_path
from starmart.sources.scratch import materialize
from starmart.sources.tables import MODEL_RESPONSES

CALLS_FOLDER = "calls"


def run_study(
    files: DataFrame,
    service: Service,
    out_dir: str | None = None,
    prompt: Prompt = DEFAULT_PROMPT,
    concurrency: int = CONCURRENCY,
) -> DataFrame:
    """Ask ``service`` once about every readable code file, and write the reports from its answers.

    The outcomes are kept in the folder ``calls`` of ``out_dir``. A later run asks only about files that have none
    there, so it finishes a stopped one; it does not repeat failed calls.
    """
    spark = files.sparkSession
    code = code_files(files)
    calls_dir = output_path(spark, out_dir, CALLS_FOLDER)
    unsent = build_requests(code, prompt).join(
        read_responses(spark, calls_dir), "file_id", "left_anti"
    )
    send_requests(unsent, service, calls_dir, concurrency)

    outcomes = read_responses(spark, calls_dir)
    analyses = materialize(parse_analyses(get_latest_responses(outcomes)), "analyses")
    with output_layer(spark, out_dir, REPORT_LAYER).replace() as snapshot:
        sections = write_report_snapshot(files, analyses, snapshot)
    progress = (
        outcomes.groupBy("file_id")
        .agg(F.count("*").alias("calls"))
        .join(analyses, "file_id")
    )
    studied = sections.join(progress, "file_id", "left").fillna(
        {"calls": 0, "status": "unreadable"}
    )
    return studied.select("file_id", "repo_name", "path", "calls", "status", "section")


def code_report_from_calls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tree_dir: str | None = None,
    endpoint: str | None = None,
    model: str | None = None,
    concurrency: int = CONCURRENCY,
) -> DataFrame:
    """Ask the model about every code file, store its answers, write the reports, and return each file's section.

    Without an ``endpoint`` this is a rehearsal, in which each file gets its earliest recorded response again.
    """
    service = (
        Service(HttpModel(endpoint))
        if endpoint
        else create_replay_service(MODEL_RESPONSES.read(spark, data_dir))
    )
    prompt = resolve_prompt(spark, out_dir, model=model)
    return run_study(
        read_source_files(spark, data_dir, tree_dir),
        service,
        out_dir,
        prompt,
        concurrency,
    )
