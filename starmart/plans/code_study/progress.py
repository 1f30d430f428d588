"""Study progress per repository: analysis coverage, pending files and recommended reading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import strip_white_space
from starmart.operators.rows import top_per_group
from starmart.operators.sizing import repartition_small_scan
from starmart.plans.code_study import responses as R
from starmart.plans.code_study.corpus import (
    DEFAULT_FILE_FILTER,
    corpus_scan,
    filter_readable,
)
from starmart.plans.code_study.prompts import (
    READING,
    build_requests,
    resolve_prompt,
    write_requests,
)
from starmart.sources.layers import output_layer
from starmart.sources.tables import MODEL_RESPONSES, SOURCE_FILES

PENDING_LAYER = "code_report_pending"
PENDING_TABLE = "pending_files"


def find_pending_files(code_files: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the readable code files that have no response, or whose latest response failed, with the ``reason``."""
    attempts = responses.groupBy("file_id").agg(
        F.count_distinct("response_id").alias("attempts")
    )
    latest = R.parse_response_bodies(R.get_latest_responses(responses))
    latest = latest.select(
        "file_id", F.struct("received_at", "status", "error").alias("latest")
    )
    history = latest.join(attempts, "file_id")
    return (
        filter_readable(code_files)
        .join(history, "file_id", "left")
        .select(
            "file_id",
            "repo_name",
            "path",
            F.when(F.isnull("latest"), "never_sent")
            .otherwise(F.col("latest.status"))
            .alias("reason"),
            F.zeroifnull("attempts").alias("attempts"),
            F.col("latest.received_at").alias("last_received_at"),
            F.col("latest.error").alias("last_error"),
        )
        .filter(F.isnotnull("reason"))
    )


def code_report_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tree_dir: str | None = None,
    responses_dir: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Return the pending files and write requests for only those files, overwriting the previous pending requests.

    The requests use the prompt saved for the study in ``out_dir``.
    """
    code_files = corpus_scan(spark, data_dir, tree_dir)
    responses = MODEL_RESPONSES.read(spark, responses_dir or data_dir)
    prompt = resolve_prompt(spark, out_dir, model=model)
    with output_layer(spark, out_dir, PENDING_LAYER).replace() as snapshot:
        pending = snapshot.write(
            PENDING_TABLE, find_pending_files(code_files, responses)
        )
        write_requests(
            build_requests(code_files.join(pending, "file_id", "left_semi"), prompt),
            snapshot,
        )
    return pending


def repository_analysis_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's code files by analysis outcome, with total calls and token usage."""
    calls = (
        R.parse_analyses(repartition_small_scan(MODEL_RESPONSES.read(spark, data_dir)))
        .drop(*R.ANSWER_FIELDS)
        .distinct()
    )
    file_stats = calls.groupBy("file_id").agg(
        F.count("*").alias("calls"),
        F.sum("tokens").alias("tokens"),
        F.max_by("status", F.struct(*R.RESPONSE_ORDER)).alias("status"),
    )
    status = F.col("status")
    outcome = (
        F.when(~DEFAULT_FILE_FILTER.keeps(F.col("path")), None)
        .when(F.isnotnull("read_error"), "unreadable")
        .when(F.isnull(status), "unanswered")
        .when(status.isin(*R.STRUCTURED_STATUSES), "structured")
        .when(status.isin(*R.UNSTRUCTURED_STATUSES), "unstructured")
        .when(status.isin(*R.FAILED_STATUSES), "failed")
    )
    outcomes = ("unreadable", "unanswered", "structured", "unstructured", "failed")
    return (
        SOURCE_FILES.read(spark, data_dir)
        .join(file_stats, "file_id", "left")
        .withColumn("outcome", outcome)
        .groupBy("repo_name")
        .agg(
            F.count("*").alias("files"),
            F.count("outcome").alias("code_files"),
            *[F.count_if(F.col("outcome") == name).alias(name) for name in outcomes],
            F.sum("calls").alias("calls"),
            F.sum("tokens").alias("tokens"),
        )
        .fillna(0)
    )


def recommended_reading_ranking(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return each repository's top ``places`` documentation recommendations, ranked by file count."""
    analyses = R.parse_analyses(
        R.get_latest_responses(MODEL_RESPONSES.read(spark, data_dir))
    )
    titles = F.array_distinct(
        F.transform(READING, lambda item: F.lower(strip_white_space(item)))
    )
    recommendations = analyses.select(
        "file_id", F.explode(titles).alias("reading")
    ).filter("reading != ''")
    recommendation_counts = (
        filter_readable(corpus_scan(spark, data_dir))
        .join(recommendations, "file_id")
        .groupBy("repo_name", "reading")
        .agg(F.count("*").alias("files"))
    )
    ranked = top_per_group(
        recommendation_counts, ["repo_name"], [F.desc("files"), "reading"], places
    )
    return ranked.select("repo_name", "place", "reading", "files")
