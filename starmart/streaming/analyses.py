"""Parse model responses as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.plans.code_study.responses import (
    RESPONSE_ORDER,
    parse_analyses,
    get_latest_responses,
)
from starmart.sources.layers import output_path
from starmart.sources.tables import MODEL_RESPONSES
from starmart.streaming.runner import run_stream
from starmart.streaming.sinks import UpsertTable

ANALYSIS_COLUMNS = """
    file_id bigint, response_id bigint, received_at timestamp, status string, code_explanation string,
    suggested_exercises array<string>, recommended_documentation array<string>
"""


def stream_latest_analysis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert the latest analysis for each file into a table, and return that table.

    The upsert keeps the latest response, so duplicate or stale responses have no effect and the stream can be
    stateless.
    """
    job_dir = output_path(spark, out_dir, "stream_latest_analysis")
    responses_df = MODEL_RESPONSES.read_stream(spark, data_dir, files_per_batch)
    table = UpsertTable(
        spark,
        f"{job_dir}/analyses",
        StructType.fromDDL(ANALYSIS_COLUMNS),
        ["file_id"],
        RESPONSE_ORDER,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(parse_analyses(get_latest_responses(batch_df)), batch_id)

    run_stream(
        responses_df.writeStream.foreachBatch(upsert_batch), job_dir, poll_seconds
    )
    return table.read()
