"""Streaming jobs that audit and monitor the change log.

An update may be redelivered arbitrarily late, so these streams set no watermark. For deduplication, they keep only the
IDs of processed updates in Spark's state store, not their payloads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import total_or_zero
from starmart.operators.audit import audit
from starmart.plans import assignments as A
from starmart.plans.landing.changes import is_delete, filter_upserts
from starmart.sources.layers import output_path
from starmart.sources.tables import COLLABORAZIONE_UPDATES
from starmart.streaming.repeats import deduplicate_stream
from starmart.streaming.runner import run_stream
from starmart.streaming.sinks import UpsertTable

LATE_AFTER_SECONDS = 3600


def stream_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Audit incoming upserts, append each rule violation to an error table, and return that table."""
    base_path = output_path(spark, out_dir, "stream_audit")
    upserts_df = filter_upserts(
        COLLABORAZIONE_UPDATES.read_stream(spark, data_dir, files_per_batch)
    )
    violations_df = audit(upserts_df, A.COLLABORAZIONE.audit_rules()).select(
        "update_id", "id", "changed_at", "error_code"
    )
    errors_df = deduplicate_stream(violations_df, ["update_id", "error_code"])
    run_stream(
        errors_df.writeStream.format("parquet").option("path", f"{base_path}/errors"),
        base_path,
        poll_seconds,
    )
    return spark.read.schema(errors_df.schema).parquet(f"{base_path}/errors")


def aggregate_hourly_activity(updates_df: DataFrame) -> DataFrame:
    """Deduplicate updates and aggregate their counts, amounts and arrival delays by UTC event-time hour."""
    delay_seconds = (
        F.unix_micros("received_at") - F.unix_micros("changed_at")
    ) / 1_000_000
    events_df = updates_df.select(
        "update_id",
        F.timestamp_seconds(F.floor(F.unix_seconds("changed_at") / 3600) * 3600).alias(
            "hour_start"
        ),
        is_delete().alias("is_delete"),
        F.when(~is_delete(), F.col("importo")).alias("importo"),
        delay_seconds.alias("delay"),
    )
    deduplicated_df = deduplicate_stream(events_df, ["update_id"])
    return deduplicated_df.groupBy("hour_start").agg(
        F.count_if(~F.col("is_delete")).alias("upserts"),
        F.count_if("is_delete").alias("deletes"),
        total_or_zero("importo").alias("importo"),
        F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("late_updates"),
        F.floor(F.max("delay")).alias("max_delay_seconds"),
    )


def stream_update_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of hourly change log activity, upserting an hour whenever a late update for it arrives."""
    base_path = output_path(spark, out_dir, "stream_update_activity")
    hourly_df = aggregate_hourly_activity(
        COLLABORAZIONE_UPDATES.read_stream(spark, data_dir, files_per_batch)
    )
    table = UpsertTable(
        spark, f"{base_path}/hours", hourly_df.schema, keys=["hour_start"]
    )
    run_stream(
        hourly_df.writeStream.outputMode("update").foreachBatch(table.write),
        base_path,
        poll_seconds,
    )
    return table.read()
