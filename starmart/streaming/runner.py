"""Run a streaming query from its checkpoint."""

from pyspark.sql.streaming import DataStreamWriter


def run_stream(
    writer: DataStreamWriter, job_dir: str, poll_seconds: int | None = None
) -> None:
    """Process all available input since the last checkpoint under ``job_dir``, then stop.

    With ``poll_seconds``, the query polls for new input at that interval until it is stopped. Restarting after a
    clean shutdown or a crash resumes from the checkpoint.
    """
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer.option("checkpointLocation", f"{job_dir}/checkpoint").trigger(
        **trigger
    ).start().awaitTermination()
