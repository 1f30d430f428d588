"""Streaming jobs that incrementally ingest new files from the input tables.

By default, a job processes all available input, at most ``files_per_batch`` files per micro-batch, and stops. With
``poll_seconds`` it keeps running instead. Rerunning with the same ``out_dir`` resumes from the checkpoint.
"""

from starmart.streaming.analyses import stream_latest_analysis
from starmart.streaming.facts import stream_fact_load
from starmart.streaming.totals import stream_unit_totals
from starmart.streaming.updates import stream_audit, stream_update_activity

__all__ = [
    "stream_audit",
    "stream_fact_load",
    "stream_latest_analysis",
    "stream_unit_totals",
    "stream_update_activity",
]
