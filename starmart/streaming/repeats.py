"""Deduplicate streams with at-least-once delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of salt values, which caps how many tasks process the duplicates of one key.
SLICES = 256

_SLICE = "_slice"


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit the first row for each key, no matter how late or how often duplicates arrive. State holds only keys.

    Streaming deduplication has no map-side combine, so all duplicates of a hot key would go to one task. To avoid
    this skew, rows are first deduplicated by salted key, leaving at most one row per key and salt for the final pass.
    """
    salted_df = stream_df.withColumn(_SLICE, F.spark_partition_id() % SLICES)
    return (
        salted_df.dropDuplicates([*keys, _SLICE])
        .drop(_SLICE)
        .dropDuplicates(list(keys))
    )
