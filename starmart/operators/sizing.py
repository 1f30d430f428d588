"""Size-based heuristics for broadcasting, partitioning and bucketing. Sizes are Spark estimates and trigger no job."""

import math

from pyspark.sql import DataFrame

from starmart.session import shuffle_partitions

# A scan with less than this per core may have too few row groups to keep every core busy.
_BYTES_PER_SPLIT = 32 << 20

# Below this stored size, launching another task takes longer than processing the data.
_BYTES_PER_TASK = 256 << 10

# Every task writes one file per bucket, so a bucket needs a higher minimum size than a task.
_BYTES_PER_BUCKET = 2 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``df.explain("cost")``. For a stored table it is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Tell whether the size of ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimate_num_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions, or fewer if ``df`` is too small to need that many."""
    return max(
        min(
            shuffle_partitions(df.sparkSession),
            estimate_size_bytes(df) // _BYTES_PER_TASK,
        ),
        1,
    )


def estimate_num_buckets(df: DataFrame) -> int:
    """Return the bucket count for writing ``df``: one per shuffle partition, or fewer if it is small."""
    return max(
        min(
            shuffle_partitions(df.sparkSession),
            estimate_size_bytes(df) // _BYTES_PER_BUCKET,
        ),
        1,
    )


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a small scan across the cores before expensive per-row work. Large scans are split on read."""
    size = estimate_size_bytes(scan)
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if not _BYTES_PER_TASK < size < cores * _BYTES_PER_SPLIT:
        return scan
    return scan.repartition(min(cores, math.ceil(size / _BYTES_PER_TASK)))
