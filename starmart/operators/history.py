"""Convert a change log into versions with validity periods (SCD Type 2)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.scratch import materialize


def build_version_history(
    log: DataFrame, key: str, time_col: str, tiebreak_col: str, is_version: Column
) -> DataFrame:
    """Return the log entries matching ``is_version``, with ``version_no`` and ``valid_to`` added.

    Each key's entries are ordered by ``time_col``, then ``tiebreak_col``. A version is closed by the next entry,
    whether or not that entry is itself a version.

    A hot key is never sent to a single task, even if all its entries share a timestamp. The log is range-partitioned
    evenly, and a window over one summary row per key and partition provides the number of earlier versions and the
    start time of the next partition.
    """
    ordered = log.orderBy(key, time_col, tiebreak_col)
    partitioned = materialize(
        ordered.withColumns(
            {"_slice": F.spark_partition_id(), "_is_version": is_version}
        ),
        "log",
    )

    summary_window = Window.partitionBy(key).orderBy("_slice")
    partition_summaries = (
        partitioned.groupBy(key, "_slice")
        .agg(
            F.count_if("_is_version").alias("_versions"),
            F.min(time_col).alias("_first"),
        )
        .select(
            key,
            "_slice",
            (F.sum("_versions").over(summary_window) - F.col("_versions")).alias(
                "_earlier"
            ),
            F.lead("_first").over(summary_window).alias("_next_slice"),
        )
    )

    local_window = Window.partitionBy(key, "_slice").orderBy(time_col, tiebreak_col)
    return (
        partitioned.join(partition_summaries, [key, "_slice"])
        .withColumns(
            {
                "version_no": (
                    F.col("_earlier") + F.count_if("_is_version").over(local_window)
                ).cast("int"),
                "valid_to": F.coalesce(
                    F.lead(time_col).over(local_window), "_next_slice"
                ),
            }
        )
        .filter("_is_version")
        .select(*log.columns, "version_no", "valid_to")
    )
