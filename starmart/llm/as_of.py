"""A skew-resistant as-of join that never requires all rows for a key to be in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import fingerprint, literal_array
from starmart.operators.rows import union_all
from starmart.sources.scratch import materialize


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    event_id: str,
    tie_breaker: str,
) -> DataFrame:
    """Add to each row the bigint ``event_id`` of the latest event with the same key and a strictly earlier time.

    Ties on time are resolved by the highest ``tie_breaker``. A null key or time never matches.

    Rows and events are unioned and range-partitioned, which splits a hot key across partitions by time. Each partition
    is forward-filled independently, seeded with the last event from the preceding partitions. Only one event per
    partition is collected to the driver.
    """
    valid_events = events.filter(F.isnotnull(key) & F.isnotnull(time_col))
    valid_events = valid_events.select(
        key, time_col, F.col(event_id).alias("_event"), F.col(tie_breaker).alias("_tie")
    )
    # The last sort column lets rows with otherwise identical sort keys be split across partitions.
    sort_cols = [key, time_col, F.isnotnull("_event"), "_tie", "_origin"]
    timeline = (
        union_all([df, valid_events])
        .withColumn("_origin", F.spark_partition_id())
        .orderBy(*sort_cols)
    )
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    timeline = materialize(timeline.withColumns(position_cols), "timeline")

    event = F.struct("_place", "_event", fingerprint(key).alias("key"))
    last_event = F.max(F.when(F.isnotnull("_event"), event))
    last_event_by_partition = dict(timeline.groupBy("_range").agg(last_event).collect())
    seed_events = [None]
    for partition_id in range(max(last_event_by_partition, default=0)):
        last = last_event_by_partition.get(partition_id)
        seed_events.append(last.asDict(recursive=True) if last else seed_events[-1])

    event_type = timeline.select(event).schema[0].dataType.simpleString()
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = F.coalesce(
        last_event.over(running_window),
        F.get(literal_array(seed_events, event_type), F.col("_range")),
    )
    forward_filled = timeline.withColumn("_latest", latest).filter(F.isnull("_event"))
    matched_event_id = F.when(
        F.col("_latest.key") == fingerprint(key), F.col("_latest._event")
    )
    return forward_filled.select(*df.columns, matched_event_id.alias(event_id))
