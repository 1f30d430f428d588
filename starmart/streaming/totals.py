"""Incrementally maintain spend per unit as assignments are updated, deleted or moved between units."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import TOTAL_TYPE
from starmart.operators.rows import latest_per_key, union_all
from starmart.plans import assignments as A
from starmart.plans.landing.changes import LOG_ORDER, is_delete
from starmart.plans.reports.spend import aggregate_spend_by_unit
from starmart.plans.star_schema import with_unit_member
from starmart.sources.layers import output_path
from starmart.sources.scratch import cached
from starmart.sources.tables import COLLABORAZIONE_UPDATES
from starmart.streaming.runner import run_stream
from starmart.streaming.sinks import INITIAL_BATCH_ID, UpsertTable


@dataclass(frozen=True)
class UnitTotalsAggregator:
    """Maintains totals per unit by applying the net deltas of each micro-batch.

    All three tables are bucketed by key, so a batch reads only the buckets containing its IDs and units.

    Attributes:
        landed: Landing table contributions per ID and unit, materialized once to allow lookups by ID.
        applied: The latest update applied to each ID, with the unit and amount that it contributes.
        totals: The current totals. A unit with no remaining rows is retained with zero assignments.
    """

    landed: UpsertTable
    applied: UpsertTable
    totals: UpsertTable

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch from ``extract_contributions``. Only earlier commits are read, so replays are idempotent."""
        with (
            cached(latest_per_key(batch_df, [A.ID], LOG_ORDER)) as incoming_df,
            cached(self._winners(incoming_df, batch_id)) as updates_df,
            cached(self._net_changes(updates_df)) as deltas_df,
        ):
            previous_df = self.totals.read(before=batch_id, matching=deltas_df)
            self.totals.write(
                deltas_df.unionByName(previous_df)
                .groupBy(A.UNIT)
                .agg(*A.spend_rollup_aggregates()),
                batch_id,
            )
            self.applied.write(updates_df, batch_id)

    def _winners(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Drop stale and already applied updates, and attach each ID's last applied update, if any, as ``old``."""
        applied_df = self.applied.read(before=batch_id, matching=incoming_df).select(
            A.ID, F.struct("*").alias("old")
        )
        is_newer = F.struct(*LOG_ORDER) > F.struct(
            *[f"old.{column}" for column in LOG_ORDER]
        )
        return incoming_df.join(applied_df, A.ID, "left").filter(
            F.isnull("old") | is_newer
        )

    def _net_changes(self, updates_df: DataFrame) -> DataFrame:
        """Compute net deltas per unit: add each update and retract the previous update or landing rows it replaces."""
        landing_df = self.landed.read(
            before=0, matching=updates_df.filter(F.isnull("old"))
        )
        retractions_df = landing_df.select(
            A.UNIT,
            *[F.negative(column).alias(column) for column in ("assignments", A.AMOUNT)],
        )
        deltas_df = union_all(
            [
                _to_signed_deltas(updates_df, 1),
                _to_signed_deltas(updates_df.select("old.*"), -1),
                retractions_df,
            ]
        )
        return (
            with_unit_member(deltas_df)
            .groupBy(A.UNIT)
            .agg(*A.spend_rollup_aggregates())
        )

    def current(self) -> DataFrame:
        """Return the current totals for units with at least one assignment."""
        return self.totals.read().filter("assignments > 0")


def _to_signed_deltas(df: DataFrame, sign: int) -> DataFrame:
    amount = (F.col(A.AMOUNT) * sign).cast(TOTAL_TYPE)
    return A.filter_not_null(df, A.AMOUNT).select(
        A.UNIT, F.lit(sign).alias("assignments"), amount.alias(A.AMOUNT)
    )


def extract_contributions(updates_df: DataFrame) -> DataFrame:
    """Select the ID, log ordering columns, unit and amount (null for deletes) of updates with a non-null ID."""
    conformed_df = A.filter_not_null(
        A.COLLABORAZIONE.conform(updates_df, keep=["op", *LOG_ORDER]), A.ID
    )
    return conformed_df.select(
        A.ID, *LOG_ORDER, A.UNIT, F.when(~is_delete(), F.col(A.AMOUNT)).alias(A.AMOUNT)
    )


def stream_unit_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Bootstrap from the *collaborazione* landing table, apply the change log stream, and return spend per unit."""
    base_path = output_path(spark, out_dir, "stream_unit_totals")
    landing_df = A.fact_rows(spark, data_dir, [A.COLLABORAZIONE]).select(
        A.ID, A.UNIT, A.AMOUNT
    )
    stream_df = extract_contributions(
        COLLABORAZIONE_UPDATES.read_stream(spark, data_dir, files_per_batch)
    )
    initial_totals_df = aggregate_spend_by_unit(landing_df)
    per_id_df = (
        A.filter_not_null(landing_df, A.ID)
        .groupBy(A.ID, A.UNIT)
        .agg(*A.spend_aggregates())
    )
    aggregator = UnitTotalsAggregator(
        landed=UpsertTable(
            spark, f"{base_path}/landed", per_id_df.schema, keys=[A.ID, A.UNIT]
        ),
        applied=UpsertTable(
            spark, f"{base_path}/applied", stream_df.schema, keys=[A.ID]
        ),
        totals=UpsertTable(
            spark, f"{base_path}/totals", initial_totals_df.schema, keys=[A.UNIT]
        ),
    )
    if not aggregator.totals.has_batch(INITIAL_BATCH_ID):
        aggregator.landed.write(per_id_df, INITIAL_BATCH_ID)
        aggregator.totals.write(initial_totals_df, INITIAL_BATCH_ID)
    run_stream(
        stream_df.writeStream.foreachBatch(aggregator.apply), base_path, poll_seconds
    )
    return aggregator.current()
