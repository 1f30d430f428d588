"""Append incoming assignments to a fact table, resolving surrogate keys against static dimensions."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.concurrency import run_concurrently
from starmart.operators.dimensions import UNKNOWN_KEY, Dimension
from starmart.plans import assignments as A
from starmart.plans import star_schema as S
from starmart.plans.landing.changes import filter_upserts
from starmart.plans.warehouse import integration
from starmart.sources.layers import Layer, output_path
from starmart.sources.scratch import cached
from starmart.sources.tables import COLLABORAZIONE_UPDATES
from starmart.streaming.repeats import deduplicate_stream
from starmart.streaming.runner import run_stream
from starmart.streaming.sinks import INITIAL_BATCH_ID, AppendTable, UpsertTable

FACT_COLUMNS = """
    update_id bigint, id_incarico bigint, ids_struttura bigint, ids_classificazione_incarico bigint, ids_giorno int,
    ids_giorno_fine int, ids_soggetto_incaricato bigint, ids_responsabile bigint, ids_atto bigint,
    importo decimal(18,2), durata_giorni int, unmatched array<string>
"""


def resolve_updates(
    updates_df: DataFrame, key_lookups: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Convert staged updates to fact rows; ``unmatched`` lists the dimensions whose key lookup found no match."""
    unmatched_exprs = [
        F.when(F.col(dimension.key) == UNKNOWN_KEY, dimension.name)
        for dimension in sorted(key_lookups, key=lambda dimension: dimension.name)
    ]
    unmatched_col = F.array_compact(F.array(*unmatched_exprs)).alias("unmatched")
    resolved_df = integration.resolve_keys([updates_df], key_lookups)
    return resolved_df.select(
        "update_id", A.ID, *S.FACT_KEYS, A.AMOUNT, S.DURATION, unmatched_col
    )


def _build_key_indexes(
    spark: SparkSession, data_dir: str, job_dir: str
) -> dict[Dimension, UpsertTable]:
    """Return key lookup tables bucketed by natural key, so each micro-batch reads only the buckets it needs."""
    dimension_layer = Layer(spark, f"{job_dir}/dimensions")
    if dimension_layer.is_loaded():
        key_lookups = integration.build_key_lookups(dimension_layer.current())
    else:
        with dimension_layer.replace() as snapshot:
            key_lookups = integration.write_dimensions(
                snapshot, A.Landing.read(spark, data_dir)
            )

    def build_index(dimension: Dimension) -> UpsertTable:
        lookup_df = A.filter_not_null(
            key_lookups[dimension], dimension.natural_key
        ).select(dimension.natural_key, dimension.key)
        table = UpsertTable(
            spark,
            f"{job_dir}/keys/{dimension.name}",
            lookup_df.schema,
            keys=[dimension.natural_key],
        )
        if not table.has_batch(INITIAL_BATCH_ID):
            table.write(lookup_df, INITIAL_BATCH_ID)
        return table

    return dict(
        zip(
            key_lookups,
            run_concurrently(
                spark, *[partial(build_index, dimension) for dimension in key_lookups]
            ),
        )
    )


def stream_fact_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append a fact row for every update that has an amount, and return the fact table.

    The dimensions and the name mapping are built from the landing tables on the first run and reused after that.
    """
    job_dir = output_path(spark, out_dir, "stream_fact_load")
    key_indexes = _build_key_indexes(spark, data_dir, job_dir)
    updates_df = filter_upserts(
        COLLABORAZIONE_UPDATES.read_stream(spark, data_dir, files_per_batch)
    )
    columns = [
        "update_id",
        A.ID,
        A.AMOUNT,
        A.START,
        A.END,
        *(dimension.natural_key for dimension in key_indexes),
    ]
    staged_df = A.title_case_names(
        deduplicate_stream(
            A.COLLABORAZIONE.loadable(updates_df, ["update_id"]).select(columns),
            ["update_id"],
        )
    )
    fact_table = AppendTable(spark, f"{job_dir}/fact", StructType.fromDDL(FACT_COLUMNS))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            key_lookups = {
                dimension: table.read(
                    before=0,
                    matching=integration.get_distinct_natural_keys(batch_df, dimension),
                )
                for dimension, table in key_indexes.items()
            }
            fact_table.write(resolve_updates(batch_df, key_lookups), batch_id)

    run_stream(staged_df.writeStream.foreachBatch(append_batch), job_dir, poll_seconds)
    return fact_table.read()
