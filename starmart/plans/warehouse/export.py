"""Expose the warehouse to analysts through SQL, or as a denormalized table for tools that do not support joins."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.dimensions import SOURCE
from starmart.operators.star import star_join
from starmart.plans import assignments as A
from starmart.plans import star_schema as S
from starmart.plans.warehouse.mart import MART_FACT, mart_table_name
from starmart.plans.warehouse.refresh import Warehouse
from starmart.sources import tables
from starmart.sources.layers import Snapshot, replace_table
from starmart.sources.sql_catalog import register_schema, register_views

EXPORT_TABLE = "incarichi_flat"

EXPORTED_COLUMNS = {
    S.ACTS: (A.ACT, A.ACT_YEAR, A.SUBJECT, A.LEGAL_BASIS),
    S.CLASSIFICATIONS: (A.CODE, A.CODE_DESCRIPTION),
    S.UNITS: (A.UNIT,),
    S.CONTRACTORS: (A.CONTRACTOR, A.VAT_NUMBER, A.TAX_CODE),
    S.MANAGERS: (A.MANAGER,),
    S.START_DAYS: ("giorno", "anno", "trimestre"),
    S.END_DAYS: ("giorno_fine", "anno_fine"),
}

# Of the dimensions that grow with the fact table, join acts last to keep their long subjects out of later shuffles.
_JOIN_ORDER = (
    S.MANAGERS,
    S.UNITS,
    S.CONTRACTORS,
    S.ACTS,
    S.CLASSIFICATIONS,
    S.START_DAYS,
    S.END_DAYS,
)

SPEND_BY_YEAR_AND_CLASSIFICATION = """
    SELECT anno, descrizione_classificazione_incarico, count(*) AS assignments, sum(importo) AS importo
    FROM fact_incarichi
    JOIN dim_tempo_inizio USING (ids_giorno)
    JOIN dim_classificazione_incarico USING (ids_classificazione_incarico)
    GROUP BY anno, descrizione_classificazione_incarico
"""

FINDINGS_BY_MANAGER = f"""
    WITH findings AS (
        SELECT '{A.COLLABORAZIONE.label}' AS source_system, id AS id_incarico, error_code
        FROM et_incarichi_collaborazione
        UNION
        SELECT '{A.CONFERITI.label}', id, error_code FROM et_incarichi_conferiti
    ), flagged AS (
        SELECT source_system, error_code, nominativo_responsabile AS spelling,
            count(*) AS fact_rows, sum(importo) AS importo
        FROM it_fact_incarichi JOIN findings USING (source_system, id_incarico)
        GROUP BY ALL
    )
    SELECT source_system, error_code,
        coalesce(nominativo_responsabile, '{S.MANAGERS.unknown[A.MANAGER]}') AS nominativo_responsabile,
        sum(fact_rows) AS fact_rows, CAST(sum(importo) AS decimal(28,2)) AS importo, count(spelling) AS spellings
    FROM flagged LEFT JOIN mt_mapping_responsabile ON nominativo_responsabile_originale = spelling
    GROUP BY ALL
"""


def flatten_star(mart: Snapshot) -> DataFrame:
    """Denormalize the star schema into one row per fact row, with its dimension attributes."""
    dimensions = {
        dimension: mart.read(mart_table_name(dimension)).select(
            dimension.key, *EXPORTED_COLUMNS[dimension]
        )
        for dimension in _JOIN_ORDER
    }
    attributes = [column for columns in EXPORTED_COLUMNS.values() for column in columns]
    return star_join(mart.read(MART_FACT), dimensions).select(
        A.ID, SOURCE, A.AMOUNT, S.DURATION, *attributes
    )


def star_flat_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mart_dir: str | None = None,
) -> DataFrame:
    """Export the mart as a denormalized table partitioned by start year, loading the mart first if it is missing."""
    flat_df = flatten_star(
        Warehouse.at(spark, out_dir, mart_dir=mart_dir).ensure_mart(data_dir)
    )
    return replace_table(flat_df, out_dir, EXPORT_TABLE, partition_by=["anno"])


def mart_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mart_dir: str | None = None,
    sql: str = SPEND_BY_YEAR_AND_CLASSIFICATION,
) -> DataFrame:
    """Run SQL against the mart, loading it first if it is missing. The default query is a spend report.

    The query can also read the landing tables and, if it exists, the integration layer.
    """
    warehouse = Warehouse.at(spark, out_dir, mart_dir=mart_dir)
    if not warehouse.mart.is_loaded():
        warehouse.resume(A.Landing.read(spark, data_dir))
    _register_layer_views(warehouse, data_dir)
    return spark.sql(sql)


def integration_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    integration_dir: str | None = None,
    mart_dir: str | None = None,
    schema: str | None = None,
    sql: str = FINDINGS_BY_MANAGER,
) -> DataFrame:
    """Run SQL against the integration layer, loading it first if it is missing.

    The default query joins audit findings to the loaded assignments by id and aggregates them by manager. Integration,
    landing and any existing mart tables are available by unqualified name. If ``schema`` is given, the integration
    tables are also registered under that schema in the session catalog.
    """
    warehouse = Warehouse.at(spark, out_dir, integration_dir, mart_dir)
    integration = warehouse.ensure_integration(data_dir)
    if schema:
        register_schema(integration, schema)
    _register_layer_views(warehouse, data_dir)
    return spark.sql(sql)


def _register_layer_views(warehouse: Warehouse, data_dir: str) -> None:
    """Register a temporary view for every existing table in the landing, integration and mart layers."""
    spark = warehouse.mart.spark
    for table in (
        tables.COLLABORAZIONE_LANDING,
        tables.CONFERITI_LANDING,
        tables.MANAGER_ALIASES,
    ):
        if table.exists(spark, data_dir):
            amount_columns = [
                source.columns[A.AMOUNT]
                for source in A.SOURCES
                if source.table is table
            ]
            table.as_stored(spark, data_dir, amount_columns).read(
                spark, data_dir
            ).createOrReplaceTempView(table.name)
    for layer in (warehouse.integration, warehouse.mart):
        if layer.is_loaded():
            register_views(layer.current())
