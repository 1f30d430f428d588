"""Staging: conform a source's loadable rows, title-case names, and add row numbers and the load timestamp."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.numbering import number_and_place_rows, number_rows
from starmart.plans import assignments as A
from starmart.plans.star_schema import WIDE_FACT_COLUMNS


def stage_rows(
    df: DataFrame,
    loaded_at: datetime | None = None,
    first_row: int = 1,
    *,
    placed: bool = False
) -> DataFrame:
    """Stage one source's conformed rows without a shuffle. With ``placed``, key lookup does not shuffle them either."""
    add_row_numbers = number_and_place_rows if placed else number_rows
    numbered_df = add_row_numbers(A.title_case_names(df), A.ROW_NUMBER, start=first_row)
    return numbered_df.withColumn(A.LOADED_AT, F.lit(loaded_at or datetime.now(UTC)))


def stage_for_fact(
    source: A.Source,
    landed: DataFrame,
    loaded_at: datetime | None = None,
    first_row: int = 1,
) -> DataFrame:
    """Stage only the fact table's columns. Long text columns are loaded directly from landing into the dimensions."""
    loadable_df = source.loadable(landed)
    fact_columns = [
        column for column in loadable_df.columns if column in WIDE_FACT_COLUMNS
    ]
    return stage_rows(
        loadable_df.select(fact_columns), loaded_at, first_row, placed=True
    )


def stage_collaborazione(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the *collaborazione* rows that have an amount, with title-cased names, row numbers and lineage."""
    return stage_rows(A.fact_rows(spark, data_dir, [A.COLLABORAZIONE]))


def stage_conferiti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the *conferiti* rows that have an amount, with title-cased names, row numbers and lineage."""
    return stage_rows(A.fact_rows(spark, data_dir, [A.CONFERITI]))
