"""Standalone jobs for the seven dimensions. Each reads only the landing columns it needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, month_name, quarter_label, weekday_name
from starmart.operators.dimensions import (
    GENERATED_SOURCE,
    SOURCE,
    Dimension,
    build_dimension,
    distinct_member_versions,
    with_unknown_member,
)
from starmart.plans import assignments as A
from starmart.plans import star_schema as S
from starmart.plans.managers.cleansing import load_cleansed_spellings

# Italian month and weekday names. Weekdays start on Monday.
MONTHS = "gennaio febbraio marzo aprile maggio giugno luglio agosto settembre ottobre novembre dicembre".split()
WEEKDAYS = "lunedì martedì mercoledì giovedì venerdì sabato domenica".split()


def build_calendar(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a date dimension from the distinct start or end dates in ``df``. Gaps between dates are not filled."""
    date_col = S.CALENDARS[dimension]
    dates_df = A.filter_not_null(df, date_col).select(date_col).distinct()
    dimension_df = dates_df.select(
        date_key(date_col),
        date_col,
        F.month(date_col),
        F.year(date_col),
        month_name(date_col, MONTHS),
        quarter_label(date_col),
        weekday_name(date_col, WEEKDAYS),
        F.lit(GENERATED_SOURCE),
    ).toDF(dimension.key, dimension.natural_key, *dimension.attributes, SOURCE)
    return with_unknown_member(dimension_df, dimension)


def select_member_rows(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Select a dimension's natural key, attributes and source from conformed rows, with title-cased names.

    Units and classifications have many rows per member, so it is cheaper to deduplicate them first.
    """
    if dimension in (S.UNITS, S.CLASSIFICATIONS):
        df = distinct_member_versions(df, dimension)
    return A.title_case_names(
        df.select(dimension.natural_key, *dimension.attributes, SOURCE)
    )


def _build_dimension_from_landing(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    sources = [source for source in A.SOURCES if source.label in dimension.sources]
    return build_dimension(
        select_member_rows(A.fact_rows(spark, data_dir, sources), dimension), dimension
    )


def dim_act(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the authorising act dimension: one member per act number, regardless of year."""
    return _build_dimension_from_landing(spark, data_dir, S.ACTS)


def dim_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classification dimension from the unmodified *collaborazione* landing codes."""
    return _build_dimension_from_landing(spark, data_dir, S.CLASSIFICATIONS)


def dim_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the organisational unit dimension: one member per title-cased name in either source."""
    return _build_dimension_from_landing(spark, data_dir, S.UNITS)


def dim_contractor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contractor dimension: one member per title-cased legal name, with the max of each tax identifier."""
    return _build_dimension_from_landing(spark, data_dir, S.CONTRACTORS)


def dim_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manager dimension: one member per cleansed name, with surrogate keys assigned in name order."""
    return build_dimension(load_cleansed_spellings(spark, data_dir), S.MANAGERS)


def dim_start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for assignment start dates."""
    return build_calendar(A.fact_rows(spark, data_dir), S.START_DAYS)


def dim_end_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for assignment end dates."""
    return build_calendar(A.fact_rows(spark, data_dir), S.END_DAYS)
