"""Anomaly reports for rows that pass the audit but need review."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import duration_days
from starmart.functions.money import TOTAL_TYPE
from starmart.operators.dimensions import SOURCE
from starmart.operators.joins import lookup_join
from starmart.operators.quantiles import weighted_median
from starmart.plans import assignments as A
from starmart.plans.star_schema import DURATION
from starmart.sources.scratch import materialize

# Italian time units used in declared durations, mapped to their length in days.
DAYS_PER_TIME_UNIT = {
    "giorno": 1,
    "giorni": 1,
    "gg": 1,
    "mese": 30,
    "mesi": 30,
    "anno": 365,
    "anni": 365,
}


def cross_source_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assignments published in both sources, which are double-counted in the fact table.

    Rows match on act, unit, dates and amount. Counting in one aggregation avoids a many-to-many join of duplicates.
    """
    match_keys = (A.ACT, A.UNIT, A.START, A.END, A.AMOUNT)
    source_counts = {
        f"rows_{source.feed}": F.count_if(F.col(SOURCE) == source.label)
        for source in A.SOURCES
    }
    duplicate_count = F.least(*source_counts)
    return (
        A.title_case_names(A.filter_not_null(A.fact_rows(spark, data_dir), *match_keys))
        .groupBy(*match_keys)
        .agg(*[count.alias(name) for name, count in source_counts.items()])
        .filter(duplicate_count > 0)
        .withColumn(
            "double_counted", (F.col(A.AMOUNT) * duplicate_count).cast(TOTAL_TYPE)
        )
    )


def amount_outliers(spark: SparkSession, data_dir: str, factor: int = 20) -> DataFrame:
    """Flag amounts above ``factor`` times the exact median positive amount of their classification."""
    fact_df = (
        A.fact_rows(spark, data_dir)
        .filter(F.col(A.AMOUNT) > 0)
        .withColumn(A.CODE, A.current_code())
    )
    amounts_df = fact_df.select(
        A.CODE, F.col(A.AMOUNT).alias("median_importo"), F.lit(1).alias("weight")
    )
    medians_df = weighted_median(amounts_df, A.CODE, "median_importo", "weight").select(
        A.CODE, "median_importo"
    )
    return (
        lookup_join(
            fact_df,
            materialize(medians_df, "medians"),
            [A.CODE],
            "inner",
            match_nulls=True,
        )
        .filter(F.col(A.AMOUNT) > F.col("median_importo") * factor)
        .select(SOURCE, A.ID, A.CODE, A.AMOUNT, "median_importo")
    )


def parse_duration_days(column: str) -> Column:
    """Parse a duration such as ``6 mesi`` into days; return null unless it is just a number and one time unit."""
    normalized = F.lower(F.trim(column))
    quantity, time_unit = (
        F.regexp_extract(normalized, r"\A([0-9]{1,6}) *([a-z]+)\z", group)
        for group in (1, 2)
    )
    days_per_unit = F.map_from_arrays(
        F.lit(list(DAYS_PER_TIME_UNIT)), F.lit(list(DAYS_PER_TIME_UNIT.values()))
    )
    return quantity.try_cast("int") * F.try_element_at(days_per_unit, time_unit)


def declared_duration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each *conferiti* row's free-text duration with the duration computed from its start and end dates."""
    conferiti_df = A.CONFERITI.loadable(
        A.CONFERITI.table.read(spark, data_dir), keep=["durata_incarico"]
    )
    return conferiti_df.select(
        F.col(A.ID).alias("id"),
        "durata_incarico",
        parse_duration_days("durata_incarico").alias("declared_days"),
        duration_days(A.START, A.END).alias(DURATION),
    ).withColumn("difference_days", F.col("declared_days") - F.col(DURATION))
