"""Reports on assignment date intervals. Rows with a missing date or an end before their start are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.dimensions import SOURCE
from starmart.operators.intervals import (
    accrue_by_month,
    active_counts,
    merge_periods,
    filter_valid_periods,
)
from starmart.plans import assignments as A
from starmart.plans.star_schema import with_unit_member


def monthly_accrued_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate each assignment's amount evenly by day, and sum the accrued spend per source and month."""
    periods_df = filter_valid_periods(A.fact_rows(spark, data_dir), A.START, A.END)
    return accrue_by_month(
        periods_df, SOURCE, A.START, A.END, A.AMOUNT
    ).withColumnRenamed("row_count", "assignments")


def unit_active_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active assignments per unit, with one row for each date on which the count changes."""
    periods_df = with_unit_member(
        filter_valid_periods(A.fact_rows(spark, data_dir), A.START, A.END)
    )
    return active_counts(periods_df, A.UNIT, A.START, A.END).withColumnRenamed(
        "day", "giorno"
    )


def contractor_engagement_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each contractor's overlapping and adjacent assignments into continuous periods, across all units."""
    fact_df = A.filter_not_null(
        A.fact_rows(spark, data_dir, [A.COLLABORAZIONE]), A.CONTRACTOR
    )
    periods_df = A.title_case_names(filter_valid_periods(fact_df, A.START, A.END))
    return merge_periods(periods_df, A.CONTRACTOR, A.START, A.END, A.AMOUNT).select(
        A.CONTRACTOR,
        "period_start",
        "period_end",
        (F.datediff("period_end", "period_start") + 1).alias("period_days"),
        F.col("row_count").alias("assignments"),
        A.AMOUNT,
    )
