"""Spend reports by unit, calendar period, classification and act."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import duration_days, quarter_label
from starmart.functions.money import TOTAL_TYPE, total_or_zero
from starmart.operators.dimensions import SOURCE
from starmart.operators.rows import union_all
from starmart.plans import assignments as A
from starmart.plans import star_schema as S


def aggregate_spend_by_unit(df: DataFrame, *keys: str) -> DataFrame:
    """Count and sum conformed rows by unit member and ``keys``, pre-aggregating to avoid title-casing every row."""
    raw_totals_df = df.groupBy(A.UNIT, *keys).agg(*A.spend_aggregates())
    return (
        S.with_unit_member(raw_totals_df)
        .groupBy(A.UNIT, *keys)
        .agg(*A.spend_rollup_aggregates())
    )


def spend_by_unit_and_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the awarded amounts by organisational unit and source."""
    return aggregate_spend_by_unit(A.fact_rows(spark, data_dir), SOURCE)


def unit_spend_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's spend by start year, with growth over the previous calendar year and a running total."""
    fact_df = A.filter_not_null(A.fact_rows(spark, data_dir), A.START).withColumn(
        "anno", F.year(A.START)
    )
    unit_window = Window.partitionBy(A.UNIT).orderBy("anno")
    yearly_df = aggregate_spend_by_unit(fact_df, "anno").withColumns(
        {
            "previous_importo": F.max(A.AMOUNT).over(unit_window.rangeBetween(-1, -1)),
            "running_importo": F.sum(A.AMOUNT).over(unit_window).cast(TOTAL_TYPE),
        }
    )
    previous_amount = F.col("previous_importo")
    growth = F.when(
        previous_amount > 0,
        (F.col(A.AMOUNT) - previous_amount).cast("double") / previous_amount,
    )
    return yearly_df.select(
        A.UNIT,
        "anno",
        A.AMOUNT,
        "previous_importo",
        growth.alias("growth"),
        "running_importo",
    )


def spend_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend by start month, quarter, year and grand total, with an amount column for each source."""
    periods = {
        "anno": F.year(A.START),
        "trimestre": quarter_label(A.START),
        "mese": F.month(A.START),
    }
    daily_df = (
        A.fact_rows(spark, data_dir).groupBy(A.START, SOURCE).agg(*A.spend_aggregates())
    )
    source_totals = {
        f"importo_{source.feed}": total_or_zero(
            F.when(F.col(SOURCE) == source.label, F.col(A.AMOUNT))
        )
        for source in A.SOURCES
    }
    grain = F.get(
        F.lit(["month", "quarter", "year", "all"]), F.bit_count(F.grouping_id())
    )
    return (
        daily_df.withColumns(periods)
        .fillna({period: S.UNKNOWN_DAY[period] for period in periods})
        .rollup(*periods)
        .agg(
            grain.alias("grain"),
            *A.spend_rollup_aggregates(),
            *[expr.alias(name) for name, expr in source_totals.items()],
        )
        .select("grain", *periods, "assignments", *source_totals, A.AMOUNT)
    )


def spend_by_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total spend and the mean, median and 90th percentile duration per classification.

    The percentiles are exact. They are computed from a duration histogram whose size is bounded by the date range.
    """
    fact_df = A.fact_rows(spark, data_dir)
    per_duration_df = fact_df.groupBy(
        A.CODE, duration_days(A.START, A.END).alias("days")
    ).agg(*A.spend_aggregates())
    days = F.col("days")
    frequency = F.when(F.isnotnull("days"), F.col("assignments")).otherwise(0)
    window = Window.partitionBy("known_code")
    histogram_df = (
        S.with_classification_member(per_duration_df, fact_df)
        .groupBy("known_code", "days")
        .agg(*A.spend_rollup_aggregates())
        .withColumns(
            {
                "no_longer": F.sum(frequency).over(window.orderBy("days")),
                "timed": F.sum(frequency).over(window),
            }
        )
    )
    percentiles = [
        F.min(F.when(F.col("no_longer") * 100 >= F.col("timed") * percent, days)).alias(
            name
        )
        for name, percent in (("median_days", 50), ("p90_days", 90))
    ]
    return histogram_df.groupBy(F.col("known_code").alias(A.CODE)).agg(
        *A.spend_rollup_aggregates(),
        F.sum(frequency).alias("with_duration"),
        F.try_divide(F.sum(days * frequency), F.sum(frequency)).alias("mean_days"),
        *percentiles,
    )


def act_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the spend, distinct units, distinct contractors and date range per act number.

    Units and contractors are deduplicated separately, because two distinct counts in one aggregation would shuffle
    every row three times.
    """
    fact_df = A.fact_rows(spark, data_dir)
    per_unit_df = (
        A.title_case_names(fact_df)
        .groupBy(A.ACT, A.UNIT)
        .agg(
            *A.spend_aggregates(),
            F.max(A.AMOUNT).alias("largest"),
            *[
                F.bool_or(F.col(SOURCE) == source.label).alias(source.feed)
                for source in A.SOURCES
            ],
            F.min(A.START).alias(A.START),
            F.max(A.END).alias(A.END),
        )
    )
    contractors_df = (
        A.title_case_names(A.filter_not_null(fact_df, A.CONTRACTOR))
        .select(A.ACT, A.CONTRACTOR)
        .distinct()
    )
    return (
        union_all([per_unit_df, contractors_df])
        .groupBy(A.ACT)
        .agg(
            *A.spend_rollup_aggregates(),
            F.max("largest").alias("largest_importo"),
            sum(F.bool_or(source.feed).cast("int") for source in A.SOURCES).alias(
                "sources"
            ),
            F.count(A.UNIT).alias("units"),
            F.count(A.CONTRACTOR).alias("contractors"),
            F.min(A.START).alias("first_start"),
            F.max(A.END).alias("last_end"),
        )
    )
