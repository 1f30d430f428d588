"""Forecast how many assignments each unit will start in each month."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import literal_array
from starmart.plans import assignments as A
from starmart.plans.reports.spend import aggregate_spend_by_unit
from starmart.sources.scratch import materialize

# The weight of a year relative to the year after it.
YEARLY_DECAY = 0.6

# Number of recent years used to fit the overall trend.
TREND_YEARS = 5


def forecast_year(
    monthly: DataFrame, year: int, trend_years: int = TREND_YEARS
) -> DataFrame:
    """Forecast the twelve months of ``year`` for each unit from its earlier ``assignments`` per ``month_start``.

    Most units have too few assignments to fit their own trend or seasonality, so both are pooled across all units and
    the forecast is allocated by each unit's recency-weighted share. Seasonality and shares use the full history; the
    trend is a linear fit over the latest ``trend_years``, or flat if fewer than three of them have rows.
    """
    age = F.lit(year) - F.year("month_start")
    history = monthly.filter(age > 0).withColumn(
        "weight", F.col("assignments") * F.pow(YEARLY_DECAY, age)
    )
    # Safe to collect: at most twelve rows per trend year, plus twelve for all earlier years combined.
    overall = (
        history.groupBy(
            F.least(age, F.lit(trend_years + 1)).alias("age"),
            F.month("month_start").alias("month"),
        )
        .agg(F.sum("assignments").alias("assignments"), F.sum("weight").alias("weight"))
        .collect()
    )
    yearly_totals = np.zeros(trend_years + 2)
    seasonality = np.zeros(12)
    for row in overall:
        yearly_totals[row.age] += row.assignments
        seasonality[row.month - 1] += row.weight
    forecast_total = _forecast_next_total(np.trim_zeros(yearly_totals[1:-1], "b"))
    rates = (
        seasonality * forecast_total / seasonality.sum() ** 2
        if forecast_total
        else np.zeros(12)
    )

    weights = history.groupBy(A.UNIT).agg(F.sum("weight").alias("weight"))
    return weights.select(
        "*",
        F.posexplode(literal_array(rates.tolist(), "double")).alias("index", "rate"),
    ).select(
        A.UNIT,
        F.make_date(F.lit(year), F.col("index") + 1, F.lit(1)).alias("month_start"),
        (F.col("weight") * F.col("rate")).alias("forecast"),
    )


def _forecast_next_total(yearly_totals: np.ndarray) -> float:
    """Linearly extrapolate yearly totals (latest first) by one year; with under three years, return the latest."""
    if len(yearly_totals) < 3:
        return float(yearly_totals[:1].sum())
    _, intercept = np.polyfit(np.arange(1, len(yearly_totals) + 1), yearly_totals, 1)
    return max(float(intercept), 0.0)


def unit_awards_forecast(
    spark: SparkSession, data_dir: str, year: int = 2024, trend_years: int = TREND_YEARS
) -> DataFrame:
    """Forecast each unit's monthly assignment starts in ``year`` from earlier rows only, and join the actuals."""
    facts = A.filter_not_null(A.fact_rows(spark, data_dir), A.UNIT, A.START).withColumn(
        "month_start", F.trunc(A.START, "month")
    )
    monthly = materialize(
        aggregate_spend_by_unit(facts, "month_start").drop(A.AMOUNT), "monthly"
    )
    with_actuals = forecast_year(monthly, year, trend_years).join(
        monthly, [A.UNIT, "month_start"], "left"
    )
    return with_actuals.fillna(0, ["assignments"]).select(
        A.UNIT, "month_start", "assignments", "forecast"
    )
