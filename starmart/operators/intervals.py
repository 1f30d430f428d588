"""Sweep-line operations on date intervals.

Each period produces two events, one on its start date and one on the day after its end date. Events are aggregated by
key and day before any window function runs. Periods are never exploded into daily rows, and each window partition is
bounded by the number of calendar days regardless of how many rows the key has.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import total


def filter_valid_periods(df: DataFrame, start: str, end: str) -> DataFrame:
    """Keep rows with non-null dates and ``start <= end``, as required by the sweep-line functions below."""
    return df.filter(F.col(start) <= F.col(end))


def _explode_boundaries(periods: DataFrame, start: str, end: str) -> DataFrame:
    """Emit two events per period with ``day`` and ``sign``: +1 on the start date, -1 on the day after the end date."""
    return periods.selectExpr(
        "*", f"stack(2, `{start}`, 1, date_add(`{end}`, 1), -1) AS (day, sign)"
    )


def active_counts(periods: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Return each ``day`` on which a key's number of ``active`` periods changes, with the change as ``delta``."""
    deltas = (
        _explode_boundaries(periods, start, end)
        .groupBy(key, "day")
        .agg(F.sum("sign").alias("delta"))
    )
    active_count = F.sum("delta").over(Window.partitionBy(key).orderBy("day"))
    return deltas.filter("delta != 0").select(
        key, "day", active_count.alias("active"), "delta"
    )


def merge_periods(
    periods: DataFrame, key: str, start: str, end: str, amount: str
) -> DataFrame:
    """Merge overlapping and adjacent periods for each key.

    Returns ``period_start``, ``period_end``, the number of periods merged as ``row_count`` and their total amount.
    """
    is_start = F.col("sign") > 0
    daily_events = (
        _explode_boundaries(periods, start, end)
        .groupBy(key, "day")
        .agg(
            F.sum("sign").alias("delta"),
            F.count_if(is_start).alias("opened"),
            F.sum(F.when(is_start, F.col(amount))).alias(amount),
        )
    )
    window = Window.partitionBy(key).orderBy("day")
    islands = daily_events.withColumn(
        "begins_run", F.sum("delta").over(window) == F.col("delta")
    ).withColumn("run", F.count_if("begins_run").over(window))
    merged = islands.groupBy(key, "run").agg(
        F.min("day").alias("period_start"),
        F.date_sub(F.max("day"), 1).alias("period_end"),
        F.sum("opened").alias("row_count"),
        total(amount).alias(amount),
    )
    return merged.drop("run")


def accrue_by_month(
    periods: DataFrame, key: str, start: str, end: str, amount: str
) -> DataFrame:
    """Prorate each amount over the days in its period, then sum by key and calendar month.

    Returns ``month_start``, the number of periods overlapping the month as ``row_count``, and ``accrued``. Daily rates
    are decimals, so adding and later subtracting a rate leaves no rounding error in subsequent months. Their integer
    and fractional parts are summed separately because no single decimal type has enough precision for both.
    """
    daily_rate = F.col(amount).cast("decimal(26,10)") / (
        F.datediff(end, start) + 1
    ).cast("decimal(7,0)")
    rates = periods.select(
        key, start, end, daily_rate.cast("decimal(35,18)").alias("rate")
    )
    part_types = {"whole": "decimal(35,0)", "fraction": "decimal(35,18)"}
    rates = rates.withColumns(
        {"whole": F.floor("rate"), "fraction": F.col("rate") - F.floor("rate")}
    )
    grouped_events = _explode_boundaries(rates, start, end).groupBy(key, "day", "sign")
    rate_sums = [
        F.sum(part).cast(dtype).alias(part) for part, dtype in part_types.items()
    ]
    events = grouped_events.agg(F.count("*").alias("periods"), *rate_sums)

    is_start = F.col("sign") > 0
    month = F.trunc(
        F.when(is_start, F.col("day")).otherwise(F.date_sub("day", 1)), "month"
    )
    rate_deltas = {
        part: F.when(is_start, F.col(part)).otherwise(-F.col(part))
        for part in part_types
    }
    days_before = F.datediff("day", month).cast("decimal(2,0)")
    monthly_deltas = events.groupBy(key, month.alias("month")).agg(
        F.sum(F.when(is_start, F.col("periods")).otherwise(0)).alias("opened"),
        F.sum(F.col("periods") * F.col("sign")).alias("period_change"),
        *[F.sum(delta).alias(f"{part}_change") for part, delta in rate_deltas.items()],
        # Over-accrual from applying every rate change as of the first day of the month.
        *[
            F.sum(delta * days_before).alias(f"{part}_excess")
            for part, delta in rate_deltas.items()
        ],
    )

    window = Window.partitionBy(key).orderBy("month")
    last_fill_month = F.coalesce(
        F.add_months(F.lead("month").over(window), -1), "month"
    )
    running_totals = monthly_deltas.withColumns(
        {
            "still_open": F.sum("period_change").over(window),
            **{
                part: F.sum(f"{part}_change").over(window).cast(dtype)
                for part, dtype in part_types.items()
            },
            "last_alike": last_fill_month,
        }
    ).withColumn(
        "month_start",
        F.explode(F.sequence("month", "last_alike", F.expr("INTERVAL 1 MONTH"))),
    )

    has_events = F.col("month_start") == F.col("month")
    closed_count = F.when(
        has_events, F.col("opened") - F.col("period_change")
    ).otherwise(0)
    days_in_month = F.dayofmonth(F.last_day("month_start")).cast("decimal(2,0)")
    integer_part, fractional_part = (
        (
            F.col(part) * days_in_month
            - F.when(has_events, F.col(f"{part}_excess")).otherwise(0)
        )
        for part in part_types
    )
    # Carry into the integer part before casting to double to preserve precision when the two parts nearly cancel.
    carry = F.round(fractional_part).cast("decimal(22,0)")
    accrued = (integer_part + carry).cast("double") + (fractional_part - carry).cast(
        "double"
    )
    return running_totals.select(
        key,
        "month_start",
        (F.col("still_open") + closed_count).alias("row_count"),
        accrued.alias("accrued"),
    ).filter("row_count > 0")


def trailing_sums(
    daily: DataFrame,
    keys: Sequence[str],
    day_col: str,
    days: int,
    sums: Mapping[str, str],
) -> DataFrame:
    """Add a rolling sum over the last ``days`` days for each ``output column: measure`` entry in ``sums``.

    ``daily`` must have one row per key and day. Each sum is the difference of two running totals, which Spark computes
    incrementally; a sliding window frame would be recomputed for every row.
    """
    window = Window.partitionBy(*keys).orderBy(F.unix_date(day_col))
    expired_window = window.rangeBetween(Window.unboundedPreceding, -days)
    return daily.withColumns(
        {
            name: F.sum(measure).over(window)
            - F.coalesce(F.sum(measure).over(expired_window), F.lit(0))
            for name, measure in sums.items()
        }
    )
