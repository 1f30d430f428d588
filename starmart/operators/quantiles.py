"""Exact weighted medians per group, without sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize

# The relative width of a band is about 1 / _BAND_RESOLUTION.
_BAND_RESOLUTION = 64


def weighted_median(
    df: DataFrame, key: str, value: str, weight: str, also: Sequence[str] = ()
) -> DataFrame:
    """Return each group's smallest value at which the cumulative ``weight`` reaches half of the group total.

    Weights must be positive, and null keys form their own group. The result has the key, the value,
    ``total_<weight>``, and ``<measure>_before``: the sum over smaller values of the weight and each measure in ``also``.

    ``df`` is scanned twice. The first pass builds a histogram with a bounded number of logarithmic bands per group.
    The second aggregates by distinct value, only within the band that contains the median.
    """
    measures = [weight, *also]
    sums = [F.sum(measure).alias(measure) for measure in measures]
    total_col = f"total_{weight}"
    before_cols = {measure: f"{measure}_before" for measure in measures}
    band = F.signum(value) * F.floor(F.log1p(F.abs(value)) * _BAND_RESOLUTION)
    banded = df.withColumn("_band", band.cast("int"))

    def sum_preceding(measure: str, order_by: str) -> Column:
        return F.sum(measure).over(Window.partitionBy(key).orderBy(order_by)) - F.col(
            measure
        )

    weight_before = F.col(before_cols[weight])
    contains_median = (weight_before * 2 < F.col(total_col)) & (
        (weight_before + F.col(weight)) * 2 >= F.col(total_col)
    )

    median_bands = (
        banded.groupBy(key, "_band")
        .agg(*sums)
        .withColumn(total_col, F.sum(weight).over(Window.partitionBy(key)))
        .withColumns(
            {
                name: sum_preceding(measure, "_band")
                for measure, name in before_cols.items()
            }
        )
        .filter(contains_median)
        .drop(*measures)
    )
    return (
        lookup_join(
            banded,
            materialize(median_bands, "bands"),
            [key, "_band"],
            "inner",
            match_nulls=True,
        )
        .groupBy(key, value, total_col, *before_cols.values())
        .agg(*sums)
        .withColumns(
            {
                name: F.col(name) + sum_preceding(measure, value)
                for measure, name in before_cols.items()
            }
        )
        .filter(contains_median)
        .drop(*measures)
    )
