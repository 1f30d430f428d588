"""Approximate reports that use mergeable, bounded-size sketches to avoid a sort or an exact distinct count."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import to_amount
from starmart.plans import assignments as A
from starmart.plans.reports.awards import read_awards
from starmart.plans.star_schema import with_unit_member
from starmart.sources.layers import replace_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The KLL sketch is exact for up to this many values. Beyond that, its rank error is about 0.1%.
QUANTILE_SKETCH_SIZE = 2048

# 2**13 registers give a standard error of about 1.1% in at most 8 KB.
REACH_PRECISION = 13
REACH_TABLE = "contractor_reach_sketches"


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's approximate p50, p90 and p99 amounts, with its exact count, minimum and maximum.

    The sketch stores integer cents, so every estimate is an amount present in the data.
    """
    cents = (F.col(A.AMOUNT) * 100).cast("bigint")
    summary_df = (
        with_unit_member(A.fact_rows(spark, data_dir))
        .groupBy(A.UNIT)
        .agg(
            F.count("*").alias("assignments"),
            F.min(A.AMOUNT).alias("min_importo"),
            F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
            F.max(A.AMOUNT).alias("max_importo"),
        )
        .withColumn(
            "cents",
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(list(QUANTILES.values()))),
        )
    )
    quantiles = [
        to_amount(F.get("cents", index) * Decimal("0.01")).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return summary_df.select(
        A.UNIT, "assignments", "min_importo", *quantiles, "max_importo"
    )


def build_reach_sketches(awards_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the contractors for each unit and start year."""
    # Hash the names first because the sketch would ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(A.CONTRACTOR), REACH_PRECISION)
    by_unit_and_year = A.filter_not_null(awards_df, A.START).groupBy(
        A.UNIT, F.year(A.START).alias("anno")
    )
    return by_unit_and_year.agg(
        F.count("*").alias("assignments"), sketch.alias("sketch")
    )


def roll_up_reach_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge ``build_reach_sketches`` output to estimate distinct contractors by unit-year, unit, year and overall."""
    grain = F.get(
        F.lit(["unit_year", "unit", "year", "all"]), F.grouping_id().cast("int")
    )
    merged_df = sketches_df.cube(A.UNIT, "anno").agg(
        grain.alias("grain"),
        F.sum("assignments").alias("assignments"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("contractors"),
    )
    return merged_df.select("grain", A.UNIT, "anno", "assignments", "contractors")


def approx_contractor_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write contractor sketches per unit and year, then roll them up to estimate distinct counts at every grain."""
    return roll_up_reach_sketches(
        replace_table(
            build_reach_sketches(read_awards(spark, data_dir)), out_dir, REACH_TABLE
        )
    )
