"""Measure the attribute values lost to survivorship rules.

A dimension keeps the maximum value of each attribute per member. A fact row with a different source value is
therefore reported in the mart with the surviving value instead of its own.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import total_or_zero
from starmart.operators.dimensions import SOURCE_RANK, Dimension, with_source_rank
from starmart.operators.rows import union_all
from starmart.plans import assignments as A
from starmart.plans import star_schema as S


def count_survivorship_conflicts(
    df: DataFrame, dimension: Dimension, attribute: str
) -> DataFrame:
    """Return a one-row summary of the members and conformed rows whose non-null ``attribute`` is overridden."""
    ranked_df = A.title_case_names(
        with_source_rank(A.filter_not_null(df, dimension.natural_key), dimension)
    )
    per_value_df = ranked_df.groupBy(dimension.natural_key, attribute).agg(
        F.negative(F.min(SOURCE_RANK)).alias("priority"),
        F.count(attribute).alias("fact_rows"),
        total_or_zero(F.when(F.isnotnull(attribute), F.col(A.AMOUNT))).alias(A.AMOUNT),
    )
    precedence = F.struct("priority", attribute)
    member_losses_df = per_value_df.groupBy(dimension.natural_key).agg(
        *[
            (F.sum(measure) - F.max_by(measure, precedence)).alias(measure)
            for measure in ("fact_rows", A.AMOUNT)
        ]
    )
    return member_losses_df.select(
        F.lit(dimension.name).alias("dimension"),
        F.lit(attribute).alias("attribute"),
        F.count("*").alias("members"),
        F.count_if(F.col("fact_rows") > 0).alias("disputed_members"),
        F.zeroifnull(F.sum("fact_rows")).alias("overruled_rows"),
        total_or_zero(A.AMOUNT).alias("overruled_importo"),
    )


def survivorship_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and amount of assignments whose source value is overridden, per dimension attribute."""
    fact_df = A.fact_rows(spark, data_dir)
    return union_all(
        count_survivorship_conflicts(fact_df, dimension, attribute)
        for dimension in (S.ACTS, S.CLASSIFICATIONS, S.CONTRACTORS)
        for attribute in dimension.attributes
    )
