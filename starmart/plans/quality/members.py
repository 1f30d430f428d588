"""Checks for data lost or merged when building the dimensions.

Amount reconciliation passes even if every lookup resolves to the unknown member, so these jobs cover that gap.
They read the landing tables and do not require a loaded warehouse.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.money import total, total_or_zero
from starmart.functions.text import is_missing
from starmart.operators.dimensions import SOURCE
from starmart.operators.rows import union_all
from starmart.plans import assignments as A
from starmart.plans import star_schema as S
from starmart.plans.managers.cleansing import load_cleansed_spellings


def orphan_classification_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assignment classification codes missing from the dimension, with their row counts and total amounts."""
    fact_df = A.fact_rows(spark, data_dir)
    per_code_df = (
        A.filter_not_null(fact_df, A.CODE)
        .groupBy(SOURCE, A.CODE)
        .agg(*A.spend_aggregates())
    )
    orphans_df = S.with_classification_member(per_code_df, fact_df).filter(
        F.isnull("known_code")
    )
    return (
        orphans_df.groupBy(SOURCE, A.CODE)
        .agg(*A.spend_rollup_aggregates())
        .withColumnRenamed("assignments", "fact_rows")
    )


def unknown_member_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and amount of assignments that resolve to the unknown member, per source and dimension."""
    fact_df = A.fact_rows(spark, data_dir)
    unknown_flags = {
        **{
            dimension.name: F.isnull(dimension.natural_key)
            for dimension in (S.ACTS, S.UNITS, S.CONTRACTORS)
        },
        **{
            dimension.name: F.isnull(date_col)
            for dimension, date_col in S.CALENDARS.items()
        },
        S.MANAGERS.name: is_missing(F.trim(A.MANAGER)),
    }
    grouped_df = (
        fact_df.withColumns(unknown_flags)
        .groupBy(SOURCE, A.CODE, *unknown_flags)
        .agg(*A.spend_aggregates())
    )
    flagged_df = S.with_classification_member(grouped_df, fact_df).withColumn(
        S.CLASSIFICATIONS.name, F.isnull("known_code")
    )

    is_unknown = F.col("unknown")
    dimension_names = [dimension.name for dimension in S.DIMENSIONS]
    return (
        flagged_df.unpivot(
            [SOURCE, "assignments", A.AMOUNT], dimension_names, "dimension", "unknown"
        )
        .groupBy(SOURCE, "dimension")
        .agg(
            F.sum("assignments").alias("fact_rows"),
            F.sum(F.when(is_unknown, F.col("assignments")).otherwise(0)).alias(
                "unknown_rows"
            ),
            total_or_zero(F.when(is_unknown, F.col(A.AMOUNT))).alias("unknown_importo"),
        )
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dimension members unique to each source and those in both, where source priority applies."""
    feeds = [source.feed for source in A.SOURCES]
    source_flags = {source.feed: F.col(SOURCE) == source.label for source in A.SOURCES}

    def aggregate_flags(flagged_df: DataFrame, key: str) -> DataFrame:
        return flagged_df.groupBy(key).agg(
            *[F.bool_or(feed).alias(feed) for feed in feeds]
        )

    def get_key_sources(key: str) -> DataFrame:
        return aggregate_flags(A.filter_not_null(fact_df, key), key)

    fact_df = A.fact_rows(spark, data_dir).withColumns(source_flags)
    members = {
        S.ACTS: get_key_sources(A.ACT),
        S.CLASSIFICATIONS: get_key_sources(A.CODE),
        S.UNITS: aggregate_flags(A.title_case_names(get_key_sources(A.UNIT)), A.UNIT),
        S.MANAGERS: aggregate_flags(
            load_cleansed_spellings(spark, data_dir).withColumns(source_flags),
            A.MANAGER,
        ),
    }
    in_collaborazione, in_conferiti = map(F.col, feeds)
    counts = [
        F.count_if(~in_conferiti).alias("only_collaborazione"),
        F.count_if(~in_collaborazione).alias("only_conferiti"),
        F.count_if(in_collaborazione & in_conferiti).alias("in_both"),
    ]
    return union_all(
        df.select(F.lit(dimension.name).alias("dimension"), *counts)
        for dimension, df in members.items()
    )


def act_year_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the act numbers used in multiple years, which the dimension merges, and flag the surviving year."""
    act_years_df = (
        A.filter_not_null(A.fact_rows(spark, data_dir), A.ACT)
        .groupBy(A.ACT, A.ACT_YEAR)
        .agg(
            F.count("*").alias("fact_rows"),
            total(A.AMOUNT).alias(A.AMOUNT),
            F.bool_or(F.col(SOURCE) == S.ACTS.sources[0]).alias("has_priority"),
        )
    )
    # After aggregation, each window partition has one row per year, regardless of the act's assignment count.
    act_window = Window.partitionBy(A.ACT)
    surviving_year = F.max(F.struct("has_priority", A.ACT_YEAR)).over(act_window)[
        A.ACT_YEAR
    ]
    is_surviving_year = surviving_year.eqNullSafe(F.col(A.ACT_YEAR))
    flagged_df = act_years_df.withColumns(
        {"kept": is_surviving_year, "years": F.count(A.ACT_YEAR).over(act_window)}
    )
    return (
        A.filter_not_null(flagged_df, A.ACT_YEAR)
        .filter("years > 1")
        .drop("has_priority", "years")
    )
