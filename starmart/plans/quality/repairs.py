"""Suggested corrections for issues that a load does not reject. They are for the publisher to review, not applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import most_frequent
from starmart.functions.money import total
from starmart.functions.text import is_missing, normalize_for_matching
from starmart.operators.joins import lookup_join
from starmart.plans import assignments as A
from starmart.plans.managers.cleansing import ORIGINAL, cleanse_names
from starmart.plans.reports.spend import aggregate_spend_by_unit
from starmart.sources.scratch import materialize
from starmart.sources.tables import MANAGER_ALIASES


def unit_name_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unit names that differ from a more frequent name only in accents, spacing or punctuation.

    The unit dimension treats these variants as separate members, which splits a unit's spend in every report.
    """
    units_df = materialize(
        aggregate_spend_by_unit(
            A.filter_not_null(A.fact_rows(spark, data_dir), A.UNIT)
        ),
        "units",
    )
    variants_df = units_df.withColumn("wording", normalize_for_matching(A.UNIT))
    canonical_df = variants_df.groupBy("wording").agg(
        most_frequent(A.UNIT, "assignments").alias("suggested_name")
    )
    return (
        lookup_join(variants_df, canonical_df, ["wording"], "inner")
        .filter(F.col(A.UNIT) != F.col("suggested_name"))
        .select(A.UNIT, "suggested_name", "assignments", A.AMOUNT)
    )


def missing_manager_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For assignments with no manager, suggest the most frequent manager for the same unit and start year.

    ``suggested_share`` is that manager's share of the group's assignments that have a manager. The suggestion and share
    are null if the group has no managers or the unit is null. Null start dates are grouped as a separate year.
    """
    fact_df = A.fact_rows(spark, data_dir)
    raw_names_df = A.title_case_names(
        fact_df.groupBy(A.UNIT, F.year(A.START).alias("anno"), A.MANAGER).agg(
            *A.spend_aggregates()
        )
    )
    cleansed_df = cleanse_names(
        raw_names_df.withColumnRenamed(A.MANAGER, ORIGINAL),
        MANAGER_ALIASES.read(spark, data_dir),
    )
    managers_df = cleansed_df.groupBy(A.UNIT, "anno", A.MANAGER).agg(
        *A.spend_rollup_aggregates()
    )

    is_manager_missing = is_missing(A.MANAGER)
    assignment_count = F.col("assignments")
    is_candidate = ~is_manager_missing & F.isnotnull(A.UNIT)
    candidate_row_count = F.when(is_candidate, assignment_count)
    return (
        managers_df.groupBy(A.UNIT, "anno")
        .agg(
            F.sum(F.when(is_manager_missing, assignment_count)).alias("unnamed_rows"),
            total(F.when(is_manager_missing, F.col(A.AMOUNT))).alias("unnamed_importo"),
            most_frequent(
                F.when(is_candidate, F.col(A.MANAGER)), assignment_count
            ).alias("suggested_manager"),
            (F.max(candidate_row_count) / F.sum(candidate_row_count)).alias(
                "suggested_share"
            ),
        )
        .filter("unnamed_rows > 0")
    )
