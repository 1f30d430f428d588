"""Reports on awards from units to contractors. They read just *collaborazione*, the only source with contractors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import TOTAL_TYPE, total
from starmart.operators.intervals import trailing_sums
from starmart.operators.pagerank import bipartite_pagerank
from starmart.operators.quantiles import weighted_median
from starmart.operators.rows import top_per_group
from starmart.plans import assignments as A
from starmart.sources.scratch import materialize


def read_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that have a non-null unit and contractor, with title-cased names."""
    return A.title_case_names(
        A.filter_not_null(
            A.fact_rows(spark, data_dir, [A.COLLABORAZIONE]), A.UNIT, A.CONTRACTOR
        )
    )


def top_contractors_per_unit(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each unit's ``top_n`` contractors by total amount, breaking ties by name."""
    totals_df = (
        read_awards(spark, data_dir)
        .groupBy(A.UNIT, A.CONTRACTOR)
        .agg(*A.spend_aggregates())
    )
    ranked_df = top_per_group(
        totals_df, [A.UNIT], [F.desc(A.AMOUNT), A.CONTRACTOR], top_n
    )
    return ranked_df.select(A.UNIT, "place", A.CONTRACTOR, "assignments", A.AMOUNT)


def unit_contractor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of each unit's spend across contractors, using positive amounts only.

    ``concentration`` is the Herfindahl index. ``contractors_for_half`` is the minimum number of contractors that
    account for at least half of the spend.
    """
    positive_awards_df = read_awards(spark, data_dir).filter(F.col(A.AMOUNT) > 0)
    per_contractor_df = positive_awards_df.groupBy(A.UNIT, A.CONTRACTOR).agg(
        total(A.AMOUNT).alias("paid")
    )
    totals_df = materialize(per_contractor_df.drop(A.CONTRACTOR), "totals")

    unit_total = F.sum("paid").cast("double")
    shares_df = totals_df.groupBy(A.UNIT).agg(
        F.count("*").alias("contractors"),
        total("paid").alias(A.AMOUNT),
        (F.max("paid") / unit_total).alias("top_share"),
        (F.sum(F.pow("paid", 2)) / F.pow(unit_total, 2)).alias("concentration"),
    )

    # Negate the totals to sort descending. Only some of the contractors tied at the weighted median may be needed.
    negated_df = totals_df.selectExpr("*", "-paid AS negated", "1 AS heads")
    medians_df = weighted_median(negated_df, A.UNIT, "negated", "paid", also=["heads"])
    # Ceiling division of the remaining amount by each tied contractor's total, in whole cents so that it is exact.
    num_tied_needed = F.expr(
        "1 + (total_paid - 2 * paid_before - 0.01) DIV (-2 * negated)"
    )
    half_spend_df = medians_df.select(
        A.UNIT, (F.col("heads_before") + num_tied_needed).alias("contractors_for_half")
    )
    return shares_df.join(half_spend_df, A.UNIT)


def repeat_awards_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a unit has made at least two awards to the same contractor in the trailing 365 days."""
    awards_df = A.filter_not_null(
        read_awards(spark, data_dir), A.START
    ).withColumnRenamed(A.START, "giorno")
    daily_df = awards_df.groupBy(A.UNIT, A.CONTRACTOR, "giorno").agg(
        *A.spend_aggregates()
    )
    sum_cols = {"trailing_assignments": "assignments", "trailing_importo": A.AMOUNT}
    return (
        trailing_sums(daily_df, [A.UNIT, A.CONTRACTOR], "giorno", 365, sum_cols)
        .filter("trailing_assignments >= 2")
        .withColumn("trailing_importo", F.col("trailing_importo").cast(TOTAL_TYPE))
        .withColumnRenamed(A.AMOUNT, "day_importo")
        .drop("assignments")
    )


def award_network_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rank units and contractors by PageRank on the award graph, weighting edges by assignment count."""
    edges_df = (
        read_awards(spark, data_dir)
        .groupBy(A.UNIT, A.CONTRACTOR)
        .count()
        .toDF("unit", "contractor", "assignments")
    )
    scores_df = bipartite_pagerank(
        edges_df, ("unit", "contractor"), "assignments", iterations
    )
    return scores_df.toDF("node_kind", "node_name", "assignments", "score")
