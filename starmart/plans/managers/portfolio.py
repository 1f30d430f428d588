"""Summarise the assignments awarded by each manager."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import has_text, title_case
from starmart.operators.joins import lookup_join
from starmart.plans import assignments as A
from starmart.plans.managers.cleansing import ORIGINAL, cleanse_names
from starmart.plans.star_schema import MANAGERS
from starmart.sources.scratch import materialize
from starmart.sources.tables import MANAGER_ALIASES


def manager_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate assignments by cleansed manager name, merging all spellings. Totals reconcile with the fact table."""
    facts = A.fact_rows(spark, data_dir).withColumnRenamed(A.MANAGER, "landed_name")
    names = facts.filter(has_text("landed_name")).select("landed_name").distinct()
    originals = names.withColumn(ORIGINAL, title_case("landed_name"))
    mapping = materialize(
        cleanse_names(originals, MANAGER_ALIASES.read(spark, data_dir)), "managers"
    )

    portfolios = (
        A.title_case_names(facts)
        .transform(
            lookup_join, mapping.select("landed_name", A.MANAGER), ["landed_name"]
        )
        .groupBy(A.MANAGER)
        .agg(
            *A.spend_aggregates(),
            F.count_distinct(A.UNIT).alias("units"),
            F.count_distinct(A.CONTRACTOR).alias("contractors"),
            F.min(A.START).alias("first_start"),
            F.max(A.START).alias("last_start"),
        )
    )
    spelling_counts = mapping.groupBy(A.MANAGER).agg(
        F.count_distinct(ORIGINAL).alias("spellings")
    )
    return (
        portfolios.join(spelling_counts, A.MANAGER, "left")
        .fillna({A.MANAGER: MANAGERS.unknown[A.MANAGER], "spellings": 0})
        .select(
            A.MANAGER,
            "assignments",
            A.AMOUNT,
            "spellings",
            "units",
            "contractors",
            "first_start",
            "last_start",
        )
    )
