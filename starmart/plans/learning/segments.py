"""Segment contractors by assignment count, total amount and number of distinct units."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.clustering import assign_clusters
from starmart.plans import assignments as A
from starmart.sources.scratch import materialize


def assign_segments(
    profiles: DataFrame, measures: Sequence[str], segments: int
) -> DataFrame:
    """Add ``segment`` by k-means on the standardised ln(1 + x) of the measures; a constant measure is scaled to 0."""
    log_cols = [F.log1p(measure) for measure in measures]
    stats = profiles.select(
        [F.array(F.avg(value), F.stddev_pop(value)) for value in log_cols]
    ).first()
    scaled = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(log_cols, stats, strict=True)
    ]
    featurized = profiles.withColumn("features", array_to_vector(F.array(*scaled)))
    return assign_clusters(featurized, "segment", segments).drop("features")


def contractor_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Profile contractors by their assignments with a positive amount, and group them into ``segments`` clusters."""
    facts = A.filter_not_null(
        A.fact_rows(spark, data_dir, [A.COLLABORAZIONE]), A.CONTRACTOR
    ).filter(F.col(A.AMOUNT) > 0)
    profiles = (
        A.title_case_names(facts)
        .groupBy(A.CONTRACTOR)
        .agg(*A.spend_aggregates(), F.count_distinct(A.UNIT).alias("units"))
    )
    return assign_segments(
        materialize(profiles, "profiles"), ("assignments", A.AMOUNT, "units"), segments
    )
