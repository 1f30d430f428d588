"""Load landing rows as training and holdout examples for supervised models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.rows import union_all
from starmart.plans import assignments as A

# Rows whose id is a multiple of this are scored but not trained on. Splitting by id keeps duplicates in the same set.
HOLD_OUT_EVERY = 5


def read_rows_with_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conformed landing rows of both sources, with current codes and the free-text ``subject``."""
    df = union_all(
        source.conform(
            source.table.read(spark, data_dir).withColumn(
                "subject", F.col(source.subject)
            ),
            ["subject"],
        )
        for source in A.SOURCES
    )
    return df.withColumn(A.CODE, A.current_code())


def load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``read_rows_with_subject`` with a ``held_out`` flag marking the rows reserved for model evaluation."""
    held_out = F.coalesce(F.col(A.ID) % HOLD_OUT_EVERY == 0, F.lit(False))
    return read_rows_with_subject(spark, data_dir).withColumn("held_out", held_out)
