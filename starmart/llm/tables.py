"""Read the corpus tables in a data directory, each stored as ``<name>.parquet``.

==============  =========================================================
``documents``   ``doc_id``, ``text`` and any other columns
``labels``      ``doc_id`` and ``toxic`` (0 or 1), for some documents
``benchmark``   ``item_id`` and ``text`` of each evaluation item
``embeddings``  ``vec_id`` and ``embedding``, an array of floats
``pages``       ``page_id``, ``url`` and ``html``
==============  =========================================================
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.sizing import repartition_small_scan
from starmart.session import apply_defaults


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning it if it has too few files to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    return (
        repartition_small_scan(docs)
        if len(docs.inputFiles()) < spark.sparkContext.defaultParallelism
        else docs
    )
