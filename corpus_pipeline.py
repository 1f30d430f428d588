"""Build training sequences from raw documents: drop toxic, near-duplicate and contaminated rows, then pack the rest.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but the last
filter ``docs`` and preserve its schema, regardless of column names. Null and empty texts pass every filter and are
packed as an end-of-text token, null ids get no special handling, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import find_contamination
from starmart.llm.queries import train_toxicity_model, build_training_pieces
from starmart.llm.tables import read_documents, read_table
from starmart.llm.text_dedup import drop_near_duplicates
from starmart.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring below 0.5 on a model trained on the ``sf_dir`` labels. Duplicates get the same result."""
    return _apply_filter_stage(
        docs, train_toxicity_model(spark, sf_dir).score, F.col("predicted") == 0
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with the ``sf_dir`` benchmark. Duplicates get the same result."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _apply_filter_stage(
        docs,
        lambda texts: find_contamination(texts, benchmark, window=10),
        ~F.col("contaminated"),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece with its token ids and position."""
    return build_training_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _apply_filter_stage(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on columns added by ``annotate``, nesting the input columns in a struct to avoid name collisions."""
    return (
        annotate(docs.select("text", F.struct("*").alias("doc")))
        .filter(condition)
        .select("doc.*")
    )
