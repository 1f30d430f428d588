"""Cluster the free-text subjects into themes that are more granular than the classification codes.

Subjects with the same theme often share no words, so they are compared using word co-occurrence embeddings (random
indexing). Every word is hashed to a vector, however rare it is, and no vocabulary is collected to the driver.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import evaluate_once
from starmart.functions.text import extract_words
from starmart.operators.clustering import assign_clusters
from starmart.operators.joins import lookup_join
from starmart.operators.rows import top_per_group
from starmart.plans import assignments as A
from starmart.plans.learning.examples import read_rows_with_subject
from starmart.sources.scratch import materialize

NO_THEME = -1
KEYWORDS = 5

# A word's index vector has one +1/-1 component per bit of its hash.
DIMENSIONS = 64

# A word's context vector gets half weight when it occurs in this many token sets, which downweights proper names.
HALF_WEIGHT_TOKEN_SETS = 5

# The second step captures higher-order co-occurrence: words are similar even if only their neighbours share contexts.
SMOOTHING_STEPS = 2

# Administrative and address terms that can appear in any subject, regardless of its theme.
DOMAIN_STOP_WORDS = (
    "affidamento conferimento incarico lotto occasionale prestazione professionale progetto proroga sede via"
).split()


def tokenize_subject(subject_col: str) -> Column:
    """Return a subject's sorted, distinct tokens, excluding Italian and domain stop words and very short words."""
    stop_words = [*StopWordsRemover.loadDefaultStopWords("italian"), *DOMAIN_STOP_WORDS]
    tokens = F.filter(
        extract_words(subject_col),
        lambda word: (F.length(word) > 2) & ~word.isin(stop_words),
    )
    return F.sort_array(F.array_distinct(tokens))


def assign_themes(token_sets: DataFrame, themes: int) -> DataFrame:
    """Cluster a materialized table of ``wording_id``, ``wording`` and ``assignments``; return each id's ``theme``."""

    def add_index_vector(acc: Column, word_hash: Column) -> Column:
        return F.transform(
            acc, lambda value, bit: value + F.getbit(word_hash, bit) * 2 - 1
        )

    embedding = F.aggregate(
        F.transform("wording", lambda word: F.xxhash64(word)),
        _zero_vector(),
        add_index_vector,
    )
    embeddings = token_sets.withColumn("direction", _normalize_vector(embedding))
    for _ in range(SMOOTHING_STEPS):
        embeddings = _smooth_embeddings(embeddings)
    embeddings = embeddings.select(
        "wording_id",
        "assignments",
        array_to_vector(F.col("direction")).alias("features"),
    )
    return assign_clusters(embeddings, "theme", themes, weight="assignments").select(
        "wording_id", "theme"
    )


def _smooth_embeddings(embeddings: DataFrame) -> DataFrame:
    """Average ``direction`` per word into context vectors, then re-embed each token set as their normalized sum."""
    occurrences = embeddings.withColumn("word", F.explode("wording"))
    context_vector = F.transform(
        _sum_vectors("direction"),
        lambda value: value / (F.count("*") + HALF_WEIGHT_TOKEN_SETS),
    )
    contexts = materialize(
        occurrences.groupBy("word").agg(context_vector.alias("company")), "words"
    )
    by_token_set = lookup_join(occurrences, contexts, ["word"], "inner").groupBy(
        "wording_id", "wording", "assignments"
    )
    return materialize(
        by_token_set.agg(_normalize_vector(_sum_vectors("company")).alias("direction")),
        "points",
    )


def _zero_vector() -> Column:
    return F.array_repeat(F.lit(0.0), DIMENSIONS)


def _sum_vectors(vector_col: str) -> Column:
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(vector_col))))


def _normalize_vector(vector: Column) -> Column:
    def l2_normalize(values: Column) -> Column:
        norm = F.sqrt(
            F.aggregate(values, F.lit(1e-18), lambda acc, value: acc + value * value)
        )
        return evaluate_once(
            norm, lambda norm: F.transform(values, lambda value: value / norm)
        )

    return evaluate_once(vector, l2_normalize)


def extract_theme_keywords(with_themes: DataFrame) -> DataFrame:
    """Return each theme's most frequent words as comma-separated ``keywords``."""
    occurrences = with_themes.select(
        "theme", "assignments", F.explode("wording").alias("word")
    )
    counts = occurrences.groupBy("theme", "word").agg(
        F.sum("assignments").alias("uses")
    )
    top_words = top_per_group(counts, ["theme"], [F.desc("uses"), "word"], KEYWORDS)
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("theme").agg(
        F.array_join(sorted_words, ", ").alias("keywords")
    )


def subject_themes(spark: SparkSession, data_dir: str, themes: int = 30) -> DataFrame:
    """Aggregate spend per theme, with its keywords, main classification code and that code's share of assignments.

    Only subjects with no tokens left after filtering get theme -1.
    """
    subjects = (
        A.filter_not_null(read_rows_with_subject(spark, data_dir), A.AMOUNT)
        .groupBy("subject", A.CODE)
        .agg(*A.spend_aggregates())
    )
    groups = subjects.groupBy(tokenize_subject("subject").alias("wording"), A.CODE).agg(
        *A.spend_rollup_aggregates()
    )
    token_set_id = F.unhex(F.sha2(F.array_join("wording", " "), 256))
    groups = materialize(groups.withColumn("wording_id", token_set_id), "subjects")

    token_sets = (
        groups.filter(F.size("wording") > 0)
        .groupBy("wording_id", "wording")
        .agg(*A.spend_rollup_aggregates())
    )
    theme_lookup = materialize(
        assign_themes(materialize(token_sets, "wordings"), themes), "themes"
    )
    with_themes = lookup_join(groups, theme_lookup, ["wording_id"]).fillna(
        NO_THEME, ["theme"]
    )

    per_code = with_themes.groupBy("theme", A.CODE).agg(*A.spend_rollup_aggregates())
    spend = per_code.groupBy("theme").agg(
        *A.spend_rollup_aggregates(),
        F.max(F.struct("assignments", A.CODE))[A.CODE].alias("main_code"),
        (F.max("assignments") / F.sum("assignments")).alias("main_code_share"),
    )
    return extract_theme_keywords(with_themes).join(spend, "theme", "right")
