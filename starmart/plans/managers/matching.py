"""Entity resolution for manager names: train a classifier on the alias rules and score the pairs they do not cover.

Unlike the edit-distance suggestions, this also handles partial names, such as a surname alone, an initial or an added
middle name.
"""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import extract_words
from starmart.operators.graphs import resolve_pointer_chains
from starmart.operators.joins import lookup_join
from starmart.operators.numbering import number_rows
from starmart.operators.rows import union_all
from starmart.operators.similarity import match_within_blocks, find_all_fuzzy_matches
from starmart.plans import assignments as A
from starmart.plans.managers.aliases import get_effective_rules
from starmart.plans.managers.cleansing import load_cleansed_spellings
from starmart.sources.scratch import materialize
from starmart.sources.tables import MANAGER_ALIASES

# Odds ratio that the best candidate must exceed against every other person for a name to be unambiguous.
CLEAR_LEAD = 3


def generate_candidate_pairs(names: DataFrame) -> DataFrame:
    """Pair every ``name`` with the higher-ranked names of which it could be a variant.

    Candidates are names within two edits, its abbreviations or expansions, and the top-ranked ordering of the same
    words. Each name has only a few abbreviations, and as blocking keys they must match another name in full. The pair
    count therefore grows with the number of names and near-duplicates, however many people share a surname.
    """
    tokenized = names.select(
        "rank", F.sort_array(extract_words("name")).alias("bag")
    ).filter(F.size("bag") > 0)
    blocking_keys = tokenized.select("rank", F.array_join("bag", " ").alias("block"))
    abbreviations = tokenized.select(
        F.col("rank").alias("longer"),
        F.explode(_generate_abbreviations(F.col("bag"))).alias("block"),
    )
    partial_matches = lookup_join(
        abbreviations, blocking_keys, ["block"], "inner"
    ).select(
        F.greatest("rank", "longer").alias("rank"),
        F.least("rank", "longer").alias("partner"),
    )
    fuzzy_matches = find_all_fuzzy_matches(names.withColumnRenamed("name", "text"))
    return _join_names(
        union_all([partial_matches, match_within_blocks(blocking_keys), fuzzy_matches]),
        names,
    )


def generate_shared_word_pairs(names: DataFrame) -> DataFrame:
    """For each word in a name, pair the name with the top-ranked name containing it. Most pairs are non-matches."""
    return _join_names(
        match_within_blocks(
            names.select("rank", F.explode(extract_words("name")).alias("block"))
        ),
        names,
    )


def _generate_abbreviations(words: Column) -> Column:
    """Return each word alone, and the name with one word dropped or with one or all but one reduced to initials."""

    def generate_variants(word: Column, position: Column) -> Column:
        def abbreviate(predicate: Callable[[Column], Column]) -> Column:
            return F.transform(
                words,
                lambda token, i: F.when(
                    predicate(i), F.left(token, F.lit(1))
                ).otherwise(token),
            )

        others = F.filter(words, lambda _, i: i != position)
        variants = F.array(
            F.array(word),
            others,
            abbreviate(lambda i: i == position),
            abbreviate(lambda i: i != position),
        )
        return F.transform(
            variants, lambda variant: F.array_join(F.sort_array(variant), " ")
        )

    return F.array_distinct(F.flatten(F.transform(words, generate_variants)))


def _join_names(pairs: DataFrame, names: DataFrame) -> DataFrame:
    candidates = names.toDF("partner", "candidate", "candidate_rows")
    deduped = materialize(pairs.filter("rank != partner").distinct(), "pairs")
    joined = lookup_join(deduped, candidates, ["partner"], "inner").transform(
        lookup_join, names, ["rank"], "inner"
    )
    return joined.select("name", "candidate", "name_rows", "candidate_rows")


def with_features(pairs: DataFrame) -> DataFrame:
    """Add a ``features`` vector of character- and word-level similarity between ``name`` and ``candidate``."""
    tokenized = pairs.withColumns(
        {
            "ours": F.array_sort(extract_words("name")),
            "theirs": F.array_sort(extract_words("candidate")),
        }
    )

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def normalized_distance(left: Column, right: Column) -> Column:
        return safe_divide(
            F.levenshtein(left, right), F.greatest(F.length(left), F.length(right))
        )

    def max_word_distance(left_col: str, right_col: str) -> Column:
        def word_distance(word: Column, other: Column) -> Column:
            is_initial = (word == F.left(other, F.lit(1))) | (
                other == F.left(word, F.lit(1))
            )
            return F.when(is_initial, 0.0).otherwise(normalized_distance(word, other))

        min_distances = F.transform(
            left_col,
            lambda word: F.array_min(
                F.transform(right_col, lambda other: word_distance(word, other))
            ),
        )
        return F.coalesce(F.array_max(min_distances), F.lit(1.0))

    with_distances = tokenized.withColumns(
        {
            "our_gap": max_word_distance("ours", "theirs"),
            "their_gap": max_word_distance("theirs", "ours"),
        }
    )
    overlap_length = F.length(F.array_join(F.array_intersect("ours", "theirs"), " "))
    features = F.array(
        normalized_distance(F.col("name"), F.col("candidate")),
        normalized_distance(F.array_join("ours", " "), F.array_join("theirs", " ")),
        F.least("our_gap", "their_gap"),
        F.greatest("our_gap", "their_gap"),
        safe_divide(overlap_length, F.least(F.length("name"), F.length("candidate"))),
        (F.levenshtein("name", "candidate", 2) >= 0).cast("double"),
        (F.size("ours") != F.size("theirs")).cast("double"),
    )
    return with_distances.select(
        *pairs.columns, array_to_vector(features).alias("features")
    )


def build_training_pairs(
    names: DataFrame, candidates: DataFrame, rules: DataFrame
) -> DataFrame:
    """Label alias rules as positives (1) and non-matching candidate and shared-word pairs as negatives (0).

    The rules are the ground truth: each name in them resolves to the person at the end of its alias chain. A candidate
    for such a name is a negative if it resolves to a different person, or if it is not in the rules but is more
    frequent than all of that person's known names combined. A candidate outside the rules that contains every word of
    the person's name is left unlabelled, however frequent: it may be that name reordered or with an unknown title.
    """
    chains = resolve_pointer_chains(rules).filter("NOT in_cycle")
    people = chains.selectExpr(
        "explode(array(start, end)) AS name", "end AS person"
    ).distinct()
    people = materialize(people.join(names.drop("rank"), "name"), "people")
    person_counts = people.groupBy("person").agg(
        F.sum("name_rows").alias("person_rows")
    )
    is_missing_word = (
        F.size(F.array_except(extract_words("person"), extract_words("candidate"))) > 0
    )
    is_inferred_negative = (
        F.col("candidate_rows") > F.col("person_rows")
    ) & is_missing_word
    negatives = (
        candidates.union(generate_shared_word_pairs(names))
        .distinct()
        .join(people.drop("name_rows").join(person_counts, "person"), "name")
        .transform(
            lookup_join,
            people.selectExpr("name AS candidate", "person AS other_person"),
            ["candidate"],
        )
        .filter(
            F.coalesce(F.col("person") != F.col("other_person"), is_inferred_negative)
        )
        .selectExpr("name", "candidate", "0D AS label")
    )
    positives = rules.filter("start != target").selectExpr(
        "start AS name", "target AS candidate", "1D AS label"
    )
    return positives.union(negatives)


def fit_matcher(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression to labelled pairs; return None unless both classes are present."""
    examples = materialize(with_features(examples), "examples")
    if examples.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4).fit(examples)


def score_pairs(pairs: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add the ``match_probability`` that both names refer to the same person; null if ``model`` is None."""
    if model is None:
        return pairs.withColumn("match_probability", F.lit(None).cast("double"))
    scored = model.transform(with_features(pairs))
    return scored.select(
        *pairs.columns,
        vector_to_array(F.col("probability"))[1].alias("match_probability")
    )


def load_matching_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all lower-cased names from the cleansed data and alias rules, their candidate pairs, and the rules."""
    rules = get_effective_rules(MANAGER_ALIASES.read(spark, data_dir))
    fact_names = load_cleansed_spellings(spark, data_dir).select(
        F.lower(A.MANAGER).alias("name"), "fact_rows"
    )
    rule_names = rules.selectExpr(
        "explode(array(start, target)) AS name", "0 AS fact_rows"
    )
    names = (
        union_all([fact_names, rule_names])
        .filter("name != ''")
        .groupBy("name")
        .agg(F.sum("fact_rows").alias("name_rows"))
    )
    ranked = number_rows(names, "rank", order_by=[F.desc("name_rows"), "name"])
    return ranked, generate_candidate_pairs(ranked), rules


def with_match_decisions(scored: DataFrame) -> DataFrame:
    """Flag each name's best candidate as ``same_person``, unless the name matches several people (``ambiguous``).

    Candidates with the same words are treated as the same person.
    """
    probability = F.col("match_probability")
    matches = scored.withColumn(
        "person", F.sort_array(extract_words("candidate"))
    ).filter(probability >= 0.5)
    sort_key = F.struct(probability, "candidate_rows", "candidate", "person")
    best_matches = matches.groupBy("name").agg(F.max(sort_key).alias("best"))
    best_probability = F.col("best.match_probability")
    is_within_margin = CLEAR_LEAD * probability * (
        1 - best_probability
    ) >= best_probability * (1 - probability)
    is_competing_match = is_within_margin & (F.col("person") != F.col("best.person"))
    decisions = (
        lookup_join(matches, best_matches, ["name"], "inner")
        .groupBy("name", F.col("best.candidate").alias("likeliest"))
        .agg(F.bool_or(is_competing_match).alias("ambiguous"))
    )
    same_person = (
        (F.col("candidate") == F.col("likeliest")) & ~F.col("ambiguous")
    ).alias("same_person")
    with_decisions = lookup_join(scored, materialize(decisions, "verdicts"), ["name"])
    return with_decisions.select(*scored.columns, same_person, "ambiguous").fillna(
        False
    )


def manager_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each manager name that has no alias rule against more frequent names, and pick the best match."""
    names, candidates, rules = load_matching_inputs(spark, data_dir)
    unmapped_pairs = candidates.filter("name_rows > 0").join(
        rules.selectExpr("start AS name"), "name", "left_anti"
    )
    scored = score_pairs(
        unmapped_pairs, fit_matcher(build_training_pairs(names, candidates, rules))
    )
    return with_match_decisions(materialize(scored, "scored"))
