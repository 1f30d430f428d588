"""Score document toxicity with a learned lexicon that tolerates misspellings and distinguishes quotation from use."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import unique_column_name
from starmart.llm.kernels.abuse import (
    FEATURES,
    FINDINGS_SCHEMA,
    AbuseScorer,
    tokenize_texts,
)
from starmart.llm.kernels.arrays import owners, sorted_distinct, struct_array
from starmart.llm.kernels.fuzzy_lexicon import NO_TERM, FuzzyLexicon
from starmart.llm.kernels.words import WHITE_SPACE, hash_shingles, split_words
from starmart.llm.tasks import map_blocks, map_texts
from starmart.operators.rows import filter_without_pushdown, top_per_group
from starmart.sources.scratch import materialize, scratch_scope

# Longer alphanumeric tokens are not natural-language words.
MAX_TERM_LENGTH = 40

# Minimum log-likelihood ratio of a word's association with toxic documents for it to become a lexicon term.
SIGNIFICANCE = 6.0

# Fraction of a term's weight given to a misspelling when no benign word resembles the term.
MISSPELLING_CONFIDENCE = 0.8

# Prior for the intercept and the coefficients of the log-transformed features. Training is regularized towards it.
PRIOR_COEFFICIENTS = np.array([-4.0, 1.0, 3.0, 2.0, 0.5])
PRIOR_STRENGTH = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon ``terms``, the scorer (``meter``) that matches them, and a logistic regression over its features."""

    terms: list[str]
    meter: AbuseScorer
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        seed_terms: Sequence[str] = (),
        max_edits: int = 2,
        max_examples: int = 50_000,
        max_terms: int = 5_000,
        max_look_alikes: int = 200_000,
    ) -> "ToxicityModel":
        """Train on a hash-based sample of up to ``max_examples`` documents whose ``toxic`` label is 0 or 1.

        The lexicon contains ``seed_terms`` (single words) and words significantly associated with toxic documents.
        Fuzzy matches of a term that occur in clean documents are allowlisted. Exact duplicates and most near-duplicates
        count as one example, and a document with several labels is toxic if any label is 1. With no examples, the
        model uses the seed terms and the prior coefficients.

        A term tolerates one edit for every four characters, up to ``max_edits``. A symbol inside a word is one edit.

        The model is broadcast, so it is limited to the ``max_terms`` strongest learned terms and ``max_look_alikes``
        allowlisted words. If the allowlist would be larger, the terms with the most benign matches are restricted to
        exact matching, so a word from a clean example is never treated as a misspelling.
        """
        with scratch_scope(docs.sparkSession):
            examples = materialize(
                _sample_examples(docs, labels, max_examples), "examples"
            )
            return cls._learn(
                examples, seed_terms, max_edits, max_terms, max_look_alikes
            )

    @classmethod
    def _learn(
        cls,
        examples: DataFrame,
        seed_terms: Sequence[str],
        max_edits: int,
        max_terms: int,
        max_look_alikes: int,
    ) -> "ToxicityModel":
        schema = "word string, is_run boolean, toxic bigint, clean bigint"
        per_block = map_blocks(examples, partial(_word_counts, max_edits), schema)
        counts = per_block.groupBy("word", "is_run").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
        counts = materialize(counts, "words")

        seeds = list(dict.fromkeys(term.lower() for term in seed_terms))
        candidates = _candidate_terms(counts.filter("NOT is_run"))
        learned_terms = (
            candidates.filter(~F.col("word").isin(seeds)).limit(max_terms).toArrow()
        )

        def get_weights(name: str) -> np.ndarray:
            return np.append(np.ones(len(seeds)), learned_terms[name].to_numpy())

        terms = seeds + learned_terms["word"].to_pylist()
        lexicon = FuzzyLexicon(terms, max_edits)
        scorer = AbuseScorer(
            lexicon,
            get_weights("weight"),
            *_analyze_fuzzy_matches(counts, lexicon, max_look_alikes),
        )
        # Compute each example's features with leave-one-out weights, as if it had been excluded from training.
        loo_scorers = [
            replace(scorer, weights=get_weights(name))
            for name in ("without_clean", "without_toxic")
        ]
        features = [
            _collect_feature_matrix(
                examples.filter(F.col("toxic") == label), loo_scorer
            )
            for label, loo_scorer in enumerate(loo_scorers)
        ]
        return cls(
            [term for term, weight in zip(terms, scorer.weights) if weight],
            scorer,
            _fit_logistic_regression(*features),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5), ``abuse`` and ``mentions``.

        ``abuse`` and ``mentions`` are features behind the score. Scoring uses only the full ``text`` and needs no
        shuffle. All rows and other columns are preserved. A null or empty text scores like any text without terms.
        """
        temp_col, (intercept, *slopes) = (
            unique_column_name("features", docs),
            self.coefficients.tolist(),
        )
        features = {feature: F.col(temp_col)[feature] for feature in FEATURES}
        log_odds = intercept + sum(
            slope * F.log1p(feature)
            for slope, feature in zip(slopes, features.values())
        )
        score = 1 / (1 + F.exp(-log_odds))
        results = {"score": score, "predicted": (score >= 0.5).cast("int")}
        results |= {feature: features[feature] for feature in ("abuse", "mentions")}
        return (
            docs.withColumn(temp_col, _features(docs.sparkSession, self.meter))
            .withColumns(results)
            .drop(temp_col)
        )

    def explain(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``findings``, which explains each score by listing the words in ``text`` that match a term.

        Each finding has the zero-based word index ``place``, the lowercased ``spelling``, the matched ``term``, their
        edit distance ``edits``, the ``evidence`` contributed, and ``is_mention`` (whether the word is only quoted or
        reported). All rows and other columns are preserved. A null or empty text has no findings.
        """
        scorer_bc = docs.sparkSession.sparkContext.broadcast(self.meter)
        findings = map_texts(
            docs.sparkSession,
            lambda texts: scorer_bc.value.findings(texts),
            FINDINGS_SCHEMA,
        )
        return docs.withColumn("findings", findings)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``toxic`` for a sample of labelled documents, deduplicated by minimum shingle hash."""
    labels = labels.filter("toxic IN (0, 1)")
    id_hash = F.xxhash64("doc_id")
    # Downsample first, so the final single-task sampling step stays small regardless of the number of labels.
    modulus = max(
        labels.agg(F.approx_count_distinct("doc_id")).first()[0] // (2 * max_examples),
        1,
    )
    labelled = (
        labels.filter(id_hash % modulus == 0)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = labelled.orderBy(id_hash).limit(max_examples)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    with_min_hash = texts.withColumn(
        "family", map_texts(docs.sparkSession, _min_shingle_hashes, "bigint")
    )
    return top_per_group(with_min_hash, ["family"], ["doc_id", "text"], 1).select(
        "text", "toxic"
    )


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    hashes, offsets = hash_shingles(split_words(texts, WHITE_SPACE), 4)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, owners(offsets), hashes.view(np.int64))
    return pa.array(min_hashes)


def _word_counts(max_symbols: int, block: pa.RecordBatch) -> pa.RecordBatch:
    """Compute toxic and clean document frequencies for each word and each run of words joined by symbols."""
    words, runs, _ = tokenize_texts(block["text"], max_symbols)
    vocabulary = pa.concat_arrays([words.distinct, runs.distinct])
    run_entries = words.text_of(runs.first) << 32 | (runs.codes + len(words.distinct))
    rows, codes = np.divmod(
        sorted_distinct(
            np.append(owners(words.bounds) << 32 | words.codes, run_entries)
        ),
        1 << 32,
    )
    is_toxic = block["toxic"].to_numpy()[rows] == 1
    is_run = np.arange(len(vocabulary)) >= len(words.distinct)
    toxic, clean = (
        np.bincount(codes[mask], minlength=len(vocabulary))
        for mask in (is_toxic, ~is_toxic)
    )
    return pa.record_batch(
        {"word": vocabulary, "is_run": is_run, "toxic": toxic, "clean": clean}
    )


def _candidate_terms(counts: DataFrame) -> DataFrame:
    """Return candidate terms, strongest first, with their ``weight`` and a leave-one-out weight for each class."""
    toxic_total, clean_total = (
        total or 1 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    base_rate = toxic_total / (toxic_total + clean_total)

    def compute_weight(toxic: Column, clean: Column) -> Column:
        def compute_llr(count: Column, rate: float) -> Column:
            return F.when(
                count > 0,
                count * (F.log(count) - F.log(toxic + clean) - math.log(rate)),
            ).otherwise(0)

        excess = (toxic / (toxic + clean + 2) - base_rate) / (1 - base_rate)
        is_term = (excess > 0.25) & (
            compute_llr(toxic, base_rate) + compute_llr(clean, 1 - base_rate)
            >= SIGNIFICANCE
        )
        return F.when(is_term, excess).otherwise(0)

    toxic, clean = F.col("toxic"), F.col("clean")
    weighted = counts.filter(F.length("word") <= MAX_TERM_LENGTH).select(
        "*",
        compute_weight(toxic, clean).alias("weight"),
        compute_weight(toxic - 1, clean).alias("without_toxic"),
        compute_weight(toxic, F.greatest(clean - 1, F.lit(0))).alias("without_clean"),
    )
    return weighted.filter("without_clean > 0").orderBy(
        F.desc(F.col("weight") * toxic), "word"
    )


def _analyze_fuzzy_matches(
    counts: DataFrame, lexicon: FuzzyLexicon, max_benign: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the confidence in unseen misspellings of each term, and an allowlist of benign fuzzy matches.

    Words that occur in only one document serve as a proxy for unseen words.
    """
    lexicon_bc = counts.sparkSession.sparkContext.broadcast(lexicon)

    def match_fuzzy_terms(words: pa.Array) -> pa.Array:
        nearest, edits = lexicon_bc.value.match(words)
        return pa.array(np.where(edits > 0, nearest, NO_TERM))

    words = counts.withColumnRenamed("word", "text")
    matched = words.withColumn(
        "term", map_texts(counts.sparkSession, match_fuzzy_terms, "bigint")
    )
    fuzzy_matches = materialize(
        filter_without_pushdown(matched, F.col("term") != NO_TERM), "look-alikes"
    )

    is_benign = F.col("clean") > 0
    seen_once = F.col("toxic") + F.col("clean") == 1
    toxic_rate = (F.count_if(seen_once & ~is_benign) + 1) / (F.count_if(seen_once) + 1)
    per_term = fuzzy_matches.groupBy("term").agg(
        F.count_if(is_benign).alias("ordinary"), toxic_rate.alias("share")
    )
    term_ids, benign_counts, toxic_rates = (
        column.to_numpy() for column in per_term.toArrow().sort_by("term").columns
    )
    sort_order = np.argsort(benign_counts, kind="stable")
    exact_only = term_ids[sort_order][benign_counts[sort_order].cumsum() > max_benign]

    confidence = np.full(len(lexicon.terms), MISSPELLING_CONFIDENCE)
    confidence[term_ids] *= toxic_rates
    confidence[exact_only] = 0
    allowlist = fuzzy_matches.filter(
        is_benign & ~F.col("term").isin(exact_only.tolist())
    ).select("text")
    return confidence, allowlist.toArrow()["text"].combine_chunks()


def _features(spark: SparkSession, scorer: AbuseScorer) -> Column:
    scorer_bc = spark.sparkContext.broadcast(scorer)

    def compute_features(texts: pa.Array) -> pa.Array:
        return struct_array(**dict(zip(FEATURES, scorer_bc.value.features(texts).T)))

    return map_texts(
        spark, compute_features, ", ".join(f"{name} double" for name in FEATURES)
    )


def _collect_feature_matrix(examples: DataFrame, scorer: AbuseScorer) -> np.ndarray:
    features = examples.select(
        _features(examples.sparkSession, scorer).alias("features")
    ).select("features.*")
    return np.column_stack([column.to_numpy() for column in features.toArrow().columns])


def _fit_logistic_regression(
    clean_features: np.ndarray, toxic_features: np.ndarray
) -> np.ndarray:
    """Fit the coefficients, L2-regularized towards the prior, using Newton's method with a step-halving line search."""
    inputs = np.insert(
        np.log1p(np.vstack([clean_features, toxic_features])), 0, 1, axis=1
    )
    labels = np.repeat([-1, 1], [len(clean_features), len(toxic_features)])

    def loss(coefficients: np.ndarray) -> float:
        penalty = (
            PRIOR_STRENGTH / 2 * np.square(coefficients - PRIOR_COEFFICIENTS).sum()
        )
        return np.logaddexp(0, -labels * (inputs @ coefficients)).sum() + penalty

    coefficients = PRIOR_COEFFICIENTS
    for _ in range(30):
        error_prob = np.exp(-np.logaddexp(0, labels * (inputs @ coefficients)))
        neg_gradient = inputs.T @ (labels * error_prob) - PRIOR_STRENGTH * (
            coefficients - PRIOR_COEFFICIENTS
        )
        hessian = (
            inputs.T * (error_prob * (1 - error_prob))
        ) @ inputs + PRIOR_STRENGTH * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, neg_gradient)
        coefficients = min(
            (coefficients + step / 2**halvings for halvings in range(6)), key=loss
        )
    return coefficients
