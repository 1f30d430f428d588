"""Audit the manually maintained alias rules: report usage, resolve chains and suggest missing rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.graphs import resolve_pointer_chains
from starmart.operators.joins import lookup_join
from starmart.operators.numbering import number_rows
from starmart.operators.similarity import (
    match_reordered_words,
    find_best_fuzzy_matches,
    within_two_edits,
)
from starmart.plans import assignments as A
from starmart.plans.managers.cleansing import ORIGINAL, load_cleansed_spellings
from starmart.sources.scratch import materialize
from starmart.sources.tables import MANAGER_ALIASES


def get_effective_rules(aliases: DataFrame) -> DataFrame:
    """Return the first rule for each lower-cased variant as ``rule_no``, ``start`` and lower-cased ``target``."""
    return aliases.groupBy(F.lower("variant_name").alias("start")).agg(
        F.min("rule_no").alias("rule_no"),
        F.lower(F.min_by("canonical_name", "rule_no")).alias("target"),
    )


def rank_names_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-empty cleansed ``name`` with its ``fact_rows`` and its ``rank``, the most frequent first."""
    cleansed = load_cleansed_spellings(spark, data_dir).filter(F.col(A.MANAGER) != "")
    name_counts = cleansed.groupBy(F.col(A.MANAGER).alias("name")).agg(
        F.sum("fact_rows").alias("fact_rows")
    )
    return number_rows(name_counts, "rank", order_by=[F.desc("fact_rows"), "name"])


def alias_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each alias rule is used, unused, or shadowed by an earlier rule."""
    aliases = MANAGER_ALIASES.read(spark, data_dir)
    usage = (
        load_cleansed_spellings(spark, data_dir)
        .groupBy("rule_no")
        .agg(
            F.count_distinct(ORIGINAL).alias("spellings"),
            F.sum("fact_rows").alias("fact_rows"),
        )
    )
    status = (
        F.when(F.isnull("start"), "shadowed")
        .when(F.col("spellings") > 0, "used")
        .otherwise("unused")
    )
    return (
        aliases.join(get_effective_rules(aliases), "rule_no", "left")
        .join(usage, "rule_no", "left")
        .fillna(0, ["spellings", "fact_rows"])
        .select(*aliases.columns, "spellings", "fact_rows", status.alias("status"))
    )


def alias_chain_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chained alias rules to their final name and flag cycles.

    Cleansing applies only one alias rule per name, so a multi-hop chain indicates a rule that needs fixing.
    """
    chains = resolve_pointer_chains(
        get_effective_rules(MANAGER_ALIASES.read(spark, data_dir))
    )
    return chains.withColumnsRenamed({"start": "variant_name", "end": "final_name"})


def manager_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest alias rules that map each name to the most frequent name of which it is a typo or a word reordering."""
    names = rank_names_by_frequency(spark, data_dir)
    lowercased = names.select("rank", F.lower("name").alias("text"))
    matches = find_best_fuzzy_matches(lowercased).union(
        match_reordered_words(lowercased)
    )
    best_matches = materialize(
        matches.groupBy("rank").agg(F.min("partner").alias("partner")), "partners"
    )

    suggested = lookup_join(
        best_matches,
        names.toDF("partner", "suggested_name", "suggested_rows"),
        ["partner"],
        "inner",
    )
    is_typo = within_two_edits(F.lower("variant_name"), F.lower("suggested_name"))
    return suggested.join(
        names.toDF("rank", "variant_name", "variant_rows"), "rank"
    ).select(
        "variant_name",
        "suggested_name",
        "variant_rows",
        "suggested_rows",
        F.when(is_typo, "typo").otherwise("word_order").alias("reason"),
    )
