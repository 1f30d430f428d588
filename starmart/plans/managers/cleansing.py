"""Cleanse manager names by stripping titles and interim suffixes and correcting known misspellings."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import (
    has_text,
    strip_prefix,
    strip_suffix,
    strip_tokens,
    title_case,
)
from starmart.operators.dimensions import SOURCE
from starmart.operators.joins import lookup_join
from starmart.operators.rows import union_all
from starmart.plans import assignments as A
from starmart.sources.layers import replace_table
from starmart.sources.scratch import materialize
from starmart.sources.tables import MANAGER_ALIASES

ORIGINAL = "nominativo_responsabile_originale"
MAPPING_TABLE = "mt_mapping_responsabile"

# The professional titles found in manager names, in the order in which the prefix rule tries them.
TITLES = (
    "ing.",
    "arch.",
    "avv.",
    "avv,",
    "avvocato",
    "il direttore del settore dott.",
    "direttore settore entrate dott.",
    "dott.ssa",
    "dott.",
    "dr.ssa",
    "dr.",
)

# Suffixes that mark a position held "ad interim".
INTERIM_ENDINGS = ("a.i", "a.i.")

TITLE_RULES = ("regex", "prefix")


@dataclass(frozen=True)
class NameRules:
    """Configuration for name cleansing.

    Attributes:
        title_rule: ``regex`` removes every title anywhere in the name, ignoring case. ``prefix`` removes at most
            one leading title.
        ignore_case: Whether prefix titles, suffixes and alias rules match case-insensitively. Names are title-cased
            before they are cleansed, so without this, rules written in lower case match nothing.
    """

    title_rule: str = "regex"
    ignore_case: bool = True
    titles: Sequence[str] = TITLES
    interim_endings: Sequence[str] = INTERIM_ENDINGS

    def __post_init__(self) -> None:
        if self.title_rule not in TITLE_RULES:
            raise ValueError(
                f"title_rule must be one of {TITLE_RULES}, not {self.title_rule!r}"
            )

    def without_titles(self, name_col: str) -> Column:
        """Return the trimmed name with titles stripped according to ``title_rule``."""
        if self.title_rule == "regex":
            return strip_tokens(name_col, self.titles)
        return strip_prefix(name_col, self.titles, self.ignore_case)

    def comparable(self, name_col: str) -> Column:
        """Return the join key used to match names to alias rules."""
        return F.lower(name_col) if self.ignore_case else F.col(name_col)


DEFAULT_RULES = NameRules()


def count_manager_spellings(facts: DataFrame) -> DataFrame:
    """Count rows, as ``fact_rows``, by source and original manager name. Blank names are excluded.

    All downstream text processing runs on these distinct spellings rather than on the fact rows.
    """
    with_manager = facts.filter(has_text(A.MANAGER)).withColumnRenamed(
        A.MANAGER, ORIGINAL
    )
    return with_manager.groupBy(ORIGINAL, SOURCE).agg(F.count("*").alias("fact_rows"))


def count_title_cased_spellings(facts: DataFrame) -> DataFrame:
    """Return ``count_manager_spellings`` with title-cased names; each original casing keeps its own row."""
    return count_manager_spellings(facts).withColumn(ORIGINAL, title_case(ORIGINAL))


def cleanse_names(
    spellings: DataFrame, aliases: DataFrame, rules: NameRules = DEFAULT_RULES
) -> DataFrame:
    """Add the cleansed name for each original spelling, and the ``rule_no`` of the alias rule applied, if any.

    Titles are stripped first. Then either an interim suffix is stripped or an alias rule is applied, never both. If
    several alias rules match a name, the first takes precedence. Alias rules are not applied transitively.
    """
    alias_lookup = aliases.groupBy(
        rules.comparable("variant_name").alias("_variant")
    ).agg(
        F.min("rule_no").alias("rule_no"),
        F.trim(title_case(F.min_by("canonical_name", "rule_no"))).alias("_corrected"),
    )
    names = (
        spellings.withColumn("_untitled", rules.without_titles(ORIGINAL))
        .withColumn(
            "_bare", strip_suffix("_untitled", rules.interim_endings, rules.ignore_case)
        )
        .withColumn(
            "_variant",
            F.when(F.col("_bare") == F.col("_untitled"), rules.comparable("_untitled")),
        )
    )
    corrected = lookup_join(names, alias_lookup, ["_variant"])
    return corrected.select(
        F.coalesce("_corrected", "_bare").alias(A.MANAGER),
        *spellings.columns,
        "rule_no",
    )


def build_name_mapping(cleansed: DataFrame) -> DataFrame:
    """Deduplicate cleansed spellings to one row per original name, so joining on it cannot fan out fact rows."""
    return cleansed.select(A.MANAGER, ORIGINAL).distinct()


def load_cleansed_spellings(
    spark: SparkSession, data_dir: str, rules: NameRules = DEFAULT_RULES
) -> DataFrame:
    """Apply ``cleanse_names`` to the spellings in the landing tables."""
    spellings = count_title_cased_spellings(A.fact_rows(spark, data_dir))
    return cleanse_names(spellings, MANAGER_ALIASES.read(spark, data_dir), rules)


def manager_name_mapping(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the mapping from each original manager name to its cleansed name, for traceability."""
    return replace_table(
        build_name_mapping(load_cleansed_spellings(spark, data_dir)),
        out_dir,
        MAPPING_TABLE,
    )


def manager_rule_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse every manager name with each combination of ``title_rule`` and ``ignore_case``, to compare the modes."""
    spellings = count_title_cased_spellings(A.fact_rows(spark, data_dir))
    originals = materialize(
        spellings.groupBy(ORIGINAL).agg(F.sum("fact_rows").alias("fact_rows")), "names"
    )
    aliases = MANAGER_ALIASES.read(spark, data_dir)
    modes = [
        NameRules(title_rule, ignore_case)
        for title_rule in TITLE_RULES
        for ignore_case in (True, False)
    ]
    return union_all(
        cleanse_names(originals, aliases, mode).select(
            ORIGINAL,
            F.lit(mode.title_rule).alias("title_rule"),
            F.lit(mode.ignore_case).alias("ignore_case"),
            A.MANAGER,
        )
        for mode in modes
    )
