"""Data quality checks for contractors' published tax identifiers.

The contractor dimension keeps the maximum VAT number and tax code for each legal name. These jobs report the
conflicts and invalid values that this survivorship rule hides.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import tax_ids
from starmart.functions.columns import most_frequent
from starmart.operators.joins import lookup_join
from starmart.operators.pairs import find_conflicting_pairs
from starmart.operators.profiling import value_counts
from starmart.plans import assignments as A
from starmart.sources.scratch import materialize

# Placeholder for null identifiers in reports.
MISSING = "***missing"

_DIMENSION_ID_COLUMNS = tuple(f"dim_{column}" for column in A.TAX_IDENTIFIERS)


def shown(identifier: str) -> Column:
    """Return the identifier column for display, with nulls replaced by ``MISSING``."""
    return F.coalesce(identifier, F.lit(MISSING))


def count_identifier_variants(assignments: DataFrame) -> DataFrame:
    """Count ``assignments`` per name and identifier pair, treating null names as one group.

    Each row also includes the number of ``variants`` for its name and the identifiers that the dimension keeps.
    """
    variant_counts = assignments.groupBy(
        A.CONTRACTOR, *[shown(column).alias(column) for column in A.TAX_IDENTIFIERS]
    ).agg(
        F.count("*").alias("assignments"),
        *[
            F.bool_or(F.isnotnull(column)).alias(f"landed_{column}")
            for column in A.TAX_IDENTIFIERS
        ],
    )
    variants = materialize(variant_counts, "variants")
    name_stats = variants.groupBy(A.CONTRACTOR).agg(
        F.count("*").alias("variants"),
        *[
            F.max(F.when(F.col(f"landed_{column}"), F.col(column))).alias(dim_column)
            for column, dim_column in zip(
                A.TAX_IDENTIFIERS, _DIMENSION_ID_COLUMNS, strict=True
            )
        ],
    )
    return lookup_join(variants, name_stats, [A.CONTRACTOR], "inner", match_nulls=True)


def contractor_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each legal name's combinations of VAT number and tax code, and flag the one that matches the dimension."""
    variants = count_identifier_variants(
        A.title_case_names(A.fact_rows(spark, data_dir, [A.COLLABORAZIONE]))
    )
    matches_dimension = F.array(*A.TAX_IDENTIFIERS) == F.array(
        *map(shown, _DIMENSION_ID_COLUMNS)
    )
    return variants.select(
        A.CONTRACTOR,
        *A.TAX_IDENTIFIERS,
        "assignments",
        "variants",
        matches_dimension.alias("survives"),
    )


def contractor_conflict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each legal name's ordered pairs of conflicting identifiers, with the identifiers the dimension keeps.

    A name with n variants produces n(n-1) rows. ``contractor_variants`` has the same information in n rows.
    """
    assignments = A.filter_not_null(
        A.fact_rows(spark, data_dir, [A.COLLABORAZIONE]), A.CONTRACTOR
    )
    pairs = find_conflicting_pairs(
        count_identifier_variants(A.title_case_names(assignments)),
        A.CONTRACTOR,
        A.TAX_IDENTIFIERS,
        "variants",
    )
    return pairs.select(
        A.CONTRACTOR,
        *[f"{side}_{column}" for side in "ab" for column in A.TAX_IDENTIFIERS],
        *_DIMENSION_ID_COLUMNS,
    )


def with_validation_status(identifiers: DataFrame) -> DataFrame:
    """Add a ``status`` for each ``column_name`` and ``value``: ``valid``, ``bad_check`` or ``bad_format``.

    The numeric format is allowed in either column; the personal format is allowed only as a tax code.
    """
    length = F.length("usable")
    is_personal = (length == tax_ids.PERSONAL_LENGTH) & (
        F.col("column_name") == A.TAX_CODE
    )
    has_valid_checksum = F.when(
        length == tax_ids.NUMERIC_LENGTH, tax_ids.has_valid_check_digit("usable")
    ).when(is_personal, tax_ids.has_valid_check_letter("usable"))
    validated = identifiers.withColumn(
        "usable", tax_ids.normalize_identifier("value")
    ).withColumn("passes", has_valid_checksum)
    status = (
        F.when(F.col("passes"), "valid")
        .when(F.isnull("passes"), "bad_format")
        .otherwise("bad_check")
    )
    return validated.select(*identifiers.columns, status.alias("status"))


def tax_identifier_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format and check character of every distinct VAT number and tax code."""
    id_counts = value_counts(
        A.COLLABORAZIONE.table.read(spark, data_dir), A.TAX_IDENTIFIERS
    ).filter(F.isnotnull("value"))
    return with_validation_status(id_counts).withColumnsRenamed(
        {"value": "tax_id", "row_count": "assignments"}
    )


def tax_identifier_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the dimension keeps an invalid identifier, propose the contractor's most frequent valid one instead."""
    assignments = A.title_case_names(
        A.filter_not_null(
            A.fact_rows(spark, data_dir, [A.COLLABORAZIONE]), A.CONTRACTOR
        )
    )
    unpivoted = assignments.unpivot(
        A.CONTRACTOR, list(A.TAX_IDENTIFIERS), "column_name", "value"
    )
    validated = with_validation_status(
        A.filter_not_null(unpivoted, "value").groupBy(unpivoted.columns).count()
    )

    is_valid = F.col("status") == "valid"
    repair_candidates = validated.groupBy(A.CONTRACTOR, "column_name").agg(
        F.max("value").alias("kept_id"),
        F.max_by("status", "value").alias("kept_status"),
        most_frequent(F.when(is_valid, F.col("value")), "count").alias("proposed_id"),
        F.max(F.when(is_valid, F.col("count"))).alias("proposed_rows"),
    )
    return repair_candidates.filter(
        "kept_status != 'valid' AND proposed_id IS NOT NULL"
    )
