"""Profile the landing tables before a load: their columns, ids, candidate keys and audit results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import profiling
from starmart.operators.audit import violates_any_rule
from starmart.operators.dimensions import SOURCE
from starmart.operators.rows import union_all
from starmart.plans import assignments as A
from starmart.plans import star_schema as S
from starmart.plans.contractors.identifiers import MISSING

# Source columns for the keys and attributes of the act, classification and contractor dimensions.
DEPENDENCY_COLUMNS = (
    "n_pg_atto",
    "anno_pg_atto",
    "oggetto",
    "norma_o_titolo",
    "classificazione_incarichi",
    "descrizione_classificazione_incarichi",
    "ragione_sociale",
    "partita_iva",
    "codice_fiscale",
)
NATURAL_KEY_COLUMNS = (
    "n_pg_atto",
    "settore_dipartimento_area",
    "ragione_sociale",
    "partita_iva",
)

# 2**14 registers give a standard error below 1%.
SKETCH_PRECISION = 14


def landing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every landing column for nulls, blanks, distinct values and length."""
    return union_all(
        profiling.profile_columns(source.table.read(spark, data_dir)).select(
            _source_label(source), "*"
        )
        for source in A.SOURCES
    )


def landing_id_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source's id as a primary key, distinguishing exact duplicates from conflicting rows."""
    return union_all(
        profiling.find_key_violations(source.table.read(spark, data_dir), "id").select(
            _source_label(source), "*"
        )
        for source in A.SOURCES
    )


def natural_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check two functional dependencies: act number to act year, and legal name to tax identifiers."""
    fact_df = A.fact_rows(spark, data_dir, [A.COLLABORAZIONE])
    contractors_df = A.title_case_names(fact_df).fillna(
        MISSING, list(A.TAX_IDENTIFIERS)
    )
    profiles = {
        S.ACTS: profiling.profile_key(
            A.filter_not_null(fact_df, A.ACT), A.ACT, [A.ACT_YEAR]
        ),
        S.CONTRACTORS: profiling.profile_key(
            contractors_df, A.CONTRACTOR, A.TAX_IDENTIFIERS
        ),
    }
    return union_all(
        df.select(F.lit(dimension.name).alias("dimension"), "*")
        for dimension, df in profiles.items()
    )


def column_dependency_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functional dependencies between *collaborazione* columns, to help choose natural keys and attributes."""
    return profiling.profile_functional_dependencies(
        A.COLLABORAZIONE.table.read(spark, data_dir), DEPENDENCY_COLUMNS
    )


def frequent_natural_keys(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find acts, units, contractors and VAT numbers that occur in at least ``share`` of the *collaborazione* rows."""
    frequent_df = profiling.frequent_values(
        A.COLLABORAZIONE.table.read(spark, data_dir), NATURAL_KEY_COLUMNS, share
    )
    return frequent_df.withColumnsRenamed(
        {"value": "key_value", "row_count": "row_estimate"}
    )


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of five dimensions, per source and overall, from HLL sketches built in one scan."""
    natural_keys = {
        dimension: dimension.natural_key
        for dimension in (S.ACTS, S.UNITS, S.CONTRACTORS)
    } | S.CALENDARS
    # Hash the values first because the sketch does not support dates and would ignore empty strings.
    summary_exprs = [
        F.struct(
            F.lit(dimension.name).alias("dimension"),
            F.count(column).alias("filled_rows"),
            F.hll_sketch_agg(
                F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_PRECISION
            ).alias("sketch"),
        )
        for dimension, column in natural_keys.items()
    ]
    per_source_df = union_all(
        A.title_case_names(
            A.fact_rows(spark, data_dir).filter(F.col(SOURCE) == source.label)
        )
        .agg(F.array(*summary_exprs).alias("summaries"))
        .withColumn("scope", F.explode(F.lit([source.label, "all"])))
        for source in A.SOURCES
    )
    return (
        per_source_df.select("scope", F.inline("summaries"))
        .groupBy("scope", "dimension")
        .agg(
            F.sum("filled_rows").alias("filled_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("members"),
        )
    )


def audit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each audit rule and the rows loaded into the warehouse, per source and unit."""
    raw_counts_df = union_all(
        _count_audit_violations(source, source.table.read(spark, data_dir))
        for source in A.SOURCES
    )
    count_cols = [
        name for name in raw_counts_df.columns if name not in (SOURCE, A.UNIT)
    ]
    return (
        A.title_case_names(raw_counts_df)
        .groupBy(SOURCE, A.UNIT)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )


def _count_audit_violations(source: A.Source, landing_df: DataFrame) -> DataFrame:
    rules = source.audit_rules()
    return landing_df.groupBy(
        _source_label(source), F.col(source.columns[A.UNIT]).alias(A.UNIT)
    ).agg(
        F.count("*").alias("landing_rows"),
        F.count_if(rules[A.INVERTED_DATES]).alias("inverted_dates"),
        F.count_if(rules[A.MISSING_MANAGER]).alias("missing_manager"),
        F.count_if(rules[A.MISSING_AMOUNT]).alias("missing_amount"),
        (F.count("*") - F.count_if(violates_any_rule(rules))).alias("clean_rows"),
        F.count_if(~rules[A.MISSING_AMOUNT]).alias("loaded_rows"),
    )


def _source_label(source: A.Source) -> Column:
    return F.lit(source.label).alias(SOURCE)
