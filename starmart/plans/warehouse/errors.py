"""Error tables: landing rows that violate an audit rule, stored in full so that the publisher can correct them."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.audit import audit
from starmart.plans import assignments as A
from starmart.sources.layers import replace_table


def error_table_name(source: A.Source) -> str:
    """Return the name of a source's error table."""
    return f"et_incarichi_{source.feed}"


def build_error_rows(source: A.Source, landing_df: DataFrame) -> DataFrame:
    """Return each landing row once per audit rule it violates, with that rule's ``error_code``."""
    return audit(landing_df, source.audit_rules())


def audit_collaborazione(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every *collaborazione* row with inverted dates, no manager or no amount, once per violated rule."""
    return _write_error_table(A.COLLABORAZIONE, spark, data_dir, out_dir)


def audit_conferiti(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every *conferiti* row with inverted dates, no manager or no amount, once per violated rule."""
    return _write_error_table(A.CONFERITI, spark, data_dir, out_dir)


def _write_error_table(
    source: A.Source, spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    return replace_table(
        build_error_rows(source, source.table.read(spark, data_dir)),
        out_dir,
        error_table_name(source),
    )
