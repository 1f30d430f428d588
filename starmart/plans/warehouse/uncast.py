"""Load the warehouse from landing tables whose amounts may be malformed, and report the outcome of every row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.dimensions import SOURCE
from starmart.operators.rows import union_all
from starmart.plans import assignments as A
from starmart.plans.warehouse.errors import error_table_name
from starmart.plans.warehouse.mart import MART_FACT
from starmart.plans.warehouse.refresh import Warehouse
from starmart.sources.layers import output_layer

QUARANTINE_LAYER = "malformed_amounts"


def warehouse_cast_amounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quarantine: bool = False,
) -> DataFrame:
    """Rebuild the warehouse, casting amounts from strings or any numeric type, and return each row's outcome.

    Amounts are rounded to cents. A malformed amount fails the load; with ``quarantine``, its row is quarantined instead.
    """
    landing = A.Landing.read_uncast(spark, data_dir)
    typed_landing = landing.with_cast_amounts(skip_malformed=quarantine)
    with output_layer(
        spark, out_dir, QUARANTINE_LAYER
    ).replace() as quarantine_snapshot:
        quarantine_snapshot.write_all(
            {source.feed: source.malformed(df) for source, df in landing.tables.items()}
        )

    warehouse = Warehouse.at(spark, out_dir)
    fact_df = warehouse.refresh(typed_landing).read(MART_FACT)
    outcome_dfs = [
        fact_df.select(SOURCE, A.ID, F.lit("published").alias("outcome"), A.AMOUNT)
    ]
    for source in A.SOURCES:
        errors_df = warehouse.integration.current().read(error_table_name(source))
        missing_amount_df = errors_df.filter(F.col("error_code") == A.MISSING_AMOUNT)
        for outcome, df in {
            "missing": missing_amount_df,
            "malformed": quarantine_snapshot.read(source.feed),
        }.items():
            raw_amount = F.col(source.columns[A.AMOUNT]).cast("string")
            outcome_df = df.select(
                F.lit(source.label), source.columns[A.ID], F.lit(outcome), raw_amount
            )
            outcome_dfs.append(outcome_df.toDF(SOURCE, A.ID, "outcome", "bad_value"))
    return union_all(outcome_dfs)
