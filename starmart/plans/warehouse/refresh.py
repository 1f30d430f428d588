"""Full warehouse loads, from landing through the integration layer to the mart.

The landing layer is a job's ``data_dir`` and is read-only. The other two layers are stored in the ``integration``
and ``dwh`` subdirectories of ``out_dir``, unless overridden by ``integration_dir`` or ``mart_dir``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import total
from starmart.operators.rows import literal_rows, union_all
from starmart.plans import assignments as A
from starmart.plans.managers.cleansing import DEFAULT_RULES, NameRules
from starmart.plans.warehouse.integration import (
    APPLIED_CHANGES,
    INTEGRATION,
    WIDE_FACT,
    load_integration,
)
from starmart.plans.warehouse.mart import (
    AMOUNT_CHECK,
    MART,
    MART_FACT,
    aggregate_member_usage,
    publish_mart,
)
from starmart.sources.layers import Layer, Snapshot, output_path


@dataclass(frozen=True)
class Warehouse:
    """The storage locations of the two layers that a load writes."""

    integration: Layer
    mart: Layer

    def __post_init__(self) -> None:
        if self.integration.path.rstrip("/") == self.mart.path.rstrip("/"):
            raise ValueError("the integration layer and the mart need separate folders")

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        out_dir: str | None,
        integration_dir: str | None = None,
        mart_dir: str | None = None,
    ) -> "Warehouse":
        """Return the warehouse in the given directories. A layer with no directory defaults to scratch space."""
        return cls(
            Layer(
                spark,
                integration_dir or output_path(spark, out_dir, INTEGRATION),
                compact=True,
            ),
            Layer(spark, mart_dir or output_path(spark, out_dir, MART), compact=True),
        )

    def refresh(self, landing: A.Landing, rules: NameRules = DEFAULT_RULES) -> Snapshot:
        """Fully rebuild both layers, reconcile the amounts and return the mart."""
        return publish_mart(
            load_integration(landing, self.integration, rules),
            self.mart,
            reconcile_with=landing,
        )

    def publish(self) -> Snapshot:
        """Rebuild the mart using only the stored integration layer."""
        return publish_mart(self.integration.current(), self.mart)

    def resume(self, landing: A.Landing, rules: NameRules = DEFAULT_RULES) -> list[str]:
        """Resume the most recent load, and return the names of the layers that had to be written.

        A complete integration layer is reused, preserving its keys and load time. The mart is reused only if it is
        complete, has an amount reconciliation, and was published from that same integration snapshot.
        """
        rewritten = []
        integration = self.integration.last_attempt()
        if integration is None:
            integration = load_integration(landing, self.integration, rules)
            rewritten.append(INTEGRATION)
        mart = self.mart.last_attempt()
        if (
            mart is None
            or mart.built_from != integration.name
            or AMOUNT_CHECK not in mart.schemas
        ):
            publish_mart(integration, self.mart, reconcile_with=landing)
            rewritten.append(MART)
        return rewritten

    def ensure_integration(self, data_dir: str) -> Snapshot:
        """Return the stored integration layer, loading it from ``data_dir`` only if it is missing."""
        if self.integration.is_loaded():
            return self.integration.current()
        return load_integration(
            A.Landing.read(self.integration.spark, data_dir), self.integration
        )

    def ensure_mart(self, data_dir: str) -> Snapshot:
        """Return the stored mart, building whichever layers are missing."""
        if self.mart.is_loaded():
            return self.mart.current()
        return publish_mart(self.ensure_integration(data_dir), self.mart)

    def inventory(self) -> DataFrame:
        """Return row counts for the stored tables and total amounts for the two fact tables, in one aggregation."""
        layers = {INTEGRATION: self.integration.current(), MART: self.mart.current()}
        tables = [
            (layer, table)
            for layer, snapshot in layers.items()
            for table in snapshot.schemas
        ]
        tables = [(layer, table) for layer, table in tables if table != APPLIED_CHANGES]
        tagged_df = union_all(
            layers[layer]
            .read(table)
            .selectExpr(
                f"{index} AS number",
                *([A.AMOUNT] if table in (WIDE_FACT, MART_FACT) else []),
            )
            for index, (layer, table) in enumerate(tables)
        )
        stats_df = tagged_df.groupBy("number").agg(
            F.count("*").alias("row_count"), total(A.AMOUNT).alias(A.AMOUNT)
        )
        indexed_tables = [(index, *table) for index, table in enumerate(tables)]
        names_df = literal_rows(
            tagged_df.sparkSession,
            indexed_tables,
            "number int, layer string, table_name string",
        )
        return (
            names_df.join(stats_df, "number", "left")
            .fillna(0, ["row_count"])
            .drop("number")
        )


def warehouse_full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    integration_dir: str | None = None,
    mart_dir: str | None = None,
    title_rule: str = DEFAULT_RULES.title_rule,
    match_case: bool = False,
) -> DataFrame:
    """Rebuild the whole warehouse from the landing tables and return its table inventory.

    ``title_rule`` and ``match_case`` control manager name cleansing; ``manager_rule_modes`` shows their effect.
    """
    warehouse = Warehouse.at(spark, out_dir, integration_dir, mart_dir)
    warehouse.refresh(
        A.Landing.read(spark, data_dir),
        NameRules(title_rule, ignore_case=not match_case),
    )
    return warehouse.inventory()


def warehouse_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    integration_dir: str | None = None,
    mart_dir: str | None = None,
    title_rule: str = DEFAULT_RULES.title_rule,
    match_case: bool = False,
) -> DataFrame:
    """Resume an interrupted full refresh, given the same arguments, and return the table inventory.

    The ``rewritten`` column flags the tables written by this run.
    """
    warehouse = Warehouse.at(spark, out_dir, integration_dir, mart_dir)
    rewritten = warehouse.resume(
        A.Landing.read(spark, data_dir),
        NameRules(title_rule, ignore_case=not match_case),
    )
    return warehouse.inventory().withColumn("rewritten", F.col("layer").isin(rewritten))


def mart_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    integration_dir: str | None = None,
    mart_dir: str | None = None,
) -> DataFrame:
    """Publish the mart from the integration layer and return its members with their fact row counts and totals.

    The landing tables are read only if no complete integration layer is stored.
    """
    warehouse = Warehouse.at(spark, out_dir, integration_dir, mart_dir)
    warehouse.ensure_integration(data_dir)
    return aggregate_member_usage(warehouse.publish())


def amount_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the warehouse and return the totals by source and layer, to reveal dropped or double-counted amounts."""
    return (
        Warehouse.at(spark, out_dir)
        .refresh(A.Landing.read(spark, data_dir))
        .read(AMOUNT_CHECK)
    )
