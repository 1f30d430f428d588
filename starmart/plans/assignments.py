"""The two sources of assignments, and the conformed view of them that the jobs share.

An assignment (*incarico*) is work that an organisational unit (*struttura*) of a public body awards to a contractor
(*soggetto incaricato*), under an authorising act (*atto*) and a manager (*responsabile*).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.functions.dates import is_inverted
from starmart.functions.money import to_amount, total, try_to_amount
from starmart.functions.text import is_missing, remap, title_case
from starmart.operators.dimensions import SOURCE
from starmart.operators.rows import union_all
from starmart.sources.tables import (
    COLLABORAZIONE_LANDING,
    CONFERITI_LANDING,
    MANAGER_ALIASES,
    Table,
)

# Warehouse column names.
ROW_NUMBER = "ids_riga"
ID = "id_incarico"
ACT = "numero_pg_atto"
ACT_YEAR = "anno_pg_atto"
SUBJECT = "oggetto"
CODE = "id_classificazione_incarico"
CODE_DESCRIPTION = "descrizione_classificazione_incarico"
LEGAL_BASIS = "norma_titolo_base"
AMOUNT = "importo"
UNIT = "nome_struttura"
MANAGER = "nominativo_responsabile"
CONTRACTOR = "ragione_sociale"
VAT_NUMBER = "partita_iva"
TAX_CODE = "codice_fiscale"
START = "giorno_inizio"
END = "giorno_fine"
LOADED_AT = "load_timestamp"

NAME_COLUMNS = (UNIT, MANAGER, CONTRACTOR)
TAX_IDENTIFIERS = (VAT_NUMBER, TAX_CODE)

# Maps retired classification codes to their successors.
RETIRED_CODES = {"z1": "z5"}

# Audit error codes. Rows with a warning are still loaded; rows with an error are rejected.
INVERTED_DATES = "warning: data fine minore di data inizio"
MISSING_MANAGER = "warning: responsabile mancante"
MISSING_AMOUNT = "error: importo mancante"


class MalformedAmountError(ValueError):
    """Raised when a load encounters an amount that cannot be parsed."""


@dataclass(frozen=True, eq=False)
class Source:
    """A publisher's feed of assignments.

    Attributes:
        feed: Short name, used for export files and in table names.
        label: Value of the ``source_system`` column.
        table: Landing table.
        columns: Mapping from warehouse column to landing column, in staging order.
        subject: Landing column of the free-text subject, whether or not it is loaded into the warehouse.
    """

    feed: str
    label: str
    table: Table
    columns: Mapping[str, str]
    subject: str

    def audit_rules(self) -> dict[str, Column]:
        """Map each error code to the condition on landing columns that triggers it."""
        return {
            INVERTED_DATES: is_inverted(self.columns[START], self.columns[END]),
            MISSING_MANAGER: is_missing(self.columns[MANAGER]),
            MISSING_AMOUNT: F.isnull(self.columns[AMOUNT]),
        }

    def malformed(self, raw_df: DataFrame) -> DataFrame:
        """Return the landing rows with a non-null amount that cannot be cast."""
        return filter_not_null(raw_df, self.columns[AMOUNT]).filter(
            F.isnull(try_to_amount(self.columns[AMOUNT]))
        )

    def cast_amounts(
        self, raw_df: DataFrame, skip_malformed: bool = False
    ) -> DataFrame:
        """Cast amounts to the schema's type if needed, rounding to cents.

        A malformed amount raises ``MalformedAmountError``, unless ``skip_malformed`` is set, which drops its row.
        """
        amount = self.columns[AMOUNT]
        if raw_df.schema[amount].dataType == self.table.schema[amount].dataType:
            return raw_df
        if skip_malformed:
            raw_df = raw_df.filter(
                F.isnull(amount) | F.isnotnull(try_to_amount(amount))
            )
        elif row := self.malformed(raw_df).first():
            raise MalformedAmountError(
                f"{self.table.name} has the malformed amount {row[amount]!r} at id {row.id}"
            )
        return raw_df.withColumn(amount, try_to_amount(amount))

    def conform(self, raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Map landing columns to warehouse columns and add ``source_system``. Name values are not normalized."""
        selected = raw_df.select(*keep, *self.columns.values()).toDF(
            *keep, *self.columns
        )
        return selected.withColumns(
            {AMOUNT: to_amount(AMOUNT), SOURCE: F.lit(self.label)}
        )

    def loadable(self, raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the conformed rows to load into the warehouse: those with a non-null amount."""
        return filter_not_null(self.conform(raw_df, keep), AMOUNT)


COLLABORAZIONE = Source(
    feed="collaborazione",
    label="incarichi di collaborazione",
    table=COLLABORAZIONE_LANDING,
    columns={
        ID: "id",
        ACT: "n_pg_atto",
        ACT_YEAR: "anno_pg_atto",
        SUBJECT: "oggetto",
        CODE: "classificazione_incarichi",
        CODE_DESCRIPTION: "descrizione_classificazione_incarichi",
        LEGAL_BASIS: "norma_o_titolo",
        AMOUNT: "importo",
        UNIT: "settore_dipartimento_area",
        MANAGER: "responsabile",
        CONTRACTOR: "ragione_sociale",
        VAT_NUMBER: "partita_iva",
        TAX_CODE: "codice_fiscale",
        START: "durata_dal",
        END: "durata_al",
    },
    subject="oggetto",
)

CONFERITI = Source(
    feed="conferiti",
    label="incarichi conferiti",
    table=CONFERITI_LANDING,
    columns={
        ID: "id",
        ACT: "n_pg_atto",
        ACT_YEAR: "anno_pg_atto",
        CODE: "classificazione_incarico",
        START: "data_inizio_incarico",
        END: "data_fine_incarico",
        AMOUNT: "compenso_previsto",
        UNIT: "struttura_conferente",
        MANAGER: "responsabile_della_struttura_conferente",
    },
    subject="descrizione_incarico",
)

# In priority order: if a dimension member appears in both sources, its attributes come from the first.
SOURCES = (COLLABORAZIONE, CONFERITI)


@dataclass(frozen=True)
class Landing:
    """Inputs to a warehouse load: each source's landing table and the manager name aliases."""

    tables: Mapping[Source, DataFrame]
    aliases: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Landing":
        """Read the landing layer in ``data_dir``. A malformed amount fails the load before it writes anything."""
        return cls.read_uncast(spark, data_dir).with_cast_amounts()

    @classmethod
    def read_uncast(cls, spark: SparkSession, data_dir: str) -> "Landing":
        """Read the landing layer with raw amounts. A missing column fails the load before it truncates the mart."""
        reads = [
            partial(
                source.table.read_checked, spark, data_dir, [source.columns[AMOUNT]]
            )
            for source in SOURCES
        ]
        return cls(
            dict(zip(SOURCES, run_concurrently(spark, *reads))),
            MANAGER_ALIASES.read(spark, data_dir),
        )

    def with_cast_amounts(self, skip_malformed: bool = False) -> "Landing":
        """Return a copy with ``Source.cast_amounts`` applied to each landing table."""
        tables = {
            source: source.cast_amounts(raw_df, skip_malformed)
            for source, raw_df in self.tables.items()
        }
        return replace(self, tables=tables)

    def fact_rows(self) -> DataFrame:
        """Return the conformed rows for the fact table. Name values are not normalized."""
        return union_all(
            source.loadable(raw_df) for source, raw_df in self.tables.items()
        )


def fact_rows(
    spark: SparkSession, data_dir: str, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Return the conformed rows for the fact table, including duplicates.

    Name values are not normalized. Title-casing is the most expensive per-row step, so jobs apply
    ``title_case_names`` after filtering, and where possible after an initial aggregation.
    """
    return union_all(
        source.loadable(source.table.read(spark, data_dir)) for source in sources
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep the rows in which none of ``columns`` is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def title_case_names(df: DataFrame) -> DataFrame:
    """Title-case the unit, manager and contractor name columns, where present."""
    return df.withColumns(
        {column: title_case(column) for column in NAME_COLUMNS if column in df.columns}
    )


def current_code() -> Column:
    """Return the classification code with retired codes replaced by their successors. Case and spaces matter."""
    return remap(CODE, RETIRED_CODES)


def spend_aggregates() -> list[Column]:
    """Return the aggregates that most reports share: the assignment count and the exact total amount."""
    return [F.count("*").alias("assignments"), total(AMOUNT).alias(AMOUNT)]


def spend_rollup_aggregates() -> list[Column]:
    """Return the aggregates that roll up ``spend_aggregates`` results to a coarser grain."""
    return [F.sum("assignments").alias("assignments"), total(AMOUNT).alias(AMOUNT)]
