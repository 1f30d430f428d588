"""The assignments star schema: its seven dimensions and the fact table columns."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import title_case
from starmart.operators.dimensions import SOURCE, Dimension
from starmart.plans import assignments as A

_BOTH_SOURCES = tuple(source.label for source in A.SOURCES)

ACTS = Dimension(
    name="atto",
    key="ids_atto",
    natural_key=A.ACT,
    attributes=(A.ACT_YEAR, A.SUBJECT, A.LEGAL_BASIS),
    unknown={A.SUBJECT: "*** atto fittizio"},
    sources=_BOTH_SOURCES,
)

CLASSIFICATIONS = Dimension(
    name="classificazione_incarico",
    key="ids_classificazione_incarico",
    natural_key=A.CODE,
    attributes=(A.CODE_DESCRIPTION,),
    unknown={A.CODE_DESCRIPTION: "*** classificazione fittizia"},
    sources=(A.COLLABORAZIONE.label,),
    null_is_member=True,
)

UNITS = Dimension(
    name="struttura",
    key="ids_struttura",
    natural_key=A.UNIT,
    unknown={A.UNIT: "*** struttura fittizia"},
    sources=_BOTH_SOURCES,
)

CONTRACTORS = Dimension(
    name="soggetto_incaricato",
    key="ids_soggetto_incaricato",
    natural_key=A.CONTRACTOR,
    attributes=A.TAX_IDENTIFIERS,
    unknown={A.CONTRACTOR: "*** soggetto fittizio"},
    sources=(A.COLLABORAZIONE.label,),
    null_is_member=True,
)

MANAGERS = Dimension(
    name="responsabile",
    key="ids_responsabile",
    natural_key=A.MANAGER,
    unknown={A.MANAGER: "*** responsabile fittizio"},
    sources=_BOTH_SOURCES,
    numbered_in_order=True,
)

# Date dimension columns mapped to their unknown member values. The date column must come first.
UNKNOWN_DAY = {
    "giorno": date(1900, 1, 1),
    "mese": 1,
    "anno": 1900,
    "nome_mese": "*** mese fittizio",
    "trimestre": "*** trimestre fittizio",
    "giorno_settimana": "*** giorno fittizio",
}


def _define_date_dimension(name: str, suffix: str) -> Dimension:
    unknown = {column + suffix: value for column, value in UNKNOWN_DAY.items()}
    date_col, *attributes = unknown
    return Dimension(
        name,
        key=f"ids_{date_col}",
        natural_key=date_col,
        attributes=tuple(attributes),
        unknown=unknown,
    )


START_DAYS = _define_date_dimension("tempo_inizio", suffix="")
END_DAYS = _define_date_dimension("tempo_fine", suffix="_fine")

# Maps each date dimension to its assignment date column.
CALENDARS = {START_DAYS: A.START, END_DAYS: A.END}

DIMENSIONS = (ACTS, CLASSIFICATIONS, UNITS, CONTRACTORS, MANAGERS, START_DAYS, END_DAYS)

DURATION = "durata_giorni"
LANDED_CODE = "id_classificazione_incarico_originale"

FACT_KEYS = tuple(
    dimension.key
    for dimension in (
        UNITS,
        CLASSIFICATIONS,
        START_DAYS,
        END_DAYS,
        CONTRACTORS,
        MANAGERS,
        ACTS,
    )
)
_CORE_FACT_COLUMNS = (A.ROW_NUMBER, A.ID, *FACT_KEYS, A.AMOUNT, DURATION)
_TRACE_COLUMNS = (
    A.ACT,
    A.ACT_YEAR,
    LANDED_CODE,
    A.CODE,
    A.UNIT,
    A.START,
    A.END,
    A.MANAGER,
    A.CONTRACTOR,
)
_LINEAGE_COLUMNS = (SOURCE, A.LOADED_AT)

WIDE_FACT_COLUMNS = _CORE_FACT_COLUMNS + _TRACE_COLUMNS + _LINEAGE_COLUMNS
MART_FACT_COLUMNS = _CORE_FACT_COLUMNS + _LINEAGE_COLUMNS


def with_unit_member(df: DataFrame) -> DataFrame:
    """Title-case the unit name to match the unit dimension, mapping nulls to the unknown member."""
    return df.withColumn(
        A.UNIT, F.coalesce(title_case(A.UNIT), F.lit(UNITS.unknown[A.UNIT]))
    )


def with_classification_member(
    aggregated_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Remap retired codes and add ``known_code``: the code if it is in the dimension built from ``fact_df``, else null.

    ``aggregated_df`` should be pre-aggregated so that a dominant code does not skew the join.
    """
    known_codes_df = fact_df.filter(
        F.col(SOURCE).isin(*CLASSIFICATIONS.sources)
    ).select(F.col(A.CODE).alias("known_code"))
    remapped_df = aggregated_df.withColumn(A.CODE, A.current_code())
    return remapped_df.join(
        known_codes_df.distinct(), F.col(A.CODE) == F.col("known_code"), "left"
    )
