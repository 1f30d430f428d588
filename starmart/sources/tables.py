"""The input tables and their declared schemas.

A data directory stores each table as ``<name>.parquet``, either a single file or a directory of files. If one of
this library's jobs has written the table there as the layer ``<name>``, that layer's current snapshot is read
instead. This lets one job's ``out_dir`` serve as the next job's ``data_dir``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from starmart.session import apply_defaults
from starmart.sources import folders
from starmart.sources.layers import Layer

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(18, 2)

# Field metadata key for the default value that Spark uses when a column is missing from a file.
_EXISTS_DEFAULT_KEY = "EXISTS_DEFAULT"


class MissingColumnsError(ValueError):
    """Raised when a table's files are missing columns declared in its schema."""


@dataclass(frozen=True)
class Table:
    """An input table, always read with its declared schema rather than an inferred one."""

    name: str
    schema: StructType

    def path_in(self, data_dir: str) -> str:
        """Return the table's input path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return (
            apply_defaults(spark)
            .read.schema(self.schema)
            .parquet(self._current_path(spark, data_dir))
        )

    def with_types(self, types: Mapping[str, DataType]) -> "Table":
        """Return a copy of the table definition with the given column types overridden."""
        return Table(
            self.name,
            _build_schema(
                **{field.name: field.dataType for field in self.schema} | dict(types)
            ),
        )

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        """Return whether the table exists in ``data_dir``."""
        return folders.exists(spark, self._current_path(spark, data_dir))

    def as_stored(
        self, spark: SparkSession, data_dir: str, columns: Sequence[str]
    ) -> "Table":
        """Return a copy of the table definition with the types of ``columns`` taken from its Parquet files."""
        stored_types = self._stored_types(spark, self._current_path(spark, data_dir))
        return self.with_types({column: stored_types[column] for column in columns})

    def read_checked(
        self, spark: SparkSession, data_dir: str, as_stored: Sequence[str] = ()
    ) -> DataFrame:
        """Read the table, raising ``MissingColumnsError`` if any file is missing a declared column.

        Spark would otherwise silently read such a column as null. Columns in ``as_stored`` keep their stored types.
        """
        path = self._current_path(spark, data_dir)
        table = self.as_stored(spark, data_dir, as_stored)
        df = table.read(spark, data_dir)
        if len(df.inputFiles()) > 1:
            for (file,) in _find_schema_mismatch_candidates(
                spark, path, table.schema
            ).toLocalIterator():
                self._stored_types(spark, unquote(file))
        return df

    def _stored_types(self, spark: SparkSession, path: str) -> dict[str, DataType]:
        """Return the column types from one Parquet footer at ``path``, raising if a declared column is missing."""
        stored_types = {
            field.name.lower(): field.dataType
            for field in spark.read.parquet(path).schema
        }
        if missing_columns := [
            column for column in self.schema.names if column not in stored_types
        ]:
            raise MissingColumnsError(
                f"{path} lacks the columns {', '.join(missing_columns)}"
            )
        return stored_types

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream that ingests new files as they arrive."""
        reader = apply_defaults(spark).readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path must be a directory, whereas a glob can also match a single file.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")

    def _current_path(self, spark: SparkSession, data_dir: str) -> str:
        layer = Layer(spark, f"{data_dir}/{self.name}")
        return (
            layer.current().path_of(self.name)
            if layer.is_loaded()
            else self.path_in(data_dir)
        )


def _find_schema_mismatch_candidates(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Find files that may be missing columns, using a distributed scan.

    Spark fills a missing column with its declared default. The defaults here are sentinels outside the range of real
    data, so footer statistics let Spark skip files that have every column without reading their rows.
    """
    sentinels = {
        field.name: f"CAST('{_get_sentinel_value(field.dataType)}' AS {field.dataType.simpleString()})"
        for field in schema
    }
    sentinel_fields = [
        StructField(
            field.name,
            field.dataType,
            True,
            {_EXISTS_DEFAULT_KEY: sentinels[field.name]},
        )
        for field in schema
    ]
    df = spark.read.schema(StructType(sentinel_fields)).parquet(path)
    candidates_df = df.filter(
        " OR ".join(
            f"`{column}` = {sentinel}" for column, sentinel in sentinels.items()
        )
    )
    return candidates_df.select("_metadata.file_path").distinct()


def _get_sentinel_value(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType):
        return (
            f"-0{'9' * (data_type.precision - data_type.scale)}.{'9' * data_type.scale}"
        )
    integer_bits = {"byte": 8, "short": 16, "integer": 32, "long": 64}
    sentinels = {name: str(-(1 << bits - 1)) for name, bits in integer_bits.items()}
    sentinels |= {"float": "-3e38", "double": "-1e308", "string": chr(0x10FFFF)}
    return sentinels.get(data_type.typeName(), "9999-12-30")


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


COLLABORAZIONE_LANDING = Table(
    "lt_incarichi_di_collaborazione",
    _build_schema(
        id=BIGINT,
        n_pg_atto=BIGINT,
        anno_pg_atto=INT,
        oggetto=TEXT,
        classificazione_incarichi=TEXT,
        descrizione_classificazione_incarichi=TEXT,
        norma_o_titolo=TEXT,
        importo=AMOUNT,
        settore_dipartimento_area=TEXT,
        servizio=TEXT,
        uo=TEXT,
        dirigente=TEXT,
        responsabile=TEXT,
        ragione_sociale=TEXT,
        partita_iva=TEXT,
        codice_fiscale=TEXT,
        durata_dal=DATE,
        durata_al=DATE,
        curriculum_link=TEXT,
    ),
)

CONFERITI_LANDING = Table(
    "lt_incarichi_conferiti",
    _build_schema(
        id=BIGINT,
        n_pg_atto=BIGINT,
        anno_pg_atto=INT,
        classificazione_incarico=TEXT,
        descrizione_incarico=TEXT,
        data_inizio_incarico=DATE,
        data_fine_incarico=DATE,
        durata_incarico=TEXT,
        compenso_previsto=AMOUNT,
        struttura_conferente=TEXT,
        responsabile_della_struttura_conferente=TEXT,
    ),
)

MANAGER_ALIASES = Table(
    "manager_aliases",
    _build_schema(rule_no=BIGINT, variant_name=TEXT, canonical_name=TEXT),
)

COLLABORAZIONE_UPDATES = Table(
    "collaborazione_updates",
    StructType(
        _build_schema(
            update_id=BIGINT, op=TEXT, changed_at=TIMESTAMP, received_at=TIMESTAMP
        ).fields
        + COLLABORAZIONE_LANDING.schema.fields
    ),
)

EXPORT_LINES = Table(
    "export_lines",
    _build_schema(
        line_id=BIGINT, feed=TEXT, file_name=TEXT, line_no=INT, line_text=TEXT
    ),
)

SOURCE_FILES = Table(
    "source_files",
    _build_schema(
        file_id=BIGINT, repo_name=TEXT, path=TEXT, content=BinaryType(), read_error=TEXT
    ),
)

MODEL_RESPONSES = Table(
    "model_responses",
    _build_schema(
        response_id=BIGINT,
        file_id=BIGINT,
        received_at=TIMESTAMP,
        response=TEXT,
        error=TEXT,
    ),
)
