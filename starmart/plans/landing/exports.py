"""Load the publishers' semicolon-separated export files into typed landing tables, quarantining malformed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import regex_alternation
from starmart.operators.records import read_records
from starmart.operators.rows import filter_without_pushdown, union_all
from starmart.operators.sizing import repartition_small_scan
from starmart.plans import assignments as A
from starmart.sources.file_tree import list_files
from starmart.sources.layers import Snapshot, output_layer, replace_table
from starmart.sources.scratch import cached
from starmart.sources.tables import EXPORT_LINES
from starmart.sources.text_lines import read_numbered_lines

QUARANTINE_TABLE = "rejected_lines"

# Feed value for files whose name does not start with a known feed.
UNKNOWN_FEED = ""

# Success markers and checksum files that writers create alongside their output.
_METADATA_FILE_PATTERN = r"\A(?:_SUCCESS|\..*\.crc)\z"


class UnknownExportError(ValueError):
    """Raised when a file matches no known feed and continuing the load could lose data."""


def read_export_lines(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Read the export lines table in ``data_dir``, or the lines of the files in ``export_dir`` if given.

    An export file's name must start with its feed, as in ``conferiti_2024.csv``. Any other file, and any that Spark
    skips because of a leading ``_`` or ``.`` in its path, is returned as one empty line with feed ``UNKNOWN_FEED``.
    """
    if not export_dir:
        return EXPORT_LINES.read(spark, data_dir)
    feed = F.regexp_extract(
        "file_name", r"\A" + regex_alternation(source.feed for source in A.SOURCES), 0
    )
    lines = (
        read_numbered_lines(spark, export_dir)
        .withColumn("feed", feed)
        .filter(F.col("feed") != UNKNOWN_FEED)
    )
    files = list_files(spark, export_dir).withColumn(
        "file_name", F.substring_index("path", "/", -1)
    )
    is_skipped = (feed == UNKNOWN_FEED) | F.col("path").rlike(r"(?:\A|/)[_.]")
    unknown_files = files.filter(
        is_skipped & ~F.col("file_name").rlike(_METADATA_FILE_PATTERN)
    )
    unknown_files = unknown_files.select(
        F.xxhash64("raw_path"), F.lit(UNKNOWN_FEED), "path", F.lit(1), F.lit("")
    )
    return lines.select(EXPORT_LINES.schema.names).union(unknown_files)


def find_unknown_feed_files(lines: DataFrame) -> DataFrame:
    """Return the first line of every file that belongs to no known feed, as a rejected line."""
    is_unknown_file = (F.col("feed") == UNKNOWN_FEED) & (F.col("line_no") == 1)
    return lines.filter(is_unknown_file).withColumn("reason", F.lit("feed"))


def filter_data_lines(lines: DataFrame, source: A.Source) -> DataFrame:
    """Return a feed's lines, excluding each file's header."""
    return lines.filter((F.col("feed") == source.feed) & (F.col("line_no") > 1))


def parse_records(lines: DataFrame, source: A.Source) -> DataFrame:
    """Parse a feed's lines into typed columns. Only malformed records get a ``reason`` and keep their raw text."""
    records = read_records(
        repartition_small_scan(filter_data_lines(lines, source)),
        "line_text",
        source.table.schema,
    )
    reason = F.when(~F.col("well_shaped"), "shape").when(
        F.size("bad_fields") > 0, "value"
    )
    validated = records.withColumn("reason", reason).drop("well_shaped")
    return validated.withColumn(
        "line_text", F.when(F.isnotnull("reason"), F.col("line_text"))
    )


def get_rejected_lines(records: DataFrame) -> DataFrame:
    """Return the malformed lines from the output of ``parse_records``, with the first invalid field of each."""
    first_bad_field = F.get("bad_fields", 0)
    return filter_without_pushdown(records, F.isnotnull("reason")).select(
        *EXPORT_LINES.schema.names,
        "reason",
        first_bad_field["column"].alias("bad_column"),
        first_bad_field["value"].alias("bad_value"),
    )


def land_feed(
    lines: DataFrame, source: A.Source, out_dir: str | None = None, strict: bool = False
) -> Snapshot:
    """Replace a feed's landing and quarantine tables, parsing each line only once.

    Files with an unknown feed are listed in the quarantine table. If this feed has no files, they may be its misnamed
    exports, so they raise ``UnknownExportError``. In ``strict`` mode they always do, and a malformed amount raises
    ``MalformedAmountError``. After either error the previous snapshot remains current.
    """
    unknown_files = find_unknown_feed_files(lines)
    if (unknown_file := unknown_files.first()) and (
        strict or lines.filter(F.col("feed") == source.feed).isEmpty()
    ):
        raise UnknownExportError(
            f"{unknown_file.file_name} belongs to no feed; its name would have to start with one"
        )
    with cached(parse_records(lines, source)) as records:
        if strict:
            _validate_amounts(records, source)
        accepted = records.filter(F.isnull("reason")).select(
            "file_name", *source.table.schema.names
        )
        rejected = union_all([get_rejected_lines(records), unknown_files])
        with output_layer(
            lines.sparkSession, out_dir, source.table.name
        ).replace() as snapshot:
            snapshot.write_all(
                {source.table.name: accepted, QUARANTINE_TABLE: rejected}
            )
    return snapshot


def _validate_amounts(records: DataFrame, source: A.Source) -> None:
    has_bad_amount = F.array_contains("bad_fields.column", source.columns[A.AMOUNT])
    if (
        bad_record := records.filter(has_bad_amount)
        .select("file_name", "line_no")
        .first()
    ):
        raise A.MalformedAmountError(
            f"malformed amount in {bad_record.file_name}, line {bad_record.line_no}"
        )


def landing_load_collaborazione(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the *collaborazione* landing table from the export lines table, or from the files in ``export_dir``."""
    lines = read_export_lines(spark, data_dir, export_dir)
    return land_feed(lines, A.COLLABORAZIONE, out_dir, strict).read(
        A.COLLABORAZIONE.table.name
    )


def landing_load_conferiti(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the *conferiti* landing table from the export lines table, or from the files in ``export_dir``."""
    lines = read_export_lines(spark, data_dir, export_dir)
    return land_feed(lines, A.CONFERITI, out_dir, strict).read(A.CONFERITI.table.name)


def landing_load_rejects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Write the rejected lines of both feeds, with the rejection reason, so the publisher can fix them."""
    lines = read_export_lines(spark, data_dir, export_dir)
    rejected = [
        get_rejected_lines(parse_records(lines, source)) for source in A.SOURCES
    ]
    rejected = union_all(
        [*rejected, find_unknown_feed_files(lines)] if export_dir else rejected
    )
    return replace_table(rejected, out_dir, QUARANTINE_TABLE)
