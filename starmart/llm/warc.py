"""Read web archives (WARC, ISO 28500): split files into records, and records into fields, HTTP headers and payload."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tasks import BLOCK_BYTES, prepare_executors
from starmart.operators.rows import union_all

_BLANK_LINE = "\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,10})\s*$")
_RECORD_SCHEMA = pa.schema(
    {"file": pa.string(), "record": pa.binary(), "read_error": pa.string()}
)


def read_records(
    spark: SparkSession, path: str, whole_file_bytes: int = 64 << 20
) -> DataFrame:
    """Read the plain or gzipped WARC files under ``path``, returning each raw ``record`` and its source ``file``.

    Spark loads files of up to ``whole_file_bytes`` fully into memory. Larger files are streamed, so a task holds only
    a few records at a time, and must be on a filesystem PyArrow supports: a mounted disk, HDFS, S3, GCS or Azure.
    A corrupt file yields the records read before the error, followed by one row with ``read_error`` set.
    """
    prepare_executors(spark)
    files = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    is_small = F.col("length") <= whole_file_bytes
    sources = union_all(
        [
            files.filter(is_small).select("path", "content"),
            files.filter(~is_small).select("path"),
        ]
    )
    return sources.mapInArrow(
        _split_files, "file string, record binary, read_error string"
    )


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for row in _split_file(
                path,
                (
                    pa.BufferReader(content.as_buffer())
                    if content.is_valid
                    else _open(path)
                ),
            ):
                rows.append(row)
                if (
                    buffered_bytes := buffered_bytes + len(row.get("record", b""))
                ) >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _open(path: str) -> pa.NativeFile:
    """Open a Hadoop path with PyArrow. Hadoop paths are not percent-encoded and use the ``s3a`` scheme for S3."""
    file_system, location = fs.FileSystem.from_uri(
        quote(re.sub(r"\As3a:", "s3:", path), safe="/:@")
    )
    return file_system.open_input_stream(location, compression=None)


def _split_file(path: str, source: pa.NativeFile) -> Iterator[dict]:
    with io.BufferedReader(source, BLOCK_BYTES) as stream:
        try:
            for record in _iter_records(
                gzip.open(stream) if stream.peek(2).startswith(_GZIP_MAGIC) else stream
            ):
                yield {"file": path, "record": record}
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            yield {"file": path, "read_error": str(error)}


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    for version_line in filter(bytes.strip, stream):
        lines = [version_line]
        while lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines)
        if not version_line.startswith(b"WARC/") or not (
            length_match := _CONTENT_LENGTH.search(header)
        ):
            raise ValueError("a record has no version line or no length")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise EOFError("the last record is cut short")
        yield header + block


def get_header(headers: Column | str, name: str) -> Column:
    """Return the first value of an HTTP header or WARC field, or null if absent. ``name`` must be lowercase."""
    return F.get(F.filter(headers, lambda entry: entry["name"] == name), 0)["value"]


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the binary ``record`` column into structured columns.

    Returns ``record_id``, ``record_type``, ``target_uri``, ``captured_at`` and all WARC ``fields``, plus ``status``,
    ``headers`` and ``payload`` for HTTP responses. Fields and headers are arrays of lowercase ``name`` and ``value``
    structs. ``is_complete`` is true if the content block has its declared length and is not marked as truncated.
    Values missing from a null or malformed record are null. Other input columns are dropped.
    """

    # Casting binary to string preserves the bytes, so byte offsets are valid for both types.
    def extract_header(content_col: str) -> Column:
        return F.substring_index(F.col(content_col).cast("string"), _BLANK_LINE, 1)

    def extract_body(content_col: str, header_col: str) -> Column:
        return F.substr(
            F.col(content_col), F.octet_length(header_col) + len(_BLANK_LINE) + 1
        )

    length = get_header("fields", "content-length").try_cast("int")
    has_declared_length = F.length("block") == F.col("declared")
    is_http = F.col("block").cast("string").startswith("HTTP/")
    return (
        records.select("record", extract_header("record").alias("head"))
        .select(
            _parse_headers("head").alias("fields"),
            extract_body("record", "head").alias("rest"),
        )
        .select(
            "fields",
            length.alias("declared"),
            F.substr(F.col("rest"), F.lit(1), length).alias("block"),
        )
        .select("*", F.when(is_http, extract_header("block")).alias("http_head"))
        .select(
            get_header("fields", "warc-record-id").alias("record_id"),
            F.lower(get_header("fields", "warc-type")).alias("record_type"),
            get_header("fields", "warc-target-uri").alias("target_uri"),
            get_header("fields", "warc-date")
            .try_cast("timestamp")
            .alias("captured_at"),
            "fields",
            F.regexp_extract("http_head", r"\AHTTP/\S+ +(\d{3})", 1)
            .try_cast("int")
            .alias("status"),
            _parse_headers("http_head").alias("headers"),
            extract_body("block", "http_head").alias("payload"),
            (
                has_declared_length & get_header("fields", "warc-truncated").isNull()
            ).alias("is_complete"),
        )
    )


def _parse_headers(header_col: str) -> Column:
    """Parse a header section into name/value structs, skipping the start line and unfolding continuation lines."""
    lines = F.split(
        F.regexp_replace(F.make_valid_utf8(header_col), r"\r\n[ \t]+", " "), "\r\n"
    )

    def parse_line(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.substr(line, F.instr(line, ":") + 1)
        return F.struct(
            F.lower(F.trim(name)).alias("name"),
            F.btrim(value, F.lit(" \t\r\n")).alias("value"),
        )

    return F.transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        parse_line,
    )
