"""Recursively list and read the files in a directory, running both steps on the executors.

Spark's ``binaryFile`` source skips empty files and names that start with ``_`` or ``.``, such as
``__init__.py``, and cannot report per-file read errors.
"""

import os
import posixpath
import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.rows import literal_rows, union_all
from starmart.session import shuffle_partitions
from starmart.sources.scratch import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COLUMNS = "raw_path binary, is_folder boolean, content binary, read_error string"
_SCHEMA = pa.schema(
    {
        "raw_path": pa.binary(),
        "is_folder": pa.bool_(),
        "content": pa.binary(),
        "read_error": pa.string(),
    }
)
_BATCH_BYTES = 16 << 20
_ROW_BYTES = 500


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under ``root``, plus a ``read_error`` row for each subdirectory that fails to list.

    ``raw_path`` is the exact path relative to ``root``; ``path`` is its text form, with invalid UTF-8 replaced by
    U+FFFD. Directory paths end in ``/``. Directory symlinks are not followed. Each tree level is one Spark job.
    """
    directories_df = literal_rows(spark, [("",)], "raw_path binary")
    level_dfs = []
    while not directories_df.isEmpty():
        level_dfs.append(
            materialize(_map_paths(directories_df, _list_directory, root), "listing")
        )
        directories_df = level_dfs[-1].filter("is_folder")
    return _with_path(
        union_all(level_dfs).filter("NOT is_folder").select("raw_path", "read_error")
    )


def read_files(files_df: DataFrame, root: str) -> DataFrame:
    """Return each listed file with its ``content``, or with a ``read_error`` if it could not be read."""
    return _with_path(_map_paths(files_df, _read, root).drop("is_folder"))


def _with_path(df: DataFrame) -> DataFrame:
    return df.withColumn("path", F.make_valid_utf8(F.col("raw_path").cast("string")))


def _map_paths(df: DataFrame, visit, root: str) -> DataFrame:
    paths_df = df.select("raw_path").repartition(
        shuffle_partitions(df.sparkSession), "raw_path"
    )
    return paths_df.mapInArrow(
        partial(
            _map_path_batches, visit, root if "://" in root else os.path.abspath(root)
        ),
        _COLUMNS,
    )


def _map_path_batches(
    visit, root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = fs.FileSystem.from_uri(root)
    rows, size_bytes = [], 0
    for path in (path for batch in batches for path in batch["raw_path"].to_pylist()):
        for row in visit(file_system, posixpath.join(base_path.encode(), path), path):
            rows.append(row)
            if (
                size_bytes := size_bytes + _ROW_BYTES + len(row.get("content", b""))
            ) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                rows, size_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


def _list_directory(
    file_system: fs.FileSystem, location: bytes, path: bytes
) -> Iterator[dict]:
    try:
        for name, is_folder in _children(file_system, location):
            yield {"raw_path": path + name + b"/" * is_folder, "is_folder": is_folder}
    except OSError as error:
        if not path:
            raise
        yield {"raw_path": path, "is_folder": False, "read_error": str(error)}


def _children(
    file_system: fs.FileSystem, folder: bytes
) -> Iterator[tuple[bytes, bool]]:
    if isinstance(file_system, fs.LocalFileSystem):
        # Arrow would follow directory symlinks, skip broken symlinks and reject non-UTF-8 names.
        with os.scandir(folder) as entries:
            yield from (
                (entry.name, entry.is_dir(follow_symlinks=False)) for entry in entries
            )
    else:
        for child in file_system.get_file_info(fs.FileSelector(folder.decode())):
            yield child.base_name.encode(), child.type == fs.FileType.Directory


def _read(file_system: fs.FileSystem, location: bytes, path: bytes) -> Iterator[dict]:
    is_local = isinstance(file_system, fs.LocalFileSystem)
    try:
        with (
            open(location, "rb")
            if is_local
            else file_system.open_input_file(location.decode())
        ) as stream:
            yield {"raw_path": path, "content": stream.read()}
    except OSError as error:
        yield {"raw_path": path, "read_error": str(error)}
