"""Layers: directories of Parquet tables that are replaced together atomically.

Each load writes to a new, empty snapshot directory and commits by adding a manifest. Readers use the latest
snapshot that has a manifest, so after an interrupted load they see the old tables or the new ones, never a mix::

    integration/snapshot-000001-5c1f09aa/{_manifest.json, it_fact_incarichi/, ...}
    integration/snapshot-000002-e07b44d3/{it_fact_incarichi/}                        uncommitted, so ignored

A merge writes only the changed files, and its manifest references the files reused from earlier snapshots.

This module never deletes data. ``Layer.superseded`` lists the directories that a retention policy may expire.
"""

import json
import logging
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.concurrency import run_concurrently
from starmart.session import parquet_codec
from starmart.sources import folders
from starmart.sources.scratch import scratch_path

logger = logging.getLogger(__name__)

SNAPSHOT_PREFIX = "snapshot-"
MANIFEST = "_manifest.json"


@dataclass
class Snapshot:
    """The tables produced by a single load.

    Attributes:
        built_from: Name of the upstream layer's snapshot from which the tables were derived.
        settings: Build settings needed by downstream jobs.
        schemas: The schema of each stored table.
        inherited: Files reused from earlier snapshots, by table, relative to the layer directory.
        compact: Whether tables are written with ``parquet_codec`` instead of Spark's default.
    """

    spark: SparkSession
    path: str
    built_from: str | None = None
    settings: Mapping[str, Any] = field(default_factory=dict)
    schemas: dict[str, StructType] = field(default_factory=dict)
    inherited: dict[str, list[str]] = field(default_factory=dict)
    compact: bool = field(default=False, compare=False)

    @property
    def name(self) -> str:
        """The snapshot's directory name. Names within a layer sort in load order."""
        return self.path.rsplit("/", 1)[-1]

    def path_of(self, table: str) -> str:
        """Return a table's directory."""
        return f"{self.path}/{table}"

    @property
    def layer_path(self) -> str:
        """The directory of the layer that contains this snapshot."""
        return self.path.rsplit("/", 1)[0]

    def locations(self, table: str) -> list[str]:
        """Return a table's directory and inherited files, relative to the layer directory."""
        return [f"{self.name}/{table}", *self.inherited.get(table, [])]

    def read(self, table: str, files: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to ``files`` (paths relative to the layer directory)."""
        paths = [
            f"{self.layer_path}/{location}"
            for location in (self.locations(table) if files is None else files)
        ]
        return self.spark.read.schema(self.schemas[table]).parquet(*paths)

    def inherit(
        self, previous: "Snapshot", table: str, without: Collection[str] = ()
    ) -> None:
        """Reuse an unpartitioned table's files from an earlier snapshot of this layer, except those in ``without``."""
        files = {
            "/".join(file.rsplit("/", 3)[1:])
            for file in previous.read(table).inputFiles()
        }
        folders.create_folder(self.spark, self.path_of(table))
        self.schemas[table], self.inherited[table] = previous.schemas[table], sorted(
            files.difference(without)
        )

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and return a DataFrame that reads it back, with partition columns last."""
        writer = (
            df.write.option("compression", parquet_codec(self.spark))
            if self.compact
            else df.write
        )
        writer.parquet(self.path_of(table), partitionBy=list(partition_by) or None)
        self.schemas[table] = df.schema
        logger.info("wrote %s", self.path_of(table))
        return self.read(table)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several independent tables concurrently."""
        written_dfs = run_concurrently(
            self.spark,
            *[partial(self.write, table, df) for table, df in tables.items()],
        )
        return dict(zip(tables, written_dfs, strict=True))


@dataclass(frozen=True)
class Layer:
    """A directory of successive snapshots of the same set of tables."""

    spark: SparkSession
    path: str
    compact: bool = field(default=False, compare=False)

    @contextmanager
    def replace(
        self,
        built_from: Snapshot | None = None,
        settings: Mapping[str, Any] | None = None,
    ) -> Iterator[Snapshot]:
        """Yield a new, empty snapshot and commit it as the current one if the block exits without an error."""
        names = self._snapshot_names()
        version = int(names[-1].split("-")[1]) + 1 if names else 1
        path = f"{self.path}/{SNAPSHOT_PREFIX}{version:06d}-{uuid.uuid4().hex[:8]}"
        snapshot = Snapshot(
            self.spark,
            path,
            built_from and built_from.name,
            settings or {},
            compact=self.compact,
        )
        # Create the directory up front to record the attempt, even if the load stops before writing a table.
        folders.create_folder(self.spark, path)
        yield snapshot
        schemas = {
            table: schema.jsonValue()
            for table, schema in sorted(snapshot.schemas.items())
        }
        provenance = {"built_from": snapshot.built_from, "settings": snapshot.settings}
        manifest = json.dumps(
            {**provenance, "tables": schemas, "inherited": snapshot.inherited}
        )
        folders.create_file(self.spark, snapshot.path_of(MANIFEST), manifest.encode())
        logger.info("completed %s", path)

    def is_loaded(self) -> bool:
        """Return whether the layer has a committed snapshot."""
        return any(self._open(name) for name in reversed(self._snapshot_names()))

    def current(self) -> Snapshot:
        """Return the latest committed snapshot."""
        for name in reversed(self._snapshot_names()):
            if snapshot := self._open(name):
                return snapshot
        raise FileNotFoundError(f"{self.path} holds no complete load")

    def last_attempt(self) -> Snapshot | None:
        """Return the most recently started snapshot, or None if there is none or it was not committed."""
        names = self._snapshot_names()
        return self._open(names[-1]) if names else None

    def superseded(self) -> list[str]:
        """Return the paths of older snapshots, committed or not, that the current snapshot does not reference."""
        current = self.current()
        referenced = {
            file.split("/")[0] for files in current.inherited.values() for file in files
        }
        return [
            f"{self.path}/{name}"
            for name in self._snapshot_names()
            if name < current.name and name not in referenced
        ]

    def _snapshot_names(self) -> list[str]:
        return [
            name
            for name in folders.list_names(self.spark, self.path)
            if name.startswith(SNAPSHOT_PREFIX)
        ]

    def _open(self, name: str) -> Snapshot | None:
        path = f"{self.path}/{name}"
        if not folders.exists(self.spark, f"{path}/{MANIFEST}"):
            return None
        manifest = json.loads(folders.read_text(self.spark, f"{path}/{MANIFEST}"))
        schemas = {
            table: StructType.fromJson(schema)
            for table, schema in manifest["tables"].items()
        }
        inherited = manifest.get("inherited", {})
        return Snapshot(
            self.spark,
            path,
            manifest["built_from"],
            manifest["settings"],
            schemas,
            inherited,
        )


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path of ``name`` under ``out_dir``, or a new scratch path if ``out_dir`` is not set."""
    return f"{out_dir}/{name}" if out_dir else scratch_path(spark, name)


def output_layer(spark: SparkSession, out_dir: str | None, name: str) -> Layer:
    """Return the layer at ``output_path``, with ``compact`` enabled."""
    return Layer(spark, output_path(spark, out_dir, name), compact=True)


def replace_table(
    df: DataFrame, out_dir: str | None, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a single-table layer, replacing any previous load, and return a DataFrame that reads it back."""
    with output_layer(df.sparkSession, out_dir, table).replace() as snapshot:
        written_df = snapshot.write(table, df, partition_by)
    return written_df.select(df.columns) if partition_by else written_df
