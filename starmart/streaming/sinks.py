"""Parquet tables that a ``foreachBatch`` function can append to or upsert into with exactly-once semantics.

A table is a short list of directories, called *parts*. Each micro-batch writes a new part and then commits the full
list to ``_commits/<batch>``, so partial writes are never visible and batches replayed after a restart add no
duplicates. Small parts are compacted into geometrically larger ones, so the number of parts, the cost of finding the
latest commit and the write amplification all grow only logarithmically with the age of the stream.
"""

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starmart.operators.joins import join_on
from starmart.operators.rows import latest_per_key
from starmart.sources import folders

BATCH = "_batch"

# Batch ID of a table's initial load, which precedes the stream's first batch.
INITIAL_BATCH_ID = -1

# The newest parts are compacted once a table has at least this many parts.
MERGE_FROM_PARTS = 8

# Approximate maximum rows per bucket. Parts of an upsert table are hash-bucketed on the first key column.
BUCKET_ROWS = 500_000

_BUCKET = "bucket_of_key"


class Part(NamedTuple):
    """Metadata for one data directory of a table. The bucket count is a power of two."""

    name: str
    rows: int
    buckets: int = 1


@dataclass(frozen=True)
class AppendTable:
    """An append-only table holding the rows of all batches. Every batch must be written, even an empty one."""

    spark: SparkSession
    path: str
    schema: StructType

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return folders.exists(self.spark, self._commit_path(batch_id))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit a batch, unless an earlier attempt already committed it."""
        if self.has_batch(batch_id):
            # Evaluate the batch anyway: Spark only saves streaming state when the batch is computed.
            df.write.format("noop").mode("append").save()
            return
        part_name = _part_name(batch_id)
        batch_df = df.select(
            *self.schema.names, F.lit(batch_id).cast("bigint").alias(BATCH)
        )
        batch_df.write.parquet(f"{self.path}/{part_name}")
        parts = self._parts(batch_id - 1)
        if row_count := self._scan([part_name]).count():
            parts = self._with_part(parts, Part(part_name, row_count), batch_id)
        folders.create_file(
            self.spark, self._commit_path(batch_id), json.dumps(parts).encode()
        )

    def read(self) -> DataFrame:
        """Scan all committed rows."""
        return self._scan(
            [part.name for part in self._parts(self._latest_batch())]
        ).drop(BATCH)

    def _with_part(
        self, parts: list[Part], new_part: Part, batch_id: int
    ) -> list[Part]:
        to_compact = [new_part]
        should_compact = len(parts) >= MERGE_FROM_PARTS
        while (
            should_compact
            and parts
            and parts[-1].rows <= 2 * sum(part.rows for part in to_compact)
        ):
            to_compact.append(parts.pop())
        row_count = sum(part.rows for part in to_compact)
        compacted = Part(_part_name(batch_id), row_count, self._buckets(row_count))
        if to_compact == [new_part] and compacted.buckets == 1:
            return [*parts, new_part]

        df = self._merged(self._scan([part.name for part in to_compact]), to_compact)
        path = f"{self.path}/{compacted.name}"
        if compacted.buckets == 1:
            df.hint("rebalance").write.parquet(path)
        else:
            bucketed_df = df.withColumn(_BUCKET, self._bucket(compacted.buckets)).hint(
                "rebalance", _BUCKET
            )
            bucketed_df.write.parquet(path, partitionBy=_BUCKET)
        return [*parts, compacted]

    def _buckets(self, row_count: int) -> int:
        return 1

    def _bucket(self, buckets: int) -> Column:
        return F.lit(0)

    def _merged(self, df: DataFrame, parts: Sequence[Part]) -> DataFrame:
        return df

    def _commit_path(self, batch_id: int) -> str:
        return f"{self.path}/_commits/{batch_id}"

    def _latest_batch(self) -> int:
        """Find the latest commit by exponential search over the consecutive batch IDs, avoiding a directory listing."""
        latest, step = INITIAL_BATCH_ID, 1
        while self.has_batch(latest + step):
            latest, step = latest + step, step * 2
        while step := step // 2:
            latest += step * self.has_batch(latest + step)
        return latest

    def _parts(self, batch_id: int) -> list[Part]:
        if batch_id <= INITIAL_BATCH_ID and not self.has_batch(batch_id):
            return []
        return [
            Part(*part)
            for part in json.loads(
                folders.read_text(self.spark, self._commit_path(batch_id))
            )
        ]

    def _scan(self, subdirs: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField(BATCH, LongType())])
        )
        return reader.parquet(
            *[f"{self.path}/{subdir}" for subdir in subdirs], recursiveFileLookup=True
        )


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """A merge-on-read table that keeps the latest row per key by ``order``, which defaults to write order.

    A batch writes only its changed rows, at most one per key.
    """

    keys: Sequence[str]
    order: Sequence[str] = (BATCH,)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding batch ``before``.

        If ``matching`` is given, semi-join against it on the first key column and scan only the relevant buckets.
        """
        parts = self._parts(self._latest_batch() if before is None else before - 1)
        if matching is None:
            df = self._scan([part.name for part in parts])
        else:
            keys_df = matching.select(self.keys[0])
            df = join_on(
                self._scan(self._folders_with(keys_df, parts)),
                keys_df,
                self.keys[:1],
                "left_semi",
            )
        return self._merged(df, parts).select(self.schema.names)

    def _folders_with(self, keys_df: DataFrame, parts: Sequence[Part]) -> list[str]:
        unbucketed = [part for part in parts if part.buckets == 1]
        bucketed = [part for part in parts if part.buckets > 1]
        max_buckets = max((part.buckets for part in bucketed), default=0)
        bucket_ids = (
            keys_df.select(self._bucket(max_buckets)).distinct().collect()
            if bucketed
            else []
        )
        bucket_dirs = {
            f"{part.name}/{_BUCKET}={bucket % part.buckets}"
            for part in bucketed
            for (bucket,) in bucket_ids
        }
        existing_dirs = [
            subdir
            for subdir in sorted(bucket_dirs)
            if folders.exists(self.spark, f"{self.path}/{subdir}")
        ]
        return [part.name for part in unbucketed] + existing_dirs

    def _buckets(self, row_count: int) -> int:
        return 1 << (math.ceil(row_count / BUCKET_ROWS) - 1).bit_length()

    def _bucket(self, buckets: int) -> Column:
        key_field = self.schema[self.keys[0]]
        return F.pmod(
            F.xxhash64(F.col(key_field.name).cast(key_field.dataType)), F.lit(buckets)
        )

    def _merged(self, df: DataFrame, parts: Sequence[Part]) -> DataFrame:
        return latest_per_key(df, self.keys, self.order) if len(parts) > 1 else df


def _part_name(batch_id: int) -> str:
    return f"batch{batch_id}-{uuid.uuid4().hex[:8]}"
