"""Apply vectorized kernels to the rows of a DataFrame in size-bounded blocks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import starmart
from starmart.llm.kernels.arrays import bytes_and_offsets
from starmart.operators.sizing import estimate_size_bytes
from starmart.sources import folders
from starmart.sources.scratch import scratch_path

# Maximum text bytes and rows per block. An oversized text gets its own block. Shingle entries reserve 12 bits for the
# row index.
BLOCK_BYTES = 6 << 20
BLOCK_ROWS = 1 << 12

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Partitions with less stored data than this are coalesced.
_LEAST_PARTITION_BYTES = 256 << 10

_prepared_applications: set[str] = set()


def prepare_executors(spark: SparkSession) -> None:
    """Ship this library to the executors and set the Arrow batch size to about one block, unless already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BLOCK_BYTES * 15 // 16)
    if spark.sparkContext.applicationId in _prepared_applications:
        return
    package_dir = Path(starmart.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = scratch_path(spark, "library") + ".zip"
    folders.create_file(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_applications.add(spark.sparkContext.applicationId)


def text_or_empty(text: str = "text") -> Column:
    """Normalize a text column for all operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).alias("text")


def iter_block_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that split a batch of texts into consecutive blocks."""
    _, offsets = bytes_and_offsets(texts)
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, side="right"))
            - 1
        )
        end = min(max(byte_limit_end, start + 1), start + BLOCK_ROWS)
        yield slice(start, end)
        # Arrow's memory pool would otherwise retain the block's freed memory, where NumPy cannot reuse it.
        pa.default_memory_pool().release_unused()
        start = end


def map_texts(
    spark: SparkSession, kernel: Callable[[pa.Array], pa.Array], returns: str
) -> Column:
    """Apply ``kernel`` to blocks of the ``text`` column, returning a column with one value per text."""
    prepare_executors(spark)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[block]) for block in iter_block_slices(texts)]
        )

    return F.arrow_udf(apply_kernel, returns)(text_or_empty())


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    returns: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition's iterator of blocks. ``df`` must have a ``text`` column."""
    prepare_executors(df.sparkSession)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from kernel(
            batch[block]
            for batch in batches
            for block in iter_block_slices(batch["text"])
        )

    return df.withColumn("text", text_or_empty()).mapInArrow(apply_kernel, returns)


def map_blocks(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], pa.RecordBatch], returns: str
) -> DataFrame:
    """Apply ``kernel`` to each block of rows. ``df`` must have a ``text`` column."""
    return map_partitions(df, lambda partition: map(kernel, partition), returns)


def with_stable_row_ids(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and a unique ``row`` id that is consecutive within a partition.

    Rows are sorted within each partition, so a retried task produces the same blocks and ids.
    """
    df = docs.select(F.col("doc_id").cast("bigint"), "text")
    num_partitions = min(
        max(estimate_size_bytes(df) // _LEAST_PARTITION_BYTES, 1),
        np.iinfo(np.int32).max,
    )
    sorted_df = df.coalesce(num_partitions).sortWithinPartitions("doc_id", "text")
    return sorted_df.withColumn("row", F.monotonically_increasing_id())
