"""Store the token ids of a corpus as ORC files sorted by document id.

ORC stores run-length encoded integers in stripes that tasks can read independently. Each group of
``ROW_INDEX_STRIDE`` rows has an index entry with min/max ``doc_id`` statistics and a Bloom filter, so predicate
pushdown on ``doc_id`` skips the files, stripes and row groups that cannot match.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import literal_array
from starmart.llm.kernels.arrays import list_array
from starmart.llm.tasks import map_partitions
from starmart.llm.tokenization import Encode, broadcast_tokenizer
from starmart.sources.layers import Layer, Snapshot

TOKENS_FOLDER = "tokens"
ROW_INDEX_STRIDE = 1000

_ENCODED_SCHEMA = "doc_id bigint, start_in_part bigint, n_tokens bigint, ids array<int>"
_ORC_OPTIONS = {
    # This file version supports integer RLE v2, which adds bit packing.
    "orc.write.format": "0.12",
    "orc.create.index": "true",
    "orc.row.index.stride": ROW_INDEX_STRIDE,
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": 0.01,
    # Rows are large, so the stripe size must be checked more often than the default.
    "orc.rows.between.memory.checks": ROW_INDEX_STRIDE,
    "compression": "zstd",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    stripe_bytes: int = 32 << 20,
) -> None:
    """Tokenize each document, append ``end_id`` and overwrite the token store at ``path``.

    Files are range-partitioned by document id. A manifest, written last, commits the files and records the starting
    token offset of each, so an interrupted write leaves the previous store intact.

    A null or empty text is encoded as just ``end_id``. Null ids sort first. Rows with the same id are all kept, ordered
    by text hash, and may span several files if there are many. Other columns are ignored, and empty input produces an
    empty store.
    """
    spark = docs.sparkSession
    # The text hash spreads a skewed id across partitions, and the source partition id spreads its exact duplicates.
    sort_keys = {
        "doc_id": F.col("doc_id").cast("bigint"),
        "hash": F.xxhash64("text"),
        "origin": F.spark_partition_id(),
    }
    df = docs.select("doc_id", "text").withColumns(sort_keys)
    ordered = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    encoded = map_partitions(
        ordered,
        partial(_encode_partition, broadcast_tokenizer(spark, tokenizer_file, end_id)),
        _ENCODED_SCHEMA,
    )
    with Layer(spark, path).replace() as snapshot:
        writer = encoded.withColumn("part", F.spark_partition_id()).write.options(
            **_ORC_OPTIONS
        )
        writer.option("orc.stripe.size", stripe_bytes).orc(
            snapshot.path_of(TOKENS_FOLDER)
        )
        token_counts = dict(_scan(snapshot).groupBy("part").sum("n_tokens").collect())
        offsets = accumulate(
            (token_counts.get(part, 0) for part in range(max(token_counts, default=0))),
            initial=0,
        )
        snapshot.settings = {
            "tokenizer": Path(tokenizer_file).name,
            "end_id": end_id,
            "part_starts": list(offsets),
        }


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store as ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``."""
    snapshot = Layer(spark, path).current()
    part_start = F.get(
        literal_array(snapshot.settings["part_starts"], "bigint"), F.col("part")
    )
    return _scan(snapshot).select(
        "doc_id",
        (part_start + F.col("start_in_part")).alias("start"),
        "n_tokens",
        "ids",
    )


def _scan(snapshot: Snapshot) -> DataFrame:
    return snapshot.spark.read.schema(f"{_ENCODED_SCHEMA}, part int").orc(
        snapshot.path_of(TOKENS_FOLDER)
    )


def _encode_partition(
    encode: Encode, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for block in blocks:
        ids, offsets = encode(block["text"])
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "start_in_part": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": list_array(ids.view(np.int32), offsets),
            }
        )
        tokens_written += len(ids)
