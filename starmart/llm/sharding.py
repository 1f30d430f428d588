"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., "Maglev", 2016).

Each key hashes to a slot in a lookup table, which maps slots to shards. Slots are divided among shards evenly or in
proportion to their weights, and adding or removing a shard moves few keys between the other shards.
"""

import heapq
import math
from collections.abc import Mapping
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import literal_array, unique_column_name
from starmart.sources.layers import Layer

SHARDS_TABLE = "shards"

# Caps the size of the broadcast lookup table, regardless of data volume.
MAX_SLOTS = 1 << 22


@dataclass(frozen=True)
class ShardTable:
    """A Maglev lookup table, defined by a positive weight per shard id and a prime number of ``slots``.

    With at least 100 slots per shard, each shard's share is within 1% of its weighted target.
    """

    weights: Mapping[int, float]
    slots: int = 65537

    def __post_init__(self) -> None:
        if not self.weights or not all(
            0 < weight < math.inf for weight in self.weights.values()
        ):
            raise ValueError(
                "there must be at least one shard, and every weight must be positive"
            )
        if not max(len(self.weights), 2) <= self.slots <= MAX_SLOTS:
            raise ValueError(
                f"there must be a slot for every shard, and at most {MAX_SLOTS}"
            )
        if any(
            self.slots % divisor == 0
            for divisor in range(2, math.isqrt(self.slots) + 1)
        ):
            raise ValueError(
                f"the number of slots must be prime, which {self.slots} is not"
            )

    @classmethod
    def even(cls, num_shards: int, slots: int = slots) -> "ShardTable":
        """Create a table of equally weighted shards numbered from 0."""
        return cls(dict.fromkeys(range(num_shards), 1), slots)

    def owners(self) -> list[int]:
        """Return the shard assigned to each slot.

        In weighted round-robin order, each shard claims the first free slot in its preference list. That list steps
        through the table with a fixed stride, and covers every slot because the slot count is prime.
        """
        owners = [None] * self.slots
        heap = [
            (1 / weight, shard, 1, *self._preference(shard))
            for shard, weight in self.weights.items()
        ]
        heapq.heapify(heap)
        for _ in range(self.slots):
            _, shard, turn, slot, stride = heap[0]
            while owners[slot] is not None:
                slot = (slot + stride) % self.slots
            owners[slot] = shard
            heapq.heapreplace(
                heap, ((turn + 1) / self.weights[shard], shard, turn + 1, slot, stride)
            )
        return owners

    def slot_of(self, key: str) -> Column:
        """Return the slot for a key column. Keys are hashed as strings, so their integer type does not matter."""
        return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(self.slots)).cast(
            "int"
        )

    def _preference(self, shard: int) -> tuple[int, int]:
        digest = sha256(str(shard).encode()).digest()
        return (
            int.from_bytes(digest[:8]) % self.slots,
            int.from_bytes(digest[8:16]) % (self.slots - 1) + 1,
        )


def assign_shards(
    df: DataFrame, table: ShardTable, key: str = "doc_id", output_col: str = "shard"
) -> DataFrame:
    """Add or replace ``output_col`` with the shard for each row's key, using a broadcast join to avoid a shuffle.

    All rows are preserved. Rows with equal keys go to the same shard, as do all rows with a null key.
    """
    slot_col = unique_column_name("slot", df)
    owner_col = unique_column_name("owner", df)
    owners = F.posexplode(literal_array(table.owners(), "int")).alias(
        slot_col, owner_col
    )
    slot_lookup = df.sparkSession.range(1, numPartitions=1).select(owners)
    joined = df.join(F.broadcast(slot_lookup), table.slot_of(key) == F.col(slot_col))
    return joined.withColumn(output_col, F.col(owner_col)).drop(slot_col, owner_col)


def find_moved_rows(
    df: DataFrame, old_table: ShardTable, new_table: ShardTable, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with their ``old_shard`` and ``new_shard``."""
    assigned = assign_shards(
        assign_shards(df, old_table, key, "old_shard"), new_table, key, "new_shard"
    )
    return assigned.filter("old_shard != new_shard")


def write_shards(
    df: DataFrame, path: str, table: ShardTable, key: str = "doc_id"
) -> None:
    """Overwrite the layer at ``path`` with one Parquet partition ``shard=<number>`` per non-empty shard.

    A shard that is too large for one task, for example because of a hot key, is split across several tasks.
    """
    settings = {"key": key, "slots": table.slots, "weights": dict(table.weights)}
    with Layer(df.sparkSession, path).replace(settings=settings) as snapshot:
        snapshot.write(
            SHARDS_TABLE,
            assign_shards(df, table, key).hint("rebalance", "shard"),
            ["shard"],
        )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_shards``. Filtering on ``shard`` prunes the other partitions."""
    return Layer(spark, path).current().read(SHARDS_TABLE)
