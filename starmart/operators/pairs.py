"""Generate row pairs within a group, for reports that need the individual pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import shuffle_partitions


def find_conflicting_pairs(
    df: DataFrame,
    key: str,
    attributes: Sequence[str],
    group_size_col: str,
    rows_per_tile: int = 500,
) -> DataFrame:
    """Return each ordered pair of rows that share ``key`` but differ in ``attributes``, prefixed ``a_`` and ``b_``.

    ``group_size_col`` holds the row count for the key. The output is quadratic in that count, so the self-join of a
    large group is split into tiles of about ``rows_per_tile`` rows per side, which are distributed across tasks.
    """
    num_tiles = F.ceil(F.col(group_size_col) / rows_per_tile).cast("int")
    tile_id = F.pmod(F.hash(*attributes), num_tiles)
    all_tile_ids = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    join_keys = [key, "_a_tile", "_b_tile"]
    candidates = df.filter(F.col(group_size_col) > 1)

    def build_join_side(
        side: str, other_side: str, columns: Sequence[str]
    ) -> DataFrame:
        tiled = candidates.select(
            *columns,
            tile_id.alias(f"_{side}_tile"),
            all_tile_ids.alias(f"_{other_side}_tile"),
        )
        return tiled.withColumnsRenamed(
            {column: f"{side}_{column}" for column in attributes}
        )

    # An explicit partition count stops Spark from coalescing tiles, whose input is far smaller than their output.
    left = build_join_side("a", "b", df.columns).repartition(
        shuffle_partitions(df.sparkSession), *join_keys
    )
    right = build_join_side("b", "a", [key, *attributes])
    has_conflict = " OR ".join(
        f"NOT (`a_{column}` <=> `b_{column}`)" for column in attributes
    )
    return left.join(right, join_keys).filter(has_conflict).drop("_a_tile", "_b_tile")
