"""Copy-on-write table updates that rewrite only the files containing affected rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join, bitmap_filtered_join
from starmart.sources.layers import Snapshot


def replace_rows(
    before: Snapshot,
    after: Snapshot,
    table: str,
    leaving: DataFrame,
    entering: DataFrame,
) -> None:
    """Build ``table`` in ``after`` from ``before``, deleting rows that match ``leaving`` and inserting ``entering``.

    The columns of ``leaving`` are the join keys, and matching is null-safe. Only those columns are read to find the
    affected files.
    """
    existing_df = before.read(table)
    file_col = F.substring_index(F.col("_metadata.file_path"), "/", -3).alias("_file")
    matched_df = lookup_join(
        existing_df.select(*leaving.columns, file_col),
        leaving,
        leaving.columns,
        "left_semi",
        match_nulls=True,
    )
    stale_files = {file for (file,) in matched_df.select("_file").distinct().collect()}

    retained_df = bitmap_filtered_join(
        before.read(table, stale_files),
        leaving,
        leaving.columns,
        "left_anti",
        match_nulls=True,
    )
    after.write(table, retained_df.union(entering.select(existing_df.columns)))
    after.inherit(before, table, without=stale_files)
