"""Read text files as numbered lines, splitting large files across tasks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.scratch import materialize


def read_numbered_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``line_id``, ``file_name``, ``line_no`` (1-based) and ``line_text`` for all files under ``input_dir``.

    Lines within a file block get consecutive IDs. Once the IDs are materialized, each line number is the line's
    position in its block plus the number of lines in the file's preceding blocks.
    """
    raw_df = spark.read.text(input_dir, recursiveFileLookup=True).select(
        F.monotonically_increasing_id().alias("line_id"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").alias("line_text"),
    )
    lines_df = materialize(raw_df, "lines")

    block_keys = ["file_path", "file_block_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    # The path is percent-encoded. Escape plus signs so they are not decoded as spaces.
    file_name = F.url_decode(
        F.replace(F.substring_index("file_path", "/", -1), F.lit("+"), F.lit("%2B"))
    )
    block_offsets_df = (
        lines_df.groupBy(block_keys)
        .agg(F.count("*").alias("lines"), F.max("line_id").alias("last_id"))
        .select(
            *block_keys,
            file_name.alias("file_name"),
            (cumulative_lines - F.col("last_id")).alias("shift")
        )
    )
    line_no = (F.col("line_id") + F.col("shift")).cast("int")
    return lines_df.join(block_offsets_df, block_keys).select(
        "line_id", "file_name", line_no.alias("line_no"), "line_text"
    )
