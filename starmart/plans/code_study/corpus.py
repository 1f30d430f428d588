"""Select the Python and SQL files of many repositories and decode them to normalized text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import regex_alternation, decode_utf8, normalize_newlines
from starmart.operators.rows import union_all
from starmart.sources.file_tree import list_files, read_files
from starmart.sources.tables import SOURCE_FILES


@dataclass(frozen=True)
class FileFilter:
    """Case-sensitive rules for selecting the repository files to analyze.

    Attributes:
        suffixes: File extensions to include.
        skipped_folders: Tool and environment folders. A file is skipped if its folder path has one as a substring.
        skipped_paths: Exact paths to exclude; by default the script a repository uses to run its own analysis.
    """

    suffixes: tuple[str, ...] = (".py", ".sql")
    skipped_folders: tuple[str, ...] = (".github", "venv", "__pycache__")
    skipped_paths: tuple[str, ...] = ("explain_code.py",)

    def keeps(self, path: Column) -> Column:
        """True if the repository-relative ``path`` passes the filter.

        Folders that could not be listed also pass, as they may hold code files. Their path is empty or ends in ``/``.
        """
        is_unlisted_folder = path.rlike(r"(?:\A|/)\z") & F.isnotnull("read_error")
        is_selected = (
            path.rlike(rf"{regex_alternation(self.suffixes)}\z") | is_unlisted_folder
        ) & ~path.isin(list(self.skipped_paths))
        if self.skipped_folders:
            is_selected &= ~path.rlike(
                rf"{regex_alternation(self.skipped_folders)}[^/]*+/"
            )
        return is_selected


DEFAULT_FILE_FILTER = FileFilter()


def read_repositories(
    spark: SparkSession, tree_dir: str, file_filter: FileFilter = DEFAULT_FILE_FILTER
) -> DataFrame:
    """Read a folder with one subfolder per repository into the source file table's schema.

    Only selected files are opened. ``file_id`` is a hash of repository and path, so stored responses still join to
    their files after others are added. Files directly in ``tree_dir`` belong to the repository ``.``. A folder that
    cannot be listed is reported like an unreadable file.
    """
    relative_path = F.regexp_replace("path", r"\A[^/]*/", "")
    paths = list_files(spark, tree_dir)
    is_selected = file_filter.keeps(relative_path) & F.isnull("read_error")
    return union_all(
        [read_files(paths.filter(is_selected), tree_dir), paths.filter(~is_selected)]
    ).select(
        F.xxhash64("raw_path").alias("file_id"),
        F.when(F.col("path").contains("/"), F.substring_index("path", "/", 1))
        .otherwise(".")
        .alias("repo_name"),
        relative_path.alias("path"),
        "content",
        "read_error",
    )


def read_source_files(
    spark: SparkSession, data_dir: str, tree_dir: str | None = None
) -> DataFrame:
    """Read the repositories in ``tree_dir`` if given, otherwise the source file table in ``data_dir``."""
    return (
        read_repositories(spark, tree_dir)
        if tree_dir
        else SOURCE_FILES.read(spark, data_dir)
    )


def code_files(
    files: DataFrame, file_filter: FileFilter = DEFAULT_FILE_FILTER
) -> DataFrame:
    """Return the files that pass the filter, with their ``name`` and decoded ``text`` (null if unreadable).

    Invalid bytes are dropped and line endings are normalized to LF.
    """
    text = F.coalesce(normalize_newlines(decode_utf8("content")), F.lit(""))
    return files.filter(file_filter.keeps(F.col("path"))).select(
        "file_id",
        "repo_name",
        "path",
        F.substring_index("path", "/", -1).alias("name"),
        F.when(F.isnull("read_error"), text).alias("text"),
        "read_error",
    )


def filter_readable(code_files: DataFrame) -> DataFrame:
    """Keep the code files that have no read error."""
    return code_files.filter(F.isnull("read_error"))


def corpus_scan(
    spark: SparkSession, data_dir: str, tree_dir: str | None = None
) -> DataFrame:
    """Select and decode the code files. An unreadable or badly encoded file never fails the scan."""
    return code_files(read_source_files(spark, data_dir, tree_dir))
