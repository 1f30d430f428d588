"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they support any path Spark can read (HDFS, object stores, mounted disks).
"""

import uuid

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    file_system, hadoop_path = _open(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Return the content of a small UTF-8 file."""
    file_system, hadoop_path = _open(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    file_system, hadoop_path = _open(spark, path)
    temp_path = hadoop_path.suffix(".pending")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    file_system, hadoop_path = _open(spark, path)
    file_system.mkdirs(hadoop_path)


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the Spark application exits."""
    path = f"{parent.rstrip('/')}/starmart-{uuid.uuid4().hex}"
    file_system, hadoop_path = _open(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory recursively. Use only for directories that the library created during this run."""
    file_system, hadoop_path = _open(spark, path)
    file_system.delete(hadoop_path, True)
