"""Folders on the file system that the session's paths name."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _opened(spark: SparkSession, path: str):
    context = spark.sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller made itself."""
    files, path = _opened(spark, folder)
    files.delete(path, True)


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching the glob whose write has been committed."""
    files, path = _opened(spark, f"{pattern}/_SUCCESS")
    return [status.getPath().getParent().toString() for status in files.globStatus(path) or []]
