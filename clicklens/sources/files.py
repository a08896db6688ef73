"""Questions about paths, answered by the file system that Spark uses for them."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match a glob pattern; none if a part of it does not exist."""
    files, place = _hadoop(spark, pattern)
    return [status.getPath().toString() for status in files.globStatus(place) or ()]


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file, not a folder."""
    files, place = _hadoop(spark, path)
    return files.exists(place) and files.getFileStatus(place).isFile()
