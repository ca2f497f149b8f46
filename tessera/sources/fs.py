"""Small file-system calls through the session's Hadoop file system (any URI scheme)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a ``column=value`` partition level directly under ``path`` (empty if absent).

    Lists one directory level, so its cost grows with the number of
    partitions, not with the data.
    """
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    prefix = f"{column}="
    values = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            values.append(name[len(prefix):])
    return values


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, and the folders above it; an existing file is replaced."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()
