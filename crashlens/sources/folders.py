"""Listing output folders through Hadoop's file system API.

Works for any storage Spark can write to (local disk, HDFS, object stores),
which plain ``os`` calls would not. A folder written by Spark counts as
committed once its job has written the ``_SUCCESS`` marker.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

COMMIT_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def child_folders(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, committed) for each sub-folder of ``path``; empty if ``path`` is absent."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(hpath):
        if status.isDirectory():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)
            found.append((status.getPath().getName(), bool(fs.exists(marker))))
    return found


def committed_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` whose Spark write was committed."""
    return [name for name, committed in child_folders(spark, path) if committed]


def matching_parents(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the folders that hold a file matching a glob pattern, in order of name."""
    fs, hpath = _fs(spark, pattern)
    return sorted(status.getPath().getParent().toString() for status in fs.globStatus(hpath) or [])
