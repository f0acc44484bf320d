"""Hadoop file system helpers that work on HDFS, object stores and local disk."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def iter_glob_reversed(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over glob matches in reverse order. Paths are fetched lazily from the JVM, so stopping early is cheap."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in reversed(fs.globStatus(hadoop_path) or [])
    )


def has_content(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains a file that is neither hidden nor empty."""
    fs, hadoop_path = resolve_path(spark, f"{folder}/[!_.]*")
    return any(
        status.isFile() and status.getLen()
        for status in fs.globStatus(hadoop_path) or []
    )


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to `target`, which must not already exist."""
    fs, target_path = resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_path(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")
