"""Helpers built on the Hadoop FileSystem API, so they support any path Spark can read."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(base_path: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *segments])


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and fully qualified Path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    return resolve_path(spark, first)[1].equals(resolve_path(spark, second)[1])


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a committed Spark write."""
    fs, success_marker = resolve_path(spark, join_path(path, "_SUCCESS"))
    return fs.exists(success_marker)


def list_partition_values(
    spark: SparkSession, table_path: str, column: str
) -> list[str]:
    """List the partition values from a table's ``column=value`` directories."""
    fs, hadoop_path = resolve_path(spark, table_path)
    if not fs.exists(hadoop_path):
        return []
    prefix = f"{column}="
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def get_file_version(spark: SparkSession, path: str) -> str:
    """Return a version identifier built from the file's size and modification time."""
    fs, hadoop_path = resolve_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getLen()}-{status.getModificationTime()}"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move the ``source`` directory, if it exists, to ``target``, which must not exist."""
    (fs, source_path), (_, target_path) = resolve_path(spark, source), resolve_path(
        spark, target
    )
    if not fs.exists(source_path):
        return
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}.")
