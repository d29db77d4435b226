"""Helpers for small control files on any Hadoop-compatible file system configured in Spark."""

import json
from typing import Any

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return the path or glob pattern, or raise `FileNotFoundError` naming the missing input."""
    if not count_matches(spark, path):
        raise FileNotFoundError(f"{description} not found at {path}")
    return path


def copy_into(spark: SparkSession, path: str, target_dir: str) -> None:
    """Copy a small file or directory, such as a model, into an existing directory."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    source = resolve_path(spark, path)
    target = resolve_path(spark, target_dir)
    file_util.copy(*source, *target, False, spark._jsc.hadoopConfiguration())


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was published by another writer")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file written by `publish_json`."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
