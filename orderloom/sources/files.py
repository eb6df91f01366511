"""File and directory helpers for any Hadoop-compatible file system."""

import json
from collections.abc import Mapping
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file, as opposed to a directory or glob pattern."""
    file_system, hadoop_path = resolve(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def count_entries(spark: SparkSession, folder: str) -> int:
    """Count the entries in a directory. Much faster than ``list_names`` for large directories."""
    file_system, hadoop_path = resolve(spark, folder)
    return (
        len(file_system.listStatus(hadoop_path))
        if file_system.exists(hadoop_path)
        else 0
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists. Atomic even on object stores."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.create(hadoop_path, False).close()


def write_record(spark: SparkSession, path: str, record: Mapping[str, Any]) -> None:
    """Write a small record to a single JSON file without triggering a Spark job."""
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(json.dumps(record).encode())


def read_record(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON record written by ``write_record``."""
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())
