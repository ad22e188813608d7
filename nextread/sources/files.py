"""Helpers for small files, such as markers and model metadata, on any Hadoop file system."""

import json
import time
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def describe_file(spark: SparkSession, path: str) -> str:
    """Return a file's full path, size and modification time as one string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's sorted entries, skipping those Spark hides; empty if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def set_mtimes_in_name_order(spark: SparkSession, folder: str) -> int:
    """Set modification times so a stream reads the files in name order; return the file count."""
    names = list_names(spark, folder)
    now_ms = time.time_ns() // 1_000_000
    for age_seconds, name in enumerate(reversed(names)):
        fs, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{name}")
        fs.setTimes(hadoop_path, now_ms - 1_000 * age_seconds, -1)
    return len(names)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a JSON file, overwriting any existing one."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a JSON file; raise ``FileExistsError`` if it already exists."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_json(spark, temp_path, content)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"another writer has already created {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
