"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import re
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_ENTRY_FILE = "entry.json"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and independent of the working directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Hadoop matches the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def last_numbered_name(spark: SparkSession, folder: str) -> str | None:
    """Return the last name in a folder that starts with a digit, without fetching the others."""
    fs, pattern = resolve_hadoop_path(spark, f"{escape_glob(folder)}/[0-9]*")
    sorted_statuses = fs.globStatus(pattern)
    return sorted_statuses[-1].getPath().getName() if sorted_statuses else None


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def read_entry(spark: SparkSession, folder: str) -> str:
    """Read the content that ``create_entry`` wrote to a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{_ENTRY_FILE}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_entry(spark: SparkSession, parent: str, name: str, content: str) -> bool:
    """Atomically create the entry folder ``parent/name`` if absent, returning True on success.

    The content is written to a hidden folder, which is then renamed. A rename can replace a file
    but never a non-empty folder, so exactly one concurrent writer reads its own content back.
    """
    temp_folder = f"{parent}/_{uuid4().hex}"
    target = f"{parent}/{name}"
    fs, temp_file = resolve_hadoop_path(spark, f"{temp_folder}/{_ENTRY_FILE}")
    stream = fs.create(temp_file, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    fs.rename(temp_file.getParent(), resolve_hadoop_path(spark, target)[1])
    return read_entry(spark, target) == content
