"""Utilities for paths and small control files on any Hadoop-compatible file system.

This module handles only listings, specs and progress records, never table data. It never deletes
files.
"""

from __future__ import annotations

import re
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join(root: str, *names: str) -> str:
    return "/".join([root.rstrip("/"), *names])


def base_name(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)


def get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so that equivalent paths compare equal."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def contains(spark: SparkSession, outer: str, inner: str) -> bool:
    """Return whether ``inner`` equals ``outer`` or is nested under it."""
    return join(qualify_path(spark, inner), "").startswith(
        join(qualify_path(spark, outer), "")
    )


def overlaps(spark: SparkSession, source: str, target: str) -> bool:
    """Return whether ``target`` equals, contains or is under ``source``, which may be a glob."""
    return any(
        contains(spark, path, target) or contains(spark, target, path)
        for path in glob(spark, source) or [source]
    )


def build_globs_excluding(spark: SparkSession, root: str, excluded: str) -> list[str]:
    """Build glob patterns that cover the data under ``root``, except the ``excluded`` directory."""
    if not contains(spark, root, excluded):
        return [escape_glob(root)]
    return [
        pattern
        for child in glob(spark, join(escape_glob(root), "[^._]*"))
        if child != qualify_path(spark, excluded)
        for pattern in build_globs_excluding(spark, child, excluded)
    ]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified URIs that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory has the ``_SUCCESS`` marker of a fully committed write."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def mark_committed(spark: SparkSession, folder: str) -> None:
    write_text(spark, join(folder, SUCCESS_MARKER), "")


def list_committed_folders(
    spark: SparkSession, root: str, pattern: str = "*"
) -> list[str]:
    """List the committed directories directly under ``root``, sorted by name."""
    markers = glob(spark, join(root, pattern, SUCCESS_MARKER))
    return [marker.rpartition("/")[0] for marker in markers]


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no file {path}")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")
