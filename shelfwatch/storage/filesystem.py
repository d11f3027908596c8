"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(directory: str, *parts: str) -> str:
    """Join path segments onto ``directory``. Unlike ``pathlib``, this preserves URI schemes."""
    return "/".join((str(directory).rstrip("/"), *parts))


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and host, in the format used by Spark's file sources."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def from_uri(uri: str) -> str:
    """Convert a URI from ``DataFrame.inputFiles`` to the :func:`qualified_path` format."""
    return unquote(uri.replace(":///", ":/", 1))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", str(path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory. The path must exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_children(spark: SparkSession, directory: str) -> list[str]:
    """List the paths of a directory's immediate children."""
    fs, hadoop_path = _resolve_path(spark, directory)
    return [
        join(directory, child.getPath().getName())
        for child in fs.listStatus(hadoop_path)
    ]


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """List the files that match a glob pattern, excluding directories."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or ()
    return [match.getPath().toString() for match in matches if match.isFile()]


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path that matches a glob pattern, or ``None``."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The path must not already exist."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, resolved_source = _resolve_path(spark, source)
    _, resolved_target = _resolve_path(spark, target)
    if fs.exists(resolved_target):
        raise FileExistsError(target)
    if not fs.exists(resolved_target.getParent()):
        fs.mkdirs(resolved_target.getParent())
    if not fs.rename(resolved_source, resolved_target):
        raise OSError(f"could not move {source} to {target}")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Atomically copy a file, preserving its modification time."""
    temp_path = f"{target}.{uuid.uuid4().hex}.draft"
    source_fs, resolved_source = _resolve_path(spark, source)
    target_fs, resolved_temp = _resolve_path(spark, temp_path)
    with (
        closing(source_fs.open(resolved_source)) as input_stream,
        closing(target_fs.create(resolved_temp, False)) as output_stream,
    ):
        input_stream.transferTo(output_stream)
    mtime = source_fs.getFileStatus(resolved_source).getModificationTime()
    target_fs.setTimes(resolved_temp, mtime, -1)
    move(spark, temp_path, target)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this run."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
