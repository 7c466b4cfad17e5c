"""File and path operations on any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


def join(directory: str, *parts: str) -> str:
    return "/".join([str(directory).rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, directory: str, name: str) -> int:
    """Return a file or directory's size in bytes. Ignores ``directory`` if ``name`` is a URI."""
    fs, hadoop_path = _get_fs_and_path(
        spark, name if ":" in name else join(directory, name)
    )
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so it resolves the same way for every reader."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def matches(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths under ``directory`` that match a glob pattern, sorted by name."""
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", directory)
    fs, hadoop_path = _get_fs_and_path(spark, join(escaped_dir, pattern))
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. ``new_path`` must not already exist."""
    (fs, source), (_, target) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"cannot rename {path} to {new_path}")


def concatenate(spark: SparkSession, paths: Iterable[str], output_path: str) -> None:
    """Concatenate files by streaming them into a new file that is safe to edit manually."""
    fs, target = _get_fs_and_path(spark, output_path)
    if fs.getUri().getScheme() == "file":
        # Skip the checksum file, which would make Spark reject the output after a manual edit.
        fs = fs.getRawFileSystem()
    out = fs.create(target, False)
    try:
        for path in paths:
            source_fs, source = _get_fs_and_path(spark, path)
            stream = source_fs.open(source)
            try:
                stream.transferTo(out)
            finally:
                stream.close()
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, directory: str, name: str, text: str
) -> None:
    """Write a small file atomically via a temporary file. The target must not already exist."""
    fs, target = _get_fs_and_path(spark, join(directory, name))
    _, temp_path = _get_fs_and_path(
        spark, join(directory, f".pending-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(temp_path, target):
        fs.delete(temp_path, False)
        raise FileExistsError(f"{join(directory, name)} was written by another job")
