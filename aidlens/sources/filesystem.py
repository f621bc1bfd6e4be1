"""File and directory helpers for any Hadoop-compatible file system that Spark is configured to use."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from aidlens.errors import DataContractError


class FileInfo(NamedTuple):
    """A file's full `path`, `name` relative to the listed directory, size in bytes and modification time in ms."""

    path: str
    name: str
    size: int
    modified: int


def _get_fs_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, including the scheme, that Spark resolves a path to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def list_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """Recursively list the files at or under a path, including the empty files that Spark's readers skip.

    Like those readers, this ignores names that start with '.' or '_'.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise DataContractError(f"there is nothing at {path}")
    root, files = fs.makeQualified(hadoop_path), []
    pending_dirs, prefix = [root], root.toString()
    while pending_dirs:
        for status in fs.listStatus(pending_dirs.pop()):
            full_path = status.getPath().toString()
            if full_path.rpartition("/")[2].startswith((".", "_")):
                continue
            if status.isDirectory():
                pending_dirs.append(status.getPath())
            else:
                relative_path = full_path.removeprefix(prefix).lstrip("/")
                files.append(
                    FileInfo(
                        full_path,
                        relative_path,
                        status.getLen(),
                        status.getModificationTime(),
                    )
                )
    return sorted(files)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under `parent` and delete it recursively on exit."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a single UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    return spark.read.text(path, wholetext=True).first().value
