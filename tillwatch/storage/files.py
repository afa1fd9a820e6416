"""File utilities for any Hadoop-compatible file system."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class FileVersion(NamedTuple):
    """Metadata for detecting that a file has changed without reading it."""

    path: str
    size: int
    modified: int


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files(
    spark: SparkSession, path: str, recursive: bool = True
) -> list[FileVersion]:
    """Return the sorted files at or under ``path``, which may be a glob as in Spark's readers."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    file_versions = []
    pending = [status.getPath() for status in fs.globStatus(hadoop_path) or ()]
    while pending:
        for status in fs.listStatus(pending.pop()):
            entry_path = status.getPath()
            if not status.isDirectory():
                size = status.getLen()
                modified = status.getModificationTime()
                file_versions.append(FileVersion(entry_path.toString(), size, modified))
            elif recursive:
                pending.append(entry_path)
    return sorted(file_versions)


def find_part_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of one part file in ``folder``, if any. Names are unique to each write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return next(
        (f"{folder}/{name}" for name in names if name.startswith("part-")), None
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file with ``content``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, path: str) -> str:
    """Create a folder that is deleted on application exit, and return its fully qualified path.

    The path must not already exist, so cleanup only ever deletes data that this run created.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
