"""File listing and marker file utilities for any Hadoop-compatible file system (HDFS, object stores, local)."""

import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession

from speclake.session import map_concurrently

# Matches the output of a table write: part files, markers, their checksums, and staging directories of aborted jobs.
TABLE_FILE_PATTERN = re.compile(
    r"(.*/)?\.?(part-[^/]*|_SUCCESS|_VERSION)(\.crc)?|(_temporary|__magic|\.spark-staging-).*/.*"
)


class FileInfo(NamedTuple):
    """Metadata for a listed file. `name` is its path relative to the listed folder."""

    name: str
    path: str
    size: int
    modified_ms: int


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def scanned_uri(uri: str) -> str:
    """Normalize a file URI to the format of `_metadata.file_path`."""
    return re.sub(r"^(\w+):///", r"\1:/", uri)


def listed_path(uri: str) -> str:
    """Convert a file URI to the URL-decoded path that listings return and readers accept."""
    return unquote(scanned_uri(uri))


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or folder with this name, as they do marker files."""
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


def list_files(
    spark: SparkSession, folder: str, recursive: bool = False, hidden: bool = False
) -> list[FileInfo]:
    """List a folder's files, including empty ones. With `hidden`, also include those that Spark's readers ignore.

    Subfolders are traversed breadth-first, and those at the same depth are listed concurrently.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, folder)

    def list_folder(entry: tuple) -> tuple[list[FileInfo], list[tuple]]:
        (prefix, parent), files, folders = entry, [], []
        for status in fs.listStatus(parent):
            child = status.getPath()
            path = child.toString()
            if is_hidden(name := path.rpartition("/")[2]) and not hidden:
                continue
            if status.isFile():
                files.append(
                    FileInfo(
                        prefix + name,
                        path,
                        status.getLen(),
                        status.getModificationTime(),
                    )
                )
            elif recursive:
                folders.append((f"{prefix}{name}/", child))
        return files, folders

    all_files = []
    pending_folders = [("", hadoop_path)] if fs.exists(hadoop_path) else []
    while pending_folders:
        listings = map_concurrently(spark, list_folder, pending_folders)
        all_files += [file for files, _ in listings for file in files]
        pending_folders = [entry for _, folders in listings for entry in folders]
    return sorted(all_files)


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise `ValueError` if the folder contains anything other than the output of a previous table write."""
    for file in list_files(spark, folder, recursive=True, hidden=True):
        if not TABLE_FILE_PATTERN.fullmatch(file.name):
            raise ValueError(
                f"Will not replace {folder}: {file.name} is no part of an earlier export."
            )


def copy_file(spark: SparkSession, source: str, target: str) -> str:
    """Copy a file to a new path and return that path fully qualified, as it appears in listings."""
    fs, target_path = resolve_hadoop_path(spark, target)
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *resolve_hadoop_path(spark, source), fs, target_path, False, False, fs.getConf()
    )
    return fs.makeQualified(target_path).toString()


def read_first_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read up to `max_bytes` bytes from the start of a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(max_bytes))
    finally:
        stream.close()


def glob(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Return the paths under `folder` that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{literal_path(folder)}/{pattern}")
    return (status.getPath().toString() for status in fs.globStatus(hadoop_path) or [])


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a marker file, or None if it is missing or only partially written."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    content = read_first_bytes(spark, path, 2**31 - 1)
    return content[:-1].decode() if content.endswith(b"\n") else None


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a single-line marker file. The trailing newline tells readers that the write completed."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(f"{text}\n".encode())
    finally:
        stream.close()
