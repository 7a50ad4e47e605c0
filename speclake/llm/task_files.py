"""File writes and byte-range reads from Spark tasks, in a folder accessible to all executors."""

import uuid
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from speclake.sources.files import resolve_hadoop_path


class ArrowFolder(NamedTuple):
    """A folder on a file system that Arrow supports: HDFS, S3, GCS, Azure or a shared mount."""

    uri: str

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing."""
        file_system, path = FileSystem.from_uri(self.uri)
        return file_system.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=1 << 20
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for range reads."""
        file_system, path = FileSystem.from_uri(self.uri)
        return file_system.open_input_file(f"{path}/{name}")


def resolve_folder(
    spark: SparkSession, path: str, *, create: bool = False
) -> ArrowFolder:
    """Resolve `path` as Spark would. If `create` is set, create the folder and fail if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if create:
        if fs.exists(hadoop_path):
            raise FileExistsError(f"{path} exists already.")
        fs.mkdirs(hadoop_path)
    return ArrowFolder(
        fs.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def attempt_file_name(suffix: str) -> str:
    """Return a file name unique to this task attempt, so that a retry never reuses a partially written file."""
    return f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
