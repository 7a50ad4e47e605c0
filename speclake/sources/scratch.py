"""Materialize intermediate results in the cluster's shared directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from speclake.sources.files import literal_path, resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# The scratch directory of each materialized DataFrame, and the DataFrames of the innermost `temporary_tables` block.
_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_TEMPORARY_TABLES: ContextVar[list[DataFrame]] = ContextVar("temporary_tables")


def shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="speclake-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named directory under the shared directory. It is deleted when the application exits."""
    path = f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a new `scratch_folder` and delete it when the block exits."""
    path = scratch_folder(spark, prefix)
    try:
        yield path
    finally:
        _remove_scratch(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back. An already materialized one is returned unchanged.

    This truncates the lineage like `checkpoint()`. It also gives downstream plans column pruning and actual size
    statistics, whereas a checkpoint propagates a size estimate that every subsequent join multiplies.
    """
    return df if df in _SCRATCH_FOLDERS else materialize_result(lambda: df)


def materialize_result(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_df` and release any intermediate DataFrames it materialized."""
    with temporary_tables():
        df = build_df()
        path = scratch_folder(df.sparkSession, "table")
        df.write.mode("append").parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(literal_path(path))
    _SCRATCH_FOLDERS[materialized_df] = path
    _TEMPORARY_TABLES.get([]).append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _SCRATCH_FOLDERS.pop(df, None):
            _remove_scratch(df.sparkSession, path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, `release` every DataFrame that was materialized inside the block."""
    materialized_dfs: list[DataFrame] = []
    token = _TEMPORARY_TABLES.set(materialized_dfs)
    try:
        yield
    finally:
        _TEMPORARY_TABLES.reset(token)
        release(*materialized_dfs)


def _remove_scratch(spark: SparkSession, path: str) -> None:
    """Recursively delete `path`, which must have been created by `scratch_folder` in this run."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
