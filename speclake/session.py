"""SparkSession defaults and helpers for moving small datasets between the driver and Spark."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With artifact isolation, codegen makes a network request for every class lookup. No job adds classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Iterative and daily jobs reuse more stages than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Target and maximum rows per task, assuming rows of a few hundred bytes. Task size grows before the task count
# exceeds `BYPASS_MERGE_THRESHOLD`, because above that threshold Spark sorts rows during the shuffle write.
ROWS_PER_TASK = 150_000
MAX_ROWS_PER_TASK = 750_000
BYPASS_MERGE_THRESHOLD = 200

# Maximum open files per write task: enough for a month of daily partitions. Beyond that, Spark sorts the remaining rows.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 32
_UNSORTED_WRITES: Counter[SparkSession] = Counter()
_SETTING_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. The library also works with any other session."""
    builder = SparkSession.builder.appName("speclake").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to use all cores and process `row_count` rows within task memory."""
    target_tasks = min(math.ceil(row_count / ROWS_PER_TASK), BYPASS_MERGE_THRESHOLD)
    return max(
        spark.sparkContext.defaultParallelism,
        target_tasks,
        math.ceil(row_count / MAX_ROWS_PER_TASK),
    )


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers so that partitioned writes avoid sorting and spilling each task's rows.

    The default is restored when the last active context exits. A limit already set on the session is left unchanged.
    """
    with _SETTING_LOCK:
        owns_setting = (
            spark in _UNSORTED_WRITES
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
            _UNSORTED_WRITES[spark] += 1
    try:
        yield
    finally:
        with _SETTING_LOCK:
            if owns_setting:
                _UNSORTED_WRITES[spark] -= 1
                if not _UNSORTED_WRITES[spark]:
                    del _UNSORTED_WRITES[spark]
                    spark.conf.unset(OPEN_FILES_SETTING)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from driver-side metadata, such as a file listing, with exact size stats for the optimizer."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver. Raise `ValueError` rather than truncate if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}, but found more.")
    return rows


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark actions in a thread pool, so that small jobs do not leave the cluster idle."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
