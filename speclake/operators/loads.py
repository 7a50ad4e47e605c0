"""Helpers for tables with a `load_date` column. There is at most one load per calendar day."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.session import OPEN_FILES, collect_bounded, create_local_table

# Over 270 years of daily loads. This bound makes the load calendar safe to collect and broadcast.
MAX_LOADS = 100_000

# Files with this many rows are large enough that compacting them is not worth a shuffle.
TARGET_ROWS_PER_FILE = 50_000


def load_dates(df: DataFrame) -> list[date]:
    """Return the distinct load dates in ascending order."""
    return sorted(
        row[0]
        for row in collect_bounded(
            df.select("load_date").distinct(), MAX_LOADS, "load dates"
        )
    )


def is_grouped_by_load(df: DataFrame) -> bool:
    """Check whether writing a materialized table as is, partitioned by `load_date`, yields few or large files."""
    files_df = (
        df.select(F.spark_partition_id().alias("task"), "load_date")
        .groupBy("task", "load_date")
        .count()
    )
    has_few_files = F.count("*") <= F.count_distinct("task") + F.count_distinct(
        "load_date"
    )
    return files_df.agg(
        has_few_files | (F.avg("count") >= TARGET_ROWS_PER_FILE)
    ).first()[0]


def group_by_load(df: DataFrame) -> DataFrame:
    """Coalesce or rebalance a materialized table to avoid small files in a write partitioned by `load_date`.

    If loads are scattered across all input splits, the splits are coalesced to reach the target file size, but not
    below the default parallelism. Rows are shuffled only if the number of loads exceeds a task's open file limit.
    """
    if is_grouped_by_load(df):
        return df
    num_rows, num_loads = df.agg(F.count("*"), F.count_distinct("load_date")).first()
    if num_loads > OPEN_FILES:
        return df.hint("rebalance", "load_date")
    target_partitions = num_rows // (max(num_loads, 1) * TARGET_ROWS_PER_FILE)
    return df.coalesce(
        max(target_partitions, df.sparkSession.sparkContext.defaultParallelism)
    )


def latest_load_date(df: DataFrame) -> date | None:
    """Return the latest load date, or None for an empty table."""
    return df.agg(F.max("load_date")).first()[0]


def matches_load_date(load_date: date | None) -> Column:
    """Return a predicate for rows with the given load date. Using a literal enables partition pruning."""
    return F.col("load_date") == F.lit(load_date).cast("date")


def latest_load(df: DataFrame) -> DataFrame:
    """Return the rows of the latest load."""
    return df.where(matches_load_date(latest_load_date(df)))


def split_latest_load(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a table into the rows of all earlier loads and the rows of the latest load."""
    is_latest = matches_load_date(latest_load_date(df))
    return df.where(~is_latest), df.where(is_latest)


def load_calendar(df: DataFrame) -> DataFrame:
    """Build a broadcast table of `load_date`, 1-based `load_no`, `previous_load`, `next_load` and `load_count`."""
    dates = load_dates(df)
    adjacent_dates = zip(dates, [None, *dates], [*dates[1:], None])
    rows = [
        (day, load_no, prev_day, next_day, len(dates))
        for load_no, (day, prev_day, next_day) in enumerate(adjacent_dates, 1)
    ]
    schema = "load_date date, load_no int, previous_load date, next_load date, load_count int"
    return F.broadcast(create_local_table(df.sparkSession, rows, schema))
