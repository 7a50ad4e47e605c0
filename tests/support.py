"""Helpers shared by the tests."""

import math
import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from inspect import getmembers, isfunction
from pathlib import Path
from types import ModuleType

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from speclake.sources.files import glob
from speclake.sources.scratch import shared_folder


def data_folder(name: str) -> str:
    """Return the path of the named dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a folder's Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW \"{table_path.stem}\" AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def sql_rows(sql: str, folder: str) -> list[tuple]:
    return run_sql(sql, folder)[1]


def sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(
    columns: Sequence[str],
    rows: Sequence,
    expected_columns: Sequence[str],
    expected: Sequence,
) -> None:
    assert list(columns) == list(
        expected_columns
    ), f"columns {columns} are not {expected_columns}"
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_same_value, row, expected_row)
        ), f"{row} is not {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows are not {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    assert_same_rows(df.columns, df.collect(), *run_sql(sql, folder))


def get_queries(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a query module, keyed by name."""
    functions = getmembers(module, isfunction)
    return {
        name: query
        for name, query in functions
        if query.__module__ == module.__name__ and name[0] != "_"
    }


def query_sql_cases(module: ModuleType, sql_module: ModuleType) -> list:
    """Build pytest cases that pair each query with the SQL constant of the same name, if there is one."""
    queries_with_sql = {
        name: query
        for name, query in get_queries(module).items()
        if hasattr(sql_module, name.upper())
    }
    return [
        pytest.param(query, getattr(sql_module, name.upper()), id=name)
        for name, query in queries_with_sql.items()
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_file(path: Path, text: str, modified: str | None = None) -> Path:
    """Write text without newline translation, optionally setting the modification time (UTC)."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    if modified:
        mtime = (
            datetime.fromisoformat(modified).replace(tzinfo=timezone.utc).timestamp()
        )
        os.utime(path, (mtime, mtime))
    return path


def file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Map every file under a folder to its modification time, for detecting rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def list_materialized_tables(spark: SparkSession) -> set[str]:
    """List the intermediate tables currently in the shared scratch folder."""
    return set(glob(spark, shared_folder(spark), "table-*"))


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return (
        [value is None for value in row],
        exact_values,
        [f"{value:.6e}" for value in row if isinstance(value, float)],
    )


def _same_value(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected and type(actual) is type(expected)
