"""Tests that queries handle empty input tables."""

import shutil
from importlib import import_module

import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, get_queries

PACKAGES = (
    "operators",
    "sources",
    "plans",
    "quality",
    "catalogue",
    "tournament",
    "streaming",
)
EMPTIED_TABLES = (
    "inbound_lines",
    "raw_devices",
    "standardized_devices",
    "teams",
    "match_results",
)
REFERENCE_TABLES = ("inbound_files", "brand_prefixes", "surname_pool")

# These queries either sample a fixed number of values, which fails on empty input, or read only the surname pool.
QUERIES_REQUIRING_ROWS = ("draw_teams", "sample_dimension", "shuffle_rows")


def query_cases():
    for package in PACKAGES:
        sql_module = import_module(f"speclake.{package}.queries_sql")
        for name, query in get_queries(
            import_module(f"speclake.{package}.queries")
        ).items():
            if name not in QUERIES_REQUIRING_ROWS:
                yield pytest.param(
                    query, getattr(sql_module, name.upper(), None), id=name
                )


@pytest.fixture(scope="module")
def empty(tmp_path_factory, small) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in REFERENCE_TABLES:
        shutil.copy(f"{small}/{name}.parquet", folder)
    for name in EMPTIED_TABLES:
        pq.write_table(
            pq.read_schema(f"{small}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize(("query", "sql"), list(query_cases()))
def test_query_on_empty_tables(spark, empty, query, sql):
    if sql:
        assert_matches_sql(query(spark, empty), sql, empty)
    else:
        assert query(spark, empty).collect() == []
