"""Test that every query expressible in SQL matches the result of its reference SQL in DuckDB."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql, query_sql_cases

PACKAGES = (
    "functions",
    "operators",
    "sources",
    "plans",
    "quality",
    "catalogue",
    "tournament",
    "streaming",
)
CASES = [
    case
    for package in PACKAGES
    for case in query_sql_cases(
        *(
            import_module(f"speclake.{package}.{name}")
            for name in ("queries", "queries_sql")
        )
    )
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), sql, folder)
