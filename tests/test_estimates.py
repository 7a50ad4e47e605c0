"""Tests that compare sketch and sample estimates with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from speclake.quality import queries
from speclake.schemas import SOURCE_COLUMNS, TEXT_COLUMNS
from speclake.sources.queries_sql import unpivot_columns
from tests.support import sorted_rows, sql_rows


@pytest.fixture(params=["medium", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_estimates(actual, expected, exact_columns):
    assert [row[:exact_columns] for row in actual] == [
        row[:exact_columns] for row in expected
    ]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[exact_columns:] == pytest.approx(
            expected_row[exact_columns:], rel=0.05
        )


def test_column_cardinality(spark, tables):
    sql = f"""SELECT load_date, column_name, count(value_text), count(DISTINCT value_text)
              FROM {unpivot_columns("raw_devices", SOURCE_COLUMNS)} GROUP BY ALL ORDER BY ALL"""
    assert_estimates(
        sorted_rows(queries.approx_column_cardinality(spark, tables)),
        sql_rows(sql, tables),
        exact_columns=3,
    )


def test_key_growth(spark, tables):
    sql = """SELECT l.load_date, count(*), count(DISTINCT mobile_code) FILTER (d.load_date = l.load_date),
                    count(DISTINCT mobile_code), count(DISTINCT mobile_brand || '/' || mobile_model)
             FROM (SELECT DISTINCT load_date FROM standardized_devices) l
             JOIN standardized_devices d ON d.load_date <= l.load_date GROUP BY l.load_date ORDER BY 1"""
    assert_estimates(
        sorted_rows(queries.approx_key_growth(spark, tables)),
        sql_rows(sql, tables),
        exact_columns=2,
    )


def test_price_quantile_rank_error_is_within_one_percent(spark, tables):
    sql = """SELECT load_date, mobile_brand, list(price_rupees ORDER BY price_rupees) FROM standardized_devices
             WHERE mobile_brand IS NOT NULL AND price_rupees > 0 GROUP BY ALL"""
    groups = {(day, brand): prices for day, brand, prices in sql_rows(sql, tables)}
    actual = sorted_rows(queries.approx_price_quantiles(spark, tables))
    assert [row[:3] for row in actual] == [
        (*group, pct) for group in sorted(groups) for pct in (5, 25, 50, 75, 95)
    ]
    for day, brand, pct, row_count, price in actual:
        prices = groups[day, brand]
        assert row_count == len(prices)
        assert price in prices
        assert bisect_right(prices, price) >= row_count * (pct - 1) // 100
        assert bisect_left(prices, price) <= math.ceil(row_count * (pct + 1) / 100)


def test_frequent_values_include_all_above_one_percent(spark, tables):
    sql = f"""SELECT column_name, value_text, count(*), CAST(sum(count(*)) OVER (PARTITION BY column_name) AS BIGINT)
              FROM {unpivot_columns("raw_devices", TEXT_COLUMNS)} WHERE value_text IS NOT NULL GROUP BY 1, 2"""
    exact = {row[:2]: row[2:] for row in sql_rows(sql, tables)}
    estimates = {
        row[:2]: row[2:]
        for row in sorted_rows(queries.approx_frequent_values(spark, tables))
    }
    assert set(estimates) >= {
        value
        for value, (count, non_null_count) in exact.items()
        if count >= 0.01 * non_null_count
    }
    for value, (estimate, non_null_count) in estimates.items():
        assert exact[value][1] == non_null_count
        assert exact[value][0] >= 0.005 * non_null_count
        assert abs(exact[value][0] - estimate) <= 0.005 * non_null_count


def test_audit_sample_represents_every_stratum(spark, tables):
    sql = """SELECT row_id, load_date, mobile_brand, mobile_code, count(*) OVER stratum,
                    row_number() OVER (stratum ORDER BY row_id)
             FROM standardized_devices WINDOW stratum AS (PARTITION BY load_date, mobile_brand)"""
    rank_by_row = {row[:5]: row[5] for row in sql_rows(sql, tables)}
    sample = sorted_rows(queries.audit_sample(spark, tables))
    assert Counter(row[1:3] for row in set(sample)) == {
        row[1:3]: min(25, row[4]) for row in rank_by_row
    }
    assert sum(row[5] for row in sample) == pytest.approx(len(rank_by_row))
    mean_rank = sum((rank_by_row[row[:5]] - 0.5) / row[4] for row in sample) / len(
        sample
    )
    assert abs(mean_rank - 0.5) <= 1.5 / math.sqrt(len(sample))
