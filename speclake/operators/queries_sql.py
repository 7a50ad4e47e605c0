"""Independent DuckDB SQL reference implementations of this package's queries, used by the tests."""

from speclake.functions.queries_sql import ATTRIBUTES, BRAND
from speclake.schemas import (
    ATTRIBUTE_COLUMNS,
    LISTING_COLUMNS,
    MONITORED_COLUMNS,
    NON_KEY_COLUMNS,
    SOURCE_COLUMNS,
)
from speclake.sources.queries_sql import (
    LATEST_FILE,
    LATEST_RAW_DATE,
    LATEST_STANDARDIZED_DATE,
    PARSED_LINES,
    unpivot_columns,
    select_fields_by_name,
    latest_load_distribution,
    nan_to_null,
)

EARLIER_RAW = f"(SELECT * FROM raw_devices WHERE load_date < {LATEST_RAW_DATE})"
LATEST_RAW = f"(SELECT * FROM raw_devices WHERE load_date = {LATEST_RAW_DATE})"

# Aggregate expression that infers a data type from `value_text`.
INFERRED_TYPE = r"""CASE WHEN count(value_text) = 0 THEN 'empty'
    WHEN bool_and(regexp_full_match(value_text, '[+-]?[0-9]{1,18}')) THEN 'bigint'
    WHEN bool_and(regexp_full_match(value_text, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double' ELSE 'string' END"""


def key_profile_sql(table: str) -> str:
    """Build the SQL that profiles a table's `mobile_name` key."""
    return f"""
    SELECT count(*) AS total_rows,
           count(*) - count(value_text) AS null_count,
           100 * null_count / nullif(total_rows, 0) AS null_percentage,
           count(*) - count(DISTINCT [value_text]) AS duplicate_count,
           100 * duplicate_count / nullif(total_rows, 0) AS duplicate_percentage,
           {INFERRED_TYPE} AS data_type
    FROM (SELECT mobile_name AS value_text FROM {table})"""


def key_profile_comparison_sql(old_table: str, new_table: str) -> str:
    """Build the SQL that compares the key profiles of two tables, with one row per metric."""
    return f"""
    SELECT metrics.* FROM ({key_profile_sql(old_table)}) o, ({key_profile_sql(new_table)}) n, LATERAL (VALUES
        (1, 'Total_Rows', CAST(o.total_rows AS DOUBLE), CAST(n.total_rows AS DOUBLE), NULL, NULL),
        (2, 'Null Count', o.null_count, n.null_count, NULL, NULL),
        (3, 'Null Percentage', o.null_percentage, n.null_percentage, NULL, NULL),
        (4, 'Duplicate Count', o.duplicate_count, n.duplicate_count, NULL, NULL),
        (5, 'Duplicate Percentage', o.duplicate_percentage, n.duplicate_percentage, NULL, NULL),
        (6, 'Data Type', NULL, NULL, o.data_type, n.data_type)
    ) metrics("position", metric, old_value, new_value, old_text, new_text)"""


def code_reconciliation_sql(table: str, load_date: str) -> str:
    """Build the SQL for the ten `mobile_code` metrics that reconcile the `load_date` load with all other loads."""
    return f"""
    SELECT figures.* FROM (
        SELECT count(*) FILTER (NOT is_add) AS old_rows, count(*) AS new_rows, count(*) FILTER (is_add) AS add_rows,
               count(DISTINCT [mobile_code]) AS new_keys, count(DISTINCT [mobile_code]) FILTER (is_add) AS add_keys,
               count(*) FILTER (mobile_code IS NULL AND NOT is_add) AS old_nulls,
               count(*) FILTER (mobile_code IS NULL AND is_add) AS add_nulls
        FROM (SELECT mobile_code, load_date = {load_date} AS is_add FROM {table})
    ), LATERAL (VALUES
        (1, 'Old Base Count', CAST(old_rows AS DOUBLE)),
        (2, 'New Base Count (Without Distinct)', new_rows),
        (3, 'New Base Count (With Distinct)', new_keys),
        (4, 'Add Base Count', add_rows),
        (5, 'Add Base Count / New Base Count (Without Distinct)', add_rows / nullif(new_rows, 0)),
        (6, 'Add Base Count / New Base Count (With Distinct)', add_keys / nullif(new_keys, 0)),
        (7, 'Old Base Null Values', old_nulls),
        (8, 'New Base Null Values', old_nulls + add_nulls),
        (9, 'Add Base Null Values', add_nulls),
        (10, 'Add Base Duplicates', add_rows - add_keys)
    ) figures("position", description, "count")"""


def _cardinality_sql(table: str) -> str:
    return f"""(
    SELECT column_name, {INFERRED_TYPE} AS data_type, count(DISTINCT value_text) AS unique_count
    FROM (SELECT unnest({list(NON_KEY_COLUMNS)}) AS column_name)
    LEFT JOIN {unpivot_columns(table, NON_KEY_COLUMNS)} USING (column_name) GROUP BY column_name)"""


def _first_appearance_sql(table: str) -> str:
    return f"""(
    SELECT column_name, value_text,
           row_number() OVER (PARTITION BY column_name ORDER BY min((load_date, row_id))) AS appearance
    FROM {unpivot_columns(table, NON_KEY_COLUMNS)} WHERE value_text IS NOT NULL GROUP BY column_name, value_text)"""


CONFORM_COLUMNS = f"""
SELECT * REPLACE ({nan_to_null("TRY_CAST(rating AS DOUBLE)")} AS rating)
FROM (SELECT line_id, {select_fields_by_name(LISTING_COLUMNS)} FROM {PARSED_LINES} WHERE good)
"""

PROJECT_COLUMNS = f"SELECT row_id, load_date, mobile_name AS listing, {', '.join(NON_KEY_COLUMNS)} FROM raw_devices"

REQUIRE_COLUMNS = f"SELECT row_id, {', '.join(LISTING_COLUMNS)} FROM raw_devices"

DROP_NULL_KEYS = (
    "SELECT row_id, mobile_name FROM raw_devices WHERE mobile_name IS NOT NULL"
)

BRAND_ALLOWLIST = f"SELECT row_id, mobile_name FROM raw_devices SEMI JOIN brand_prefixes ON mobile_brand = {BRAND}"

BRAND_PREFIX_LOOKUP = f"""
SELECT row_id, load_date, mobile_prefix FROM raw_devices LEFT JOIN brand_prefixes ON mobile_brand = {BRAND}
"""

GROUP_SEQUENCE = f"""
SELECT *, row_number() OVER (PARTITION BY load_date, mobile_prefix ORDER BY row_id) AS sequence
FROM ({BRAND_PREFIX_LOOKUP})
"""

MOBILE_CODE = f"""
SELECT row_id, mobile_prefix || strftime(load_date, '%y%m%d') || printf('%03d', sequence) AS mobile_code
FROM ({GROUP_SEQUENCE})
"""

DENSE_ROW_IDS = (
    "SELECT row_id, row_number() OVER (ORDER BY row_id) AS dense_id FROM raw_devices"
)

DEDUP_ROWS = """
SELECT min(row_id) AS row_id, * EXCLUDE (row_id), count(*) AS copies FROM standardized_devices GROUP BY ALL
"""

ASSEMBLE_ATTRIBUTES = f"""
SELECT row_id, mobile_name, {", ".join(f"{ATTRIBUTES[name]} AS {name}" for name in ATTRIBUTE_COLUMNS)} FROM raw_devices
"""

DROPPED_COLUMNS = f"""
SELECT column_name, count(value_text) AS filled_rows FROM {unpivot_columns("raw_devices", SOURCE_COLUMNS)}
WHERE column_name NOT IN (SELECT unnest(string_split(header_line, ',')) FROM {LATEST_FILE}) GROUP BY column_name
"""

KEY_PROFILE = key_profile_sql("raw_devices")

KEY_PROFILE_COMPARE = key_profile_comparison_sql(EARLIER_RAW, LATEST_RAW)

COLUMN_CARDINALITY = f"SELECT * FROM {_cardinality_sql('raw_devices')}"

COLUMN_VALUES = f"""
SELECT column_name, (appearance + 999) // 1000 AS page,
       string_agg(value_text, ', ' ORDER BY appearance) AS unique_values
FROM {_first_appearance_sql("raw_devices")} GROUP BY ALL
"""

COLUMN_PROFILE = f"""
SELECT column_name, data_type, unique_count, coalesce(page, 1) AS page, coalesce(unique_values, '') AS unique_values
FROM {_cardinality_sql("raw_devices")} LEFT JOIN ({COLUMN_VALUES}) USING (column_name)
"""

INTERLEAVE_COLUMNS = f"""
SELECT column_name, o.data_type AS data_type_old, n.data_type AS data_type_new,
       o.unique_count AS unique_count_old, n.unique_count AS unique_count_new
FROM {_cardinality_sql(EARLIER_RAW)} o FULL JOIN {_cardinality_sql(LATEST_RAW)} n USING (column_name)
"""

COLUMN_PROFILE_COMPARE = f"""
{INTERLEAVE_COLUMNS}
UNION ALL BY NAME
SELECT column_name, value_text, o.appearance AS appearance_old, n.appearance AS appearance_new
FROM {_first_appearance_sql(EARLIER_RAW)} o FULL JOIN {_first_appearance_sql(LATEST_RAW)} n USING (column_name, value_text)
"""

KEY_SUMMARY = """
SELECT count(*) AS total_rows, count(DISTINCT [mobile_code]) AS distinct_rows,
       count(*) - count(mobile_code) AS null_count, total_rows - distinct_rows AS duplicates
FROM standardized_devices
"""

LOAD_RECONCILIATION = code_reconciliation_sql(
    "standardized_devices", LATEST_STANDARDIZED_DATE
)

VALUE_DISTRIBUTION = f"""
SELECT column_name, value_text, count(*) AS "count" FROM {unpivot_columns("standardized_devices", MONITORED_COLUMNS)}
WHERE value_text IS NOT NULL GROUP BY ALL
"""

ORDER_REPORT = f"""
SELECT * FROM ({VALUE_DISTRIBUTION}) ORDER BY column_name, TRY_CAST(value_text AS DOUBLE) NULLS LAST, value_text
"""

DISTRIBUTION_DRIFT = latest_load_distribution(
    "standardized_devices", LATEST_STANDARDIZED_DATE
)

ALIGN_DISTRIBUTIONS = DISTRIBUTION_DRIFT

ZERO_FILL = "SELECT *, (SELECT count(*) FROM match_results WHERE winner = team_id) AS total_wins FROM teams"

ORDER_BY_WINS = f"""
SELECT row_number() OVER (ORDER BY total_wins DESC, team_id) AS place, * FROM ({ZERO_FILL}) ORDER BY place
"""

ALL_PAIRS = """
SELECT a.league_id, a.team_id AS team_a, b.team_id AS team_b
FROM teams a JOIN teams b ON a.league_id = b.league_id AND a.team_id < b.team_id
"""
