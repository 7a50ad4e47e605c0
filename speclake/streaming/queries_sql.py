"""Independent DuckDB SQL reference implementations of this package's queries, used by the tests."""

from speclake.functions.queries_sql import ATTRIBUTES, BRAND
from speclake.plans.queries_sql import DEDUP_RAW_ROWS, STANDARDIZE_BACKFILL
from speclake.schemas import LISTING_COLUMNS, MONITORED_COLUMNS
from speclake.sources.queries_sql import (
    PARSED_LINES,
    unpivot_columns,
    select_fields_by_name,
)

STREAM_INGEST_FILES = f"""
SELECT line_id, file_name, CAST(modified_at AS DATE) AS load_date, {select_fields_by_name(LISTING_COLUMNS)}
FROM {PARSED_LINES} WHERE good AND file_name NOT LIKE '%/%' AND file_name LIKE '%.csv'
"""

STREAM_DEDUP_RAW = f"SELECT * EXCLUDE (row_id, copies) FROM ({DEDUP_RAW_ROWS})"

STREAM_STANDARDIZE = STANDARDIZE_BACKFILL

STREAM_DUPLICATE_CODES = """
SELECT mobile_code, count(*) AS occurrences, min(load_date) AS first_load, max(load_date) AS last_load,
       min(row_id) AS lowest_row_id
FROM standardized_devices WHERE mobile_code IS NOT NULL GROUP BY mobile_code HAVING count(*) > 1
"""

STREAM_VALUE_COUNTS = f"""
SELECT load_date, column_name, value_text, count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY load_date, column_name) AS load_percentage
FROM {unpivot_columns("standardized_devices", MONITORED_COLUMNS)}
WHERE value_text IS NOT NULL GROUP BY load_date, column_name, value_text
"""

STREAM_BRAND_WINDOWS = f"""
SELECT load_date - CAST(back AS INTEGER) AS window_start, mobile_brand, count(*) AS listings,
       count(*) FILTER (CAST(landed_at AS DATE) > load_date) AS late_listings,
       count(*) FILTER (price IS NULL) AS unpriced_listings
FROM raw_devices JOIN brand_prefixes ON mobile_brand = {BRAND}, range(7) days(back) GROUP BY window_start, mobile_brand
"""

STREAM_LATEST_PRICES = f"""
SELECT mobile_name, seller, first(amount ORDER BY load_date DESC, row_id DESC) AS price_rupees,
       max(load_date) AS price_date, min(amount) AS lowest_price, count(*) AS observations
FROM (SELECT *, {ATTRIBUTES["price_rupees"]} AS amount FROM raw_devices)
WHERE mobile_name IS NOT NULL AND seller IS NOT NULL AND amount > 0 GROUP BY mobile_name, seller
"""

STREAM_LEADERBOARD = """
SELECT row_number() OVER (ORDER BY count(DISTINCT match_number) DESC, team_id) AS place, team_name, team_id,
       count(DISTINCT match_number) AS total_wins, max(match_number) AS last_win
FROM match_results JOIN teams ON team_id = winner GROUP BY team_name, team_id
"""
