"""Independent DuckDB SQL reference implementations of this package's queries, used by the tests."""

from speclake.functions.queries_sql import ATTRIBUTES, BRAND, SPACE, strip_sql
from speclake.schemas import DEVICE_COLUMNS, MONITORED_COLUMNS
from speclake.sources.queries_sql import LATEST_RAW_DATE, unpivot_columns, nan_to_null

DEDUP_RAW_ROWS = """
SELECT min(row_id) AS row_id, load_date, mobile_name, price, CASE WHEN NOT isnan(rating) THEN rating END AS rating,
       connectivity, processor, storage, battery, display, os, camera, seller, count(*) AS copies
FROM raw_devices GROUP BY ALL
"""


def standardized(listings: str) -> str:
    """Build SQL that selects `row_id`, `load_date` and the 22 standardized columns from deduplicated listings."""
    return f"""
    SELECT row_id, load_date,
           mobile_prefix || strftime(load_date, '%y%m%d')
               || printf('%03d', row_number() OVER (PARTITION BY load_date, mobile_brand ORDER BY row_id))
               AS mobile_code,
           mobile_brand, {", ".join(f"{value} AS {name}" for name, value in ATTRIBUTES.items())}
    FROM ({listings}) JOIN brand_prefixes ON mobile_brand = {BRAND}"""


STANDARDIZE_BACKFILL = standardized(DEDUP_RAW_ROWS)

LATEST_DEVICES = f"""
SELECT * EXCLUDE (row_id, load_date) FROM ({STANDARDIZE_BACKFILL}) WHERE load_date = {LATEST_RAW_DATE}
"""

REPROCESS_LATE_FILES = f"""
WITH sets AS (
    SELECT load_date, {BRAND} IN (SELECT mobile_brand FROM brand_prefixes) AS listed,
           count(*) FILTER (CAST(landed_at AS DATE) > load_date) AS late, count(*) AS copies
    FROM raw_devices
    GROUP BY load_date, mobile_name, price, CASE WHEN NOT isnan(rating) THEN rating END,
             connectivity, processor, storage, battery, display, os, camera, seller
)
SELECT load_date, CAST(sum(late) AS BIGINT) AS late_rows, sum(late) > 0 AS rewritten,
       count(*) FILTER (listed AND late < copies) AS rows_before, count(*) FILTER (listed) AS rows_after
FROM sets GROUP BY load_date
"""

PUBLISH_CHECKED_LOADS = f"""
WITH RECURSIVE loads AS MATERIALIZED (
    SELECT load_date, row_number() OVER (ORDER BY load_date) AS place, count(*) AS row_count,
           count(*) - count(DISTINCT mobile_code) AS bad_codes
    FROM standardized_devices GROUP BY load_date),
shares AS MATERIALIZED (
    SELECT load_date, column_name, value_text,
           count(*) / sum(count(*)) OVER (PARTITION BY load_date, column_name) AS share
    FROM {unpivot_columns("standardized_devices", MONITORED_COLUMNS)} WHERE value_text IS NOT NULL
    GROUP BY load_date, column_name, value_text),
drifts AS MATERIALIZED (
    SELECT load_date, baseline_date, max(drift) AS max_drift
    FROM (SELECT l.load_date, b.load_date AS baseline_date, 1 - sum(least(b.share, coalesce(s.share, 0))) AS drift
          FROM loads l JOIN shares b ON b.load_date < l.load_date
          LEFT JOIN shares s ON (s.load_date, s.column_name, s.value_text) = (l.load_date, b.column_name, b.value_text)
          GROUP BY l.load_date, b.load_date, b.column_name)
    GROUP BY ALL),
baselines(place, baseline_date, baseline_rows) AS (
    SELECT 1::BIGINT, NULL::DATE, 0::BIGINT
    UNION ALL
    SELECT place + 1, if(passes, load_date, baseline_date), if(passes, row_count, baseline_rows)
    FROM (SELECT *, 20 * bad_codes <= row_count AND 2 * row_count >= baseline_rows
                    AND coalesce(round(max_drift, 9) <= 0.5, true) AS passes
          FROM baselines JOIN loads USING (place) LEFT JOIN drifts USING (load_date, baseline_date)))
SELECT load_date, baseline_date, row_count, bad_codes, max_drift, 20 * bad_codes <= row_count AS codes_ok,
       2 * row_count >= baseline_rows AS volume_ok, coalesce(round(max_drift, 9) <= 0.5, true) AS drift_ok,
       if(codes_ok AND volume_ok AND drift_ok, row_count, 0) AS published_rows
FROM baselines JOIN loads USING (place) LEFT JOIN drifts USING (load_date, baseline_date)
"""

_DOUBLE_COLUMNS = ("rating", "processor_hz")
_COMPARED_COLUMNS = ", ".join(
    nan_to_null(name) if name in _DOUBLE_COLUMNS else name for name in DEVICE_COLUMNS
)

REPAIR_MOBILE_CODES = f"""
WITH sorted AS (
    SELECT row_id, load_date, mobile_code AS old_code,
           CASE WHEN row_id > min(row_id) OVER (PARTITION BY load_date, {_COMPARED_COLUMNS}) THEN 'copy'
                WHEN mobile_prefix IS NULL THEN 'no_brand' END AS removed,
           if(removed IS NULL, mobile_prefix || strftime(load_date, '%y%m%d'), NULL) AS stem
    FROM standardized_devices LEFT JOIN brand_prefixes USING (mobile_brand)),
claims AS (
    SELECT *, list_filter([old_code, regexp_extract(stem, '^0*') || old_code], lambda code:
        starts_with(code, stem) AND regexp_full_match(substr(code, length(stem) + 1), '[0-9]{{3,18}}'))[1] AS claim
    FROM sorted),
actions AS (
    SELECT *, max(CAST(substr(claim, length(stem) + 1) AS BIGINT)) OVER (PARTITION BY stem) AS greatest,
           coalesce(removed, CASE
               WHEN claim IS NULL OR row_number() OVER (PARTITION BY claim ORDER BY claim <> old_code, row_id) > 1
               THEN 'reissued' WHEN claim = old_code THEN 'kept' ELSE 'restored' END) AS action
    FROM claims)
SELECT row_id, load_date, old_code,
       if(action <> 'reissued', claim, stem || printf('%03d',
           coalesce(greatest, 0) + row_number() OVER (PARTITION BY stem, action ORDER BY row_id))) AS new_code, action
FROM actions
"""

RECOVER_DROPPED_LISTINGS = f"""
WITH listings AS MATERIALIZED (SELECT *, {BRAND} AS mobile_brand FROM ({DEDUP_RAW_ROWS})),
tidied AS (
    SELECT row_id, load_date, regexp_replace({strip_sql("mobile_name")}, '{SPACE}+', ' ', 'g') AS mobile_name
    FROM listings ANTI JOIN brand_prefixes USING (mobile_brand)),
matched AS (
    SELECT *, levenshtein(regexp_replace({BRAND}, '[^ -~]', '?', 'g'), mobile_brand) AS edits
    FROM tidied, brand_prefixes WHERE edits <= 1 QUALIFY edits = 0 OR count(*) OVER (PARTITION BY row_id) = 1)
SELECT row_id, load_date, if(edits = 0, 'spacing', 'spelling') AS repair,
       mobile_prefix || strftime(load_date, '%y%m%d') || printf('%03d', coalesce(taken, 0)
           + row_number() OVER (PARTITION BY load_date, mobile_brand ORDER BY row_id)) AS mobile_code,
       mobile_brand, {ATTRIBUTES["mobile_model"]} AS mobile_model
FROM matched LEFT JOIN (SELECT load_date, mobile_brand, count(*) AS taken FROM listings GROUP BY ALL)
    USING (load_date, mobile_brand)
"""
