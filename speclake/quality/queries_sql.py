"""Independent DuckDB SQL reference implementations of this package's queries, used by the tests."""

from speclake.functions.queries import CORRECTED_NAMES
from speclake.functions.queries_sql import (
    ATTRIBUTES,
    BRAND,
    PARSE_SPECS_CORRECTED,
    SPACE,
)
from speclake.operators.queries_sql import INFERRED_TYPE
from speclake.plans.queries_sql import DEDUP_RAW_ROWS
from speclake.schemas import (
    DEVICE_COLUMNS,
    MEASURED_COLUMNS,
    MONITORED_COLUMNS,
    NON_KEY_COLUMNS,
    SPEC_FIELDS,
)
from speclake.sources.queries_sql import PARSED_LINES, unpivot_columns

INFER_COLUMN_TYPES = f"""
WITH header AS (
    SELECT DISTINCT file_id, file_name, unnest(string_split(header_line, ',')) AS column_name FROM inbound_files
), cells AS (
    SELECT h.file_name, column_name, line_id, fields[list_position(names, column_name)] AS value_text
    FROM header h LEFT JOIN (SELECT * FROM {PARSED_LINES} WHERE good) USING (file_id)
)
SELECT file_name, column_name, {INFERRED_TYPE} AS data_type,
       count(value_text) AS filled, count(line_id) - count(value_text) AS missing
FROM cells GROUP BY file_name, column_name
"""

SCHEMA_DRIFT_HISTORY = """
WITH files AS (
    SELECT file_id, file_name, string_split(header_line, ',') AS new_names,
           lag(file_name) OVER by_time AS previous_file, string_split(lag(header_line) OVER by_time, ',') AS old_names
    FROM inbound_files
    WHERE header_line IS NOT NULL AND file_name NOT LIKE '%/%' AND file_name LIKE '%.csv'
    WINDOW by_time AS (ORDER BY modified_at, file_name)
), positions AS (
    SELECT *, list_position(old_names, column_name) AS old_position,
              list_position(new_names, column_name) AS new_position
    FROM (SELECT *, unnest(list_distinct(old_names || new_names)) AS column_name
          FROM files WHERE previous_file NOT NULL)
)
SELECT file_name, column_name, previous_file,
       CASE WHEN new_position IS NULL THEN 'removed' WHEN old_position IS NULL THEN 'added'
            ELSE 'moved' END AS change_kind,
       old_position, new_position,
       (SELECT count(*) FROM inbound_lines l WHERE l.file_id = positions.file_id AND line_text <> '') AS lines_affected
FROM positions WHERE old_position IS DISTINCT FROM new_position
"""

MISSED_INBOUND_FILES = """
WITH files AS (SELECT * FROM inbound_files WHERE file_name NOT LIKE '%/%'),
missed AS (
    SELECT f.file_id, f.file_name, first(b.file_name ORDER BY b.modified_at DESC, b.file_name) AS hidden_by
    FROM files f JOIN files b ON b.arrived_at <= f.arrived_at
    WHERE b.modified_at > f.modified_at OR (b.modified_at = f.modified_at AND b.file_name < f.file_name)
    GROUP BY ALL
),
picked AS (SELECT line_text FROM inbound_lines SEMI JOIN files USING (file_id) ANTI JOIN missed USING (file_id))
SELECT file_name, hidden_by, count(line_text) AS line_count,
       count(line_text) FILTER (line_text NOT IN (SELECT line_text FROM picked)) AS lines_lost
FROM missed LEFT JOIN (SELECT * FROM inbound_lines WHERE line_text <> '') USING (file_id) GROUP BY file_name, hidden_by
"""

PARTITION_INVENTORY = """
SELECT zone_name, load_date, strftime(load_date, 'year=%Y/month=%m/date=%d') AS partition_path, count(*) AS row_count,
       CAST(load_date - lag(load_date) OVER by_date AS INTEGER) AS days_since_previous,
       count(*) / lag(count(*)) OVER by_date AS size_ratio,
       load_date = max(load_date) OVER (PARTITION BY zone_name) AS is_latest
FROM (
    SELECT 'raw' AS zone_name, load_date FROM raw_devices
    UNION ALL SELECT 'standardized', load_date FROM standardized_devices
)
GROUP BY zone_name, load_date WINDOW by_date AS (PARTITION BY zone_name ORDER BY load_date)
"""

_ROW_OUTCOMES = f"""(
SELECT *, CASE WHEN row_id NOT IN (SELECT row_id FROM ({DEDUP_RAW_ROWS})) THEN 'duplicate'
               WHEN mobile_name IS NULL THEN 'no_name'
               WHEN {BRAND} NOT IN (SELECT mobile_brand FROM brand_prefixes) THEN 'unlisted_brand'
               ELSE 'kept' END AS fate
FROM raw_devices)"""

QUARANTINE_RAW_ROWS = f"""
WITH fates AS {_ROW_OUTCOMES}, kept AS (SELECT * FROM fates WHERE fate = 'kept')
SELECT row_id, fate AS reason, load_date, true AS dropped FROM fates WHERE fate <> 'kept'
UNION ALL SELECT row_id, 'bad_price', load_date, false FROM kept WHERE {ATTRIBUTES["price_rupees"]} IS NULL
UNION ALL SELECT row_id, 'bad_rating', load_date, false FROM kept WHERE NOT isnan(rating) AND (rating < 1 OR rating > 5)
UNION ALL SELECT row_id, 'missing_spec', load_date, false FROM kept
          WHERE {" OR ".join(f"{name} IS NULL" for name in SPEC_FIELDS)}
"""

LOAD_ROW_ACCOUNTING = f"""
SELECT load_date, count(*) AS raw_rows, count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
       count(*) FILTER (fate = 'no_name') AS nameless_rows, count(*) FILTER (fate = 'unlisted_brand') AS unlisted_rows,
       count(*) FILTER (fate = 'kept') AS kept_rows, 100 * kept_rows / raw_rows AS kept_percentage
FROM {_ROW_OUTCOMES} GROUP BY load_date
"""

SELLER_SCORECARD = f"""
SELECT seller, count(*) AS row_count, count(*) FILTER (no_name) AS no_name_rows,
       count(*) FILTER (unlisted) AS unlisted_brand_rows, count(*) FILTER (bad_price) AS bad_price_rows,
       count(*) FILTER (bad_rating) AS bad_rating_rows, count(*) FILTER (missing_spec) AS missing_spec_rows,
       100 - 100 * count(*) FILTER (no_name OR unlisted OR bad_price OR bad_rating OR missing_spec) / count(*)
           AS sound_percentage,
       max(load_date) AS last_load
FROM (
    SELECT *, mobile_name IS NULL AS no_name, {BRAND} NOT IN (SELECT mobile_brand FROM brand_prefixes) AS unlisted,
           {ATTRIBUTES["price_rupees"]} IS NULL AS bad_price,
           NOT isnan(rating) AND (rating < 1 OR rating > 5) AS bad_rating,
           {" OR ".join(f"{name} IS NULL" for name in SPEC_FIELDS)} AS missing_spec
    FROM raw_devices
)
GROUP BY seller
"""

# DuckDB computes edit distance on bytes, so non-ASCII characters are first replaced with a placeholder no brand uses.
UNLISTED_BRANDS = f"""
WITH brands AS (
    SELECT {BRAND} AS brand, count(*) AS row_count,
           count(DISTINCT mobile_name) AS name_count, count(DISTINCT load_date) AS load_count
    FROM raw_devices WHERE mobile_name IS NOT NULL GROUP BY ALL
), near AS (
    SELECT brand, mobile_brand AS suggested_brand,
           CAST(levenshtein(regexp_replace(brand, '[^[:ascii:]]', '~', 'g'), mobile_brand) AS INTEGER) AS edit_distance
    FROM brands, brand_prefixes WHERE edit_distance <= 2
    QUALIFY row_number() OVER (PARTITION BY brand ORDER BY edit_distance, mobile_prefix) = 1
)
SELECT * FROM brands LEFT JOIN near USING (brand) WHERE brand NOT IN (SELECT mobile_brand FROM brand_prefixes)
"""


def _load_calendar_sql(table: str) -> str:
    return f"(SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS previous FROM {table} GROUP BY load_date)"


KEY_PROFILE_BY_LOAD = f"""
SELECT load_date, count(*) AS total_rows, count(*) - count(mobile_name) AS null_count,
       100 * null_count / total_rows AS null_percentage,
       count(*) - count(DISTINCT [mobile_name]) AS duplicate_count,
       100 * duplicate_count / total_rows AS duplicate_percentage,
       CASE WHEN previous IS NOT NULL THEN count(DISTINCT mobile_name) FILTER (NOT EXISTS (
           SELECT 1 FROM raw_devices p WHERE p.load_date = previous AND p.mobile_name = r.mobile_name)) END AS new_keys
FROM raw_devices r JOIN {_load_calendar_sql("raw_devices")} USING (load_date) GROUP BY load_date, previous
"""

COLUMN_PROFILE_BY_LOAD = f"""
WITH profile AS (
    SELECT load_date, column_name, count(*) - count(value_text) AS missing, count(DISTINCT value_text) AS uniques
    FROM {unpivot_columns("raw_devices", NON_KEY_COLUMNS)} GROUP BY ALL
)
SELECT n.load_date, n.column_name, o.missing AS null_count_old, n.missing AS null_count_new,
       o.uniques AS unique_count_old, n.uniques AS unique_count_new
FROM profile n JOIN {_load_calendar_sql("raw_devices")} l ON l.load_date = n.load_date
LEFT JOIN profile o ON o.load_date = l.previous AND o.column_name = n.column_name
"""

COLUMN_VALUE_DICTIONARY = f"""
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY min((load_date, row_id))) AS appearance,
       value_text, count(*) AS row_count, min(load_date) AS first_load, max(load_date) AS last_load
FROM {unpivot_columns("raw_devices", NON_KEY_COLUMNS)}
WHERE value_text IS NOT NULL AND column_name <> 'rating' GROUP BY column_name, value_text
"""

CONFLICTING_LISTINGS = f"""
SELECT load_date, mobile_name, column_name, count(*) AS variants, CAST(sum(n) AS BIGINT) AS filled_rows,
       first(value_text ORDER BY n DESC, first_row) AS top_value, max(n) AS top_rows
FROM (
    SELECT load_date, mobile_name, column_name, value_text, count(*) AS n, min(row_id) AS first_row
    FROM {unpivot_columns("raw_devices", [*SPEC_FIELDS, "os"], "row_id, load_date, mobile_name")}
    WHERE mobile_name IS NOT NULL AND value_text IS NOT NULL GROUP BY ALL
)
GROUP BY load_date, mobile_name, column_name HAVING count(*) > 1
"""

_UNITS = {
    "processor_hz": "GHz",
    "storage_ram": f"[GM]B{SPACE}?RAM",
    "storage_hdd": f"[GM]B{SPACE}?inbuilt",
    "battery_capacity": "mAh",
    "battery_watts": "W",
    "display_inch": "inches",
    "display_hz": "Hz",
    "display_width": "x",
    "display_height": "px",
}
_RULE_OUTCOMES = " UNION ALL ".join(
    f"""SELECT row_id, load_date, '{name}' AS attribute, {name.partition("_")[0]} AS field,
               regexp_matches(field, '(?i)[0-9]{SPACE}?{unit}')
               AND (attribute <> 'display_inch' OR regexp_matches(field, '(?i)[0-9]{SPACE}? inches')) AS matched
        FROM raw_devices"""
    for name, unit in _UNITS.items()
)
_RULE_OUTCOMES += rf"""
UNION ALL SELECT row_id, load_date, 'processor_core', processor,
    regexp_matches(processor, '(?i)[\pL\pN\pM_]{SPACE}+CORE(?:[^\pL\pN\pM_]|$)') FROM raw_devices"""

SPEC_PARSE_COVERAGE = f"""
SELECT load_date, attribute, count(*) - count(field) AS null_rows,
       count(*) FILTER (matched) AS matched_rows, count(*) FILTER (NOT matched) AS unmatched_rows,
       100 * matched_rows / nullif(count(field), 0) AS match_percentage
FROM ({_RULE_OUTCOMES}) GROUP BY load_date, attribute
"""

UNPARSED_SPEC_SHAPES = f"""
SELECT attribute,
       CAST(row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, min(row_id)) AS INTEGER) AS place,
       regexp_replace(field, '[0-9]+', '9', 'g') AS shape, count(*) AS row_count, min(row_id) AS example_row_id
FROM ({_RULE_OUTCOMES}) WHERE NOT matched GROUP BY attribute, shape QUALIFY place <= 20
"""

_MODE_COMPARISON = " UNION ALL ".join(
    f"""SELECT row_id, '{name}' AS attribute, s.{name} IS NULL AS had_none, c.{corrected_name} IS NULL AS has_none,
               s.{name} IS DISTINCT FROM c.{corrected_name} AS differs
        FROM (SELECT row_id, {ATTRIBUTES[name]} AS {name} FROM raw_devices) s JOIN corrected c USING (row_id)"""
    for name, corrected_name in CORRECTED_NAMES.items()
)

CORRECTED_RULE_IMPACT = f"""
WITH corrected AS ({PARSE_SPECS_CORRECTED})
SELECT attribute, count(*) FILTER (NOT differs) AS unchanged_rows,
       count(*) FILTER (differs AND NOT had_none AND NOT has_none) AS changed_rows,
       count(*) FILTER (differs AND had_none) AS gained_rows, count(*) FILTER (differs AND has_none) AS lost_rows,
       min(row_id) FILTER (differs) AS example_row_id
FROM ({_MODE_COMPARISON}) GROUP BY attribute
"""

_LOAD_CALENDAR = _load_calendar_sql("standardized_devices")

RECONCILE_EVERY_LOAD = f"""
SELECT load_date, count(*) FILTER (NOT is_add) AS old_rows, count(*) FILTER (is_add) AS add_rows, count(*) AS new_rows,
       count(DISTINCT [mobile_code]) FILTER (is_add) AS add_distinct, count(DISTINCT [mobile_code]) AS new_distinct,
       count(*) FILTER (mobile_code IS NULL AND NOT is_add) AS old_nulls,
       count(*) FILTER (mobile_code IS NULL AND is_add) AS add_nulls, old_nulls + add_nulls AS new_nulls,
       add_rows - add_distinct AS add_duplicates,
       add_rows / new_rows AS row_share, add_distinct / new_distinct AS distinct_share
FROM (
    SELECT l.load_date, d.load_date = l.load_date AS is_add, mobile_code
    FROM {_LOAD_CALENDAR} l JOIN standardized_devices d ON d.load_date <= l.load_date
)
GROUP BY load_date
"""

MOBILE_CODE_AUDIT = f"""
WITH checked AS (
    SELECT *, regexp_full_match(mobile_code, '[0-9]{{12,}}') AS well_formed,
           row_number() OVER (PARTITION BY mobile_code ORDER BY load_date, row_id) AS use_no,
           row_number() OVER (PARTITION BY load_date, {", ".join(DEVICE_COLUMNS)} ORDER BY row_id) AS copy_no
    FROM standardized_devices LEFT JOIN brand_prefixes USING (mobile_brand)
)
SELECT * FROM (
    SELECT row_id, unnest([
        CASE WHEN mobile_code IS NULL THEN 'null_code' WHEN NOT well_formed THEN 'malformed' END,
        CASE WHEN well_formed AND mobile_code[1:3] IS DISTINCT FROM mobile_prefix THEN 'wrong_prefix' END,
        CASE WHEN well_formed AND mobile_code[4:9] <> strftime(load_date, '%y%m%d') THEN 'wrong_date' END,
        CASE WHEN mobile_code IS NULL THEN NULL WHEN copy_no > 1 THEN 'repeated_row'
             WHEN use_no > 1 THEN 'reused_code' END
    ]) AS finding, load_date, mobile_code FROM checked
) WHERE finding IS NOT NULL
"""

CODE_SEQUENCE_GAPS = """
SELECT load_date, mobile_prefix,
       lag(seq, 1, 0) OVER (PARTITION BY load_date, mobile_prefix ORDER BY seq) + 1 AS gap_start,
       seq - 1 AS gap_end, seq - gap_start AS missing
FROM (
    SELECT DISTINCT load_date, mobile_code[1:3] AS mobile_prefix, TRY_CAST(mobile_code[10:] AS BIGINT) AS seq
    FROM standardized_devices
    WHERE regexp_full_match(mobile_code, '[0-9]{12,27}') AND mobile_code[4:9] = strftime(load_date, '%y%m%d')
)
QUALIFY missing > 0
"""

_MONITORED_CELLS = unpivot_columns("standardized_devices", MONITORED_COLUMNS)
_VALUE_COUNTS = f"(SELECT load_date, column_name, value_text, count(*) AS n FROM {_MONITORED_CELLS} GROUP BY ALL)"
_COUNTS_VS_HISTORY = f"""(
SELECT l.load_date, column_name, value_text,
       CAST(coalesce(sum(n) FILTER (c.load_date < l.load_date), 0) AS BIGINT) AS count_old,
       CAST(sum(n) AS BIGINT) AS count_new, count_new - count_old AS count_add
FROM {_LOAD_CALENDAR} l JOIN {_VALUE_COUNTS} c ON c.load_date <= l.load_date GROUP BY l.load_date, column_name, value_text)"""

DISTRIBUTION_DRIFT_BY_LOAD = f"""
SELECT *, 100 * count_add / count_new AS percentage_add_to_new FROM {_COUNTS_VS_HISTORY} WHERE value_text IS NOT NULL
"""

DRIFT_SCORES = f"""
SELECT load_date, column_name,
       sum(abs(count_add / filled_add - count_old / filled_old)) FILTER (value_text IS NOT NULL) / 2 AS drift,
       coalesce(sum(count_add) FILTER (value_text IS NULL), 0) / sum(count_add) AS null_share_add,
       coalesce(sum(count_old) FILTER (value_text IS NULL), 0) / sum(count_old) AS null_share_old
FROM (
    SELECT *, nullif(sum(count_add) FILTER (value_text IS NOT NULL) OVER whole, 0) AS filled_add,
              nullif(sum(count_old) FILTER (value_text IS NOT NULL) OVER whole, 0) AS filled_old
    FROM {_COUNTS_VS_HISTORY} WINDOW whole AS (PARTITION BY load_date, column_name)
)
GROUP BY load_date, column_name HAVING sum(count_old) > 0
"""

NEW_AND_VANISHED_VALUES = f"""
WITH counts AS (SELECT * FROM {_VALUE_COUNTS} WHERE value_text IS NOT NULL),
carried AS (SELECT l.load_date, column_name, value_text, n FROM counts c JOIN {_LOAD_CALENDAR} l ON l.previous = c.load_date),
firsts AS (SELECT column_name, value_text, min(load_date) AS first_load FROM counts GROUP BY ALL)
SELECT load_date, column_name, value_text,
       CASE WHEN counts.n IS NULL THEN 'vanished' WHEN load_date = first_load THEN 'new'
            ELSE 'returned' END AS change_kind,
       coalesce(counts.n, carried.n) AS row_count
FROM counts FULL JOIN carried USING (load_date, column_name, value_text) JOIN firsts USING (column_name, value_text)
WHERE (counts.n IS NULL OR carried.n IS NULL) AND load_date > (SELECT min(load_date) FROM standardized_devices)
"""

COLUMN_VALUE_LISTS = f"""
SELECT load_date, column_name, count(value_text) AS unique_count,
       coalesce(string_agg(value_text, ', ' ORDER BY first_row), '') AS unique_values
FROM (SELECT load_date, column_name, value_text, min(row_id) AS first_row FROM {_MONITORED_CELLS} GROUP BY ALL)
GROUP BY load_date, column_name
"""

NUMERIC_COLUMN_SUMMARY = f"""
SELECT load_date, column_name, count(v) AS filled, count(*) - count(v) AS missing, min(v) AS min_value,
       max(v) AS max_value, avg(v) AS mean_value, stddev_pop(v) AS stddev_value,
       (list(v ORDER BY v) FILTER (v IS NOT NULL))[(count(v) * 50 + 99) // 100] AS median_value,
       (list(v ORDER BY v) FILTER (v IS NOT NULL))[(count(v) * 95 + 99) // 100] AS p95_value
FROM (SELECT *, CAST(value_text AS BIGINT) AS v FROM {unpivot_columns("standardized_devices", MEASURED_COLUMNS)})
GROUP BY load_date, column_name
"""
