"""Independent DuckDB SQL reference implementations of this package's queries, used by the tests.

Also defines the table expressions shared by the reference SQL of other packages.
"""

from collections.abc import Sequence

from speclake.schemas import DEVICE_COLUMNS, MONITORED_COLUMNS

_FIELD = '("(?:[^"]|"")*"|[^",]*)'

# Every non-empty line of a listed file, with its header `names`, parsed `fields` and a `good` validity flag.
PARSED_LINES = f"""(
SELECT *,
       coalesce(regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') AND len(quoted) <= len(names), false) AS good,
       list_transform(
           list_transform(quoted, lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END),
           lambda f: CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN') THEN f END) AS fields
FROM (
    SELECT *, string_split(header_line, ',') AS names, regexp_extract_all(line_text || ',', '{_FIELD},', 1) AS quoted
    FROM inbound_lines JOIN inbound_files USING (file_id)
    WHERE line_text <> ''
))"""

LATEST_FILE = """(
SELECT * FROM inbound_files WHERE file_name NOT LIKE '%/%' ORDER BY modified_at DESC, file_name LIMIT 1)"""

LATEST_VALID_LINES = f"(SELECT * FROM {PARSED_LINES} WHERE good AND file_id = (SELECT file_id FROM {LATEST_FILE}))"


def select_fields_by_name(columns: Sequence[str]) -> str:
    """Build a select list that extracts columns from `PARSED_LINES` by exact header name."""
    return ", ".join(
        f"fields[list_position(names, '{name}')] AS {name}" for name in columns
    )


def nan_to_null(column_name: str) -> str:
    """Build SQL that converts NaN to null in a numeric column, as happens when it is read from text."""
    return f"CASE WHEN NOT isnan({column_name}) THEN {column_name} END"


def unpivot_columns(
    table: str, columns: Sequence[str], id_columns: str = "row_id, load_date"
) -> str:
    """Build a subquery that unpivots `columns` into `column_name` and `value_text` (null for missing values)."""
    exprs = {name: f"CAST({name} AS VARCHAR)" for name in columns}
    for name in ("rating", "processor_hz"):
        exprs[name] = (
            f"CASE WHEN {name} = 0 THEN '0.0' WHEN NOT isnan({name}) THEN CAST({name} AS VARCHAR) END"
        )
    selects = [
        f"SELECT {id_columns}, '{name}' AS column_name, {exprs[name]} AS value_text FROM {table}"
        for name in columns
    ]
    return f"({' UNION ALL '.join(selects)})"


def latest_load_distribution(table: str, load_date: str) -> str:
    """Build SQL that counts each monitored value in the `load_date` load, in all other loads and overall."""
    return f"""
    SELECT column_name, value_text,
           count(*) FILTER (load_date <> {load_date}) AS count_old,
           count(*) AS count_new,
           count(*) FILTER (load_date = {load_date}) AS count_add,
           100 * count(*) FILTER (load_date = {load_date}) / count(*) AS percentage_add_to_new
    FROM {unpivot_columns(table, MONITORED_COLUMNS)} WHERE value_text IS NOT NULL GROUP BY column_name, value_text"""


LATEST_STANDARDIZED_DATE = "(SELECT max(load_date) FROM standardized_devices)"
LATEST_RAW_DATE = "(SELECT max(load_date) FROM raw_devices)"

CSV_EXPORT_ROUND_TRIP = "SELECT * FROM standardized_devices"

CSV_SINK = "SELECT * FROM match_results"

PARTITIONED_SINK = f"""
SELECT * REPLACE ({nan_to_null("rating")} AS rating, {nan_to_null("processor_hz")} AS processor_hz)
FROM (SELECT row_id, load_date, {", ".join(DEVICE_COLUMNS)} FROM standardized_devices)
"""

REPORT_SINK = latest_load_distribution("standardized_devices", LATEST_STANDARDIZED_DATE)
