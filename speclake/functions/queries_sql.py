"""Independent DuckDB SQL reference implementations of this package's queries, used by the tests."""

SPACE = r"[\s\p{Z}\x{0B}\x{85}]"
NUMBER = r"(\d+(?:\.\d+)?)"


def strip_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace from `expr`."""
    return f"regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def _before(
    field: str, unit: str, number_pattern: str = r"(\d+)", sql_type: str = "BIGINT"
) -> str:
    return f"TRY_CAST(replace(regexp_extract({field}, '(?i){number_pattern}{SPACE}?{unit}', 1), ',', '') AS {sql_type})"


def _gigabytes_sql(storage_type: str) -> str:
    unit = f"upper(regexp_extract(storage, '(?i){NUMBER}{SPACE}?([MGT])B{SPACE}?{storage_type}', 2))"
    size = _before("storage", f"[MGT]B{SPACE}?{storage_type}", NUMBER, "DOUBLE")
    return f"{size} * CASE {unit} WHEN 'M' THEN 1 / 1024 WHEN 'G' THEN 1 WHEN 'T' THEN 1024 END"


BRAND = "upper(split_part(mobile_name, ' ', 1))"
MODEL = "CASE WHEN contains(mobile_name, ' ') THEN substr(mobile_name, strpos(mobile_name, ' ') + 1) END"
_CLEANED_PRICE = strip_sql("replace(replace(price, '₹', ''), ',', '')")

ATTRIBUTES = {
    "mobile_model": strip_sql(rf"regexp_replace({MODEL}, '\(.*\)', '', 'g')"),
    "price_rupees": f"if(regexp_full_match({_CLEANED_PRICE}, '[+-]?[0-9]+'), TRY_CAST({_CLEANED_PRICE} AS BIGINT), NULL)",
    "rating": "CASE WHEN rating BETWEEN 1 AND 5 THEN rating END",
    "multi_sim": "contains(connectivity, 'Dual Sim')",
    "mobile_freq": "list_filter(['5G', '4G', '3G'], lambda word: contains(connectivity, word))[1]",
    "mobile_volte": "contains(connectivity, 'VoLTE')",
    "mobile_wifi": "contains(connectivity, 'Wi-Fi')",
    "mobile_nfc": "contains(connectivity, 'NFC')",
    "processor_core": rf"""CASE WHEN processor IS NOT NULL THEN coalesce(nullif(regexp_extract(upper(processor),
        '([\pL\pN\pM_]+){SPACE}+CORE(?:[^\pL\pN\pM_]|$)', 1), ''), 'Unknown') END""",
    "processor_hz": _before("processor", "GHz", NUMBER, "DOUBLE"),
    "storage_ram": _before("storage", f"[GM]B{SPACE}?RAM"),
    "storage_hdd": _before("storage", f"[GM]B{SPACE}?inbuilt"),
    "battery_capacity": _before("battery", "mAh"),
    "battery_watts": _before("battery", "W"),
    "battery_fast_charge": "CASE battery ILIKE '%fast charging%' WHEN true THEN 't' WHEN false THEN 'f' END",
    "display_inch": rf"if(regexp_matches(display, '(?i)\d{SPACE}? inches'), {_before('display', 'inches')}, NULL)",
    "display_hz": _before("display", "Hz"),
    "display_width": _before("display", "x"),
    "display_height": _before("display", "px"),
    "mobile_os": """coalesce(list_filter(['RTOS', 'KAI', 'SYMBIAN', 'ANDROID', 'IOS', 'HARMONYOS'],
        lambda word: contains(lower(os), lower(word)))[1], 'Other')""",
}


def _attribute_query(attribute: str) -> str:
    return f"SELECT row_id, {ATTRIBUTES[attribute]} AS {attribute} FROM raw_devices"


CLEAN_MODEL = _attribute_query("mobile_model")
PRICE_RUPEES = _attribute_query("price_rupees")
RATING_RANGE = _attribute_query("rating")
MULTI_SIM = _attribute_query("multi_sim")
MOBILE_FREQ = _attribute_query("mobile_freq")
MOBILE_VOLTE = _attribute_query("mobile_volte")
MOBILE_WIFI = _attribute_query("mobile_wifi")
MOBILE_NFC = _attribute_query("mobile_nfc")
PROCESSOR_CORE = _attribute_query("processor_core")
PROCESSOR_HZ = _attribute_query("processor_hz")
STORAGE_RAM = _attribute_query("storage_ram")
STORAGE_HDD = _attribute_query("storage_hdd")
BATTERY_CAPACITY = _attribute_query("battery_capacity")
BATTERY_WATTS = _attribute_query("battery_watts")
BATTERY_FAST_CHARGE = _attribute_query("battery_fast_charge")
DISPLAY_INCH = _attribute_query("display_inch")
DISPLAY_HZ = _attribute_query("display_hz")
DISPLAY_WIDTH = _attribute_query("display_width")
DISPLAY_HEIGHT = _attribute_query("display_height")
MOBILE_OS = _attribute_query("mobile_os")

_WITHOUT_BRACKET_PAIRS = rf"regexp_replace({MODEL}, '\([^)]*\)', '', 'g')"
_RESOLUTION = rf"(?i)(\d+){SPACE}?x{SPACE}?(\d+){SPACE}?px"
_WATT, _GROUPED = r"W\b", r"(\d+(?:,\d{3})*)"

PARSE_SPECS_CORRECTED = f"""
SELECT row_id,
       {strip_sql(_WITHOUT_BRACKET_PAIRS)} AS mobile_model,
       {_gigabytes_sql("RAM")} AS ram_gb,
       {_gigabytes_sql("inbuilt")} AS inbuilt_gb,
       {_before("battery", "mAh", _GROUPED)} AS battery_mah,
       {_before("battery", _WATT, NUMBER, "DOUBLE")} AS battery_watts,
       {_before("display", "inches", NUMBER, "DOUBLE")} AS display_inches,
       TRY_CAST(regexp_extract(display, '{_RESOLUTION}', 1) AS BIGINT) AS display_width,
       TRY_CAST(regexp_extract(display, '{_RESOLUTION}', 2) AS BIGINT) AS display_height
FROM raw_devices
"""

LOAD_DATE_PARTS = """
SELECT row_id, strftime(landed_at, '%Y') AS year, strftime(landed_at, '%m') AS month, strftime(landed_at, '%d') AS date
FROM raw_devices
"""

DATE_STAMPS = """
SELECT row_id, strftime(load_date, '%y%m%d') AS code_stamp, strftime(load_date, '%Y%m%d') AS file_stamp
FROM raw_devices
"""

SPLIT_BRAND_MODEL = (
    f"SELECT row_id, {BRAND} AS mobile_brand, {MODEL} AS mobile_model FROM raw_devices"
)

NORMALIZE_CASE = "SELECT row_id, upper(processor) AS processor FROM raw_devices"

SAFE_RATIO = """
SELECT row_id, battery_watts / nullif(battery_capacity, 0) * 1000 AS watts_per_1000_mah FROM standardized_devices
"""
