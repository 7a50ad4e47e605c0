"""Column names and types of the raw and standardized device tables."""

from collections.abc import Sequence

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Lineage metadata for each row. `row_id` increases in source order within a `load_date`.
LINEAGE_COLUMNS = ("row_id", "load_date", "file_name", "landed_at")

# A listing's free-text spec fields, the nine input columns of standardization, and the expected supplier columns.
SPEC_FIELDS = ("connectivity", "processor", "storage", "battery", "display")
LISTING_COLUMNS = ("mobile_name", "price", "rating", *SPEC_FIELDS, "os")
SOURCE_COLUMNS = (*LISTING_COLUMNS, "camera", "seller")
TEXT_COLUMNS = tuple(name for name in SOURCE_COLUMNS if name != "rating")

# Natural keys: a listing is identified by its name, a device by its brand and model.
LISTING_KEY = "mobile_name"
NON_KEY_COLUMNS = tuple(name for name in SOURCE_COLUMNS if name != LISTING_KEY)
DEVICE_KEY = ("mobile_brand", "mobile_model")

# Standardized attributes, grouped by the listing column they are parsed from.
ATTRIBUTE_GROUPS: dict[str, dict[str, DataType]] = {
    "price": {"price_rupees": LongType()},
    "rating": {"rating": DoubleType()},
    "connectivity": {
        "multi_sim": BooleanType(),
        "mobile_freq": StringType(),
        "mobile_volte": BooleanType(),
        "mobile_wifi": BooleanType(),
        "mobile_nfc": BooleanType(),
    },
    "processor": {"processor_core": StringType(), "processor_hz": DoubleType()},
    "storage": {"storage_ram": LongType(), "storage_hdd": LongType()},
    "battery": {
        "battery_capacity": LongType(),
        "battery_watts": LongType(),
        "battery_fast_charge": StringType(),
    },
    "display": {
        "display_inch": LongType(),
        "display_hz": LongType(),
        "display_width": LongType(),
        "display_height": LongType(),
    },
    "os": {"mobile_os": StringType()},
}
ATTRIBUTE_TYPES = {
    name: data_type
    for group in ATTRIBUTE_GROUPS.values()
    for name, data_type in group.items()
}
ATTRIBUTE_COLUMNS = tuple(ATTRIBUTE_TYPES)
SPEC_COLUMNS = tuple(name for field in SPEC_FIELDS for name in ATTRIBUTE_GROUPS[field])
DEVICE_COLUMNS = ("mobile_code", *DEVICE_KEY, *ATTRIBUTE_COLUMNS)

# Attributes stored as doubles in corrected mode to preserve their fractional part.
FRACTIONAL_COLUMNS = ("storage_ram", "storage_hdd", "battery_watts", "display_inch")

# Columns monitored for distribution drift between loads.
MONITORED_COLUMNS = (
    "mobile_brand",
    "rating",
    "multi_sim",
    "mobile_freq",
    "mobile_volte",
    "mobile_wifi",
    "mobile_nfc",
    "processor_core",
    "processor_hz",
    "storage_ram",
    "storage_hdd",
    "battery_fast_charge",
    "display_hz",
    "mobile_os",
)

# The remaining attributes have high cardinality, so they are profiled with summary statistics instead.
MEASURED_COLUMNS = tuple(
    name for name in ATTRIBUTE_COLUMNS if name not in MONITORED_COLUMNS
)


def text_schema(columns: Sequence[str]) -> StructType:
    """Return the all-string schema used for inbound and landed data."""
    return StructType([StructField(name, StringType()) for name in columns])


def raw_schema(columns: Sequence[str] = SOURCE_COLUMNS) -> StructType:
    """Return the raw table schema: `rating` is a double and all other columns are strings."""
    return StructType(
        [
            StructField(name, DoubleType() if name == "rating" else StringType())
            for name in columns
        ]
    )


def device_schema(corrected: bool = False) -> StructType:
    """Return the 22-column schema of the standardized table."""
    column_types = dict.fromkeys(DEVICE_COLUMNS, StringType()) | ATTRIBUTE_TYPES
    if corrected:
        column_types |= dict.fromkeys(FRACTIONAL_COLUMNS, DoubleType())
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )
