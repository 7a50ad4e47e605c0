"""Corrected parsing rules that handle decimals, units, thousands separators and text between parenthesized groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from speclake.functions.specs import extract_model
from speclake.functions.text import CASE_INSENSITIVE, extract, strip

# The lookbehinds prevent a match from starting in the middle of a number.
NUMBER = r"(?<![0-9])([0-9]++(?:\.[0-9]++)?)"
GROUPED_INTEGER = r"(?<![0-9])(?!(?<=[0-9],)[0-9]{3}(?![0-9]))([0-9]++(?:,[0-9]{3})*+)"
RESOLUTION = rf"{CASE_INSENSITIVE}(?<![0-9])([0-9]++)\s?x\s?([0-9]++)\s?px"

GIGABYTES_PER_UNIT = {"MB": 1 / 1024, "GB": 1.0, "TB": 1024.0}


def clean_model(model: Column) -> Column:
    """Remove each bracket pair on its own, so that `Phone (2a) Plus (12GB)` keeps its `Plus`."""
    return strip(F.regexp_replace(model, r"\([^)]*+\)|(\([^)]*+)", "$1"))


def parse_gigabytes(storage: Column, storage_type: str) -> Column:
    """Parse the size preceding `storage_type` (`RAM` or `inbuilt`) and convert it to GB."""
    pattern = rf"{CASE_INSENSITIVE}{NUMBER}\s?({'|'.join(GIGABYTES_PER_UNIT)})\s?{storage_type}"
    factors = F.create_map(
        *[F.lit(item) for entry in GIGABYTES_PER_UNIT.items() for item in entry]
    )
    unit = F.upper(extract(storage, pattern, 2))
    return extract(storage, pattern).try_cast("double") * F.try_element_at(
        factors, unit
    )


def battery_mah(battery: Column) -> Column:
    """Parse the battery capacity in mAh, e.g. 5000 from `5,000 mAh`."""
    digits = extract(battery, rf"{CASE_INSENSITIVE}{GROUPED_INTEGER}\s?mAh")
    return F.replace(digits, F.lit(",")).try_cast("bigint")


def battery_watts(battery: Column) -> Column:
    """Parse the charging power in watts, e.g. 22.5 from `22.5W`. Does not match `18 Wh` or `2 weeks`."""
    return extract(battery, rf"{CASE_INSENSITIVE}{NUMBER}\s?W\b").try_cast("double")


def display_inches(display: Column) -> Column:
    """Parse the screen size in inches, e.g. 6.67 from `6.67 inches`."""
    return extract(display, rf"{CASE_INSENSITIVE}{NUMBER}\s?inches").try_cast("double")


def corrected_attributes() -> dict[str, Column]:
    """Return expressions for the standardized columns that corrected mode parses differently."""
    storage = F.col("storage")
    battery = F.col("battery")
    display = F.col("display")
    return {
        "mobile_model": clean_model(extract_model(F.col("mobile_name"))),
        "storage_ram": parse_gigabytes(storage, "RAM"),
        "storage_hdd": parse_gigabytes(storage, "inbuilt"),
        "battery_capacity": battery_mah(battery),
        "battery_watts": battery_watts(battery),
        "display_inch": display_inches(display),
        "display_width": extract(display, RESOLUTION, 1).try_cast("bigint"),
        "display_height": extract(display, RESOLUTION, 2).try_cast("bigint"),
    }
