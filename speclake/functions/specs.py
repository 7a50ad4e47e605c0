"""Standard rules for parsing listing text into typed attributes.

Historical data was parsed with these rules, so their quirks are preserved to keep loads comparable: only the digits
immediately before a unit are captured (`6.7 inches` gives 7, `22.5W` gives 5) and storage units are dropped.
`speclake.functions.corrected` parses the same fields without this data loss.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from speclake.functions.dates import code_stamp
from speclake.functions.text import (
    CASE_INSENSITIVE,
    extract_decimal_before,
    find_first_keyword,
    extract_integer_before,
    normalize_case,
    strip,
    extract_word_before,
)
from speclake.functions.values import to_integer

# Network generations and operating systems, in match priority order.
NETWORK_GENERATIONS = ("5G", "4G", "3G")
OS_KEYWORDS = ("RTOS", "KAI", "SYMBIAN", "ANDROID", "IOS", "HARMONYOS")


class NumberRule(NamedTuple):
    """Rule that extracts the number preceding `unit` in `field`. If set, `guard` must also match after a digit."""

    field: str
    unit: str
    guard: str | None = None
    decimal: bool = False

    def read(self, text: Column) -> Column:
        """Extract the number, returning null if the rule does not match or the value overflows."""
        number = (
            extract_decimal_before(text, self.unit)
            if self.decimal
            else extract_integer_before(text, self.unit)
        )
        return (
            F.when(text.rlike(rf"{CASE_INSENSITIVE}\d{self.guard}"), number)
            if self.guard
            else number
        )

    def matches(self, text: Column) -> Column:
        """Check whether the text matches the rule's pattern, even if the number would overflow."""
        has_unit = text.rlike(rf"{CASE_INSENSITIVE}[0-9]\s?{self.unit}")
        return (
            has_unit & text.rlike(f"{CASE_INSENSITIVE}[0-9]{self.guard}")
            if self.guard
            else has_unit
        )


# Extraction rule for each numeric attribute.
NUMBER_RULES = {
    "processor_hz": NumberRule("processor", "GHz", decimal=True),
    "storage_ram": NumberRule("storage", r"[GM]B\s?RAM"),
    "storage_hdd": NumberRule("storage", r"[GM]B\s?inbuilt"),
    "battery_capacity": NumberRule("battery", "mAh"),
    "battery_watts": NumberRule("battery", "W"),
    "display_inch": NumberRule("display", "inches", guard=r"\s? inches"),
    "display_hz": NumberRule("display", "Hz"),
    "display_width": NumberRule("display", "x"),
    "display_height": NumberRule("display", "px"),
}


def brand_of(name: Column) -> Column:
    """Extract the uppercased brand before the first space in a listing name. A leading space gives an empty string."""
    return normalize_case(F.substring_index(name, " ", 1))


def extract_model(name: Column) -> Column:
    """Extract the model after the first space in a listing name, or null for a single-word name."""
    space_pos = F.instr(name, " ")
    return F.when(space_pos > 0, F.substr(name, space_pos + 1))


def clean_model(model: Column) -> Column:
    """Remove the variant, from the first `(` to the last `)`, and trim whitespace."""
    # The second alternative consumes and preserves text from an unclosed `(`, avoiding a rescan for each later one.
    return strip(F.regexp_replace(model, r"(?d)\(.*\)|(\(.*)", "$1"))


def lookup_brand_prefix(brand: Column, prefixes: Mapping[str, str]) -> Column:
    """Look up the brand's code prefix, returning null for an unknown brand."""
    entries = [F.lit(item) for entry in prefixes.items() for item in entry]
    return F.try_element_at(F.create_map(*entries).cast("map<string,string>"), brand)


def mobile_code(prefix: Column, load_date: Column, sequence: Column) -> Column:
    """Concatenate the brand prefix, load date and sequence number, zero-padded to at least three digits."""
    digits = sequence.cast("string")
    return F.concat(
        prefix,
        code_stamp(load_date),
        F.when(sequence < 100, F.lpad(digits, 3, "0")).otherwise(digits),
    )


def price_rupees(price: Column) -> Column:
    """Parse a price such as `₹1,29,999` into whole rupees, or null if it is not an integer."""
    return to_integer(F.regexp_replace(price, "[₹,]", ""))


def validate_rating(
    rating: Column, min_rating: float = 1.0, max_rating: float = 5.0
) -> Column:
    """Return the rating if it is within the inclusive range, otherwise null."""
    return F.when(rating.between(min_rating, max_rating), rating)


def multi_sim(connectivity: Column) -> Column:
    """Check whether the text contains `Dual Sim`."""
    return connectivity.contains("Dual Sim")


def mobile_freq(connectivity: Column) -> Column:
    """Return the latest network generation mentioned in the text."""
    return find_first_keyword(connectivity, NETWORK_GENERATIONS)


def mobile_volte(connectivity: Column) -> Column:
    """Check whether the text contains `VoLTE`."""
    return connectivity.contains("VoLTE")


def mobile_wifi(connectivity: Column) -> Column:
    """Check whether the text contains `Wi-Fi`."""
    return connectivity.contains("Wi-Fi")


def mobile_nfc(connectivity: Column) -> Column:
    """Check whether the text contains `NFC`. Note that `No NFC` also matches."""
    return connectivity.contains("NFC")


def processor_core(processor: Column) -> Column:
    """Extract the word preceding `Core`, such as `OCTA`, defaulting to `Unknown`."""
    return extract_word_before(processor, "Core", default="Unknown")


def has_core_descriptor(processor: Column) -> Column:
    """Check whether the text has a word preceding `Core`."""
    return processor.rlike(rf"{CASE_INSENSITIVE}\b\w++\s++CORE\b")


def battery_fast_charge(battery: Column) -> Column:
    """Return `t` if the text contains `fast charging` (case-insensitive), otherwise `f`. Null input stays null."""
    return F.when(normalize_case(battery).contains("FAST CHARGING"), "t").when(
        battery.isNotNull(), "f"
    )


def mobile_os(os: Column) -> Column:
    """Return the first matching entry of `OS_KEYWORDS` (case-insensitive), or `Other` for no match or null input."""
    return F.coalesce(
        find_first_keyword(os, OS_KEYWORDS, ignore_case=True), F.lit("Other")
    )


def standard_attributes() -> dict[str, Column]:
    """Return expressions that parse the model and the 19 attributes from a listing's columns."""
    connectivity = F.col("connectivity")
    return {
        "mobile_model": clean_model(extract_model(F.col("mobile_name"))),
        "price_rupees": price_rupees(F.col("price")),
        "rating": validate_rating(F.col("rating")),
        "multi_sim": multi_sim(connectivity),
        "mobile_freq": mobile_freq(connectivity),
        "mobile_volte": mobile_volte(connectivity),
        "mobile_wifi": mobile_wifi(connectivity),
        "mobile_nfc": mobile_nfc(connectivity),
        "processor_core": processor_core(F.col("processor")),
        "battery_fast_charge": battery_fast_charge(F.col("battery")),
        "mobile_os": mobile_os(F.col("os")),
        **{name: rule.read(F.col(rule.field)) for name, rule in NUMBER_RULES.items()},
    }
