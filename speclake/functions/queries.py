"""Queries that apply each column rule to a whole table in isolation, for inspecting its output on real data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speclake.functions import corrected, dates, specs, text, values
from speclake.sources.tables import read_table

# Maps corrected attributes to output column names that include their units.
CORRECTED_NAMES = {
    "mobile_model": "mobile_model",
    "storage_ram": "ram_gb",
    "storage_hdd": "inbuilt_gb",
    "battery_capacity": "battery_mah",
    "battery_watts": "battery_watts",
    "display_inch": "display_inches",
    "display_width": "display_width",
    "display_height": "display_height",
}


def parse_specs_corrected(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the model, storage, battery and display attributes of each raw row using the corrected rules."""
    parsed_cols = {
        CORRECTED_NAMES[name]: expr
        for name, expr in corrected.corrected_attributes().items()
    }
    return (
        read_table(spark, sf_dir, "raw_devices", spread_by="row_id")
        .withColumns(parsed_cols)
        .select("row_id", *parsed_cols)
    )


def load_date_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the zero-padded year, month and day of each raw row's `landed_at` timestamp."""
    return _select_from_raw_devices(
        spark, sf_dir, **dates.load_date_parts(F.col("landed_at"))
    )


def date_stamps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each raw row's load date for mobile codes and file names."""
    load_date = F.col("load_date")
    return _select_from_raw_devices(
        spark,
        sf_dir,
        code_stamp=dates.code_stamp(load_date),
        file_stamp=dates.file_stamp(load_date),
    )


def split_brand_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each listing name on its first space into the brand and the raw model."""
    name = F.col("mobile_name")
    return _select_from_raw_devices(
        spark,
        sf_dir,
        mobile_brand=specs.brand_of(name),
        mobile_model=specs.extract_model(name),
    )


def clean_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's model with the parenthesized variant removed."""
    return _select_attribute(spark, sf_dir, "mobile_model")


def normalize_case(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's processor text in uppercase."""
    return _select_from_raw_devices(
        spark, sf_dir, processor=text.normalize_case(F.col("processor"))
    )


def price_rupees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's price in whole rupees."""
    return _select_attribute(spark, sf_dir, "price_rupees")


def rating_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's rating, or null if it is outside the range 1 to 5."""
    return _select_attribute(spark, sf_dir, "rating")


def multi_sim(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag dual-SIM listings."""
    return _select_attribute(spark, sf_dir, "multi_sim")


def mobile_freq(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's latest network generation."""
    return _select_attribute(spark, sf_dir, "mobile_freq")


def mobile_volte(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag listings that mention VoLTE."""
    return _select_attribute(spark, sf_dir, "mobile_volte")


def mobile_wifi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag listings that mention Wi-Fi."""
    return _select_attribute(spark, sf_dir, "mobile_wifi")


def mobile_nfc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag listings that mention NFC."""
    return _select_attribute(spark, sf_dir, "mobile_nfc")


def processor_core(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's core count descriptor, such as `OCTA`."""
    return _select_attribute(spark, sf_dir, "processor_core")


def processor_hz(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's clock speed in GHz."""
    return _select_attribute(spark, sf_dir, "processor_hz")


def storage_ram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's RAM size with the unit dropped."""
    return _select_attribute(spark, sf_dir, "storage_ram")


def storage_hdd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's internal storage size with the unit dropped."""
    return _select_attribute(spark, sf_dir, "storage_hdd")


def battery_capacity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's battery capacity in mAh."""
    return _select_attribute(spark, sf_dir, "battery_capacity")


def battery_watts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's charging power in watts."""
    return _select_attribute(spark, sf_dir, "battery_watts")


def battery_fast_charge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each listing mentions fast charging, as `t` or `f`."""
    return _select_attribute(spark, sf_dir, "battery_fast_charge")


def display_inch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the digits immediately preceding `inches` in each listing's display text."""
    return _select_attribute(spark, sf_dir, "display_inch")


def display_hz(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's refresh rate."""
    return _select_attribute(spark, sf_dir, "display_hz")


def display_width(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's screen width in pixels."""
    return _select_attribute(spark, sf_dir, "display_width")


def display_height(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's screen height in pixels."""
    return _select_attribute(spark, sf_dir, "display_height")


def mobile_os(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's operating system family."""
    return _select_attribute(spark, sf_dir, "mobile_os")


def safe_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute charging watts per 1,000 mAh for each standardized row; null where the capacity was misparsed as 0."""
    ratio = values.safe_ratio(F.col("battery_watts"), F.col("battery_capacity"), 1000)
    return read_table(spark, sf_dir, "standardized_devices").select(
        "row_id", ratio.alias("watts_per_1000_mah")
    )


def _select_attribute(spark: SparkSession, sf_dir: str, attribute: str) -> DataFrame:
    return _select_from_raw_devices(
        spark, sf_dir, **{attribute: specs.standard_attributes()[attribute]}
    )


def _select_from_raw_devices(
    spark: SparkSession, sf_dir: str, **columns: Column
) -> DataFrame:
    return (
        read_table(spark, sf_dir, "raw_devices")
        .withColumns(columns)
        .select("row_id", *columns)
    )
