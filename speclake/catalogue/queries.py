"""Query entry points that build the catalogue views from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from speclake.catalogue import devices, market, outliers, prices, rivals, spellings
from speclake.operators.loads import split_latest_load
from speclake.sources.scratch import scratch_folder
from speclake.sources.snapshots import SnapshotTable
from speclake.sources.tables import read_table


def price_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rows priced above three times, or below one third of, their device's median price."""
    return outliers.find_price_outliers(
        read_table(spark, sf_dir, "standardized_devices")
    )


def upsert_current_catalogue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the catalogue from earlier loads, upsert the latest load and return one current row per device."""
    catalogue = SnapshotTable(spark, scratch_folder(spark, "catalogue"))
    earlier_df, latest_df = split_latest_load(
        read_table(spark, sf_dir, "standardized_devices")
    )
    devices.merge_into_catalogue(catalogue, earlier_df)
    return devices.merge_into_catalogue(catalogue, latest_df)


def stable_device_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every standardized row with its stable device ID."""
    return devices.stable_device_ids(read_table(spark, sf_dir, "standardized_devices"))


def assemble_device_record(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the golden record for each device."""
    return devices.assemble_device_record(
        read_table(spark, sf_dir, "standardized_devices")
    )


def load_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the devices added, removed or repriced in each load."""
    return prices.load_changes(read_table(spark, sf_dir, "standardized_devices"))


def price_history_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 price history from earlier loads, merge in the latest load and return all versions."""
    history = SnapshotTable(spark, scratch_folder(spark, "price-history"))
    earlier_df, latest_df = split_latest_load(
        read_table(spark, sf_dir, "standardized_devices")
    )
    prices.merge_into_price_history(history, earlier_df)
    return prices.merge_into_price_history(history, latest_df)


def catalogue_month_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each device's last known price as of every month end."""
    return prices.build_month_end_snapshots(
        read_table(spark, sf_dir, "standardized_devices")
    )


def market_summary_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each load by every combination of brand, OS and network generation."""
    return market.build_market_summary_cube(
        read_table(spark, sf_dir, "standardized_devices")
    )


def feature_adoption(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each brand's monthly share of devices with 5G, NFC and fast charging."""
    return market.compute_feature_adoption(
        read_table(spark, sf_dir, "standardized_devices")
    )


def top_rated_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten top-rated devices per load and price band."""
    return market.get_top_rated_devices(
        read_table(spark, sf_dir, "standardized_devices")
    )


def comparable_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three competitors closest in price to each device in the latest load."""
    return rivals.find_comparable_devices(
        read_table(spark, sf_dir, "standardized_devices")
    )


def model_spelling_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every model with the canonical spelling of its cluster."""
    return spellings.cluster_model_spellings(
        read_table(spark, sf_dir, "standardized_devices")
    )
