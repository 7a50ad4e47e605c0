"""Query wrappers for the streaming jobs. Each streams a whole table into a new directory and returns the output."""

from pyspark.sql import DataFrame, SparkSession

from speclake.operators.columns import conform_columns
from speclake.plans.rules import Rules
from speclake.plans.standardize import read_devices
from speclake.schemas import LISTING_COLUMNS, raw_schema, text_schema
from speclake.sources.scratch import scratch_folder
from speclake.sources.snapshots import SnapshotTable
from speclake.sources.tables import read_table, stream_table
from speclake.sources.zones import Zone
from speclake.streaming import monitors
from speclake.streaming.zones import dedup_listings, ingest_lines, standardize_listings


def stream_ingest_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the lines of all top-level CSV files and return the raw zone."""
    work_dir = scratch_folder(spark, "ingest")
    raw_zone = Zone(spark, f"{work_dir}/raw")
    quarantine_zone = Zone(spark, f"{work_dir}/quarantine")
    lines_df = stream_table(spark, sf_dir, "inbound_lines")
    files_df = read_table(spark, sf_dir, "inbound_files")
    ingest_lines(
        lines_df, files_df, raw_zone, quarantine_zone, f"{work_dir}/checkpoint"
    ).catch_up()
    raw_df = conform_columns(
        raw_zone.read(),
        text_schema(LISTING_COLUMNS),
        keep=["row_id", "file_name", "load_date"],
    )
    return raw_df.withColumnRenamed("row_id", "line_id")


def stream_dedup_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the raw listings within each load."""
    work_dir = scratch_folder(spark, "dedup")
    deduped_zone = Zone(spark, f"{work_dir}/distinct", "parquet")
    dedup_listings(
        stream_table(spark, sf_dir, "raw_devices"),
        deduped_zone,
        f"{work_dir}/checkpoint",
    ).catch_up()
    return conform_columns(deduped_zone.read(), raw_schema(), keep=["load_date"])


def stream_standardize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize all raw rows and return the standardized zone."""
    work_dir = scratch_folder(spark, "standardize")
    rules = Rules.from_tables(spark, sf_dir)
    parsed_zone = Zone(spark, f"{work_dir}/parsed", "parquet")
    output_zone = Zone(spark, f"{work_dir}/standardized", "parquet")
    raw_df = stream_table(spark, sf_dir, "raw_devices")
    standardize_listings(
        raw_df, rules, parsed_zone, output_zone, f"{work_dir}/checkpoint"
    ).catch_up()
    return read_devices(output_zone, rules)


def stream_duplicate_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the codes that appear in more than one standardized row."""
    devices_df = stream_table(spark, sf_dir, "standardized_devices")
    return monitors.duplicate_codes(
        devices_df, scratch_folder(spark, "alerts")
    ).refresh()


def stream_value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the value distribution of each monitored column, per load."""
    devices_df = stream_table(spark, sf_dir, "standardized_devices")
    return monitors.with_load_percentage(
        monitors.live_value_counts(
            devices_df, scratch_folder(spark, "counts")
        ).refresh()
    )


def stream_brand_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return listing counts per listed brand over sliding seven-day windows."""
    raw_df = stream_table(spark, sf_dir, "raw_devices")
    rules = Rules.from_tables(spark, sf_dir)
    return monitors.brand_windows(
        raw_df, rules, scratch_folder(spark, "windows")
    ).refresh()


def stream_latest_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each seller's latest price per `mobile_name`."""
    return monitors.latest_prices(
        stream_table(spark, sf_dir, "raw_devices"), scratch_folder(spark, "prices")
    ).refresh()


def stream_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process all match results, deduplicating resent matches, and return the leaderboard."""
    work_dir = scratch_folder(spark, "leaderboard")
    wins_table = SnapshotTable(spark, f"{work_dir}/wins")
    monitors.count_wins(
        stream_table(spark, sf_dir, "match_results"),
        wins_table,
        f"{work_dir}/checkpoint",
    ).catch_up()
    return monitors.leaderboard_from_wins(
        wins_table.read(), read_table(spark, sf_dir, "teams")
    )
