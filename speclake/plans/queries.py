"""Jobs that build and maintain the standardized zone, exposed as queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speclake.operators.columns import zero_fill
from speclake.operators.loads import latest_load
from speclake.plans.code_repair import repair_codes
from speclake.plans.publishing import publish_loads
from speclake.plans.recovery import recover_listings
from speclake.plans.rules import Rules
from speclake.plans.standardize import (
    DEDUP_PARTITION_KEY,
    conform_listings,
    backfill,
    first_copies,
    read_devices,
    reprocess_late_rows,
    standardize,
)
from speclake.schemas import DEVICE_COLUMNS
from speclake.sources.scratch import materialize, scratch_folder
from speclake.sources.tables import read_table
from speclake.sources.zones import Zone


def newest_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize the latest raw load into the 22-column device table without writing to a zone."""
    raw = latest_load(read_table(spark, sf_dir, "raw_devices"))
    return standardize(raw, Rules.from_tables(spark, sf_dir)).select(*DEVICE_COLUMNS)


def standardize_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill a standardized zone from all raw loads and read it back."""
    zone = _create_scratch_zone(spark, "standardized")
    rules = Rules.from_tables(spark, sf_dir)
    backfill(read_table(spark, sf_dir, "raw_devices"), zone, rules, keep_row_id=True)
    return read_devices(zone, rules)


def reprocess_late_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily standardized row counts before and after reprocessing rows that arrived after their load date."""
    zone = _create_scratch_zone(spark, "standardized")
    rules = Rules.from_tables(spark, sf_dir)
    raw = read_table(spark, sf_dir, "raw_devices")
    is_late = F.to_date("landed_at") > F.col("load_date")

    def count_rows_by_day(alias: str) -> DataFrame:
        return zone.read().groupBy("load_date").agg(F.count("*").alias(alias))

    backfill(raw.where(~is_late), zone, rules)
    counts_before = materialize(count_rows_by_day("rows_before"))
    rewritten_days = reprocess_late_rows(
        raw.where(~is_late), raw.where(is_late), zone, rules
    )
    daily_stats = raw.groupBy("load_date").agg(
        F.count_if(is_late).alias("late_rows"),
        F.col("load_date").isin(rewritten_days).alias("rewritten"),
    )
    summary = daily_stats.join(counts_before, "load_date", "left").join(
        count_rows_by_day("rows_after"), "load_date", "left"
    )
    return zero_fill(summary, ["rows_before", "rows_after"])


def publish_checked_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each standardized load against the last published one; return check results and published row counts."""
    devices = read_table(spark, sf_dir, "standardized_devices")
    return publish_loads(
        devices,
        _create_scratch_zone(spark, "published"),
        _create_scratch_zone(spark, "held"),
    )


def repair_mobile_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair the standardized table into a new zone and return the stored mapping from old to new codes."""
    zones = [
        _create_scratch_zone(spark, label)
        for label in ("repaired", "quarantine", "changes")
    ]
    return repair_codes(
        read_table(spark, sf_dir, "standardized_devices"),
        Rules.from_tables(spark, sf_dir),
        *zones
    )


def recover_dropped_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill a standardized zone from all raw loads, then recover and return the listings with a mistyped brand."""
    zone = _create_scratch_zone(spark, "standardized")
    rules = Rules.from_tables(spark, sf_dir)
    raw = read_table(spark, sf_dir, "raw_devices")
    backfill(raw, zone, rules)
    return recover_listings(raw, zone, _create_scratch_zone(spark, "quarantine"), rules)


def _create_scratch_zone(spark: SparkSession, label: str) -> Zone:
    return Zone(spark, scratch_folder(spark, label), "parquet")
