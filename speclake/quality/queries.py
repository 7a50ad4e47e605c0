"""Query entry points that run the data quality checks against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from speclake.operators.columns import conform_columns
from speclake.operators.sampling import DEFAULT_SEED, stratified_sample
from speclake.plans.rules import Rules
from speclake.quality import (
    codes,
    drift,
    estimates,
    inventory,
    parsing,
    raw_profiles,
    rejects,
)
from speclake.sources import typed_csv
from speclake.sources.deliveries import Deliveries
from speclake.sources.scratch import scratch_folder
from speclake.sources.tables import read_table
from speclake.sources.zones import Zone


def infer_column_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the type of each column in each inbound file from all of its values."""
    return typed_csv.infer_column_types(Deliveries.from_tables(spark, sf_dir))


def partition_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the partitions of the raw and standardized zones, with their row counts and the date gaps between them."""
    zone_dfs = {
        name: read_table(spark, sf_dir, f"{name}_devices")
        for name in ("raw", "standardized")
    }
    return inventory.partition_inventory(zone_dfs)


def quarantine_raw_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the raw rows that are dropped or have invalid or missing values, and read back the reasons."""
    quarantine_zone = Zone(spark, scratch_folder(spark, "quarantine"), "parquet")
    raw_df = read_table(spark, sf_dir, "raw_devices")
    rejects.quarantine_rejected_rows(
        raw_df, Rules.from_tables(spark, sf_dir), quarantine_zone
    )
    schema = StructType.fromDDL(
        "row_id bigint, reason string, load_date date, dropped boolean"
    )
    return conform_columns(quarantine_zone.read(), schema)


def load_row_accounting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down each raw load's row count by standardization outcome."""
    raw_df = read_table(spark, sf_dir, "raw_devices", spread_by="row_id")
    return rejects.load_row_accounting(raw_df, Rules.from_tables(spark, sf_dir))


def unlisted_brands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the brands that are not on the allowlist, with suggested corrections for likely misspellings."""
    return rejects.unlisted_brands(
        read_table(spark, sf_dir, "raw_devices"), Rules.from_tables(spark, sf_dir)
    )


def seller_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the data quality issues in each seller's raw rows."""
    return rejects.seller_scorecard(
        read_table(spark, sf_dir, "raw_devices"), Rules.from_tables(spark, sf_dir)
    )


def key_profile_by_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the null, duplicate and new listing names in each raw load."""
    return raw_profiles.key_profile_by_load(read_table(spark, sf_dir, "raw_devices"))


def column_profile_by_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each non-key column's null and distinct counts between consecutive raw loads."""
    return raw_profiles.column_profile_by_load(read_table(spark, sf_dir, "raw_devices"))


def column_value_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the distinct values of each non-key raw text column, numbered in order of first appearance."""
    return raw_profiles.column_value_dictionary(
        read_table(spark, sf_dir, "raw_devices")
    )


def conflicting_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the listing names that have conflicting specifications within a load."""
    return raw_profiles.conflicting_listings(read_table(spark, sf_dir, "raw_devices"))


def spec_parse_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the match rate of each extraction rule per load."""
    return parsing.spec_parse_coverage(read_table(spark, sf_dir, "raw_devices"))


def unparsed_spec_shapes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 most frequent text patterns that each extraction rule fails to parse."""
    return parsing.unparsed_spec_shapes(read_table(spark, sf_dir, "raw_devices"))


def corrected_rule_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the values that would be changed, gained or lost by switching to corrected parsing."""
    return parsing.corrected_rule_impact(read_table(spark, sf_dir, "raw_devices"))


def reconcile_every_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each standardized load's row and code counts against the history as of that load."""
    return codes.reconcile_every_load(read_table(spark, sf_dir, "standardized_devices"))


def mobile_code_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the standardized rows with a missing, malformed, inconsistent or duplicate code."""
    return codes.mobile_code_audit(
        read_table(spark, sf_dir, "standardized_devices"),
        Rules.from_tables(spark, sf_dir),
    )


def code_sequence_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the gaps in each load's per-brand code sequence."""
    return codes.code_sequence_gaps(read_table(spark, sf_dir, "standardized_devices"))


def distribution_drift_by_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each standardized load's value distributions with the history as of that load."""
    return drift.distribution_drift_by_load(
        read_table(spark, sf_dir, "standardized_devices")
    )


def drift_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a distribution drift score per load and monitored column."""
    return drift.drift_scores(read_table(spark, sf_dir, "standardized_devices"))


def new_and_vanished_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the values of monitored columns that appear or disappear between consecutive loads."""
    return drift.new_and_vanished_values(
        read_table(spark, sf_dir, "standardized_devices")
    )


def column_value_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each monitored column's distinct values per load as a comma-separated string."""
    return drift.column_value_lists(read_table(spark, sf_dir, "standardized_devices"))


def numeric_column_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact summary statistics per load for the numeric columns excluded from the distribution checks."""
    return drift.numeric_column_summary(
        read_table(spark, sf_dir, "standardized_devices")
    )


def audit_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 25 standardized rows per load and brand, for manual review."""
    devices_df = read_table(spark, sf_dir, "standardized_devices")
    audit_df = devices_df.select("row_id", "load_date", "mobile_brand", "mobile_code")
    return stratified_sample(
        audit_df, ["load_date", "mobile_brand"], "row_id", size=25, seed=DEFAULT_SEED
    )


def approx_column_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column per load."""
    return estimates.approx_column_cardinality(read_table(spark, sf_dir, "raw_devices"))


def approx_key_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cumulative distinct codes and devices after each load from stored per-load sketches."""
    summary_zone = Zone(spark, scratch_folder(spark, "summaries"), "parquet")
    estimates.summarize_loads(
        read_table(spark, sf_dir, "standardized_devices"), summary_zone
    )
    return estimates.approx_key_growth(summary_zone)


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate price percentiles per load and brand."""
    return estimates.approx_price_quantiles(
        read_table(spark, sf_dir, "standardized_devices")
    )


def approx_frequent_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the most frequent values of each raw text column across all loads."""
    return estimates.approx_frequent_values(read_table(spark, sf_dir, "raw_devices"))
