"""Round-trip queries for the writers: each writes a full table to a new folder and reads it back."""

from pyspark.sql import DataFrame, SparkSession

from speclake.operators.loads import matches_load_date, latest_load_date, load_dates
from speclake.operators.reconcile import distribution_drift
from speclake.plans.load_report import export_distributions
from speclake.plans.rules import Rules
from speclake.plans.standardize import read_devices
from speclake.schemas import MONITORED_COLUMNS
from speclake.sources.csv_tables import export_csv
from speclake.sources.scratch import scratch_folder
from speclake.sources.tables import read_table
from speclake.sources.zones import Zone


def csv_export_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the standardized table as a named CSV table and read it back with its declared schema."""
    devices = read_table(spark, sf_dir, "standardized_devices", spread_by="row_id")
    return export_csv(
        devices, f"{scratch_folder(spark, 'export')}/standardized_devices"
    )


def csv_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the match results as a CSV table and read them back."""
    return export_csv(
        read_table(spark, sf_dir, "match_results"),
        f"{scratch_folder(spark, 'export')}/matches",
    )


def partitioned_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the standardized table to a CSV zone partitioned by load date and read it back."""
    devices = read_table(spark, sf_dir, "standardized_devices")
    zone = Zone(spark, scratch_folder(spark, "zone"))
    zone.write_days(devices, dict.fromkeys(load_dates(devices), "standardized_devices"))
    return read_devices(zone, Rules())


def report_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the latest load's value distributions as one report table per monitored column and read them back."""
    devices = read_table(spark, sf_dir, "standardized_devices")
    distributions = distribution_drift(
        devices, matches_load_date(latest_load_date(devices)), MONITORED_COLUMNS
    )
    return export_distributions(distributions, scratch_folder(spark, "report"))
