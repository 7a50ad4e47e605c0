"""Load report reconciling a standardized load with its history. Its findings never block the load."""

from collections import defaultdict
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speclake.operators.loads import matches_load_date
from speclake.operators.ordering import report_order
from speclake.operators.reconcile import load_reconciliation, with_drift_metrics
from speclake.plans.rules import Rules
from speclake.plans.standardize import (
    build_version_marker,
    find_stale_days,
    cast_device_columns,
)
from speclake.quality.drift import value_counts
from speclake.schemas import MONITORED_COLUMNS
from speclake.session import map_concurrently
from speclake.sources.csv_tables import export_csv, read_csv, write_csv
from speclake.sources.files import glob
from speclake.sources.zones import Zone, day_of, fingerprint

# Sentinel load date for files outside the date-partitioned layout.
UNDATED_LOAD_DATE = date.max


class LoadReport(NamedTuple):
    """The ten `mobile_code` metrics, the monitored columns' distributions and the skipped history files."""

    mobile_code_comparison: DataFrame
    distributions: DataFrame
    skipped_files: DataFrame

    def as_one_table(self) -> DataFrame:
        """Union all metrics into `report`, `item` and `figure`, plus the three counts for distribution rows."""
        code_metrics_df = self.mobile_code_comparison.select(
            F.lit("mobile_code_comparison").alias("report"),
            F.col("description").alias("item"),
            F.col("count").alias("figure"),
        )
        distributions_df = self.distributions.withColumnsRenamed(
            {
                "column_name": "report",
                "value_text": "item",
                "percentage_add_to_new": "figure",
            }
        )
        return code_metrics_df.unionByName(distributions_df, allowMissingColumns=True)


def validate_standardized(
    zone: Zone,
    report_folder: str,
    rules: Rules,
    day: date | None = None,
    cache_folder: str | None = None,
) -> LoadReport:
    """Compare one day (by default the latest) with all others, write the report and return it as stored.

    Writes `mobile_code_comparison`, one table per monitored column under `distributions`, and `skipped_files`.
    Unreadable history files are skipped and listed; an unreadable file for `day` itself fails the job.

    The report is built from daily code and value counts cached in `cache_folder` (by default
    `<report_folder>/tallies`), so later runs parse only the days whose files have changed.
    """
    day = day or zone.latest_day()
    cache_zone = Zone(zone.spark, cache_folder or f"{report_folder}/tallies", "parquet")
    counts_df, skipped_df = _refresh_value_counts(
        replace(zone, ignore_case=True), cache_zone, rules, day
    )
    is_code = F.col("column_name") == "mobile_code"
    row_count = F.col("row_count")
    add_flag = matches_load_date(day).cast("int")
    aggs = [
        F.sum(row_count * (1 - add_flag)).alias("count_old"),
        F.sum(row_count * add_flag).alias("count_add"),
    ]
    values_df = (
        counts_df.where(~is_code & F.col("value_text").isNotNull())
        .groupBy("column_name", "value_text")
        .agg(*aggs)
    )
    code_metrics_df = load_reconciliation(
        counts_df.where(is_code), matches_load_date(day), "value_text", row_count
    )
    exports = [
        (export_csv, code_metrics_df, "mobile_code_comparison"),
        (export_distributions, with_drift_metrics(values_df), "distributions"),
        (export_csv, skipped_df.coalesce(1), "skipped_files"),
    ]

    def run_export(export_spec) -> DataFrame:
        export_fn, df, name = export_spec
        return export_fn(df, f"{report_folder}/{name}")

    return LoadReport(*map_concurrently(zone.spark, run_export, exports))


def export_distributions(distributions: DataFrame, folder: str) -> DataFrame:
    """Write one table per monitored column, in ascending value order, and return them as stored.

    The tables are written in a single partitioned write. A column with no values gets a header-only table.
    """
    spark = distributions.sparkSession
    sorted_df = distributions.orderBy("column_name", *report_order(F.col("value_text")))
    multi_line = write_csv(sorted_df, folder, ["column_name"])
    written_cols = {
        path.rpartition("=")[2] for path in glob(spark, folder, "column_name=*")
    }
    for name in set(MONITORED_COLUMNS) - written_cols:
        write_csv(
            distributions.drop("column_name").limit(0), f"{folder}/column_name={name}"
        )
    return read_csv(spark, folder, distributions.schema, multi_line).select(
        *distributions.columns
    )


def _refresh_value_counts(
    zone: Zone, cache_zone: Zone, rules: Rules, day: date
) -> tuple[DataFrame, DataFrame]:
    """Recompute `value_counts` for new or changed days, then return all days' counts and the skipped files."""
    files_by_day = defaultdict(list)
    for file in zone.files():
        files_by_day[day_of(file.path) or UNDATED_LOAD_DATE].append(file)
    fingerprints = {
        load_date: fingerprint(files) for load_date, files in files_by_day.items()
    }
    stale_days = find_stale_days(fingerprints, cache_zone, rules)
    source_df, skipped_df = zone.read_with_history(
        day, [file for load_date in stale_days for file in files_by_day[load_date]]
    )
    devices_df = cast_device_columns(source_df, rules).withColumn(
        "load_date", F.coalesce("load_date", F.lit(UNDATED_LOAD_DATE))
    )
    # Keep days with a skipped file stale, so that every report retries the file and lists it again.
    incomplete_markers = {
        day_of(file.path) or UNDATED_LOAD_DATE: "incomplete"
        for file in skipped_df.collect()
    }
    markers = {
        load_date: build_version_marker(fingerprints[load_date], rules)
        for load_date in stale_days
    } | incomplete_markers
    cache_zone.write_days(
        value_counts(devices_df, ["mobile_code", *MONITORED_COLUMNS]), markers
    )
    if not files_by_day:
        return value_counts(devices_df, ["mobile_code"]), skipped_df
    return cache_zone.read(files_by_day), skipped_df
