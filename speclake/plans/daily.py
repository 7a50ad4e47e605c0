"""Entry point for the daily load pipeline."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speclake.plans.inbound_report import report_on_delivery
from speclake.plans.ingest import identity, is_landed, land, newest_delivery
from speclake.plans.load_report import LoadReport, validate_standardized
from speclake.plans.rules import Rules
from speclake.plans.standardize import find_stale_days, standardize_day
from speclake.schemas import LISTING_KEY
from speclake.sources.files import read_marker, write_marker
from speclake.sources.zones import Zone


def run_daily_load(
    drop_folder: str,
    raw: Zone,
    standardized: Zone,
    report_folder: str,
    rules: Rules,
    multi_line: bool = False,
) -> LoadReport:
    """Profile, ingest and standardize the latest delivery, then reconcile its load date with history.

    Reports are written to `<report_folder>/<day>/inbound` and `.../standardized`, and malformed lines to the
    `<report_folder>/quarantine` zone. Value counts are cached in `.../tallies` so later runs need not rescan history.
    A delivery without `mobile_name` fails before anything is ingested. Each stage overwrites its own output for that
    day only, and a restart skips the stages already completed for the same input.
    """
    spark = raw.spark
    file = newest_delivery(spark, drop_folder)
    day = file.load_date
    daily_folder = f"{report_folder}/{file.load_date}"
    marker_path = f"{daily_folder}/inbound/_REPORTED_ON"
    quarantine = Zone(spark, f"{report_folder}/quarantine")

    if read_marker(spark, marker_path) != identity(file):
        report_on_delivery(
            file, _read_previous_load(raw, day), f"{daily_folder}/inbound", multi_line
        )
        write_marker(spark, marker_path, identity(file))
    if not is_landed(file, raw, quarantine):
        land([file], raw, quarantine, multi_line)
    if find_stale_days(raw.fingerprints([day]), standardized, rules):
        standardize_day(raw, standardized, rules, day)
    return validate_standardized(
        standardized,
        f"{daily_folder}/standardized",
        rules,
        day,
        f"{report_folder}/tallies",
    )


def _read_previous_load(raw: Zone, day: date) -> DataFrame:
    """Read the previous load as the baseline, adding a null key column if missing so it cannot block the delivery.

    Only earlier days are considered, because after a restart the raw zone may already contain the delivery itself.
    """
    previous_df = raw.read(filter(None, [raw.day_before(day)]))
    missing_cols = (
        []
        if LISTING_KEY in previous_df.columns
        else [F.lit(None).cast("string").alias(LISTING_KEY)]
    )
    return previous_df.select("*", *missing_cols)
