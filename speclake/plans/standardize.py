"""Standardize raw listings into the 22-column device table, for a single day or as a backfill."""

from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from speclake.functions.specs import brand_of, lookup_brand_prefix, mobile_code
from speclake.functions.values import column, nan_to_null, to_number
from speclake.operators.columns import (
    resolve_case_sensitive_columns,
    conform_columns,
    disambiguate_names,
    require_columns,
)
from speclake.operators.dedup import dedup_rows, row_digest
from speclake.operators.loads import MAX_LOADS, load_dates
from speclake.operators.ordering import id_order, with_row_number
from speclake.operators.portions import aggregate_in_portions
from speclake.plans.rules import Rules
from speclake.schemas import DEVICE_COLUMNS, LINEAGE_COLUMNS, LISTING_COLUMNS
from speclake.session import collect_bounded
from speclake.sources.scratch import temporary_tables
from speclake.sources.zones import Zone

# Internal columns added by the jobs. A supplier column with a conflicting name gets a suffix.
WORKING_COLUMNS = (
    "copies",
    "reason",
    "dropped",
    "digest",
    "batch_id",
    "repair",
    "repaired_name",
)

# A narrow, high-cardinality key that keeps duplicate listings in the same partition.
DEDUP_PARTITION_KEY = ("load_date", "mobile_name", "price")


def source_columns(raw: DataFrame) -> list[str]:
    """Return the supplier's column names, excluding lineage columns."""
    return [name for name in raw.columns if name not in LINEAGE_COLUMNS]


def conform_listings(raw: DataFrame) -> DataFrame:
    """Conform raw rows to the nine listing columns, null if missing, with a numeric `rating`. Keep extra columns."""
    positional_df, columns = resolve_case_sensitive_columns(
        require_columns(raw, ["row_id", "load_date"], "The raw table")
    )
    listing_exprs = {
        name: columns.get(name, F.lit(None)).cast("string") for name in LISTING_COLUMNS
    }
    if "rating" in columns and raw.schema["rating"].dataType != StringType():
        listing_exprs["rating"] = nan_to_null(columns["rating"].cast("double"))
    else:
        listing_exprs["rating"] = to_number(listing_exprs["rating"])
    known_columns = (*LINEAGE_COLUMNS, *LISTING_COLUMNS)
    extra_aliases = disambiguate_names(
        (name for name in columns if name not in known_columns),
        reserved=[*known_columns, *WORKING_COLUMNS],
    )
    return positional_df.select(
        *[columns[name].alias(name) for name in LINEAGE_COLUMNS if name in columns],
        *[expr.alias(name) for name, expr in listing_exprs.items()],
        *[columns[name].alias(alias) for name, alias in extra_aliases.items()],
    )


def digest_listings(listings: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `row_id`, `load_date`, a `digest` of the source columns and `extra_columns`. Duplicates share a digest."""
    return listings.select(
        "row_id",
        "load_date",
        row_digest(source_columns(listings)).alias("digest"),
        *extra_columns,
    )


def first_copies(listings: DataFrame) -> DataFrame:
    """Deduplicate each load on all source columns, keeping the lowest `row_id` and the group size as `copies`."""
    return dedup_rows(
        listings, ["load_date", *source_columns(listings)], order="row_id"
    )


def parse_listings(raw: DataFrame, rules: Rules, *extra_columns: Column) -> DataFrame:
    """Filter to allowed brands, deduplicate within each load and apply `parse_fields`."""
    return parse_fields(
        first_copies(conform_listings(raw).where(rules.is_listed())),
        rules,
        *extra_columns,
    )


def parse_table(
    raw: DataFrame, rules: Rules, *extra_columns: Column, by_day: bool = False
) -> DataFrame:
    """Variant of `parse_listings` for compressed files, whose splits are too large to fit in memory.

    With `by_day`, each task processes only a few load dates.
    """
    allowed_listings = conform_listings(raw).where(rules.is_listed())
    return parse_fields(
        aggregate_in_portions(
            allowed_listings, DEDUP_PARTITION_KEY, first_copies, in_ranges=by_day
        ),
        rules,
        *extra_columns,
    )


def parse_fields(
    listings: DataFrame, rules: Rules, *extra_columns: Column
) -> DataFrame:
    """Parse each listing's `prefix`, brand, model and attributes, keeping `row_id`, `load_date` and `extra_columns`."""
    brand = brand_of(F.col("mobile_name"))
    return listings.select(
        "row_id",
        "load_date",
        lookup_brand_prefix(brand, rules.prefixes).alias("prefix"),
        brand.alias("mobile_brand"),
        *[expr.alias(name) for name, expr in rules.attributes().items()],
        *extra_columns,
    )


def assign_codes(
    parsed: DataFrame, after: Column | int = 0, like: DataFrame | None = None
) -> DataFrame:
    """Add `mobile_code` to parsed listings, numbering from `after` + 1 within each load and prefix.

    The parsed rows are materialized first, unless `like` provides a columnar table to infer their ID distribution from.
    """
    numbered = with_row_number(
        parsed, "sequence", id_order("row_id", like=like), group=["load_date", "prefix"]
    )
    code = mobile_code(F.col("prefix"), F.col("load_date"), F.col("sequence") + after)
    return numbered.withColumn("mobile_code", code).select(
        "row_id", "load_date", *DEVICE_COLUMNS
    )


def standardize(raw: DataFrame, rules: Rules) -> DataFrame:
    """Return `row_id`, `load_date` and the 22 standardized columns for each distinct listing of an allowed brand.

    Loads are processed independently. Codes are assigned per brand in `row_id` order, so they do not depend on
    input partitioning. Unparseable values become null and their rows are kept.

    The wide text rows are shuffled once, for deduplication, and parsed before the second shuffle, for row numbering.
    """
    return assign_codes(parse_table(raw, rules), like=raw)


def cast_device_columns(df: DataFrame, rules: Rules) -> DataFrame:
    """Cast standardized zone rows to the 22-column schema, keeping `row_id` and `load_date`. Codes remain strings."""
    return conform_columns(df, rules.schema, keep=["row_id", "load_date"])


def read_devices(
    standardized: Zone, rules: Rules, days: Iterable[date] | None = None
) -> DataFrame:
    """Read `days` (default: all) and apply `cast_device_columns`. Headers such as `mobile_NFC` are case-insensitive."""
    return cast_device_columns(
        replace(standardized, ignore_case=True).read(days), rules
    )


def standardize_day(
    raw: Zone, standardized: Zone, rules: Rules, day: date | None = None
) -> date:
    """Overwrite one partition of the standardized zone (default: the latest raw load) and return its date."""
    day = day or raw.latest_day()
    fingerprints = raw.fingerprints([day])
    if day not in fingerprints:
        raise ValueError(f"The zone {raw.root} has no data for {day}.")
    with temporary_tables():
        devices = _standardize_days(raw, [day], rules).select(*DEVICE_COLUMNS)
        standardized.write_day(
            devices, day, build_version_marker(fingerprints[day], rules)
        )
    return day


def find_stale_days(
    fingerprints: Mapping[date, str], standardized: Zone, rules: Rules
) -> list[date]:
    """Return the days whose partitions are missing, partially written, or built from different input or rules."""
    return sorted(
        day
        for day, fingerprint in fingerprints.items()
        if standardized.built_from(day) != build_version_marker(fingerprint, rules)
    )


def compute_load_fingerprints(raw: DataFrame) -> dict[date, str]:
    """Return a fingerprint (row count and content hash) for each load, used for change detection."""
    source_exprs = [column(name) for name in source_columns(raw)]
    row_hash = F.xxhash64(
        "row_id", *source_exprs, *[expr.isNull() for expr in source_exprs]
    )
    load_stats = collect_bounded(
        raw.groupBy("load_date").agg(F.count("*"), F.bit_xor(row_hash)),
        MAX_LOADS,
        "load dates",
    )
    return {
        day: f"{row_count} rows, hash {digest}" for day, row_count, digest in load_stats
    }


def backfill(
    raw: DataFrame | Zone,
    standardized: Zone,
    rules: Rules,
    *,
    keep_row_id: bool = False,
    days_per_job: int = 31,
) -> list[date]:
    """Sync the standardized zone with all raw loads and return the days that were rebuilt.

    Only stale partitions are rebuilt, in batches of `days_per_job`, so an interrupted run loses at most one batch.
    With `keep_row_id`, each device is stored with the ID of its source row.
    """
    fingerprints = (
        raw.fingerprints() if isinstance(raw, Zone) else compute_load_fingerprints(raw)
    )
    stale_days = find_stale_days(fingerprints, standardized, rules)
    for start in range(0, len(stale_days), days_per_job):
        days = stale_days[start : start + days_per_job]
        markers = {day: build_version_marker(fingerprints[day], rules) for day in days}
        with temporary_tables():
            devices = _standardize_days(raw, days, rules)
            standardized.write_days(
                devices if keep_row_id else devices.drop("row_id"), markers
            )
    return stale_days


def reprocess_late_rows(
    existing_rows: DataFrame, late_rows: DataFrame, standardized: Zone, rules: Rules
) -> list[date]:
    """Fully rebuild each partition that has unprocessed late-arriving rows. No other partition is read.

    Late rows cannot simply be appended because they can shift the code sequence within their partition.
    """
    return backfill(
        _filter_loads(existing_rows, load_dates(late_rows)).unionByName(late_rows),
        standardized,
        rules,
    )


def build_version_marker(input_fingerprint: str, rules: Rules) -> str:
    """Return the marker that records which input and rules a partition was built from."""
    return f"input {input_fingerprint}, rules {rules.fingerprint}"


def _standardize_days(
    raw: DataFrame | Zone, days: Iterable[date], rules: Rules
) -> DataFrame:
    if isinstance(raw, Zone) and raw.is_csv:
        parse = parse_listings if raw.format == "csv" else parse_table
        # Materializing the parsed rows is cheaper than rescanning the CSV files for their row IDs.
        return assign_codes(parse(raw.read(days), rules))
    return standardize(
        raw.read(days) if isinstance(raw, Zone) else _filter_loads(raw, days), rules
    )


def _filter_loads(raw: DataFrame, days: Iterable[date]) -> DataFrame:
    return raw.where(F.col("load_date").isin(*days))
