"""Streaming jobs for date-partitioned zones. Each micro-batch reads and writes only the partitions it has rows for."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.functions.values import column
from speclake.operators.dedup import row_digest
from speclake.operators.joins import join_lookup
from speclake.operators.loads import MAX_LOADS, load_dates
from speclake.operators.ordering import first_per_group
from speclake.plans.ingest import quarantined_lines, raw_rows
from speclake.plans.rules import Rules
from speclake.plans.standardize import (
    conform_listings,
    assign_codes,
    parse_table,
    source_columns,
)
from speclake.session import collect_bounded
from speclake.sources.deliveries import Deliveries, is_csv, is_top_level
from speclake.sources.files import literal_path
from speclake.sources.lines import MAX_SPLITS, materialize_fields
from speclake.sources.scratch import materialize
from speclake.sources.zones import Zone
from speclake.streaming.jobs import StreamJob

LISTING_DEDUP_KEY = ["load_date", "digest"]

# Bit widths of the 62-bit `row_id` used by `watch_drop_folder`: batch id, file id within the batch, and line id.
BATCH_BITS, FILE_BITS, LINE_BITS = 21, 7, 34


def ingest_lines(
    lines: DataFrame,
    files: DataFrame,
    raw_zone: Zone,
    quarantine_zone: Zone,
    checkpoint: str,
) -> StreamJob:
    """Ingest streamed lines of top-level CSV files into each file's date partition, including late-arriving data.

    `lines` and the static file listing `files` use the `Deliveries` schemas. Malformed lines go to `quarantine_zone`.
    """
    csv_files = files.where(is_top_level() & is_csv())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _append_batch(
            Deliveries(csv_files, materialize_fields(batch_df)),
            raw_zone,
            quarantine_zone,
            batch_id,
        )

    return StreamJob(lines, process_batch, checkpoint)


def watch_drop_folder(
    drop_folder: str,
    raw_zone: Zone,
    quarantine_zone: Zone,
    checkpoint: str,
    files_per_batch: int = 100,
) -> StreamJob:
    """Ingest each new top-level CSV file in a drop folder once, partitioned by its modification date.

    Only the file listing is streamed. Each micro-batch reads its files in parallel splits, using each file's header.
    Row ids are unique, stable across batch retries, and ordered by arrival, then modification time, then file name.
    Spark's file source ignores names starting with `_` or `.`, so use those prefixes for in-progress uploads.
    """
    if not 0 < files_per_batch <= 1 << FILE_BITS:
        raise ValueError(
            f"A batch takes 1 to {1 << FILE_BITS} files, not {files_per_batch}."
        )
    file_stream = (
        raw_zone.spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
        .load(f"{literal_path(drop_folder)}/*.csv")
        .selectExpr(
            "path", "length AS size", "unix_millis(modificationTime) AS modified_ms"
        )
        .withColumn("file_name", F.substring_index("path", "/", -1))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >> BATCH_BITS:
            raise ValueError(f"The row ids have no room for batch {batch_id}.")
        files = collect_bounded(batch_df, MAX_SPLITS, "delivered files")
        deliveries = Deliveries.from_files(
            raw_zone.spark, sorted(files, key=lambda f: (f.modified_ms, f.file_name))
        )
        id_offset = F.shiftleft(F.col("file_id") + (batch_id << FILE_BITS), LINE_BITS)
        lines = deliveries.lines.withColumn("line_id", id_offset + F.col("line_id"))
        _append_batch(
            Deliveries(deliveries.files, lines), raw_zone, quarantine_zone, batch_id
        )

    return StreamJob(file_stream, process_batch, checkpoint)


def dedup_listings(
    raw_stream: DataFrame, deduped_zone: Zone, checkpoint: str
) -> StreamJob:
    """Deduplicate listings within each load date, appending first occurrences to a Parquet zone.

    Duplicates can arrive arbitrarily late, so streaming state would grow without bound. Instead, each micro-batch
    is anti-joined against the zone's digest column, reading only the partitions for the batch's load dates.
    """
    listings = conform_listings(raw_stream)
    dedup_columns = source_columns(listings)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_rows = batch_df.select("load_date", *map(column, dedup_columns)).distinct()
        new_rows = new_rows.select(
            "*", row_digest(dedup_columns).alias("digest"), _batch_column(batch_id)
        )
        existing = deduped_zone.read(load_dates(batch_df))
        if "digest" in existing.columns:
            new_rows = new_rows.join(
                existing.where(F.col("batch_id") < batch_id),
                LISTING_DEDUP_KEY,
                "left_anti",
            )
        deduped_zone.append_batch(new_rows, batch_id)

    return StreamJob(listings, process_batch, checkpoint)


def standardize_listings(
    raw_stream: DataFrame,
    rules: Rules,
    parsed_zone: Zone,
    standardized_zone: Zone,
    checkpoint: str,
) -> StreamJob:
    """Incrementally update the standardized zone to match a batch run over all rows received so far.

    Each listing is parsed once and stored as Parquet in `parsed_zone`. If a micro-batch's rows sort after all
    existing rows of their load date, they are appended and their codes continue the sequence. An out-of-order row
    can shift subsequent codes, so only in that case is the whole partition renumbered.
    """
    digest = row_digest(source_columns(conform_listings(raw_stream))).alias("digest")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_days = load_dates(batch_df)
        listings = parse_table(
            batch_df, rules, digest, _batch_column(batch_id), by_day=True
        )
        parsed_zone.append_batch(listings, batch_id, grouped=True)
        parsed = parsed_zone.read(batch_days)
        if "digest" not in parsed.columns:
            return
        in_order_days, out_of_order_days = _split_days_by_arrival_order(
            parsed, batch_id
        )
        new_rows = parsed.where(
            (F.col("batch_id") == batch_id)
            & ~F.col("load_date").isin(out_of_order_days)
        )
        if in_order_days:
            existing = parsed_zone.read(in_order_days).where(
                F.col("batch_id") < batch_id
            )
            standardized_zone.append_batch(
                _assign_incremental_codes(new_rows, existing), batch_id
            )
        else:
            standardized_zone.append_batch(
                assign_codes(new_rows, like=new_rows), batch_id
            )
        if out_of_order_days:
            deduped = first_per_group(
                parsed_zone.read(out_of_order_days), LISTING_DEDUP_KEY, ["row_id"]
            )
            standardized_zone.write_days(
                assign_codes(deduped),
                dict.fromkeys(out_of_order_days, f"batch {batch_id}"),
            )

    return StreamJob(raw_stream, process_batch, checkpoint)


def _append_batch(
    deliveries: Deliveries, raw_zone: Zone, quarantine_zone: Zone, batch_id: int
) -> None:
    column_names = deliveries.column_names()
    records = deliveries.records(column_names)
    quarantine_zone.append_batch(quarantined_lines(records), batch_id)
    raw_zone.append_batch(raw_rows(records, column_names), batch_id)


def _split_days_by_arrival_order(
    parsed: DataFrame, batch_id: int
) -> tuple[list[date], list[date]]:
    """Split the load dates that have both new and existing rows into in-order and out-of-order dates."""
    is_new = F.col("batch_id") == batch_id
    in_order = F.min(F.when(is_new, F.col("row_id"))) > F.max(
        F.when(~is_new, F.col("row_id"))
    )
    days = collect_bounded(
        parsed.groupBy("load_date").agg(in_order.alias("follows")).dropna(),
        MAX_LOADS,
        "load dates",
    )
    return [day.load_date for day in days if day.follows], [
        day.load_date for day in days if not day.follows
    ]


def _assign_incremental_codes(new_rows: DataFrame, existing: DataFrame) -> DataFrame:
    group_keys = ["load_date", "prefix"]
    offsets = materialize(
        existing.groupBy(*group_keys).agg(F.count_distinct("digest").alias("taken"))
    )
    unseen = new_rows.join(existing, LISTING_DEDUP_KEY, "left_anti")
    return assign_codes(
        join_lookup(materialize(unseen), offsets, group_keys, "left"),
        after=F.zeroifnull("taken"),
    )


def _batch_column(batch_id: int) -> Column:
    """Return the `batch_id` column, which lets a retried batch ignore rows written by its previous attempt."""
    return F.lit(batch_id).cast("bigint").alias("batch_id")
