"""Build one record and one stable surrogate key per device."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from speclake.functions.values import descending_key, nan_to_null
from speclake.operators.joins import join_lookup
from speclake.operators.loads import load_dates
from speclake.operators.ordering import id_order, with_row_number
from speclake.schemas import (
    ATTRIBUTE_COLUMNS,
    ATTRIBUTE_GROUPS,
    ATTRIBUTE_TYPES,
    DEVICE_KEY,
)
from speclake.sources.scratch import materialize
from speclake.sources.snapshots import SnapshotTable


def filter_identified_devices(devices: DataFrame) -> DataFrame:
    """Return the standardized rows with a non-null brand and model."""
    return devices.where(
        F.col("mobile_brand").isNotNull() & F.col("mobile_model").isNotNull()
    )


def recency_key() -> Column:
    """Return a sort key whose maximum selects the first row of a device's latest load."""
    return F.struct("load_date", descending_key("row_id"))


def get_merged_and_pending_loads(
    table: SnapshotTable, devices: DataFrame
) -> tuple[list[date], list[date]]:
    """Return the load dates already merged into `table` and the load dates in `devices` that are still pending."""
    merged_dates = [date.fromisoformat(day) for day in table.note([])]
    return merged_dates, sorted(set(load_dates(devices)) - set(merged_dates))


def merge_into_catalogue(catalogue: SnapshotTable, devices: DataFrame) -> DataFrame:
    """Upsert complete loads into the current device catalogue and return the updated table.

    A device's code and attributes come from its latest load. Loads may arrive out of order, and previously merged
    loads are skipped. Devices missing from the latest load are retained with `is_active` set to false.
    """
    merged_dates, pending_dates = get_merged_and_pending_loads(catalogue, devices)
    existing_df = catalogue.read()
    if existing_df is not None and not pending_dates:
        return existing_df

    record = F.struct("mobile_code", *ATTRIBUTE_COLUMNS)
    per_load_df = (
        filter_identified_devices(devices.where(F.col("load_date").isin(pending_dates)))
        .groupBy(*DEVICE_KEY, F.col("load_date").alias("last_load"))
        .agg(F.min_by(record, "row_id").alias("record"))
        .withColumns({"first_load": F.col("last_load"), "loads_seen": F.lit(1)})
    )
    if existing_df is not None:
        per_load_df = per_load_df.unionByName(
            existing_df.withColumn("record", record).select(*per_load_df.columns)
        )
    current_df = per_load_df.groupBy(*DEVICE_KEY).agg(
        F.max_by("record", "last_load").alias("record"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
        F.sum("loads_seen").alias("loads_seen"),
    )
    all_dates = sorted(merged_dates + pending_dates)
    is_active = (F.col("last_load") == F.lit(max(all_dates, default=None))).alias(
        "is_active"
    )
    updated_df = current_df.select(
        *DEVICE_KEY, "record.*", "first_load", "last_load", "loads_seen", is_active
    )
    catalogue.commit(updated_df, note=[day.isoformat() for day in all_dates])
    return catalogue.read()


def assign_device_ids(devices: DataFrame) -> DataFrame:
    """Assign each device a 1-based `device_id` in order of first appearance. Later loads do not change existing IDs."""
    per_load_df = (
        filter_identified_devices(devices)
        .groupBy(*DEVICE_KEY, "load_date")
        .agg(F.min("row_id").alias("row_id"))
    )
    first_seen_df = per_load_df.groupBy(*DEVICE_KEY).agg(
        F.min("load_date").alias("first_load"),
        F.min_by("row_id", "load_date").alias("first_row"),
    )
    numbered_df = with_row_number(
        first_seen_df, "device_id", id_order("first_row", after=["first_load"])
    )
    return numbered_df.select(*DEVICE_KEY, "device_id")


def stable_device_ids(devices: DataFrame) -> DataFrame:
    """Map each row's mutable `mobile_code` to a stable `device_id`, which is null if the brand or model is null."""
    listings_df = devices.select("row_id", "load_date", "mobile_code", *DEVICE_KEY)
    return join_lookup(
        listings_df, materialize(assign_device_ids(devices)), DEVICE_KEY, "left"
    ).drop(*DEVICE_KEY)


def assemble_device_record(devices: DataFrame) -> DataFrame:
    """Build one golden record per device, taking each attribute group from the latest row where it is not all null."""
    double_cols = [
        name for name, data_type in ATTRIBUTE_TYPES.items() if data_type == DoubleType()
    ]
    cleaned_df = filter_identified_devices(devices).withColumns(
        {name: nan_to_null(F.col(name)) for name in double_cols}
    )

    def latest_non_null(cols) -> Column:
        has_value = F.greatest(
            *[F.col(name).isNotNull() for name in cols], F.lit(False)
        )
        return F.max_by(F.struct(*cols), F.when(has_value, recency_key()))

    latest_df = cleaned_df.groupBy(*DEVICE_KEY).agg(
        *[
            latest_non_null(cols).alias(group)
            for group, cols in ATTRIBUTE_GROUPS.items()
        ]
    )
    return latest_df.select(*DEVICE_KEY, *[f"{group}.*" for group in ATTRIBUTE_GROUPS])
