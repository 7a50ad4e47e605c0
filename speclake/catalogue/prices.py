"""Device price history.

Listings are first aggregated to one row per device and load, so a device's window partition contains at most one
row per load, regardless of its listing count.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from speclake.catalogue.devices import (
    filter_identified_devices,
    get_merged_and_pending_loads,
)
from speclake.functions.values import positive_or_null
from speclake.operators.loads import load_calendar, load_dates
from speclake.schemas import DEVICE_KEY
from speclake.sources.snapshots import SnapshotTable


def get_prices_per_load(devices: DataFrame) -> DataFrame:
    """Return each device's lowest positive price in every load it appears in, or null if there is none."""
    min_price = F.min(positive_or_null(F.col("price_rupees"))).alias("price_rupees")
    return (
        filter_identified_devices(devices)
        .groupBy(*DEVICE_KEY, "load_date")
        .agg(min_price)
    )


def load_changes(devices: DataFrame) -> DataFrame:
    """Build a change feed of the devices `added`, `removed` or `repriced` in each load relative to the previous one."""
    prices_df = get_prices_per_load(devices).withColumns(
        {
            "listed_before": F.lag("load_date").over(
                _device_history_window("load_date")
            ),
            "price_before": F.lag("price_rupees").over(
                _device_history_window("load_date")
            ),
            "listed_after": F.lead("load_date").over(
                _device_history_window("load_date")
            ),
        }
    )
    price = F.col("price_rupees")
    null_price = F.lit(None).cast("bigint")

    def build_change(
        date_col: str, change_kind: str, old_price: Column, new_price: Column
    ) -> Column:
        fields = {
            "load_date": F.col(date_col),
            "change_kind": F.lit(change_kind),
            "old_price": old_price,
            "new_price": new_price,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def is_distinct_from(left_col: str, right_col: str) -> Column:
        return ~F.col(left_col).eqNullSafe(F.col(right_col))

    current_load_change = F.coalesce(
        F.when(
            is_distinct_from("listed_before", "previous_load"),
            build_change("load_date", "added", null_price, price),
        ),
        F.when(
            F.col("listed_before").isNotNull()
            & is_distinct_from("price_before", "price_rupees"),
            build_change("load_date", "repriced", F.col("price_before"), price),
        ),
    )
    next_load_change = F.when(
        is_distinct_from("listed_after", "next_load"),
        build_change("next_load", "removed", price, null_price),
    )
    return (
        prices_df.join(load_calendar(devices), "load_date")
        .select(*DEVICE_KEY, F.inline(F.array(current_load_change, next_load_change)))
        .dropna(subset=["change_kind"])
        .select("load_date", *DEVICE_KEY, "change_kind", "old_price", "new_price")
    )


def merge_into_price_history(history: SnapshotTable, devices: DataFrame) -> DataFrame:
    """Merge complete loads into the SCD Type 2 price history and return the updated table.

    A price change closes the device's current version and opens a new one. Only current versions are shuffled.
    Previously merged loads are skipped. A pending load older than the latest merged load raises `ValueError`.
    """
    merged_dates, pending_dates = get_merged_and_pending_loads(history, devices)
    existing_df = history.read()
    if existing_df is not None and not pending_dates:
        return existing_df
    if merged_dates and pending_dates[0] < merged_dates[-1]:
        raise ValueError(
            f"The history reaches {merged_dates[-1]}; build a new one to take in the load of {pending_dates[0]}."
        )

    prices_df = get_prices_per_load(
        devices.where(F.col("load_date").isin(pending_dates))
    ).dropna(subset=["price_rupees"])
    updates_df = prices_df.withColumnRenamed("load_date", "valid_from").withColumn(
        "version_no", F.lit(1)
    )
    if existing_df is None:
        versions_df = _build_price_versions(updates_df)
    else:
        versions_df = _build_price_versions(
            updates_df.unionByName(
                existing_df.where("is_current").select(*updates_df.columns)
            )
        )
        versions_df = versions_df.unionByName(existing_df.where(~F.col("is_current")))
    history.commit(
        versions_df, note=[day.isoformat() for day in merged_dates + pending_dates]
    )
    return history.read()


def build_month_end_snapshots(devices: DataFrame) -> DataFrame:
    """Return each device's last known price as of the end of every month with a load, including delisted devices."""
    months = F.lit(sorted({day.replace(day=1) for day in load_dates(devices)})).cast(
        "array<date>"
    )
    monthly_df = (
        get_prices_per_load(devices)
        .dropna(subset=["price_rupees"])
        .groupBy(*DEVICE_KEY, F.trunc("load_date", "month").alias("month"))
        .agg(
            F.max("load_date").alias("price_date"),
            F.max_by("price_rupees", "load_date").alias("price_rupees"),
        )
        .withColumn("month_no", F.array_position(months, F.col("month")).cast("int"))
    )
    # Forward-fill each price until the device's next priced month, so a row explodes only into the months it covers.
    next_month_no = F.coalesce(
        F.lead("month_no").over(_device_history_window("month")), F.size(months) + 1
    )
    price_ranges_df = monthly_df.withColumn(
        "held_in", F.slice(months, "month_no", next_month_no - F.col("month_no"))
    )
    month_end = F.last_day("month")
    return price_ranges_df.withColumn("month", F.explode("held_in")).select(
        month_end.alias("month_end"),
        *DEVICE_KEY,
        "price_date",
        "price_rupees",
        F.datediff(month_end, "price_date").alias("age_days"),
    )


def _build_price_versions(prices_df: DataFrame) -> DataFrame:
    """Collapse consecutive equal prices into versions, numbered from the `version_no` of each device's first row."""
    window = _device_history_window("valid_from")
    flagged_df = prices_df.withColumn(
        "unchanged",
        F.lag("price_rupees").over(window).eqNullSafe(F.col("price_rupees")),
    )
    valid_to = F.lead("valid_from").over(window)
    return flagged_df.where(~F.col("unchanged")).select(
        *DEVICE_KEY,
        (F.first("version_no").over(window) + F.row_number().over(window) - 1).alias(
            "version_no"
        ),
        "price_rupees",
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def _device_history_window(date_col: str) -> WindowSpec:
    return Window.partitionBy(*DEVICE_KEY).orderBy(date_col)
