"""Detect price outliers that are likely data entry errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speclake.catalogue.devices import filter_identified_devices
from speclake.operators.joins import join_lookup
from speclake.operators.quantiles import median, with_rank_range
from speclake.schemas import DEVICE_KEY
from speclake.sources.scratch import materialize


def find_price_outliers(
    devices: DataFrame, factor: float = 3.0, min_rows: int = 5
) -> DataFrame:
    """Return rows priced more than `factor` times above (`high`) or below (`low`) their device's exact median.

    Devices with fewer than `min_rows` non-null prices are skipped.
    """
    price = F.col("price_rupees")
    median_price = F.col("median_price")
    priced_df = (
        filter_identified_devices(devices)
        .where(price.isNotNull())
        .select("row_id", "load_date", *DEVICE_KEY, price)
    )
    ranked_df = with_rank_range(
        priced_df.groupBy(*DEVICE_KEY, price).count(),
        DEVICE_KEY,
        "price_rupees",
        F.col("count"),
    )
    # Only join back devices whose min or max price is an outlier, which keeps the lookup table small.
    outlier_devices_df = (
        ranked_df.groupBy(*DEVICE_KEY)
        .agg(
            median(price).alias("median_price"),
            F.sum("count").alias("rows"),
            F.min(price).alias("lowest"),
            F.max(price).alias("highest"),
        )
        .where(
            (F.col("rows") >= min_rows)
            & (
                (F.col("highest") > median_price * factor)
                | (F.col("lowest") * factor < median_price)
            )
        )
        .select(*DEVICE_KEY, median_price)
    )
    direction = F.when(price > median_price * factor, "high").when(
        price * factor < median_price, "low"
    )
    flagged_df = join_lookup(
        priced_df, materialize(outlier_devices_df), DEVICE_KEY
    ).withColumn("direction", direction)
    return flagged_df.dropna(subset=["direction"]).select(
        *priced_df.columns, median_price, "direction"
    )
