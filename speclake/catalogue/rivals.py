"""Find competing devices with matching specs and similar prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speclake.catalogue.market import get_cheapest_listings
from speclake.operators.loads import latest_load
from speclake.operators.nearest import find_nearest_neighbors

COMPARED_SPECS = ("storage_ram", "storage_hdd", "mobile_freq")


def find_comparable_devices(devices: DataFrame, limit: int = 3) -> DataFrame:
    """Find each device's nearest neighbors by price in the latest load, among other brands with equal `COMPARED_SPECS`.

    A device is represented by its cheapest listing. `price_gap` is the competitor's price minus the device's price.
    """
    listings_df = get_cheapest_listings(
        latest_load(devices).dropna(subset=list(COMPARED_SPECS))
    )
    column_mapping = {
        "row_id": "id",
        "price_rupees": "value",
        "mobile_brand": "owner",
        "mobile_model": "label",
    }
    neighbors_df = find_nearest_neighbors(
        listings_df.select(*COMPARED_SPECS, *column_mapping).withColumnsRenamed(
            column_mapping
        ),
        COMPARED_SPECS,
        limit,
    )
    return neighbors_df.select(
        F.col("owner").alias("mobile_brand"),
        F.col("label").alias("mobile_model"),
        "place",
        F.col("other.owner").alias("rival_brand"),
        F.col("other.label").alias("rival_model"),
        (F.col("other.value") - F.col("value")).alias("price_gap"),
    )
