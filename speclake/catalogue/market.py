"""Market reports over the standardized loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speclake.catalogue.devices import filter_identified_devices
from speclake.functions.specs import validate_rating
from speclake.functions.values import positive_or_null, safe_ratio
from speclake.operators.ordering import first_per_group, top_per_group
from speclake.schemas import DEVICE_KEY
from speclake.session import estimate_task_count

CUBE_DIMENSIONS = ("mobile_brand", "mobile_os", "mobile_freq")

# Inclusive lower bounds of the middle and premium price bands, in rupees.
MIDDLE_BAND, PREMIUM_BAND = 10_000, 30_000


def build_market_summary_cube(devices: DataFrame) -> DataFrame:
    """Compute listing count, device count, mean price and mean rating per load for every subset of `CUBE_DIMENSIONS`.

    `rolled_up` is a grouping ID bitmask: 4 for brand, 2 for OS and 1 for network. Listings are pre-aggregated per
    device, and each device is rolled up within a single partition. A device has exactly one brand, so distinct
    device counts are additive across brands.
    """
    price = positive_or_null(F.col("price_rupees")).cast("double")
    rating = validate_rating(F.col("rating"))
    has_device_key = (
        F.col("mobile_brand").isNotNull() & F.col("mobile_model").isNotNull()
    )
    variants_df = devices.groupBy("load_date", *CUBE_DIMENSIONS, "mobile_model").agg(
        F.count("*").alias("listings"),
        F.sum(price).alias("price_sum"),
        F.count(price).alias("priced"),
        F.sum(rating).alias("rating_sum"),
        F.count(rating).alias("rated"),
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("listings", "price_sum", "priced", "rating_sum", "rated")
    ]
    group_cols = ["load_date", "rolled_up", *CUBE_DIMENSIONS]
    rolled_up = F.col("rolled_up")
    masked_dims = {
        name: F.when(rolled_up.bitwiseAND(bit) == 0, F.col(name))
        for name, bit in zip(CUBE_DIMENSIONS, (4, 2, 1))
    }
    per_brand_df = (
        variants_df.repartition(
            estimate_task_count(devices.sparkSession, 2 * devices.count()),
            "load_date",
            *DEVICE_KEY,
        )
        .withColumn("rolled_up", F.explode(F.lit([0, 1, 2, 3])))
        .withColumns({name: masked_dims[name] for name in ("mobile_os", "mobile_freq")})
        .groupBy(*group_cols, "mobile_model")
        .agg(*sum_exprs)
        .groupBy(*group_cols)
        .agg(*sum_exprs, F.count_if(has_device_key).alias("devices"))
    )
    expanded_df = per_brand_df.withColumn(
        "rolled_up", F.explode(F.array(rolled_up, rolled_up + 4))
    )
    cube = expanded_df.withColumn("mobile_brand", masked_dims["mobile_brand"]).groupBy(
        *group_cols
    )
    return cube.agg(
        F.sum("listings").alias("listings"),
        F.sum("devices").alias("devices"),
        safe_ratio(F.sum("price_sum"), F.sum("priced")).alias("mean_price"),
        safe_ratio(F.sum("rating_sum"), F.sum("rated")).alias("mean_rating"),
    )


def compute_feature_adoption(devices: DataFrame) -> DataFrame:
    """Compute each brand's monthly share of devices with 5G, NFC and fast charging, ignoring nulls per feature."""
    feature_flags = {
        "5g": F.col("mobile_freq") == "5G",
        "nfc": F.col("mobile_nfc"),
        "fast_charge": F.col("battery_fast_charge") == "t",
    }
    monthly_df = (
        filter_identified_devices(devices)
        .groupBy(F.trunc("load_date", "month").alias("month_start"), *DEVICE_KEY)
        .agg(*[F.bool_or(flag).alias(name) for name, flag in feature_flags.items()])
        .unpivot(
            ["month_start", "mobile_brand"], list(feature_flags), "feature", "shown"
        )
        .groupBy("month_start", "mobile_brand", "feature")
        .agg(
            F.count("shown").alias("known_devices"),
            F.count_if("shown").alias("feature_devices"),
        )
        .withColumn(
            "adoption", safe_ratio(F.col("feature_devices"), F.col("known_devices"))
        )
    )
    month_window = Window.partitionBy("mobile_brand", "feature").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    return monthly_df.withColumn(
        "previous_adoption",
        F.when(is_consecutive_month, F.lag("adoption").over(month_window)),
    )


def get_cheapest_listings(devices: DataFrame) -> DataFrame:
    """Return the listing with the lowest positive price per device and load, breaking ties by lowest `row_id`."""
    priced_df = filter_identified_devices(devices).where(F.col("price_rupees") > 0)
    return first_per_group(
        priced_df, ["load_date", *DEVICE_KEY], ["price_rupees", "row_id"]
    )


def get_top_rated_devices(devices: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top-rated devices per load and price band, using each device's cheapest rated listing.

    Rating ties are broken by lowest price.
    """
    price = F.col("price_rupees")
    price_band = (
        F.when(price < MIDDLE_BAND, "entry")
        .when(price < PREMIUM_BAND, "middle")
        .otherwise("premium")
    )
    rated_df = get_cheapest_listings(
        devices.where(F.col("rating").between(1, 5))
    ).withColumn("price_band", price_band)
    top_df = top_per_group(
        rated_df,
        ["load_date", "price_band"],
        [F.desc("rating"), price, "row_id"],
        limit,
    )
    return top_df.select(
        "load_date", "price_band", "place", *DEVICE_KEY, "price_rupees", "rating"
    )
