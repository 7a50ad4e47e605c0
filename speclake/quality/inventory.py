"""Inventory of the partitions in each zone."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speclake.functions.dates import partition_path


def count_rows_per_load(df: DataFrame) -> DataFrame:
    """Return the `row_count` for each `load_date`."""
    return df.groupBy("load_date").agg(F.count("*").alias("row_count"))


def partition_inventory(zone_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """List each zone's partitions with their row count, gap and size ratio to the previous load, and `is_latest`."""
    counts_df = reduce(
        DataFrame.union,
        [
            count_rows_per_load(df).withColumn("zone_name", F.lit(name))
            for name, df in zone_dfs.items()
        ],
    )
    zone_window = Window.partitionBy("zone_name").orderBy("load_date")
    return counts_df.select(
        "zone_name",
        "load_date",
        partition_path(F.col("load_date")).alias("partition_path"),
        "row_count",
        F.datediff("load_date", F.lag("load_date").over(zone_window)).alias(
            "days_since_previous"
        ),
        (F.col("row_count") / F.lag("row_count").over(zone_window)).alias("size_ratio"),
        F.lead("load_date").over(zone_window).isNull().alias("is_latest"),
    )
