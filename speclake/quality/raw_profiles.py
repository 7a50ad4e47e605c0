"""Key and column profiles of the raw zone across all loads.

Rows are pre-aggregated to one per value and load. This avoids skew: a window partitioned by value holds at most
one row per load, however frequent the value is.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speclake.functions.values import descending_key, safe_ratio
from speclake.operators.columns import cells
from speclake.operators.loads import load_calendar
from speclake.operators.ordering import id_order, with_row_number
from speclake.operators.portions import aggregate_in_portions
from speclake.schemas import LISTING_KEY, NON_KEY_COLUMNS, SPEC_FIELDS, TEXT_COLUMNS
from speclake.sources.scratch import materialize

NON_KEY_TEXT_COLUMNS = tuple(name for name in TEXT_COLUMNS if name != LISTING_KEY)


def key_profile_by_load(raw_df: DataFrame, key: str = LISTING_KEY) -> DataFrame:
    """Count each load's null keys, duplicate keys and `new_keys` (keys absent from the previous load)."""
    last_seen = F.lag("load_date").over(Window.partitionBy(key).orderBy("load_date"))
    key_counts_df = (
        raw_df.groupBy(key, "load_date").count().withColumn("last_seen", last_seen)
    )
    is_new = F.col(key).isNotNull() & ~F.col("last_seen").eqNullSafe(
        F.col("previous_load")
    )
    total_rows = F.sum("count")
    null_count = F.sum(F.when(F.col(key).isNull(), F.col("count")).otherwise(0))
    duplicate_count = total_rows - F.count("*")
    return (
        key_counts_df.join(load_calendar(raw_df), "load_date")
        .groupBy("load_date")
        .agg(
            total_rows.alias("total_rows"),
            null_count.alias("null_count"),
            safe_ratio(null_count, total_rows, 100).alias("null_percentage"),
            duplicate_count.alias("duplicate_count"),
            safe_ratio(duplicate_count, total_rows, 100).alias("duplicate_percentage"),
            F.when(F.max("load_no") > 1, F.count_if(is_new)).alias("new_keys"),
        )
    )


def column_profile_by_load(
    raw_df: DataFrame, columns: Sequence[str] = NON_KEY_COLUMNS
) -> DataFrame:
    """Return each column's null count and exact distinct count per load, alongside those of the previous load."""
    value_counts_df = (
        cells(raw_df, columns, keep=["load_date"])
        .groupBy("load_date", "column_name", "value_text")
        .count()
    )
    profile_df = value_counts_df.groupBy("load_date", "column_name").agg(
        F.sum(F.when(F.col("value_text").isNull(), F.col("count")).otherwise(0)).alias(
            "null_count_new"
        ),
        F.count("value_text").alias("unique_count_new"),
    )
    column_window = Window.partitionBy("column_name").orderBy("load_date")
    return profile_df.select(
        "load_date",
        "column_name",
        F.lag("null_count_new").over(column_window).alias("null_count_old"),
        "null_count_new",
        F.lag("unique_count_new").over(column_window).alias("unique_count_old"),
        "unique_count_new",
    )


def column_value_dictionary(
    raw_df: DataFrame, columns: Sequence[str] = NON_KEY_TEXT_COLUMNS
) -> DataFrame:
    """List each column's distinct values, numbered by first `appearance`, with row count and first and last load."""
    counts_by_load_df = _count_values(raw_df, columns, ["load_date"])
    value_stats_df = counts_by_load_df.groupBy("column_name", "value_text").agg(
        F.sum("row_count").alias("row_count"),
        F.min("load_date").alias("first_load"),
        F.max("load_date").alias("last_load"),
        F.min_by("first_row", "load_date").alias("first_row"),
    )
    appearance_order = id_order("first_row", after=["first_load"])
    numbered_df = with_row_number(
        materialize(value_stats_df), "appearance", appearance_order, ["column_name"]
    )
    return numbered_df.select(
        "column_name",
        "appearance",
        "value_text",
        "row_count",
        "first_load",
        "last_load",
    )


def conflicting_listings(
    raw_df: DataFrame, columns: Sequence[str] = (*SPEC_FIELDS, "os")
) -> DataFrame:
    """Find the listing names that have conflicting values for a column within a load.

    Reports the most frequent value for each conflict, breaking ties by earliest row.
    """
    non_null_key_df = raw_df.dropna(subset=[LISTING_KEY])
    return aggregate_in_portions(
        non_null_key_df,
        ["load_date", LISTING_KEY],
        lambda df: _find_conflicts(df, columns),
        weight=2,
    )


def _find_conflicts(listings_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    value_counts_df = _count_values(listings_df, columns, ["load_date", LISTING_KEY])
    return (
        value_counts_df.groupBy("load_date", LISTING_KEY, "column_name")
        .agg(
            F.count("*").alias("variants"),
            F.sum("row_count").alias("filled_rows"),
            F.max_by(
                "value_text", F.struct("row_count", descending_key("first_row"))
            ).alias("top_value"),
            F.max("row_count").alias("top_rows"),
        )
        .where(F.col("variants") > 1)
    )


def _count_values(
    raw_df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Return the `row_count` and `first_row` of each non-null value per group and column."""
    unpivoted_df = cells(raw_df, columns, keep=["row_id", *group_cols]).where(
        F.col("value_text").isNotNull()
    )
    return unpivoted_df.groupBy(*group_cols, "column_name", "value_text").agg(
        F.count("*").alias("row_count"), F.min("row_id").alias("first_row")
    )
