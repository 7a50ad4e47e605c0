"""Approximate profiling with fixed-size, mergeable sketches, for tables where exact statistics are too expensive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from speclake.functions.values import column, to_text
from speclake.operators.columns import conform_columns
from speclake.operators.loads import load_dates
from speclake.schemas import DEVICE_KEY, SOURCE_COLUMNS, TEXT_COLUMNS
from speclake.sources.zones import Zone

# 2^14 HyperLogLog registers take 16 KB and give a standard error of 0.8%.
SKETCH_PRECISION = 14

# Values tracked per column by the frequent-items sketch. Keeps the count error below 0.1% of the rows.
MAX_TRACKED_VALUES = 4000


def approx_column_cardinality(
    raw_df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Return the exact non-null count (`filled`) and the approximate distinct count per load and column."""
    text_df = raw_df.select(
        "load_date",
        *[
            to_text(column(name), raw_df.schema[name].dataType).alias(name)
            for name in columns
        ],
    )
    metrics = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(column(name)).alias("filled"),
            F.hll_sketch_estimate(_distinct_sketch(name)).alias("approx_unique"),
        )
        for name in columns
    ]
    return (
        text_df.groupBy("load_date")
        .agg(F.array(*metrics).alias("figures"))
        .select("load_date", F.inline("figures"))
    )


def summarize_loads(devices_df: DataFrame, summary_zone: Zone) -> list[date]:
    """Write each load's row count and HLL sketches of its codes and devices to a Parquet zone; return the dates."""
    dates = load_dates(devices_df)
    summary_df = devices_df.groupBy("load_date").agg(
        F.count("*").alias("row_count"),
        _distinct_sketch("mobile_code").alias("codes"),
        _distinct_sketch(*DEVICE_KEY).alias("devices"),
    )
    summary_zone.write_days(
        summary_df, dict.fromkeys(dates, f"sketch precision {SKETCH_PRECISION}")
    )
    return dates


def approx_key_growth(summary_zone: Zone) -> DataFrame:
    """Return cumulative row, distinct code and distinct device counts per load, using only `summarize_loads` output."""
    cumulative_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    schema = StructType.fromDDL(
        "load_date date, row_count bigint, codes binary, devices binary"
    )
    return conform_columns(summary_zone.read(), schema).select(
        "load_date",
        F.sum("row_count").over(cumulative_window).alias("new_rows"),
        F.hll_sketch_estimate("codes").alias("add_codes"),
        F.hll_sketch_estimate(F.hll_union_agg("codes").over(cumulative_window)).alias(
            "new_codes"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("devices").over(cumulative_window)).alias(
            "new_devices"
        ),
    )


def approx_price_quantiles(
    devices_df: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate price percentiles per load and brand, with a rank error of at most 0.05 percentage points."""
    priced_df = devices_df.where(
        F.col("mobile_brand").isNotNull() & (F.col("price_rupees") > 0)
    )
    brand_stats_df = priced_df.groupBy("load_date", "mobile_brand").agg(
        F.count("*").alias("priced_rows"),
        F.percentile_approx(
            "price_rupees", [pct / 100 for pct in percentiles], 2000
        ).alias("prices"),
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "prices")).alias(
        "pct", "price_rupees"
    )
    return brand_stats_df.select("*", quantiles).select(
        "load_date", "mobile_brand", "pct", "priced_rows", "price_rupees"
    )


def approx_frequent_values(
    raw_df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS, min_share: float = 0.0075
) -> DataFrame:
    """Return the values estimated to make up at least `min_share` of their column's non-null rows.

    The default threshold finds every value with a true share of 1% or more.
    """
    text_df = raw_df.select(
        *[column(name).alias(f"text_{index}") for index, name in enumerate(columns)]
    )

    def summarize_column(name: str, alias: str) -> Column:
        top_k = F.expr(
            f"approx_top_k({alias}, {int(2 / min_share)}, {MAX_TRACKED_VALUES}) FILTER (WHERE {alias} IS NOT NULL)"
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            top_k.alias("top"),
            F.count(alias).alias("filled"),
        )

    return (
        text_df.agg(
            F.array(*map(summarize_column, columns, text_df.columns)).alias("summaries")
        )
        .select(F.inline("summaries"))
        .select(
            "column_name", F.inline("top").alias("value_text", "approx_count"), "filled"
        )
        .where(F.col("approx_count") >= F.col("filled") * min_share)
    )


def _distinct_sketch(*columns: str) -> Column:
    """Build an HLL sketch over the rows where all `columns` are non-null.

    Values are hashed first because the sketch ignores empty strings.
    """
    all_non_null = F.least(*[column(name).isNotNull() for name in columns], F.lit(True))
    return F.hll_sketch_agg(
        F.when(all_non_null, F.xxhash64(*map(column, columns))), SKETCH_PRECISION
    )
