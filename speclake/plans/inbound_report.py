"""Inbound report comparing a delivery with the previous raw load. Its findings never block the load."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from speclake.functions.values import to_number
from speclake.operators.columns import (
    resolve_case_sensitive_columns,
    disambiguate_names,
    dropped_columns,
    project_columns,
    require_columns,
)
from speclake.operators.profiles import Profile, compare_columns, compare_keys
from speclake.plans.ingest import newest_delivery
from speclake.session import create_local_table, map_concurrently
from speclake.sources.csv_tables import write_report
from speclake.sources.deliveries import Deliveries
from speclake.sources.scratch import temporary_tables
from speclake.sources.zones import RESERVED_NAMES, Zone

ORDER = "_source_order"


def compare_loads(
    old_df: DataFrame, new_df: DataFrame, order_col: str, key_col: str = "mobile_name"
) -> dict[str, DataFrame]:
    """Build the three report tables for two loads, each containing only a unique `order_col` and data columns.

    `profile_comparison` covers the key's nulls and duplicates, `column_comparison` covers the type, cardinality and
    values of every other column, and `column_changes` lists the dropped columns.
    """
    require_columns(old_df, [key_col], "The stored load")
    require_columns(new_df, [key_col], "The delivery")
    spark = new_df.sparkSession
    old_profile, new_profile = map_concurrently(
        spark, lambda df: _profile_load(df, order_col).stored(), [old_df, new_df]
    )
    dropped_cols = [(name,) for name in dropped_columns(old_df.columns, new_df.columns)]
    return {
        "profile_comparison": compare_keys(old_profile, new_profile, key_col),
        "column_comparison": compare_columns(
            old_profile.without(key_col), new_profile.without(key_col)
        ),
        "column_changes": create_local_table(
            spark, dropped_cols, "column_changes string"
        ).coalesce(1),
    }


@temporary_tables()
def report_on_delivery(
    file: Row, baseline_df: DataFrame, report_folder: str, multi_line: bool = False
) -> dict[str, DataFrame]:
    """Write the report comparing a delivery file's valid lines with a baseline load from the raw zone."""
    delivery = Deliveries.from_files(baseline_df.sparkSession, [file], multi_line)
    column_names = delivery.column_names()
    new_df = delivery.good_records(column_names).select(
        F.col("line_id").alias(ORDER), "record.*"
    )
    # Ingestion adds a suffix to reserved column names such as `date`. Restore the source names for the comparison.
    source_names = {
        raw_name: name
        for name, raw_name in disambiguate_names(column_names, RESERVED_NAMES).items()
        if raw_name != name
    }
    old_df = project_columns(
        baseline_df,
        drop=["load_date", "file_name"],
        rename={"row_id": ORDER, **source_names},
    )
    return write_report(compare_loads(old_df, new_df, ORDER), report_folder)


def validate_inbound(
    drop_folder: str, raw: Zone, report_folder: str, multi_line: bool = False
) -> dict[str, DataFrame]:
    """Write the report comparing the latest delivery with the latest raw load."""
    return report_on_delivery(
        newest_delivery(raw.spark, drop_folder),
        raw.read_latest(),
        report_folder,
        multi_line,
    )


def as_one_table(
    report: dict[str, DataFrame], key_col: str = "mobile_name"
) -> DataFrame:
    """Union the report's metrics into one table of `report`, `column_name`, `item`, `old_value` and `new_value`."""
    profile_df = report["profile_comparison"].where(F.col("old_text").isNull())
    value = F.col("value_text")
    null_double = F.lit(None).cast("double")
    dfs = [
        profile_df.select(
            F.lit("profile"), F.lit(key_col), "metric", "old_value", "new_value"
        ),
        report["column_comparison"].select(
            F.when(value.isNull(), "columns").otherwise("values"),
            "column_name",
            F.coalesce(value, F.lit("Unique Count")),
            F.coalesce("unique_count_old", "appearance_old").cast("double"),
            F.coalesce("unique_count_new", "appearance_new").cast("double"),
        ),
        report["column_changes"].select(
            F.lit("changes"),
            "column_changes",
            F.lit("Removed"),
            null_double,
            null_double,
        ),
    ]
    return (
        dfs[0]
        .union(dfs[1])
        .union(dfs[2])
        .toDF("report", "column_name", "item", "old_value", "new_value")
    )


def _profile_load(df: DataFrame, order_col: str) -> Profile:
    """Profile a load, casting `rating` to a number so that `4` equals `4.0`. All other text is compared exactly."""
    positional_df, cols_by_name = resolve_case_sensitive_columns(df)
    if "rating" in cols_by_name:
        cols_by_name["rating"] = to_number(cols_by_name["rating"].cast("string"))
    normalized_df = positional_df.select(
        *[col.alias(name) for name, col in cols_by_name.items()]
    )
    return Profile.of(
        normalized_df, [name for name in cols_by_name if name != order_col], order_col
    )
