"""Compact the raw zone's CSV files into a Parquet zone, validated with control totals."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from speclake.functions.values import column
from speclake.operators.columns import conform_columns
from speclake.operators.loads import MAX_LOADS, is_grouped_by_load
from speclake.plans.standardize import source_columns
from speclake.schemas import SOURCE_COLUMNS, raw_schema
from speclake.session import collect_bounded, map_concurrently
from speclake.sources.scratch import materialize, temporary_tables
from speclake.sources.zones import Zone


def control_totals(df: DataFrame, schema: StructType) -> DataFrame:
    """Compute per-load control totals over the `schema` columns. A lossless conversion leaves them unchanged."""
    existing_fields = [field for field in schema if field.name in df.columns]
    string_cols = [
        column(field.name)
        for field in existing_fields
        if field.dataType == StringType()
    ]
    numeric_cols = [
        column(field.name)
        for field in existing_fields
        if field.dataType != StringType()
    ]
    non_null_counts = [F.count(c) for c in string_cols] + [
        F.count_if(c.cast("string") != "NaN") for c in numeric_cols
    ]
    return df.groupBy("load_date").agg(
        F.count_distinct("file_name").alias("source_files"),
        F.count("*").alias("row_count"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        (F.count("*") * len(schema) - sum(non_null_counts, F.lit(0))).alias(
            "null_cells"
        ),
        F.sum(F.length(F.concat_ws("", *string_cols))).alias("text_length"),
        F.bit_xor(F.xxhash64("row_id", *string_cols)).alias("text_hash"),
    )


def compact_zone(
    raw: Zone, target: Zone, schema: StructType | None = None, days_per_job: int = 31
) -> DataFrame:
    """Convert new or changed date partitions to Parquet and return the control totals of the written data.

    `schema` defaults to the standard source columns plus any others found in those partitions. Partitions are
    published only if their totals match the source. For example, a non-numeric rating would be lost in the cast and
    therefore fails validation.
    """
    schema_label = schema.simpleString() if schema else "found"
    markers = {
        day: f"input {fingerprint}, columns {schema_label}"
        for day, fingerprint in raw.fingerprints().items()
    }
    stale_days = [
        day for day, marker in markers.items() if target.built_from(day) != marker
    ]
    for batch in batched(stale_days, days_per_job):
        with temporary_tables():
            typed_df = _convert_and_validate(raw.read(batch), schema)
            target.write_days(
                typed_df,
                {day: markers[day] for day in batch},
                is_grouped_by_load(typed_df),
            )
    converted_df = target.read(stale_days)
    return control_totals(converted_df, schema or _discover_schema(converted_df))


def _discover_schema(df: DataFrame) -> StructType:
    return raw_schema(list(dict.fromkeys([*SOURCE_COLUMNS, *source_columns(df)])))


def _convert_and_validate(raw_df: DataFrame, schema: StructType | None) -> DataFrame:
    """Cast the rows to `schema` and verify that their control totals are unchanged.

    The CSV files are parsed once into a columnar copy, from which both sets of totals are computed.
    """
    source_df, schema = materialize(raw_df), schema or _discover_schema(raw_df)
    typed_df = conform_columns(
        source_df, schema, keep=["row_id", "load_date", "file_name"]
    )

    def collect_totals(df: DataFrame) -> set:
        return set(collect_bounded(control_totals(df, schema), MAX_LOADS, "load dates"))

    source_totals, typed_totals = map_concurrently(
        raw_df.sparkSession, collect_totals, [source_df, typed_df]
    )
    if source_totals != typed_totals:
        failed_days = sorted(
            {str(row.load_date) for row in source_totals ^ typed_totals}
        )
        raise ValueError(
            f"The control totals of {', '.join(failed_days)} changed in conversion; they were not published."
        )
    return typed_df
