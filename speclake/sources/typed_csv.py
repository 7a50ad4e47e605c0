"""Schema inference for delivered CSV files, based on all values rather than a sample."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speclake.functions.csv_line import parse_header
from speclake.functions.values import column, type_name, infer_type_rank
from speclake.operators.columns import zero_fill
from speclake.sources.deliveries import Deliveries, align_by_name, list_deliveries


def infer_column_types(deliveries: Deliveries) -> DataFrame:
    """Return the narrowest `data_type` that fits each column of each file, with `filled` and `missing` counts."""
    values_df = deliveries.good_records().select(
        "file_id", F.posexplode_outer("values").alias("position", "value")
    )
    stats_df = values_df.groupBy("file_id", "position").agg(
        F.count("*").alias("lines"),
        F.count("value").alias("filled"),
        F.max(infer_type_rank(F.col("value"))).alias("rank"),
    )
    header = parse_header(F.col("header_line"))
    columns_df = deliveries.files.withColumn(
        "column_name", F.explode(F.array_distinct(header))
    ).withColumn(
        "position", (F.array_position(header, F.col("column_name")) - 1).cast("int")
    )
    # Short lines lack trailing fields, but every line has a first field, so its count is the file's line count.
    line_count = F.max("lines").over(Window.partitionBy("file_id"))
    return zero_fill(
        columns_df.join(stats_df, ["file_id", "position"], "left"),
        ["lines", "filled", "rank"],
    ).select(
        "file_name",
        "column_name",
        type_name(F.col("rank")).alias("data_type"),
        "filled",
        (line_count - F.col("filled")).alias("missing"),
    )


def read_typed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one CSV file's valid lines as `line_id` plus each column cast to its inferred type (string if all null)."""
    delivery = Deliveries.from_files(spark, [list_deliveries(spark, path).first()])
    columns = delivery.column_names()
    inferred_types = {
        row.column_name: row.data_type
        for row in infer_column_types(delivery).take(len(columns))
    }
    df = align_by_name(delivery, columns)
    cast_types = [inferred_types[name].replace("empty", "string") for name in columns]
    return df.select(
        "line_id",
        *[column(name).cast(dtype) for name, dtype in zip(df.columns[2:], cast_types)]
    )
