"""Detect corrupt Parquet files, such as those truncated by a failed copy."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speclake.functions.values import column
from speclake.session import collect_bounded, map_concurrently
from speclake.sources.files import listed_path, literal_path
from speclake.sources.lines import MAX_SPLITS


def is_valid_empty_file(spark: SparkSession, path: str) -> bool:
    """Return whether a file is valid Parquet and has no rows."""
    try:
        return spark.read.schema("_any int").parquet(literal_path(path)).isEmpty()
    except (PySparkException, Py4JJavaError):
        return False


def find_unreadable_files(
    spark: SparkSession, paths: Sequence[str]
) -> list[tuple[str, int, str]]:
    """Return the path, lost row count (0 if unknown) and error reason for each file that cannot be fully read."""
    try:
        df = spark.read.options(ignoreCorruptFiles=True, mergeSchema=True).parquet(
            *map(literal_path, paths)
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        footer_counts = decoded_counts = {}
    else:
        # A plain count only reads the footer. Hashing all columns forces decoding, which stops at the first corrupt page.
        footer_counts, decoded_counts = _count_rows_per_file(df), _count_rows_per_file(
            df, F.max(F.hash(*map(column, df.columns)))
        )
    suspect_paths = [
        path
        for path in paths
        if path not in decoded_counts or decoded_counts[path] != footer_counts[path]
    ]
    empty_flags = map_concurrently(
        spark, lambda path: is_valid_empty_file(spark, path), suspect_paths
    )
    corrupt_paths = sorted(
        path for path, is_empty in zip(suspect_paths, empty_flags) if not is_empty
    )
    return [
        (path, footer_counts.get(path, 0) - decoded_counts.get(path, 0), "corrupt_file")
        for path in corrupt_paths
    ]


def _count_rows_per_file(df: DataFrame, *extra_aggregates: Column) -> dict[str, int]:
    counts = df.groupBy("_metadata.file_path").agg(F.count("*"), *extra_aggregates)
    return {
        listed_path(row[0]): row[1]
        for row in collect_bounded(counts, MAX_SPLITS, "files")
    }
