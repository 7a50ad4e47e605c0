"""Readers for Parquet tables stored under one directory as `<name>.parquet`, each a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from speclake.sources.files import literal_path, resolve_hadoop_path

# Spark assigns at least 4 MB to a scan task, so a table below this size per core leaves half the cores idle.
REPARTITION_BYTES_PER_CORE = 2 << 20


def table_path(base_dir: str, name: str) -> str:
    """Return a table's path, escaped for Spark's readers."""
    return literal_path(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_table(
    spark: SparkSession, base_dir: str, name: str, *, spread_by: str | None = None
) -> DataFrame:
    """Read a table.

    Pass a unique column as `spread_by` when expensive per-row work follows. A table of a few small files, which
    would underutilize the cluster, is then repartitioned across all cores. Larger tables are never repartitioned.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    num_cores = spark.sparkContext.defaultParallelism
    if spread_by and _is_small_table(spark, f"{base_dir}/{name}.parquet", num_cores):
        return df.repartition(num_cores, spread_by)
    return df


def stream_table(
    spark: SparkSession, base_dir: str, name: str, *, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read a table's files as a stream, with roughly `batch_bytes` per micro-batch."""
    schema = read_table(spark, base_dir, name).schema
    # The file source requires a directory or a glob. The braces form a glob that also matches a single file.
    pattern = f"{literal_path(base_dir.rstrip('/'))}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )


def _is_small_table(spark: SparkSession, path: str, num_cores: int) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if len(fs.listStatus(hadoop_path)) >= num_cores:
        return False
    return (
        fs.getContentSummary(hadoop_path).getLength()
        < num_cores * REPARTITION_BYTES_PER_CORE
    )
