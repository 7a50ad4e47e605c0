"""Seeded shuffling and sampling. Results are deterministic regardless of input order or partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speclake.functions.values import random_key
from speclake.operators.ordering import random_order, top_per_group, with_row_number
from speclake.sources.scratch import materialize

DEFAULT_SEED = 42


def shuffle_rows(
    df: DataFrame, id_cols: Sequence[str], seed: int, output_col: str = "position"
) -> DataFrame:
    """Number the rows 1..n in a uniformly random order. `id_cols` must uniquely identify each row."""
    return with_row_number(df, output_col, random_order(seed, id_cols))


def sample_values(df: DataFrame, column_name: str, size: int, seed: int) -> DataFrame:
    """Uniformly sample `size` distinct non-null values from a column, with their `position` in the sample.

    For a given seed, a sample is a prefix of every larger sample. Each task emits only its own top `size` values.
    """
    sort_keys = [random_key(seed, "value", column_name), column_name]
    top_values_df = (
        df.select(column_name).dropna().distinct().orderBy(*sort_keys).limit(size)
    )
    position = (
        F.row_number().over(Window.orderBy(*sort_keys)).cast("bigint").alias("position")
    )
    sample_df = materialize(top_values_df.select(position, column_name))
    actual_size = sample_df.count()
    if actual_size < size:
        raise ValueError(
            f"Cannot draw {size} different values of {column_name}: there are only {actual_size}."
        )
    return sample_df


def stratified_sample(
    df: DataFrame, strata_cols: Sequence[str], id_col: str, size: int, seed: int
) -> DataFrame:
    """Sample up to `size` rows per stratum, adding the stratum size (`stratum_rows`) and sampling `weight`."""
    keyed_df = df.withColumn("_stratum", F.struct(*strata_cols))
    sample_df = top_per_group(
        keyed_df,
        strata_cols,
        [random_key(seed, "sample", id_col), id_col],
        size,
        "_place",
    )
    sizes_df = keyed_df.groupBy("_stratum").agg(F.count("*").alias("stratum_rows"))
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    return (
        sample_df.join(sizes_df, "_stratum")
        .withColumn("weight", weight)
        .drop("_stratum", "_place")
    )
