"""Exact integer quantiles from a histogram. Spark's built-in `percentile` buffers a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.operators.ordering import id_order, with_preceding_sum


def with_rank_range(
    histogram_df: DataFrame, group: Sequence[str], value_column: str, frequency: Column
) -> DataFrame:
    """Add cumulative counts to a histogram with one row per group and value.

    `rows_below` excludes the current value, `rows_through` includes it, and `rows_in_all` is the group total.
    """
    ranked_df = with_preceding_sum(
        histogram_df,
        "rows_below",
        frequency,
        id_order(value_column),
        group,
        overall="rows_in_all",
    )
    return ranked_df.withColumn("rows_through", F.col("rows_below") + frequency)


def percentile(value: Column, percent: int) -> Column:
    """Aggregate `with_rank_range` output to the smallest value with at least `percent`% of the rows at or below it."""
    return F.min(
        F.when(F.col("rows_through") * 100 >= F.col("rows_in_all") * percent, value)
    )


def median(value: Column) -> Column:
    """Aggregate `with_rank_range` output to the middle value, or the mean of the two middle values."""
    total_rows = F.col("rows_in_all")
    return F.avg(
        F.when(
            (F.col("rows_below") * 2 <= total_rows)
            & (F.col("rows_through") * 2 >= total_rows),
            value,
        )
    )
