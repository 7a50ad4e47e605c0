"""Deduplication of exact duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.functions.values import column


def dedup_rows(df: DataFrame, subset: Sequence[str], order: str) -> DataFrame:
    """Deduplicate on `subset`, returning the minimum `order`, the `subset` columns and the row count as `copies`.

    Nulls compare equal. Partial aggregation collapses duplicates before the shuffle, however many there are.
    """
    columns = [column(name) for name in subset]
    deduped_df = df.groupBy(*columns).agg(
        F.min(order).alias(order), F.count("*").alias("copies")
    )
    return deduped_df.select(order, *columns, "copies")


def row_digest(subset: Sequence[str]) -> Column:
    """Return a SHA-256 digest of the `subset` columns, for use in their place in equality comparisons."""
    return F.unhex(
        F.sha2(
            F.to_json(F.array(*[column(name).cast("string") for name in subset])), 256
        )
    )
