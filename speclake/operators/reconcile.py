"""Reconcile a load with its history, using three bases: Add (the load), Old (all other loads) and New (both)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.functions.values import column, safe_ratio
from speclake.operators.columns import cells, require_columns, zero_fill
from speclake.session import create_local_table


def key_summary(df: DataFrame, key_col: str) -> DataFrame:
    """Summarize a key column as one row of `total_rows`, `distinct_rows`, `null_count` and `duplicates`.

    Null counts as one distinct value. All metrics are null if the column is missing.
    """
    if key_col not in df.columns:
        schema = "total_rows bigint, distinct_rows bigint, null_count bigint, duplicates bigint"
        return create_local_table(df.sparkSession, [(None,) * 4], schema)
    return df.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct(F.struct(column(key_col))).alias("distinct_rows"),
        F.count_if(column(key_col).isNull()).alias("null_count"),
    ).withColumn("duplicates", F.col("total_rows") - F.col("distinct_rows"))


def load_reconciliation(
    df: DataFrame, is_add: Column, key_col: str, weight: Column | int = 1
) -> DataFrame:
    """Compute ten key metrics as `position`, `description` and `count`, covering all three bases in one scan.

    Each row counts as `weight` rows, so pre-aggregated counts can be passed instead of the full table.
    """
    add_flag = F.coalesce(is_add, F.lit(False)).cast("int")
    weight = F.lit(weight)
    key_counts_df = (
        require_columns(df, [key_col])
        .groupBy(column(key_col).alias("key"))
        .agg(
            F.sum(weight * (1 - add_flag)).alias("old"),
            F.sum(weight).alias("new"),
            F.sum(weight * add_flag).alias("add"),
        )
    )

    def count_rows(base: str) -> Column:
        return F.coalesce(F.sum(base), F.lit(0))

    def count_nulls(base: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col(base))), F.lit(0))

    def count_distinct(base: str) -> Column:
        return F.count_if(F.col(base) > 0)

    # Keys are the report's row labels, in output order.
    metrics = {
        "Old Base Count": count_rows("old"),
        "New Base Count (Without Distinct)": count_rows("new"),
        "New Base Count (With Distinct)": count_distinct("new"),
        "Add Base Count": count_rows("add"),
        "Add Base Count / New Base Count (Without Distinct)": safe_ratio(
            count_rows("add"), count_rows("new")
        ),
        "Add Base Count / New Base Count (With Distinct)": safe_ratio(
            count_distinct("add"), count_distinct("new")
        ),
        "Old Base Null Values": count_nulls("old"),
        "New Base Null Values": count_nulls("new"),
        "Add Base Null Values": count_nulls("add"),
        "Add Base Duplicates": count_rows("add") - count_distinct("add"),
    }
    report_rows = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(label).alias("description"),
            (metric * 1.0).alias("count"),
        )
        for position, (label, metric) in enumerate(metrics.items(), 1)
    ]
    return key_counts_df.agg(F.array(*report_rows).alias("report")).select(
        F.inline("report")
    )


def value_distribution(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return the row `count` per `column_name` and `value_text`, ignoring null values and missing columns."""
    return (
        _unpivot_non_null_values(df, column_names)
        .groupBy("column_name", "value_text")
        .count()
    )


def align_distributions(old_df: DataFrame, add_df: DataFrame) -> DataFrame:
    """Compute `distribution_drift` from two `value_distribution` results, so stored counts can replace history."""
    joined_df = old_df.withColumnRenamed("count", "count_old").join(
        add_df.withColumnRenamed("count", "count_add"),
        ["column_name", "value_text"],
        "full",
    )
    return with_drift_metrics(zero_fill(joined_df, ["count_old", "count_add"]))


def distribution_drift(
    df: DataFrame, is_add: Column, column_names: Sequence[str]
) -> DataFrame:
    """Compute each value's row count per base and the load's share, using one shuffle for all given columns."""
    flagged_df = df.withColumn("_is_add", F.coalesce(is_add, F.lit(False)))
    counts_df = (
        _unpivot_non_null_values(flagged_df, column_names, keep=["_is_add"])
        .groupBy("column_name", "value_text")
        .agg(
            F.count_if(~F.col("_is_add")).alias("count_old"),
            F.count_if("_is_add").alias("count_add"),
        )
    )
    return with_drift_metrics(counts_df)


def with_drift_metrics(counts_df: DataFrame) -> DataFrame:
    """Add `count_new` (`count_old` + `count_add`) and `percentage_add_to_new` (the load's share of that total)."""
    count_new = F.col("count_old") + F.col("count_add")
    return counts_df.select(
        *[name for name in counts_df.columns if name not in ("count_old", "count_add")],
        "count_old",
        count_new.alias("count_new"),
        "count_add",
        safe_ratio(F.col("count_add"), count_new, 100).alias("percentage_add_to_new"),
    )


def _unpivot_non_null_values(
    df: DataFrame, column_names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    existing_cols = [name for name in column_names if name in df.columns]
    return cells(df, existing_cols, keep).where(F.col("value_text").isNotNull())
