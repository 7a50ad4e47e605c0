"""Distribution drift of standardized columns across loads.

The table is scanned once and aggregated into counts per load, column and value. Historical counts are running
totals over that aggregate, which avoids a self-join between each load and all earlier loads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from speclake.operators.columns import cells
from speclake.operators.joins import join_lookup
from speclake.operators.loads import load_calendar
from speclake.operators.quantiles import percentile, with_rank_range
from speclake.operators.reconcile import with_drift_metrics
from speclake.schemas import MEASURED_COLUMNS, MONITORED_COLUMNS
from speclake.sources.scratch import materialize


def value_counts(
    devices: DataFrame, names: Sequence[str] = MONITORED_COLUMNS
) -> DataFrame:
    """Return the `row_count` per `load_date`, `column_name` and `value_text` (null for missing values)."""
    unpivoted = cells(devices, names, keep=["load_date"])
    return unpivoted.groupBy("load_date", "column_name", "value_text").agg(
        F.count("*").alias("row_count")
    )


def distribution_drift_by_load(
    devices: DataFrame, names: Sequence[str] = MONITORED_COLUMNS
) -> DataFrame:
    """Return current, historical and cumulative row counts for each load and every value seen up to that load."""
    calendar = load_calendar(devices)
    counts = (
        value_counts(devices, names)
        .dropna(subset=["value_text"])
        .join(calendar, "load_date")
    )
    # Forward-fill each cumulative count until the value's next occurrence; the loads in between add no rows.
    span_end = F.coalesce(
        F.lead("load_no").over(_value_history_window()) - 1, "load_count"
    )
    spans = counts.withColumns(
        {
            "count_new": F.sum("row_count").over(_value_history_window()),
            "last_no": span_end,
        }
    )
    forward_filled = spans.select(
        "column_name",
        "value_text",
        "row_count",
        "count_new",
        F.posexplode(F.sequence("load_no", "last_no")).alias("loads_since", "load_no"),
    )
    count_add = F.when(F.col("loads_since") == 0, F.col("row_count")).otherwise(0)
    return with_drift_metrics(
        forward_filled.join(calendar, "load_no").select(
            "load_date",
            "column_name",
            "value_text",
            (F.col("count_new") - count_add).alias("count_old"),
            count_add.alias("count_add"),
        )
    )


def drift_scores(
    devices: DataFrame, names: Sequence[str] = MONITORED_COLUMNS
) -> DataFrame:
    """Compute the total variation distance from all earlier loads, and null rates, per load and column.

    The distance equals the sum of the increases in value shares, so only values present in the load are needed.
    """
    counts = materialize(value_counts(devices, names))
    has_value = F.col("value_text").isNotNull()
    totals = counts.groupBy("load_date", "column_name").agg(
        F.sum("row_count").alias("rows_add"),
        F.sum(F.when(has_value, F.col("row_count"))).alias("filled_add"),
    )
    prior_loads_window = (
        Window.partitionBy("column_name")
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = totals.withColumns(
        {
            "rows_old": F.sum("rows_add").over(prior_loads_window),
            "filled_old": F.sum("filled_add").over(prior_loads_window),
        }
    ).dropna(subset=["rows_old"])

    def null_share(suffix: str) -> Column:
        total_rows = F.first(f"rows_{suffix}")
        return (
            (total_rows - F.zeroifnull(F.first(f"filled_{suffix}"))) / total_rows
        ).alias(f"null_share_{suffix}")

    share_delta = F.col("row_count") / F.col("filled_add") - F.col("count_old") / F.col(
        "filled_old"
    )
    counts = counts.withColumn(
        "count_old",
        F.sum("row_count").over(_value_history_window()) - F.col("row_count"),
    )
    return (
        join_lookup(counts, materialize(totals), ["load_date", "column_name"])
        .groupBy("load_date", "column_name")
        .agg(
            F.sum(F.when(has_value, (share_delta + F.abs(share_delta)) / 2)).alias(
                "drift"
            ),
            null_share("add"),
            null_share("old"),
        )
        .withColumn("drift", F.when(F.col("drift") > 1, 1.0).otherwise(F.col("drift")))
    )


def new_and_vanished_values(
    devices: DataFrame, names: Sequence[str] = MONITORED_COLUMNS
) -> DataFrame:
    """Find the values that are `new`, `returned` or `vanished` in each load compared with the previous load."""
    counts = value_counts(devices, names).dropna(subset=["value_text"])
    occurrences = counts.withColumns(
        {
            "before": F.lag("load_date").over(_value_history_window()),
            "after": F.lead("load_date").over(_value_history_window()),
        }
    ).join(load_calendar(devices), "load_date")

    def build_change_event(condition: Column, date_column: str, kind: Column) -> Column:
        return F.when(
            condition,
            F.struct(F.col(date_column).alias("load_date"), kind.alias("change_kind")),
        )

    appearance_kind = F.when(F.col("before").isNull(), "new").otherwise("returned")
    changes = F.array(
        build_change_event(
            ~F.col("before").eqNullSafe(F.col("previous_load")),
            "load_date",
            appearance_kind,
        ),
        build_change_event(
            ~F.col("after").eqNullSafe(F.col("next_load")),
            "next_load",
            F.lit("vanished"),
        ),
    )
    return (
        occurrences.select(F.inline(changes), "column_name", "value_text", "row_count")
        .dropna(subset=["change_kind"])
        .select("load_date", "column_name", "value_text", "change_kind", "row_count")
    )


def column_value_lists(
    devices: DataFrame, names: Sequence[str] = MONITORED_COLUMNS
) -> DataFrame:
    """List the distinct values of each categorical column per load, in order of first appearance.

    Each list is a single string. For high-cardinality columns use `Profile.value_lists`, which paginates.
    """
    unpivoted = cells(devices, names, keep=["row_id", "load_date"])
    first_occurrences = unpivoted.groupBy("load_date", "column_name", "value_text").agg(
        F.min("row_id").alias("first_row")
    )
    value_list = F.expr("listagg(value_text, ', ') WITHIN GROUP (ORDER BY first_row)")
    return first_occurrences.groupBy("load_date", "column_name").agg(
        F.count("value_text").alias("unique_count"),
        F.coalesce(value_list, F.lit("")).alias("unique_values"),
    )


def numeric_column_summary(
    devices: DataFrame, names: Sequence[str] = MEASURED_COLUMNS
) -> DataFrame:
    """Compute counts, min, max, mean, population stddev, and exact median and p95 per load and integer column."""
    group_keys = ["load_date", "column_name"]
    unpivoted = devices.unpivot("load_date", list(names), "column_name", "value")
    counts = materialize(unpivoted.groupBy(*group_keys, "value").count())
    value = F.col("value")
    non_null_count = F.when(F.col("value").isNotNull(), F.col("count")).otherwise(0)
    ranked = with_rank_range(counts, group_keys, "value", non_null_count)
    # Compute the variance in two passes, mean first. A single-pass sum of squares would lose precision.
    means = counts.groupBy(*group_keys).agg(
        (F.sum(value.cast("double") * non_null_count) / F.sum(non_null_count)).alias(
            "mean"
        )
    )
    return (
        join_lookup(ranked, materialize(means), group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum(non_null_count).alias("filled"),
            F.sum(F.col("count") - non_null_count).alias("missing"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.first("mean").alias("mean_value"),
            F.sqrt(
                F.sum(F.pow(value - F.col("mean"), 2) * non_null_count)
                / F.sum(non_null_count)
            ).alias("stddev_value"),
            percentile(value, 50).alias("median_value"),
            percentile(value, 95).alias("p95_value"),
        )
    )


def _value_history_window() -> WindowSpec:
    """Return a window over each value's counts, ordered by load date, with at most one row per load."""
    return Window.partitionBy("column_name", "value_text").orderBy("load_date")
