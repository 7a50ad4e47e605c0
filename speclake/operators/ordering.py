"""Row numbers, running totals and top-k for groups of any size.

A standard window sends each group to a single task. Here the caller splits the sort order into nested *blocks*. Rows
are windowed only within their innermost block, and the aggregate of all preceding blocks is joined from a much smaller
table of block totals, which is in turn windowed within the next coarser level. No task processes more than one block's
direct children at a time, the rows are shuffled once, and the result does not depend on partitioning.

The input is read twice, once for the rows and once for the totals. Spark reuses a shuffle between the two only if both
need all of it, so `materialize` an aggregate that has metrics besides its sort keys; `id_order` does so automatically.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speclake.functions.values import random_key
from speclake.session import shuffle_partitions
from speclake.sources.scratch import materialize

Aggregate = Callable[[str], Column]

# Blocks are hash partitioned across tasks. Using several per task limits skew from hash collisions.
RANGES_PER_TASK = 4


class Order(NamedTuple):
    """Ascending sort order by `blocks`, from coarse to fine, and then by `keys`, which must break all ties."""

    blocks: Sequence[Column]
    keys: Sequence[Column | str]


class IdOrder(NamedTuple):
    """A sort order whose block boundaries are computed later from the data; see `id_order`."""

    id_column: str
    after: Sequence[Column | str]
    like: DataFrame | None


def id_order(
    id_column: str, after: Sequence[Column | str] = (), like: DataFrame | None = None
) -> IdOrder:
    """Order by the low-cardinality `after` keys, then by a unique 64-bit integer, which may be sparse or clustered.

    The blocks are ID ranges with roughly equal row counts, a few per task. The table is materialized first to compute
    their boundaries. To skip that, pass as `like` a table that is cheap to scan and has a similar ID distribution.
    """
    return IdOrder(id_column, after, like)


def line_order(line_column: str) -> Order:
    """Order by a unique line number. Line numbers form long contiguous runs, so fixed ranges give balanced blocks."""
    return Order([F.shiftright(line_column, 16)], [line_column])


def random_order(
    seed: int, unique_key: Sequence[str], blocks: Column | int = 1 << 16
) -> Order:
    """Return a reproducible, uniformly random order of rows identified by `unique_key`, hashed into `blocks` blocks."""
    block = F.pmod(random_key(seed, "block", *unique_key), F.lit(blocks))
    return Order(
        [F.shiftright(block, 8), block],
        [random_key(seed, "order", *unique_key), *unique_key],
    )


def with_preceding_aggregate(
    table: DataFrame,
    output_column: str,
    value: Column,
    aggregate: Aggregate,
    order: Order | IdOrder,
    group: Sequence[str] = (),
    overall: str | None = None,
) -> DataFrame:
    """Add `aggregate` (`F.sum`, `F.min` or `F.max`) of `value` over the group's preceding rows; null for the first row.

    If `overall` is set, also add a column of that name with the aggregate over the whole group.
    """
    if isinstance(order, IdOrder):
        table = materialize(table) if order.like is None else table
        order = _split_by_id_quantiles(
            order, table if order.like is None else order.like
        )
    level_columns = [f"_level_{depth}" for depth in range(len(order.blocks))]
    blocked_df = table.withColumns(
        {"_value": value, **dict(zip(level_columns, order.blocks))}
    )
    scanned_df = _scan(blocked_df, aggregate, group, level_columns, order.keys)
    new_columns = {output_column: F.col("_before")} | (
        {overall: F.col("_overall")} if overall else {}
    )
    return scanned_df.withColumns(new_columns).drop(
        "_value", "_before", "_overall", *level_columns
    )


def with_preceding_sum(
    table: DataFrame,
    output_column: str,
    weight: Column,
    order: Order | IdOrder,
    group: Sequence[str] = (),
    overall: str | None = None,
) -> DataFrame:
    """Add the sum of `weight` over the group's preceding rows; 0 for the first row."""
    summed_df = with_preceding_aggregate(
        table, output_column, weight, F.sum, order, group, overall
    )
    return summed_df.withColumn(output_column, F.coalesce(output_column, F.lit(0)))


def with_row_number(
    table: DataFrame,
    output_column: str,
    order: Order | IdOrder,
    group: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers per group. If `size` is set, add the group's row count under that name."""
    return with_preceding_sum(
        table, output_column, F.lit(1), order, group, size
    ).withColumn(output_column, F.col(output_column) + 1)


def top_per_group(
    table: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based rank.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark applies the limit within each
    input partition, so a skewed group is already reduced before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return table.withColumn(rank_column, row_number).where(F.col(rank_column) <= limit)


def first_per_group(
    table: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(table, group, order, 1, "_place").drop("_place")


def report_order(value_text: Column) -> list[Column]:
    """Return ascending sort keys for report values: numbers first, in numeric order, then all other strings."""
    return [value_text.try_cast("double").asc_nulls_last(), value_text]


def _split_by_id_quantiles(order: IdOrder, ids: DataFrame) -> Order:
    """Split IDs into blocks by quantile. Boundaries are literals in the plan, so task retries get the same blocks."""
    num_ranges = RANGES_PER_TASK * shuffle_partitions(ids.sparkSession)
    probabilities = F.expr(
        f"array({', '.join(f'{i / num_ranges}D' for i in range(1, num_ranges))})"
    )
    quantiles = F.percentile_approx(
        F.col(order.id_column).cast("bigint"), probabilities, max(4 * num_ranges, 1000)
    )
    boundaries = sorted(set(ids.agg(quantiles).first()[0] or [0]))
    boundary_array = F.expr(
        f"array({', '.join(f'{boundary}L' for boundary in boundaries)})"
    )

    def bisect(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= F.col(order.id_column),
            index + step,
        ).otherwise(index)

    steps = F.lit(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    )
    outer_blocks = [F.struct(*order.after)] if order.after else []
    return Order(
        [*outer_blocks, F.aggregate(steps, F.lit(0), bisect)], [order.id_column]
    )


def _scan(
    rows: DataFrame,
    aggregate: Aggregate,
    group: Sequence[str],
    levels: Sequence[str],
    keys: Sequence[Column | str],
) -> DataFrame:
    """Add the exclusive prefix scan (`_before`) and group total (`_overall`) of `_value`, using the block `levels`."""
    if not levels:
        window = Window.partitionBy(*group).orderBy(*keys)
        preceding = aggregate("_value").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        overall = aggregate("_value").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        return rows.withColumns({"_before": preceding, "_overall": overall})

    # A single struct join key is null-safe for group values and lets the join reuse the window's partitioning.
    block_key = F.struct(*group, *levels).alias("_block")
    block_totals_df = rows.groupBy(*group, *levels).agg(
        aggregate("_value").alias("_value")
    )
    block_prefix_df = _scan(block_totals_df, aggregate, group, levels[:-1], levels[-1:])
    block_prefix_df = block_prefix_df.select(
        block_key, F.col("_before").alias("_carried"), "_overall"
    )
    preceding_window = (
        Window.partitionBy("_block")
        .orderBy(*keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.withColumn("_block", block_key)
        .withColumn("_before", aggregate("_value").over(preceding_window))
        .join(block_prefix_df, "_block", "left")
        .withColumn("_before", _COMBINE[aggregate](F.col("_carried"), F.col("_before")))
        .drop("_block", "_carried")
    )


# Functions that merge two partial aggregates, either of which may be null.
_COMBINE = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.min: F.least,
    F.max: F.greatest,
}
