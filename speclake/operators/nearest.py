"""Exact k-nearest-neighbor search on integer values, excluding items of the same owner, without a pairwise join.

Two properties keep the cost linear. First, any sorted list can be pruned to a *candidate list*: its first 2k items
after limiting each owner to k. Whichever owner is excluded, the first k remaining items are among these candidates.
Second, the value domain is split into nested ranges of 2^16 buckets, so all values past a given value are covered by
one span per level: the buckets that follow its own bucket within the same range. The candidate lists of eight spans,
four in each direction, plus that of the value itself therefore contain all nearest neighbors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speclake.functions.values import descending_key
from speclake.operators.joins import join_lookup
from speclake.operators.ordering import top_per_group
from speclake.sources.scratch import materialize

LEVEL_BITS = 16


def find_nearest_neighbors(
    items_df: DataFrame, group: Sequence[str], k: int
) -> DataFrame:
    """Find each item's `k` nearest neighbors in its group that have a different owner. Ties go to the lower `id`.

    `items_df` has the non-null `group` columns, a unique `id`, a non-negative `value`, an `owner` and a `label`.
    The result adds the 1-based rank `place` and the struct `other` with those four fields of the neighbor.
    """
    items_df = materialize(items_df)
    item = F.struct("id", "value", "owner", "label")
    same_value_df = materialize(
        _top_candidate_rows(items_df, [*group, "value"], ["id"], k)
    )
    later_buckets_df = materialize(
        _candidates_from_later_buckets(same_value_df.withColumn("item", item), group, k)
    )

    buckets_df = _expand_to_buckets(same_value_df.select(*group, "value").distinct())
    spans_df = join_lookup(
        buckets_df, later_buckets_df, [*group, "upward", "level", "part"]
    ).select(*group, "value", "items")
    candidates = spans_df.union(
        same_value_df.select(*group, "value", F.array(item))
    ).groupBy(*group, "value")
    with_distance = F.transform(
        "items", lambda x: F.struct(F.abs(x["value"] - F.col("value")), x.alias("it"))
    )
    nearest_df = candidates.agg(
        F.flatten(F.collect_list("items")).alias("items")
    ).select(*group, "value", F.sort_array(with_distance)["it"].alias("items"))
    nearest_df = materialize(
        nearest_df.withColumn("items", _prune_candidates(F.col("items"), k))
    )

    neighbors = F.slice(
        F.filter("items", lambda candidate: candidate["owner"] != F.col("owner")), 1, k
    )
    neighbors_df = join_lookup(items_df, nearest_df, [*group, "value"]).select(
        *items_df.columns, F.posexplode(neighbors).alias("n", "other")
    )
    return neighbors_df.withColumn("place", F.col("n") + 1).drop("n")


def _expand_to_buckets(df: DataFrame) -> DataFrame:
    """Explode each row by direction and level, adding its `position` in that direction and its bucket, `part`."""
    return (
        df.withColumn("upward", F.explode(F.lit([True, False])))
        .withColumn("level", F.explode(F.lit(list(range(0, 64, LEVEL_BITS)))))
        .withColumn(
            "position",
            F.when(F.col("upward"), F.col("value")).otherwise(descending_key("value")),
        )
        .withColumn("part", F.expr("shiftright(position, level)"))
    )


def _candidates_from_later_buckets(
    same_value_df: DataFrame, group: Sequence[str], k: int
) -> DataFrame:
    """Return each bucket's candidate `items` from later buckets in the same range, omitting buckets with none."""
    bucket_keys = [*group, "upward", "level", "part"]
    candidates_df = _top_candidate_rows(
        _expand_to_buckets(same_value_df), bucket_keys, ["position", "id"], k
    )
    range_window = Window.partitionBy(*bucket_keys[:-1], "range").orderBy(
        "position", "id"
    )

    def lead_items(start: int) -> Column:
        return F.array(
            *[
                F.lead("item", offset).over(range_window)
                for offset in range(start, start + k)
            ]
        )

    # One owner may have a long run of consecutive rows. Taking the first items of the next 2k runs looks past it.
    is_run_start = ~F.lag("owner").over(range_window).eqNullSafe(F.col("owner"))
    next_run_heads = [
        F.expr(f"lead(run_head, {offset}) IGNORE NULLS").over(range_window)
        for offset in range(1, 2 * k + 1)
    ]
    lookahead_items = F.array_distinct(
        F.array_compact(F.flatten(F.array_compact("lists")))
    )
    return (
        candidates_df.withColumn("range", F.shiftright("part", LEVEL_BITS))
        .withColumn("run_head", F.when(is_run_start, lead_items(0)))
        .withColumns(
            {
                "lists": F.array(lead_items(1), *next_run_heads),
                "next_part": F.lead("part").over(range_window),
            }
        )
        .where(F.col("next_part") != F.col("part"))
        .select(*bucket_keys, lookahead_items.alias("items"))
        .withColumn("items", _prune_candidates(F.col("items"), k))
    )


def _top_candidate_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], k: int
) -> DataFrame:
    top_per_owner_df = top_per_group(df, [*keys, "owner"], order, k)
    return top_per_group(top_per_owner_df, keys, order, 2 * k).drop("place")


def _prune_candidates(items: Column, k: int) -> Column:
    def is_within_owner_limit(item: Column, index: Column) -> Column:
        return (
            F.size(
                F.filter(
                    F.slice(items, 1, index),
                    lambda previous: previous["owner"] == item["owner"],
                )
            )
            < k
        )

    return F.slice(F.filter(items, is_within_owner_limit), 1, 2 * k)
