"""Generation and sampling of member pairs within groups, without a self-join.

Members are indexed 0..n-1 (the `seat` column), pairs are numbered, and the two member indices are computed from the
pair index. Pair indices are partitioned in equal-sized chunks, so the cost is proportional to the output size and
stays balanced even when group sizes are heavily skewed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.functions.values import random_key
from speclake.operators.ordering import (
    id_order,
    random_order,
    with_row_number,
    with_preceding_sum,
)
from speclake.session import shuffle_partitions
from speclake.sources.scratch import materialize

SIDES = ("first", "second")

# Pair indices are distributed across tasks, and shuffled, in chunks of this size.
CHUNK_SIZE = 1 << 14


def pair_count(num_members: Column) -> Column:
    """Return the number of unordered pairs among `num_members` members."""
    return F.shiftright(num_members * (num_members - 1), 1)


def all_pairs(
    members_df: DataFrame, id_column: str, group: Sequence[str] = ()
) -> DataFrame:
    """Return every unordered pair in each group once, with the lower ID as `first` and the higher as `second`."""
    indexed_df = _index_members(members_df, id_column, group)
    slots_df = _explode_slots(
        _pairable_groups(indexed_df, group).withColumn(
            "slots", pair_count(F.col("members"))
        ),
        group,
    )
    pairs_df = _join_pair_members(slots_df, F.col("slot"), indexed_df, group)
    return pairs_df.select(
        *group, F.least(*SIDES).alias("first"), F.greatest(*SIDES).alias("second")
    )


def sample_pairs(
    members_df: DataFrame, id_column: str, num_samples: Column | int, seed: int
) -> DataFrame:
    """Sample pairs of distinct members uniformly with replacement, as a 1-based `draw_no`, `first` and `second`.

    `num_samples` may reference the `members` column, the member count. Either member is equally likely to be `first`.
    """
    indexed_df = _index_members(members_df, id_column, [])
    slots_df = _explode_slots(
        _pairable_groups(indexed_df, []).withColumn("slots", F.lit(num_samples)), []
    )
    pairs_df = _join_pair_members(
        slots_df, _random_pair_index(seed, ["slot"]), indexed_df, []
    )
    oriented_df = orient_pairs(pairs_df, SIDES, ["slot"], seed)
    return oriented_df.select((F.col("slot") + 1).alias("draw_no"), "first", "second")


def orient_pairs(
    pairs_df: DataFrame,
    pair_columns: tuple[str, str],
    unique_key: Sequence[str],
    seed: int,
) -> DataFrame:
    """Swap the values of the two `pair_columns` in each row with probability 0.5."""
    should_swap = random_key(seed, "orientation", *unique_key) < 0
    left, right = map(F.col, pair_columns)
    oriented = F.when(should_swap, right).otherwise(left), F.when(
        should_swap, left
    ).otherwise(right)
    return pairs_df.withColumns(dict(zip(pair_columns, oriented)))


def build_pair_table(
    members_df: DataFrame,
    id_column: str,
    num_rows: Column | int,
    seed: int,
    group: Sequence[str] = (),
) -> DataFrame:
    """Generate `num_rows` randomly oriented and ordered pairs per group: every pair once, padded with random repeats.

    `num_rows` may reference the `members` column, the group size. Raises `ValueError` if it is less than a group's
    pair count. The result has the `group` columns, a 1-based `number`, `first` and `second`.
    """
    indexed_df = _index_members(members_df, id_column, group)
    num_pairs = pair_count(F.col("members"))
    groups_df = _pairable_groups(indexed_df, group).withColumn("slots", F.lit(num_rows))
    invalid = (
        groups_df.where(F.col("slots") < num_pairs)
        .withColumn("needed", num_pairs)
        .first()
    )
    if invalid:
        raise ValueError(
            f"{invalid.members} members form {invalid.needed} pairs, but only {invalid.slots} were asked for."
        )

    unique_key = [*group, "slot"]
    order = random_order(seed, unique_key, blocks=F.ceil(F.col("slots") / CHUNK_SIZE))
    slots_df = with_row_number(_explode_slots(groups_df, group), "number", order, group)
    pair_index = F.when(F.col("slot") < num_pairs, F.col("slot")).otherwise(
        _random_pair_index(seed, unique_key)
    )
    pairs_df = orient_pairs(
        _join_pair_members(slots_df, pair_index, indexed_df, group),
        SIDES,
        unique_key,
        seed,
    )
    return pairs_df.select(*group, "number", "first", "second")


def _index_members(
    members_df: DataFrame, id_column: str, group: Sequence[str]
) -> DataFrame:
    ids_df = members_df.select(*group, F.col(id_column).alias("member"))
    order = id_order("member", like=ids_df)
    return materialize(
        with_preceding_sum(ids_df, "seat", F.lit(1), order, group, overall="members")
    )


def _pairable_groups(indexed_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return one row for each group that has at least two `members`."""
    return indexed_df.where(F.col("seat") == 1).select(*group, "members")


def _explode_slots(groups_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Explode each group into `slots` rows, with a 0-based `slot` index."""
    last_slot = F.col("slots").cast("bigint") - 1
    chunks_df = groups_df.where(last_slot >= 0).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), last_slot, F.lit(CHUNK_SIZE)))
    )
    repartitioned_df = chunks_df.repartition(
        shuffle_partitions(groups_df.sparkSession), *group, "chunk"
    )
    slot = F.explode(
        F.sequence("chunk", F.least(F.col("chunk") + (CHUNK_SIZE - 1), last_slot))
    )
    return repartitioned_df.withColumn("slot", slot).drop("chunk")


def _random_pair_index(seed: int, unique_key: Sequence[str]) -> Column:
    return F.pmod(random_key(seed, "pair", *unique_key), pair_count(F.col("members")))


def _join_pair_members(
    slots_df: DataFrame, pair_index: Column, indexed_df: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Look up the two members for each pair index.

    With n members, pair k consists of member indices k mod n and (k + 1 + k div n) mod n. The first n(n-1)/2 pair
    indices therefore enumerate every pair exactly once.
    """
    n = F.col("members")
    pairs_df = slots_df.withColumns(
        {
            "first_seat": pair_index % n,
            "second_seat": (pair_index + 1 + F.call_function("div", pair_index, n)) % n,
        }
    )
    for side in SIDES:
        lookup_df = indexed_df.select(
            *group, F.col("seat").alias(f"{side}_seat"), F.col("member").alias(side)
        )
        pairs_df = pairs_df.join(lookup_df, [*group, f"{side}_seat"], "left")
    return pairs_df
