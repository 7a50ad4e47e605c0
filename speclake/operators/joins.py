"""Join helpers that handle data skew by broadcasting or salting."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.session import shuffle_partitions

# Each salt bucket holds about a quarter of an average task's rows, so hash collisions cause little skew.
PIECES_PER_TASK = 4


class HotKeys:
    """Join keys that are too frequent for a single task. Key counts are computed lazily and cached."""

    def __init__(self, facts_df: DataFrame, on: Sequence[str]):
        self._facts, self._on = facts_df, on

    @cached_property
    def salts(self) -> dict[int, int]:
        """Map each hot key's hash to its number of salt buckets.

        A key is hot if it holds more than 1/p of the rows, where p is a fixed multiple of the session's shuffle
        partitions. There are therefore fewer than p hot keys.
        """
        total_buckets = PIECES_PER_TASK * shuffle_partitions(self._facts.sparkSession)
        counts_df = self._facts.groupBy(_key_hash(self._on).alias("key")).count()
        num_salts = F.ceil(
            F.col("count") / counts_df.agg(F.sum("count")).scalar() * total_buckets
        )
        return dict(
            counts_df.select("key", num_salts.alias("salts"))
            .where(F.col("salts") > 1)
            .collect()
        )

    def pieces(self, on: Sequence[str]) -> Column:
        """Return the salt bucket count for a row's key, inlined in the plan as a few set lookups to avoid a join."""
        keys_by_num_salts = defaultdict(list)
        for key, num_salts in sorted(self.salts.items()):
            keys_by_num_salts[num_salts].append(key)
        key_hash = _key_hash(on)
        return F.coalesce(
            *[F.when(key_hash.isin(keys), n) for n, keys in keys_by_num_salts.items()],
            F.lit(1),
        )


def fits_broadcast(table: DataFrame, max_bytes: int | None = None) -> bool:
    """Whether the table's size is within `max_bytes`, by default `spark.sql.autoBroadcastJoinThreshold`.

    The size of a stored or local table is known. That of a derived table is an upper estimate, so
    `materialize` one that may be much smaller than its inputs.
    """
    spark = table.sparkSession
    threshold = max_bytes or _parse_size_bytes(
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    if threshold < 0:
        return False
    ((plan,),) = spark.sql("EXPLAIN COST SELECT * FROM {table}", table=table).collect()
    return _parse_size_bytes(plan.partition("sizeInBytes=")[2]) <= threshold


def join_lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    salt_by: Column | str | None = None,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Join distinct fact rows, whose join keys may be skewed, to a lookup table with one row per key.

    The lookup is broadcast if it passes `fits_broadcast`. Otherwise hot keys are salted across several tasks and
    only their lookup rows are replicated. Pass `hot` to reuse key counts across joins, and `salt_by` if one column
    distinguishes the fact rows within a key, which avoids hashing whole rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup join keeps or drops fact rows; it cannot be a {how!r} join."
        )
    if fits_broadcast(lookup_df, broadcast_bytes):
        return facts_df.join(F.broadcast(lookup_df), list(on), how)

    hot = hot or HotKeys(facts_df, on)
    if not hot.salts:
        return facts_df.join(lookup_df, list(on), how)
    num_salts = hot.pieces(on)
    left_df = facts_df.withColumn(
        "_salt",
        F.pmod(F.xxhash64(F.struct("*") if salt_by is None else salt_by), num_salts),
    )
    right_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return left_df.join(right_df, [*on, "_salt"], how).drop("_salt")


def assemble_attributes(
    base_df: DataFrame, attribute_dfs: Iterable[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Left join attribute tables to `base_df` on its unique key. Each must have at most one row per key.

    Tables that are already partitioned and sorted on the key, such as bucketed tables, are joined without a shuffle.
    """
    return reduce(
        lambda acc, df: acc.join(df, list(key), "left"), attribute_dfs, base_df
    )


def _parse_size_bytes(size: str) -> float:
    """Parse the leading size in a string to bytes, in config (`10m`) or query plan (`1.5 KiB`, `1.2E+22 B`) format."""
    number, unit = re.match(
        r"\s*(-?[\d.]+(?:e\+\d+)?)\s*([kmgtpe]?)", size.lower()
    ).groups()
    return float(number) * 1024 ** " kmgtpe".index(unit)


def _key_hash(on: Sequence[str]) -> Column:
    # Cast to string so that an int key on one side hashes the same as a bigint key on the other.
    return F.xxhash64(*[F.col(name).cast("string") for name in on])
