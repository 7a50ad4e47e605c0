"""Sharding by best-fit-decreasing bin packing of groups that must stay together.

Bin packing is sequential, so it runs in two stages. Tasks first pack hash buckets with a bounded number of groups into
*chunks* (the `parcel` column). The chunks, whose number scales with shards rather than rows, are packed into shards.
"""

from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speclake.llm.batches import text_key, to_utf8
from speclake.llm.bin_packing import pack_evenly, pack_best_fit_decreasing
from speclake.llm.sieve import unpack_documents
from speclake.session import collect_bounded, create_local_table, shuffle_partitions
from speclake.sources.scratch import materialize, release

# With a fixed shard count, chunks are this many times smaller than a shard, so shard sizes differ by about 0.1%.
CHUNKS_PER_SHARD = 1024
MAX_CHUNKS = 2_000_000


def text_size() -> Column:
    """Return a document's size in a shard: the UTF-8 bytes of its text (0 if null) plus one for a separator."""
    return F.octet_length(to_utf8("text")).cast("bigint") + 1


def text_group_key() -> Column:
    """Return a key that groups identical texts. Null texts form their own group."""
    return F.when(F.col("text").isNotNull(), text_key("text"))


def assign_shards(
    documents: DataFrame,
    *,
    shards: int | None = None,
    capacity: int | None = None,
    group: Column | None = None,
    size: Column | None = None,
    groups_per_task: int = 20_000,
) -> DataFrame:
    """Add `shard` and `slot`, the row's position within its shard. Both are zero-based and contiguous.

    Pass either `capacity`, to pack into as few shards of that size as the heuristic can, or `shards`, to fill that
    many evenly. Rows with the same `group` (default `text_group_key`) get consecutive slots in one shard, and an
    oversized group gets its own shard. `size` defaults to `text_size`, and null counts as 0. Duplicate rows and rows
    with a null `doc_id` get slots like any other. Empty input gives empty output, and input order does not matter.
    """
    if (shards is None) == (capacity is None) or (shards or capacity or 0) < 1:
        raise ValueError(
            "Give either a positive number of shards or a positive capacity."
        )
    # Salt the group key so that the rows of a large group are numbered by several tasks.
    salt = F.pmod(
        F.xxhash64("doc_id"), F.lit(4 * shuffle_partitions(documents.sparkSession))
    )
    rows = documents.select(
        F.struct("*").alias("document"),
        F.struct(
            (text_group_key() if group is None else group).alias("group"),
            salt.alias("number"),
        ).alias("piece"),
        F.coalesce(text_size() if size is None else size, F.lit(0))
        .cast("bigint")
        .alias("size"),
    )
    subgroups = materialize(
        rows.groupBy("piece").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
    )
    num_subgroups, total_size = subgroups.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    chunk_size = capacity or total_size // min(
        shards * CHUNKS_PER_SHARD, MAX_CHUNKS // 4
    )
    packed = materialize(
        _pack_chunks(
            subgroups, chunk_size, buckets=num_subgroups // groups_per_task + 1
        )
    )
    release(subgroups)

    assignments = packed.join(
        F.broadcast(_assign_chunks_to_shards(packed, shards, capacity)),
        ["bucket", "parcel"],
    )
    assignments = assignments.select(
        "piece", "shard", (F.col("parcel_slot") + F.col("offset")).alias("first_slot")
    )
    row_index = (
        F.row_number().over(Window.partitionBy("piece").orderBy("document.doc_id")) - 1
    )
    assigned = rows.withColumn("earlier", row_index).join(assignments, "piece")
    return unpack_documents(
        assigned,
        {"shard": F.col("shard"), "slot": F.col("first_slot") + F.col("earlier")},
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the result of `assign_shards` to a new folder as `shard=N/*.parquet`, with file names in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def _pack_chunks(subgroups: DataFrame, chunk_size: int, buckets: int) -> DataFrame:
    """Add each subgroup's hash `bucket`, its chunk in that bucket (`parcel`) and its row `offset` in the chunk."""

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("rank", "ascending"), ("number", "ascending")])
        groups = bucket.group_by("rank").aggregate([("size", "sum")]).sort_by("rank")
        bins = pack_best_fit_decreasing(groups["size_sum"].to_pylist(), chunk_size)
        chunk_ids = [bins[rank - 1] for rank in bucket["rank"].to_pylist()]
        offsets = _compute_row_offsets(chunk_ids, bucket["rows"].to_pylist())
        return bucket.append_column("parcel", pa.array(chunk_ids)).append_column(
            "offset", pa.array(offsets)
        )

    bucketed = subgroups.select(
        "*",
        "piece.number",
        F.pmod(F.xxhash64("piece.group"), F.lit(buckets)).alias("bucket"),
    )
    bucketed = bucketed.repartition(
        shuffle_partitions(subgroups.sparkSession), "bucket"
    )
    ranked = bucketed.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("bucket").orderBy("piece.group"))
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in ranked.dtypes)
    return ranked.groupBy("bucket").applyInArrow(
        pack_bucket, f"{schema}, parcel bigint, offset bigint"
    )


def _assign_chunks_to_shards(
    packed: DataFrame, shards: int | None, capacity: int | None
) -> DataFrame:
    """Return each chunk's `shard` and first slot. All but one chunk per bucket are more than half full."""
    totals = packed.groupBy("bucket", "parcel").agg(
        F.sum("size").alias("size"), F.sum("rows").alias("rows")
    )
    chunks = sorted(collect_bounded(totals, MAX_CHUNKS, "parcels of groups"))
    sizes = [chunk.size for chunk in chunks]
    bins = (
        pack_evenly(sizes, shards)
        if shards
        else pack_best_fit_decreasing(sizes, capacity)
    )
    slots = _compute_row_offsets(bins, (chunk.rows for chunk in chunks))
    assignments = [
        (chunk.bucket, chunk.parcel, shard, slot)
        for chunk, shard, slot in zip(chunks, bins, slots)
    ]
    return create_local_table(
        packed.sparkSession,
        assignments,
        "bucket bigint, parcel bigint, shard int, parcel_slot bigint",
    )


def _compute_row_offsets(bins: Iterable[int], row_counts: Iterable[int]) -> list[int]:
    """Return each item's row offset: the total row count of the preceding items in its bin."""
    rows_per_bin, offsets = Counter(), []
    for bin_id, count in zip(bins, row_counts):
        offsets.append(rows_per_bin[bin_id])
        rows_per_bin[bin_id] += count
    return offsets
