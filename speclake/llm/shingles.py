"""Word shingle sets and distributed counting of the shingles that are exclusive to one set."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from speclake.llm.arrays import distinct, find_run_starts, to_lists, rolling_hashes
from speclake.llm.batches import (
    Columns,
    map_batches,
    split_text_batches,
    apply_text_udf,
    to_utf8,
)
from speclake.session import shuffle_partitions

# Target number of shingles per hash bucket. Each bucket is counted in memory.
BUCKET_SHINGLES = 1 << 21
CENSUS_BATCH_BYTES = 1 << 22
# Sentinel owner for a shingle that a task has already seen in multiple sets.
SEVERAL = 0
PACKED = "bucket bigint, owners binary, values binary"


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of the distinct `width`-word shingles. A shorter text forms a single shingle.

    Because the input is bytes, lowercasing and whitespace splitting apply to ASCII characters only.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    return distinct(rolling_hashes(word_hashes, max(min(width, len(word_hashes)), 1)))


def shingle_set_column(text: Column | str, width: int) -> Column:
    """Return the `shingle_set` of each text as an array column."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        return to_lists([shingle_set(text, width) for text in texts.to_pylist()])

    return apply_text_udf(text, compute_shingles, "array<bigint>")


def shingle_set_summary(text: Column | str, width: int) -> Column:
    """Return a struct of the shingle set's `size` and the two halves of its 128-bit digest, `owner` and `check`."""

    def summarize(texts: pa.Array) -> pa.Array:
        shingle_sets = [shingle_set(text, width) for text in texts.to_pylist()]
        summaries = np.array(
            [(*_digest(shingles), len(shingles)) for shingles in shingle_sets], np.int64
        )
        return pa.StructArray.from_arrays(list(summaries.T), ["owner", "check", "size"])

    return apply_text_udf(text, summarize, "owner bigint, check bigint, size bigint")


def count_exclusive_shingles(
    documents: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Count the shingles that occur in only one set, returned as `private` for each set's `owner`.

    `total_shingles` determines the number of buckets. Shingles are shuffled in packed form, as the 32 hash bits not
    implied by the bucket. Collisions make about one in 2,000 appear shared, so the result may slightly undercount but
    never overcounts. Shingles are deduplicated per batch so that boilerplate does not skew a bucket. The partial
    counts from each bucket, at most one per shingle, are also packed for the second shuffle.
    """
    buckets = total_shingles // BUCKET_SHINGLES + 1
    num_partitions = shuffle_partitions(documents.sparkSession)

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches, CENSUS_BATCH_BYTES):
            shingles, owners = _shingles_with_owners(batch["text"], width)
            yield _pack_buckets(shingles, buckets, owners, shingles.astype(np.uint32))

    def count_bucket(bucket: pa.Table) -> pa.Table:
        owners, shingles = _unpack_bucket(bucket)
        # Sort one quarter at a time to keep the temporary arrays smaller than the bucket itself.
        masks = (shingles & 3 == quarter for quarter in range(4))
        parts = [
            np.unique(
                _find_exclusive_owners(shingles[mask], owners[mask]), return_counts=True
            )
            for mask in masks
        ]
        owner_ids, counts = _sum_by_owner(*map(np.concatenate, zip(*parts)))
        return pa.table(
            _pack_buckets(owner_ids, buckets, owner_ids, counts.astype(np.uint32)),
            bucket.column_names,
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        return pa.table(
            list(_sum_by_owner(*_unpack_bucket(bucket))), ["owner", "private"]
        )

    bucketed_df = map_batches(
        documents.select(to_utf8("text").alias("text")), bucket_shingles, PACKED
    )
    counts_df = (
        bucketed_df.repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(count_bucket, PACKED)
    )
    return (
        counts_df.repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(sum_counts, "owner bigint, private bigint")
    )


def _find_exclusive_owners(shingles: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Return the owner of each distinct shingle that has exactly one owner."""
    order = np.argsort(shingles)
    starts = find_run_starts(shingles[order])
    sorted_owners = owners[order]
    min_owner = np.minimum.reduceat(sorted_owners, starts)
    max_owner = np.maximum.reduceat(sorted_owners, starts)
    return min_owner[(min_owner == max_owner) & (min_owner != SEVERAL)]


def _sum_by_owner(
    owners: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(owners, kind="stable")
    starts = find_run_starts(owners[order])
    return owners[order[starts]], np.add.reduceat(counts[order], starts, dtype=np.int64)


def _pack_buckets(
    hashes: np.ndarray, buckets: int, owners: np.ndarray, values: np.ndarray
) -> list[pa.Array]:
    """Serialize owners and 32-bit values into the `PACKED` columns, bucketed by the upper 32 bits of each hash."""
    bucket_ids = ((hashes.view(np.uint64) >> 32) * np.uint64(buckets) >> 32).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = find_run_starts(bucket_ids[order])
    packed = (
        [part.tobytes() for part in np.split(column[order], starts)[1:]]
        for column in (owners, values)
    )
    return [
        pa.array(bucket_ids[order[starts]], pa.int64()),
        *(pa.array(column, pa.binary()) for column in packed),
    ]


def _unpack_bucket(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    owners, values = (
        b"".join(bucket[name].to_pylist()) for name in ("owners", "values")
    )
    return np.frombuffer(owners, np.int64), np.frombuffer(values, np.uint32)


def _digest(shingles: np.ndarray) -> np.ndarray:
    return np.frombuffer(xxh3_128_digest(shingles.tobytes()), np.int64)


def _shingles_with_owners(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of `texts` and their owners, kept grouped by set for better compression."""
    by_owner = {
        _digest(shingles)[0]: shingles
        for shingles in (shingle_set(text, width) for text in texts.to_pylist())
    }
    shingles = np.concatenate(list(by_owner.values()))
    owners = np.repeat(list(by_owner), [len(members) for members in by_owner.values()])
    order = np.argsort(shingles)
    duplicates = np.flatnonzero(np.diff(shingles[order]) == 0)
    owners[order[duplicates]] = SEVERAL
    return np.delete(shingles, order[duplicates + 1]), np.delete(
        owners, order[duplicates + 1]
    )
