"""Helpers for running vectorized code over a DataFrame in size-bounded slices, regardless of text length."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from speclake.llm.arrays import find_run_starts

# Vectorized code allocates several 8-byte values per character. At this slice size they fit in the CPU cache.
SLICE_BYTES = 1 << 17
# Maximum number of keys that a task buffers in memory before flushing its partial counts to the shuffle.
MAX_BUFFERED_KEYS = 1 << 20

Columns = Sequence[pa.Array | np.ndarray | list]


def to_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def text_key(text: Column | str) -> Column:
    """Return 128 bits of a text's SHA-256, enough to avoid collisions in any corpus. Null is treated as empty."""
    return F.unhex(F.substring(F.sha2(to_utf8(text), 256), 1, 32))


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a column into contiguous row slices of about `max_bytes`. Individual texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = find_run_starts((np.cumsum(sizes) - sizes) // max_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def apply_text_udf(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to slices of a text column, passing the texts as UTF-8 bytes."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts, max_bytes)]
        )

    return F.arrow_udf(apply_in_slices, return_type)(to_utf8(text))


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `max_bytes` in its `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], max_bytes)
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of record batches as tuples, converting a few hundred at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields sequences of columns in `schema` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_with_schema(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(apply_with_schema, schema)


def count_keys(
    df: DataFrame, extract_keys: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return the `count` of each integer `key` that `extract_keys` produces. `df` needs a UTF-8 binary `text` column.

    Counts are pre-aggregated within each task, so a hot key costs no more to shuffle than a rare one.
    """

    def merge_counts(
        partial_counts: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*partial_counts))
        order = np.argsort(keys, kind="stable")
        starts = find_run_starts(keys[order])
        return keys[order[starts]], np.add.reduceat(counts[order], starts)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_counts = []
        for batch in split_text_batches(batches, 4 * SLICE_BYTES):
            keys, counts = np.unique(extract_keys(batch), return_counts=True)
            partial_counts.append((keys.astype(np.int64), counts))
            if sum(len(keys) for keys, _ in partial_counts) > MAX_BUFFERED_KEYS:
                partial_counts = [merge_counts(partial_counts)]
                if len(partial_counts[0][0]) > MAX_BUFFERED_KEYS // 2:
                    yield partial_counts.pop()
        if partial_counts:
            yield merge_counts(partial_counts)

    return (
        map_batches(df, count_partition, "key bigint, count bigint")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
