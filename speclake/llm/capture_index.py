"""A two-level index from URLs to captures.

The lower level stores all captures sorted by URL key, as `key JSON` lines in gzip blocks. The upper level is a sparse
index with one line per block. A lookup binary-searches the sparse index, range-reads only the blocks that may contain
its key, and binary-searches those. Both levels are range-partitioned by key, with one part per task.
"""

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.llm.batches import Columns, map_batches, iter_rows
from speclake.llm.task_files import ArrowFolder, attempt_file_name, resolve_folder
from speclake.llm.warc_records import GZIP_WBITS
from speclake.session import collect_bounded, shuffle_partitions
from speclake.sources.files import literal_path

# Skips the scheme and user info, then captures host, port, path and query. Matches any string.
URL_PARTS = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(:[^/?#]*)?([^?#]*)(?:\?([^#]*))?"
BLOCK_LINES = 1024
# Bounded because every lookup task keeps the first and last key of each part in memory.
MAX_PARTS = 200_000


def url_key(url: Column) -> Column:
    """The sort key that keeps a site together: `https://www.a.org/x?b=1&a=2#top` gives `org,a)/x?a=2&b=1`.

    Case, scheme, user, `www`, default ports, parameter order and fragment are ignored. Null and empty give `)/`.
    """
    normalized = F.regexp_replace(
        F.lower(F.trim(F.coalesce(url.cast("string"), F.lit("")))),
        r"[\x00-\x20]",
        "%20",
    )
    host, port, path, query = (
        F.regexp_extract(normalized, URL_PARTS, group) for group in (1, 2, 3, 4)
    )
    return F.concat(
        F.array_join(
            F.reverse(F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")), ","
        ),
        F.regexp_replace(port, "^:(80|443)?$", ""),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))
        ),
    )


def write_index(
    captures: DataFrame, path: str, lines_per_block: int = BLOCK_LINES
) -> None:
    """Write an index on `url_key` to a new folder. The remaining columns are stored as JSON on each line.

    Rows are range-partitioned on both key and JSON, so the captures of a hot URL are spread over many parts. The part
    manifest is written last, through Spark's output committer, and lists only files from successful task attempts.
    """
    spark = captures.sparkSession
    folder = resolve_folder(spark, path, create=True)

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = batched(iter_rows(batches), lines_per_block)
        if first_block := next(blocks, None):
            part = attempt_file_name("")
            with folder.create(f"{part}.cdx.gz") as data_file, folder.create(
                f"{part}.idx"
            ) as index_file:
                for block in chain([first_block], blocks):
                    compressed = zlib.compress(
                        b"".join(b"%s %s\n" % line for line in block), wbits=GZIP_WBITS
                    )
                    index_file.write(
                        b"%s %s %d %d\n"
                        % (block[0][0], block[-1][0], data_file.tell(), len(compressed))
                    )
                    data_file.write(compressed)
            yield [part], [first_block[0][0]], [block[-1][0]]

    details = F.to_json(
        F.struct(*(name for name in captures.columns if name != "url_key"))
    )
    entries = captures.select(
        F.col("url_key").cast("binary"), details.cast("binary").alias("details")
    )
    sorted_entries = entries.repartitionByRange(
        shuffle_partitions(spark), *entries.columns
    )
    sorted_entries = sorted_entries.sortWithinPartitions(*entries.columns)
    map_batches(
        sorted_entries, write_part, "part string, first_key binary, last_key binary"
    ).write.parquet(f"{path}/parts")


def search_index(
    keys: DataFrame, path: str, details_schema: str, *, prefix: bool = False
) -> DataFrame:
    """Look up each distinct `keys.url_key` and return the matching rows' `url_key` and `details_schema` columns.

    With `prefix`, match all keys that start with the value: `org,a)` matches a host and `org,a,` its subdomains.
    """
    spark = keys.sparkSession
    folder = resolve_folder(spark, path)
    manifest = collect_bounded(
        spark.read.parquet(literal_path(f"{path}/parts")), MAX_PARTS, "index parts"
    )
    parts = sorted(
        (bytes(row.first_key), bytes(row.last_key), row.part) for row in manifest
    )
    # 0xFF never occurs in UTF-8, so appending it gives an upper bound for all keys with a given prefix.
    suffix = b"\xff" if prefix else b""

    def route_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        routes = (
            (part, key)
            for (key,) in iter_rows(batches)
            for _, _, part in _find_overlapping(parts, key, key + suffix)
        )
        return (list(zip(*rows)) for rows in batched(routes, 10_000))

    def lookup_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for part, lookups in groupby(iter_rows(batches), itemgetter(0)):
            for lines in batched(
                search_part(folder, part, ((key, key + suffix) for _, key in lookups)),
                10_000,
            ):
                yield list(zip(*lines))

    routed = map_batches(
        keys.select(F.col("url_key").cast("binary")).distinct(),
        route_keys,
        "part string, key binary",
    )
    routed = routed.repartition(shuffle_partitions(spark), "part").sortWithinPartitions(
        "part", "key"
    )
    matches = map_batches(routed, lookup_keys, "url_key binary, details binary")
    parsed = F.from_json(F.col("details").cast("string"), details_schema).alias(
        "details"
    )
    return matches.select(F.col("url_key").cast("string"), parsed).select(
        "url_key", "details.*"
    )


def search_part(
    folder: ArrowFolder, part: str, key_ranges: Iterable[tuple[bytes, bytes]]
) -> Iterator[list[bytes]]:
    """Yield the key and JSON of a part's lines in each inclusive key range. Ascending ranges avoid rereading blocks."""
    with folder.open(f"{part}.idx") as index_file:
        block_index = [line.split(b" ") for line in index_file.read().splitlines()]
    cached_offset, lines = None, []
    with folder.open(f"{part}.cdx.gz") as data_file:
        for low, high in key_ranges:
            for _, _, offset, length in _find_overlapping(block_index, low, high):
                if offset != cached_offset:
                    block = zlib.decompress(
                        data_file.read_at(int(length), int(offset)), GZIP_WBITS
                    )
                    cached_offset, lines = offset, [
                        line.split(b" ", 1) for line in block.splitlines()
                    ]
                start = bisect_left(lines, low, key=itemgetter(0))
                yield from lines[
                    start : bisect_right(lines, high, start, key=itemgetter(0))
                ]


def _find_overlapping(entries: list, low: bytes, high: bytes) -> list:
    """Return the sorted `(first_key, last_key, ...)` entries that overlap the inclusive range `[low, high]`."""
    return entries[
        bisect_left(entries, low, key=itemgetter(1)) : bisect_right(
            entries, high, key=itemgetter(0)
        )
    ]
