"""Web archives: WARC files with deduplicated payloads in `records/`, and a capture index in `index/`."""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speclake.llm.batches import Columns, map_batches, iter_rows, to_utf8
from speclake.llm.capture_index import BLOCK_LINES, search_index, url_key, write_index
from speclake.llm.task_files import ArrowFolder, attempt_file_name, resolve_folder
from speclake.llm.warc_records import REVISIT, Page, decode_record, encode_record
from speclake.operators.joins import join_lookup
from speclake.session import shuffle_partitions
from speclake.sources.scratch import materialize, release

# Schema of a capture index entry. For a revisit, `original` is the location of the record that holds its payload.
LOCATION_TYPE = "struct<file: string, offset: bigint, length: bigint>"
CAPTURE_SCHEMA = (
    f"page_id bigint, digest string, record {LOCATION_TYPE}, original {LOCATION_TYPE}"
)
RECORD_SCHEMA = "page_id bigint, url string, record_type string, refers_to bigint, digest string, payload binary"
# Files are split into byte ranges of this size. One task reads all records in a range, in offset order.
READ_SPAN_BYTES = 1 << 24


def write_archive(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new archive, and index the records by URL.

    The payload is the full `html` in UTF-8, or empty if null. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest (`page_id`, `url`) is written as a response and the others as revisits.
    Nulls sort lowest, and rows with the same id and URL as the response are also written as responses. A missing URL
    defaults to `about:blank`. Other columns are ignored, and empty input produces an empty archive. Files from failed
    task attempts are never indexed.
    """
    folder = resolve_folder(pages.sparkSession, f"{path}/records", create=True)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    written_df = materialize(
        _write_records(
            _with_original_pages(pages, min_revisit_bytes), folder, date, file_bytes
        )
    )

    revisits_df = written_df.where("is_revisit")
    responses_df = written_df.where(~F.col("is_revisit"))
    originals_df = (
        responses_df.where("is_repeated")
        .groupBy("digest", "check")
        .agg(F.min("record").alias("original"))
    )
    resolved_df = join_lookup(
        revisits_df, originals_df, ["digest", "check"], salt_by="record"
    )
    index_df = resolved_df.unionByName(responses_df, allowMissingColumns=True)
    index_df = index_df.select(
        url_key(F.col("url")).alias("url_key"),
        "page_id",
        "digest",
        "record",
        "original",
    )
    write_index(index_df, f"{path}/index", block_lines)
    release(written_df)


def find_captures(urls: DataFrame, path: str, *, prefix: bool = False) -> DataFrame:
    """Return `url_key` and the `CAPTURE_SCHEMA` columns for all captures of each `url`.

    If `prefix` is set, also match URLs that start with `url`. URLs are compared by `url_key`, and duplicate input URLs
    do not produce duplicate results.
    """
    return search_index(
        urls.select(url_key(F.col("url")).alias("url_key")),
        f"{path}/index",
        CAPTURE_SCHEMA,
        prefix=prefix,
    )


def read_captures(captures: DataFrame, path: str) -> DataFrame:
    """Range-read the results of `find_captures` as `RECORD_SCHEMA` rows. Revisits get their response's payload."""
    spark = captures.sparkSession
    folder = resolve_folder(spark, f"{path}/records")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            list(zip(*records))
            for records in batched(_read_records(folder, iter_rows(batches)), 256)
        )

    locations_df = captures.select("record.*", "original")
    clustered_df = locations_df.repartition(
        shuffle_partitions(spark), "file", F.floor(F.col("offset") / READ_SPAN_BYTES)
    )
    return map_batches(
        clustered_df.sortWithinPartitions("file", "offset"),
        read_partition,
        RECORD_SCHEMA,
    )


def _with_original_pages(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Hash each payload and add `original`, the page whose response stores the payload if it is duplicated."""
    payload = to_utf8("html")
    hashed_df = pages.select(
        F.struct(
            F.col("page_id").cast("bigint").alias("page_id"),
            F.col("url").cast("string").alias("url"),
        ),
        F.sha1(payload),
        # SHA-1 is vulnerable to collision attacks, so require a second hash to match as well.
        F.xxhash64(payload),
        payload,
    ).toDF("page", "digest", "check", "payload")
    eligible_df = hashed_df.where(F.octet_length("payload") >= min_revisit_bytes)
    counts_df = eligible_df.groupBy("digest", "check").agg(
        F.max("page").alias("original"), F.count("*").alias("count")
    )
    duplicates_df = materialize(counts_df.where(F.col("count") > 1).drop("count"))
    return join_lookup(
        hashed_df, duplicates_df, ["digest", "check"], "left", salt_by="page"
    )


def _write_records(
    pages: DataFrame, folder: ArrowFolder, date: str, file_bytes: int
) -> DataFrame:
    def write_files(rows: Iterator[tuple]) -> Iterator[tuple]:
        for first_row in rows:
            file_name = attempt_file_name(".warc.gz")
            with folder.create(file_name) as file:
                for page, digest, checksum, payload, original in chain(
                    [first_row], rows
                ):
                    refers_to = (
                        Page(**original) if original and original != page else None
                    )
                    gzip_member = encode_record(
                        Page(**page), date, digest, payload, refers_to
                    )
                    location = (file_name, file.tell(), len(gzip_member))
                    file.write(gzip_member)
                    yield page["page_id"], page["url"], digest, checksum, bool(
                        original
                    ), bool(refers_to), location
                    if file.tell() >= file_bytes:
                        break

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            list(zip(*captures))
            for captures in batched(write_files(iter_rows(batches)), 10_000)
        )

    base_schema = "page_id bigint, url string, digest string, check bigint, is_repeated boolean, is_revisit boolean"
    input_df = pages.select("page", "digest", "check", "payload", "original")
    return map_batches(
        input_df, write_partition, f"{base_schema}, record {LOCATION_TYPE}"
    )


def _read_records(folder: ArrowFolder, locations: Iterator[tuple]) -> Iterator[tuple]:
    @lru_cache(maxsize=16)
    def read_payload(file: str, offset: int, length: int) -> bytes:
        with folder.open(file) as original_file:
            return decode_record(original_file.read_at(length, offset)).payload

    for file_name, file_locations in groupby(locations, itemgetter(0)):
        with folder.open(file_name) as warc_file:
            for _, offset, length, original in file_locations:
                record = decode_record(warc_file.read_at(length, offset))
                yield (
                    record._replace(payload=read_payload(**original))
                    if record.record_type == REVISIT
                    else record
                )
