"""Tests for WARC archive round trips and capture index lookups. All pages are synthetic."""

import gzip
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from speclake.llm import queries, queries_sql
from speclake.llm.capture_index import search_part, url_key
from speclake.llm.task_files import ArrowFolder
from speclake.llm.warc import find_captures, read_captures, write_archive
from speclake.llm.warc_records import Page, decode_record, encode_record
from speclake.session import create_local_table
from tests.llm.corpus import random_text
from tests.support import assert_matches_sql, settings

SCHEMA = "page_id bigint, url string, html string, digest string, payload string"
BIG, JUST_SMALL = "é" * 500, "x" * 999
HOT_URL_PAGES = [(100 + visit, "http://hot.example/", BIG) for visit in range(60)]
PAGES = [
    (1, "https://www.Shop.example/a?y=2&x=1#top", BIG),
    (2, "http://shop.example:80/a?x=1&y=2", JUST_SMALL),
    (3, "http://m.shop.example/b", JUST_SMALL),
    (4, None, None),
    (5, "", ""),
    (6, "http://odd.example/é \r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n\x00"),
    (7, "http://shop.example/long", random_text(7, 200_000)),
    (8, "http://twice.example/", "y" * 1000),
    (8, "http://twice.example/", "y" * 1000),
    (None, "http://nameless.example/", BIG),
    *HOT_URL_PAGES,
]


def make_pages(spark, rows):
    return create_local_table(
        spark, [(*row, "own", "own") for row in rows], SCHEMA
    ).coalesce(3)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("crawl") / "archive é 100%")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        write_archive(make_pages(spark, PAGES), path, file_bytes=4000, block_lines=3)
    return path


def test_archived_pages_match_sql(spark, small):
    assert_matches_sql(
        queries.archived_pages(spark, small), queries_sql.ARCHIVED_PAGES, small
    )


def test_edge_case_pages_round_trip(spark, archive):
    records = read_captures(
        find_captures(make_pages(spark, PAGES), archive), archive
    ).collect()
    expected = Counter((page_id, (html or "").encode()) for page_id, _, html in PAGES)
    assert (
        Counter((record.page_id, bytes(record.payload)) for record in records)
        == expected
    )
    revisits = {
        record.page_id: record.refers_to
        for record in records
        if record.record_type == "revisit"
    }
    assert revisits == dict.fromkeys([1, None, *range(100, 159)], 159)
    assert {
        record.refers_to for record in records if record.record_type == "response"
    } == {None}


def test_files_are_standard_gzip_with_deduplicated_payloads(archive):
    files = [
        gzip.decompress(path.read_bytes())
        for path in Path(archive, "records").glob("*.warc.gz")
    ]
    assert len(files) > 3 and all(file.startswith(b"WARC/1.1\r\n") for file in files)
    assert b"".join(files).count(b"\r\nWARC-Record-ID: <urn:uuid:") == len(PAGES)
    assert b"".join(files).count(BIG.encode()) == 1


def test_finds_captures_by_url_or_prefix(spark, archive):
    def find_page_ids(*urls, prefix=False):
        urls_df = create_local_table(spark, [(url,) for url in urls], "url string")
        return sorted(
            row.page_id
            for row in find_captures(urls_df, archive, prefix=prefix).collect()
        )

    assert find_page_ids(
        "SHOP.example/a?x=1&y=2", "hot.example", "hot.example/", "a.a", "z.z"
    ) == [1, 2, *range(100, 160)]
    assert find_page_ids("shop.example", prefix=True) == [1, 2, 7]


def test_lookup_reads_only_the_block_containing_the_key(tmp_path):
    blocks = [b"not gzip", gzip.compress(b"k 1\nm 2\nm 3\nn 4\n"), b"not gzip either"]
    (tmp_path / "part.cdx.gz").write_bytes(b"".join(blocks))
    (tmp_path / "part.idx").write_text(
        f"a f 0 8\nk n 8 {len(blocks[1])}\nr z {8 + len(blocks[1])} 15\n"
    )
    ranges = [(b"g", b"g"), (b"m", b"m"), (b"p", b"q")]
    assert list(search_part(ArrowFolder(tmp_path.as_uri()), "part", ranges)) == [
        [b"m", b"2"],
        [b"m", b"3"],
    ]


def test_url_keys_reverse_the_host(spark):
    expected_keys = {
        "https://user@WWW2.A.org:443/X?b=1&a=2#top": "org,a)/x?a=2&b=1",
        "http://m.a.org.:8080": "org,a,m:8080)/",
        "not a url": "not%20a%20url)/",
        None: ")/",
    }
    df = create_local_table(spark, [(url,) for url in expected_keys], "url string")
    assert dict(df.select("url", url_key(F.col("url"))).collect()) == expected_keys


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    write_archive(make_pages(spark, []), str(tmp_path))
    assert (
        read_captures(
            find_captures(make_pages(spark, PAGES[:2]), str(tmp_path)), str(tmp_path)
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_archive(make_pages(spark, []), str(tmp_path))


def test_decoding_truncated_record_raises():
    member = encode_record(
        Page(1, "http://a.example/"), "2024-01-01T00:00:00Z", "0" * 40, b"payload"
    )
    with pytest.raises(zlib.error):
        decode_record(member[:-9])
    with pytest.raises(ValueError, match="one whole WARC record"):
        decode_record(gzip.compress(gzip.decompress(member)[:-6]))
