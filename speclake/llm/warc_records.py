"""Encoding and decoding of WARC 1.1 records (ISO 28500). Each record is a separate gzip member for random access."""

import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The characters that RFC 3986 allows in a URI besides letters, digits and `_.-~`.
URI_PUNCTUATION = ":/?#[]@!$&'()*+,;=%"
DEFAULT_TARGET_URI = "about:blank"
# The zlib `wbits` value that selects the gzip format.
GZIP_WBITS = 31
COMPRESSION_LEVEL = 3


class Page(NamedTuple):
    """The page id and URL that, together with the payload, identify a capture."""

    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A decoded WARC record. Revisit records have an empty payload."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    digest: str
    payload: bytes


def encode_record(
    page: Page, date: str, digest: str, payload: bytes, original: Page | None = None
) -> bytes:
    """Encode a response record, or a revisit record if `original` is given. `digest` is the payload's hex SHA-1."""
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_head.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, date, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n",
        COMPRESSION_LEVEL,
        GZIP_WBITS,
    )


def decode_record(gzip_member: bytes) -> Record:
    """Decode one compressed record. Raise `zlib.error` or `ValueError` if it is corrupt."""
    header, _, body = zlib.decompress(gzip_member, GZIP_WBITS).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or len(body) != int(fields["Content-Length"]) + 4
    ):
        raise ValueError("The bytes are not one whole WARC record.")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = body[:-4].partition(b"\r\n\r\n")[2]
    return Record(
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        refers_to,
        digest,
        payload,
    )


def _target_uri(page: Page) -> str:
    return quote(page.url or DEFAULT_TARGET_URI, safe=URI_PUNCTUATION)


def _record_id(page: Page, date: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page.url} {date} {page.page_id} {digest}').urn}>"
