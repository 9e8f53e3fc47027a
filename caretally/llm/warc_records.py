"""Serialize and parse WARC 1.1 records. Headers depend only on the input, never on the clock."""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters allowed in a URI besides letters and digits.
_URI_PUNCTUATION = "!#$%&'()*+,-./:;=?@[]_~"


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


class Capture(NamedTuple):
    """A record's unique key. ``copy`` distinguishes duplicates of the same row."""

    url: str | None
    page_id: int | None
    sha1: str
    copy: int = 0

    def record_id(self) -> str:
        """Return a deterministic record id."""
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(tuple(self)))}>"

    def target(self) -> str:
        """Return the target URI, percent-encoded for safe use in a header."""
        return quote(self.url or "about:blank", safe=_URI_PUNCTUATION)


class Record(NamedTuple):
    """A parsed WARC record. Revisit records hold only the size and digest of their payload."""

    page_id: int | None
    url: str
    record_id: str
    record_type: str
    refers_to: int | None
    refers_to_record_id: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def format_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Serialize a response record, or a revisit if given an ``original`` with the same payload."""
    block = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode() + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target(),
        "Page-ID": capture.page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(),
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    headers |= {
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return b"".join([_VERSION, header_lines.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream, validating lengths and digests."""
    while version := stream.readline():
        if version != _VERSION:
            raise CorruptArchiveError(f"A record begins with {version[:20]!r}.")
        headers = {}
        while line := stream.readline().rstrip():
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers.get("Content-Length", 0)))
        if stream.read(4) != _BLANK_LINE or _digest(block) != headers.get(
            "WARC-Block-Digest"
        ):
            raise CorruptArchiveError(
                f"Record {headers.get('WARC-Record-ID')} is damaged."
            )

        http_headers, _, payload = block.partition(_BLANK_LINE)
        is_response = headers["WARC-Type"] == "response"
        if is_response and _digest(payload) != headers["WARC-Payload-Digest"]:
            raise CorruptArchiveError(
                f"Record {headers['WARC-Record-ID']} has another payload."
            )
        yield Record(
            page_id=_parse_optional_int(headers.get("Page-ID")),
            url=headers["WARC-Target-URI"],
            record_id=headers["WARC-Record-ID"],
            record_type=headers["WARC-Type"],
            refers_to=_parse_optional_int(headers.get("Refers-To-Page-ID")),
            refers_to_record_id=headers.get("WARC-Refers-To"),
            payload_bytes=int(http_headers.rpartition(b"Content-Length: ")[2]),
            payload_digest=headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            payload=payload if is_response else None,
        )


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
