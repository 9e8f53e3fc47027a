import base64
import gzip
import hashlib
import io
from itertools import pairwise
from unittest import mock

import pytest
from pyspark.errors import PythonException

from caretally.llm.warc import read_archive, write_archive
from caretally.llm.warc_records import (
    Capture,
    CorruptArchiveError,
    format_record,
    parse_records,
)
from caretally.sources.folders import Folder
from tests.llm.support import LONG_TEXT, pages, make_text
from tests.support import Interrupted, assert_same_rows, collect_rows

CRAWL_ROWS = [
    (n, f"https://example.org/{n * 37 % 200:03d}", make_text(n % 150))
    for n in range(200)
]
SMALL_SIZE_LIMITS = {"range_bytes": 40_000, "max_file_bytes": 8000}


def read_warc_files(folder):
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def test_record_follows_warc_format():
    record = format_record(
        Capture("http://a/ é", 7, "0"), b"hi", "2020-01-01T00:00:00Z", None
    )
    warc_header, http_header, payload, trailer = record.split(b"\r\n\r\n")
    version, *lines = warc_header.decode().split("\r\n")
    headers = dict(line.split(": ") for line in lines)
    assert (version, payload, trailer) == ("WARC/1.1", b"hi", b"")
    assert headers["WARC-Target-URI"] == "http://a/%20%C3%A9"
    assert headers["WARC-Payload-Digest"] == "sha1:YIVV7ELYGQTASQUNN5I3FRNPJQF542SC"
    assert int(headers["Content-Length"]) == len(http_header) + 4 + len(payload)
    # These records are corrupted on purpose.
    for corrupted in (record[:-5], record.replace(b"\nhi", b"\nho"), b"junk" + record):
        with pytest.raises(CorruptArchiveError):
            list(parse_records(io.BytesIO(corrupted)))


@pytest.mark.parametrize("least", [0, 5])
def test_edge_case_pages_round_trip(spark, tmp_path, least):
    # The last field is the original page ID for a revisit record, or False for a response record.
    rows = [
        (5, "http://a/1", "shared", 2),
        (2, "http://z/", "shared", False),
        (None, None, "shared", 2),
        (3, "http://a/\r\nWARC-Type: forged", "WARC/1.1\r\n\r\n語\x00", False),
        (6, "", None, False),
        (7, "http://a/2", "", least == 0 and 6),
        (8, "http://a/3", "repeated", False),
        (8, "http://a/3", "repeated", 8),
        (8, "http://a/3", LONG_TEXT, False),
    ]
    folder = str(tmp_path / "an archive")
    write_archive(
        pages(spark, [row[:3] for row in rows]), folder, min_revisit_bytes=least
    )
    expected = []
    for page_id, _, html, original_id in rows:
        payload = (html or "").encode()
        type_fields = (
            ("revisit", original_id, None)
            if original_id
            else ("response", None, payload)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_fields))
    records_df = read_archive(spark, folder)
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert_same_rows(collect_rows(records_df, *columns), expected)

    refs = dict(collect_rows(records_df, "record_id", "refers_to_record_id"))
    assert len(refs) == len(rows) and all(
        refs[target] is None for target in refs.values() if target
    )


def test_files_are_sorted_size_limited_and_independent_of_partitioning(
    spark, tmp_path, either_size
):
    manifest_df = write_archive(
        pages(spark, CRAWL_ROWS, 1), str(tmp_path / "one"), **SMALL_SIZE_LIMITS
    )
    write_archive(
        pages(spark, CRAWL_ROWS[::-1], 5), str(tmp_path / "other"), **SMALL_SIZE_LIMITS
    )
    files = read_warc_files(tmp_path / "one")
    assert files == read_warc_files(tmp_path / "other")
    assert len(files) > len({name.split("-")[1] for name in files}) > 2

    expected = [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert sorted(collect_rows(manifest_df, "file", "bytes", "sha256")) == expected
    assert max(map(len, files.values())) <= SMALL_SIZE_LIMITS["max_file_bytes"]
    records = list(parse_records(io.BytesIO(gzip.decompress(b"".join(files.values())))))
    assert len(records) == len(CRAWL_ROWS) and all(
        a.url < b.url for a, b in pairwise(records)
    )


def test_archive_is_unreadable_before_commit_and_immutable_after(spark, tmp_path):
    folder = str(tmp_path)
    with mock.patch.object(Folder, "publish", side_effect=Interrupted), pytest.raises(
        Interrupted
    ):
        write_archive(pages(spark, CRAWL_ROWS), folder)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_archive(spark, folder)

    ((name,),) = collect_rows(
        write_archive(pages(spark, CRAWL_ROWS[:10]), folder), "file"
    )
    assert read_archive(spark, folder).count() == 10
    with pytest.raises(FileExistsError):
        write_archive(pages(spark, CRAWL_ROWS), folder)

    (tmp_path / name).write_bytes((tmp_path / name).read_bytes() * 2)
    with pytest.raises(PythonException, match="not what the manifest describes"):
        read_archive(spark, folder).count()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert collect_rows(write_archive(pages(spark, []), str(tmp_path))) == []
    assert collect_rows(read_archive(spark, str(tmp_path))) == []
