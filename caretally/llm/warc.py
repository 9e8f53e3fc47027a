"""Write pages to a deterministic, sharded WARC archive and read them back.

Records are range-partitioned and sorted by URL. Each task writes one range and rolls over to a new
file whenever the compressed size would exceed the limit. A file gets its final name only when it
is complete, and the manifest commits the archive, so failed or retried tasks leave nothing visible
to readers. Tasks access the folder through ``pyarrow.fs``.
"""

import hashlib
import io
import json
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    from_json,
    get,
    isnull,
    length,
    lit,
    pmod,
    sha1,
    struct,
    when,
    xxhash64,
)

from caretally.cluster import write_scratch_table
from caretally.llm.corpus import page_columns
from caretally.llm.tasks import Columns, map_partitions, rows_to_columns
from caretally.llm.warc_records import (
    Capture,
    CorruptArchiveError,
    Record,
    format_record,
    parse_records,
)
from caretally.operators.joins import LookupTable
from caretally.sources.folders import Folder

MANIFEST = "manifest"
MAX_RANGES = 100_000

_KEY = ["url", "page_id", "sha1"]
_KEY_TYPE = "struct<url: string, page_id: long, sha1: string>"
_MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string, first_url string, last_url string"
_RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to long,"
    " refers_to_record_id string, payload_bytes long, payload_digest string, payload binary,"
    " file string"
)
_MEGABYTE = 1024**2
_HEADER_BYTES = 500
_RANGES_FOR_PARALLELISM = 32
_SAMPLES_PER_RANGE = 64
_MAX_SAMPLES = 1_000_000
_GZIP_WBITS = 31


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = datetime.fromtimestamp(0, UTC),
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 256 * _MEGABYTE,
    range_bytes: int = 2048 * _MEGABYTE,
    compression_level: int = 6,
) -> DataFrame:
    """Write one WARC record per page to ``folder`` and return the manifest, one row per file.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    a response record and the others become revisits of it. Null ids sort last, ties are broken by
    lowest URL, and duplicate rows revisit their first copy. Null HTML is treated as empty. A null
    or empty URL is written as ``about:blank``, and invalid URI characters are percent-encoded.

    Each range partition holds about ``range_bytes`` before compression; small archives use smaller
    ranges for parallelism. Only a single-record file can exceed ``max_file_bytes``. File names and
    contents depend only on the input rows and these arguments. Raises ``FileExistsError`` if the
    folder already contains an archive; a failed run is safe to retry.
    """
    spark = pages.sparkSession
    output_folder = Folder(spark, folder)
    if output_folder.has(MANIFEST):
        raise FileExistsError(f"{folder} holds an archive already.")
    payload = col("html").cast("binary")
    records = pages.select(*page_columns()).select(
        "url", "page_id", sha1(payload).alias("sha1"), payload.alias("payload")
    )
    index = write_scratch_table(
        records.select(*_KEY, length("payload").cast("long").alias("bytes"))
    )
    bounds = _compute_range_bounds(index, range_bytes)

    # A revisit marker sorts just before its record, so payloads need no join and shuffle only once.
    revisit_markers = _find_revisit_originals(
        index.filter(col("bytes") >= min_revisit_bytes)
    )
    sorted_records = (
        records.unionByName(revisit_markers, allowMissingColumns=True)
        .withColumn("range", _range_index(struct(*_KEY), bounds))
        .repartitionById(len(bounds) + 1, "range")
        .sortWithinPartitions(*_KEY, isnull("original"))
        .select("range", *_KEY, "payload", "original")
    )
    write_partition = partial(
        _write_ranges,
        folder=output_folder.uri(),
        date=f"{captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at:%FT%TZ}",
        max_file_bytes=max_file_bytes,
        level=compression_level,
    )
    temp_manifest = f"_draft-{uuid.uuid4().hex}"
    map_partitions(sorted_records, write_partition, _MANIFEST_SCHEMA).write.json(
        f"{folder}/{temp_manifest}"
    )
    output_folder.publish(temp_manifest, MANIFEST)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file, records, bytes, sha256, first_url, last_url`` for each file of an archive."""
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .option("mode", "FAILFAST")
        .json(f"{folder}/{MANIFEST}")
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all files listed in the manifest, with the fields of ``Record``.

    Files are streamed, one per task. The job fails if a record does not match its digests, or if a
    file's size or record count differs from the manifest.
    """
    manifest = read_manifest(spark, folder).select("file", "records", "bytes")
    read_partition = partial(_read_files, folder=Folder(spark, folder).uri())
    return map_partitions(
        manifest.repartition(max(manifest.count(), 1)), read_partition, _RECORD_SCHEMA
    )


def _find_revisit_originals(index: DataFrame) -> DataFrame:
    """Return the ``original`` record's URL and id for each key with a duplicated payload."""
    sort_key = struct(isnull("page_id").alias("unnamed"), "page_id", "url")
    groups = index.groupBy("sha1").agg(
        count("*").alias("copies"), F.min(sort_key).alias("first")
    )
    originals = groups.filter(col("copies") > 1).select(
        "sha1",
        "copies",
        col("first.url").alias("to_url"),
        col("first.page_id").alias("to_id"),
    )
    duplicates = LookupTable(originals, ["sha1"], row_count="copies").join(
        index.select(*_KEY), "inner"
    )
    return duplicates.select(*_KEY, struct("to_url", "to_id").alias("original"))


def _compute_range_bounds(index: DataFrame, range_bytes: int) -> list[dict]:
    """Return the lower bound of every range except the first (fewer than ``MAX_RANGES`` keys).

    Spark's built-in range partitioning resamples on every run. This samples deterministically by
    key hash instead, with probability proportional to record size.
    """
    record_bytes = col("bytes") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(record_bytes)).first()[0] or 1
    min_ranges = min(_RANGES_FOR_PARALLELISM, math.ceil(total_bytes / _MEGABYTE))
    num_ranges = min(max(min_ranges, math.ceil(total_bytes / range_bytes)), MAX_RANGES)
    bytes_per_sample = math.ceil(
        total_bytes / min(num_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
    )
    sampled_rows = index.filter(
        pmod(xxhash64(*_KEY), lit(bytes_per_sample)) < record_bytes
    )
    sample = sampled_rows.select(*_KEY).distinct().toArrow()
    sample = sample.sort_by(
        [(name, "ascending") for name in _KEY], null_placement="at_start"
    )
    bound_indices = sorted(
        {len(sample) * i // num_ranges for i in range(num_ranges)} - {0}
    )
    return sample.take(pa.array(bound_indices, pa.int64())).to_pylist()


def _range_index(key: Column, bounds: list[dict]) -> Column:
    """Count the bounds at or below ``key`` by binary search."""
    bounds_array = from_json(lit(json.dumps(bounds)), f"array<{_KEY_TYPE}>")
    strides = [lit(1 << bit) for bit in reversed(range(len(bounds).bit_length() or 1))]

    def advance(position: Column, stride: Column) -> Column:
        can_advance = get(bounds_array, position + stride - 1) <= key
        return when(can_advance, position + stride).otherwise(position)

    return aggregate(array(*strides), lit(0), advance)


def _write_ranges(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    max_file_bytes: int,
    level: int,
) -> Iterator[Columns]:
    for range_id, rows in groupby(_iter_rows(batches), key=itemgetter(0)):
        members = _gzip_members(rows, date, level)
        for file_number, file_members in groupby(
            _assign_file_numbers(members, max_file_bytes), key=itemgetter(0)
        ):
            entry = _write_file(
                folder, f"pages-{range_id:05d}-{file_number:05d}", file_members
            )
            yield rows_to_columns([entry], len(entry))


def _iter_rows(
    batches: Iterator[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from zip(
                *[
                    column.to_pylist()
                    for column in batch.slice(start, chunk_size).columns
                ]
            )


def _gzip_members(
    rows: Iterator[tuple], date: str, level: int
) -> Iterator[tuple[Capture, bytes]]:
    """Compress each record as a separate gzip member so that readers can seek to it."""
    for key, group in groupby(rows, key=itemgetter(1, 2, 3)):
        original, copy_index = None, 0
        for *_, payload, revisit_marker in group:
            if revisit_marker:
                original = Capture(
                    revisit_marker["to_url"], revisit_marker["to_id"], key[2]
                )
                continue
            capture = Capture(*key, copy_index)
            refers_to = None if capture == original else original
            record = format_record(capture, payload, date, refers_to)
            yield capture, zlib.compress(record, level, _GZIP_WBITS)
            copy_index += 1


def _assign_file_numbers(
    members: Iterator[tuple[Capture, bytes]], max_file_bytes: int
) -> Iterator[tuple]:
    """Yield ``(file_number, capture, member)``, rolling over to a new file at the size limit."""
    file_number = file_bytes = 0
    for capture, member in members:
        if file_bytes and file_bytes + len(member) > max_file_bytes:
            file_number, file_bytes = file_number + 1, 0
        file_bytes += len(member)
        yield file_number, capture, member


def _write_file(folder: str, stem: str, members: Iterator[tuple]) -> tuple:
    """Write to a temporary file unique to this attempt, rename it and return its manifest entry."""
    file_system, root = _resolve_file_system(folder)
    temp_path = f"{root}/_{stem}-{uuid.uuid4().hex}.open"
    digest = hashlib.sha256()
    record_count = 0
    file_bytes = 0
    first = None
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_MEGABYTE
    ) as stream:
        for _, last, member in members:
            stream.write(member)
            digest.update(member)
            record_count, file_bytes, first = (
                record_count + 1,
                file_bytes + len(member),
                first or last,
            )
    # The name includes the digest, so a retry can only overwrite a file with identical content.
    name = f"{stem}-{digest.hexdigest()[:16]}.warc.gz"
    file_system.move(temp_path, f"{root}/{name}")
    return name, record_count, file_bytes, digest.hexdigest(), first.url, last.url


def _read_files(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    file_system, root = _resolve_file_system(folder)
    for name, expected_records, expected_bytes in _iter_rows(batches):
        path = f"{root}/{name}"
        rows = []
        buffered_bytes = 0
        record_count = 0
        with file_system.open_input_stream(
            path, compression=None, buffer_size=_MEGABYTE
        ) as stream:
            decompressed = io.BufferedReader(pa.CompressedInputStream(stream, "gzip"))
            for record in parse_records(decompressed):
                rows.append((*record, name))
                record_count, buffered_bytes = (
                    record_count + 1,
                    buffered_bytes + len(record.payload or b"") + _HEADER_BYTES,
                )
                if buffered_bytes >= _MEGABYTE:
                    yield rows_to_columns(rows, len(Record._fields) + 1)
                    rows, buffered_bytes = [], 0
        if (record_count, file_system.get_file_info(path).size) != (
            expected_records,
            expected_bytes,
        ):
            raise CorruptArchiveError(f"{name} is not what the manifest describes.")
        yield rows_to_columns(rows, len(Record._fields) + 1)


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    # Translate Hadoop's s3a scheme to the s3 scheme that pyarrow expects.
    file_system, root = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))
    return file_system, root.rstrip("/")
