"""Helpers for running this package's Arrow functions on Spark executors."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caretally.cluster import new_scratch_dir
from caretally.sources.folders import Folder

# Processing a slice takes tens of bytes per character, which fits in the CPU cache at this size.
SLICE_BYTES = 128 * 1024

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 1024**2
_BYTES_PER_ROW = 64
_RESULT_BYTES = 2 * 1024**2
_PACKAGE = Path(__file__).parent.parent
_prepared_sessions = weakref.WeakSet()

Columns = Iterable[pa.Array | np.ndarray | list]


def prepare_executors(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless already configured, and ship the package to the executors.

    The cap is needed because the JVM and Python both hold several off-heap copies of a batch. If
    the package was loaded from an archive, it is already on the executors.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    if sc in _prepared_sessions or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_scratch_dir(spark))
    filename = f"caretally-{uuid.uuid4().hex}.zip"
    folder.create_bytes(filename, buffer.getvalue())
    sc.addPyFile(f"{folder.location}/{filename}")
    _prepared_sessions.add(sc)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It yields any number of batches, as columns."""
    prepare_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for columns in func(batches):
            buffer.append(pa.record_batch(list(columns), schema=arrow_schema))
            buffered_bytes += buffer[-1].get_total_buffer_size()
            if buffered_bytes >= _RESULT_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)
        # Workers are reused across tasks, so their allocators would otherwise retain peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices holding about ``slice_bytes`` in the ``sized_by`` column."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch[sized_by], slice_bytes):
                yield func(batch[row_slice])

    return map_partitions(df, process_slices, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[list[str]], Columns], schema: str
) -> Callable[[Column | str], Column]:
    """Wrap a function that takes a list of texts as an Arrow UDF that returns a struct."""
    prepare_executors(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_texts(texts: pa.Array) -> pa.Array:
        results = [
            list(func(to_python_strings(texts[row_slice])))
            for row_slice in slice_by_bytes(texts)
        ]
        batches = [pa.record_batch(columns, schema=arrow_schema) for columns in results]
        return pa.concat_batches(batches).to_struct_array()

    # Mark as nondeterministic, or Spark would run the UDF once for a filter and again for output.
    return arrow_udf(process_texts, schema).asNondeterministic()


def slice_by_bytes(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a string or binary array into slices of about ``slice_bytes``, keeping values whole."""
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(values)])]


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    raw = texts.cast(pa.large_binary()).to_pylist()
    return [value.decode(errors="replace") if value else "" for value in raw]


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rows_to_columns(rows: list[tuple], width: int) -> Columns:
    """Transpose rows into columns. Return ``width`` empty columns if there are no rows."""
    return (
        [list(column) for column in zip(*rows)] if rows else [[] for _ in range(width)]
    )
