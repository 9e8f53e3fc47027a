"""Cluster utilities: shared scratch storage and size thresholds for choosing an execution plan."""

import math
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    octet_length,
    transform,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

ROWS_PER_TASK_SETTING = "spark.caretally.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

_BYTES_PER_FIELD = 24
_SMALL_INPUT_BYTES = 16 * 1024**2
_MAX_TASKS_FOR_SMALL_INPUT = 16
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 8

_scratch_tables: ContextVar[list[str]] = ContextVar("scratch_tables")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="caretally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a new unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/caretally-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    # toDF assigns new expression IDs. With the old ones, a join back to the source can fail.
    return rows.toDF(*rows.columns).checkpoint()


def write_scratch_table(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet to allow column pruning on wide rows."""
    path = new_scratch_dir(rows.sparkSession)
    _scratch_tables.get([]).append(path)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class PartitionedScratchTable:
    """A scratch table with a few partitions that can be read independently.

    ``by`` is the partition column, of string type. See also :func:`write_scratch_table`.
    """

    def __init__(self, rows: DataFrame, by: str):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._by = by
        self._path = new_scratch_dir(self._spark)
        _scratch_tables.get([]).append(self._path)
        self.add(rows)

    def add(self, rows: DataFrame) -> None:
        """Append rows to their partitions in a single pass. Missing columns are read as null."""
        # With a concurrent writer per partition, Spark skips the sort before the write.
        conf = self._spark.conf
        previous_limit = conf.get(_OPEN_FILES_SETTING)
        conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
        try:
            rows.write.parquet(
                self._path, "append", partitionBy=self._by, compression="zstd"
            )
        finally:
            conf.set(_OPEN_FILES_SETTING, previous_limit)

    def read(self, *partitions: str) -> DataFrame:
        """Return the rows written to the given partitions so far."""
        df = self._spark.read.schema(self._schema).parquet(self._path)
        return df.filter(col(self._by).isin(*partitions)).drop(self._by)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables that were written inside the block.

    DataFrames created in the block may depend on those tables, so save or collect results in it.
    """
    scratch_paths: list[str] = []
    token = _scratch_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, scratch_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a job should plan to process in a single task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def compute_num_partitions(rows: DataFrame) -> int:
    """Count ``rows`` and return a partition count that respects :func:`get_rows_per_task`."""
    spark = rows.sparkSession
    return max(
        get_shuffle_partitions(spark),
        math.ceil(rows.count() / get_rows_per_task(spark)),
    )


def is_small_input(rows: DataFrame) -> bool:
    """Check, without running a job, whether the inputs of ``rows`` total a few megabytes at most.

    They must also fit the session's broadcast threshold, so lowering it disables the fast paths.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return input_bytes <= min(
        _SMALL_INPUT_BYTES, _get_broadcast_threshold(rows.sparkSession)
    )


def fits_one_task(rows: DataFrame) -> bool:
    """Check whether ``rows`` can be sorted in a single task, running a count if necessary."""
    return is_small_input(rows) or rows.count() <= get_rows_per_task(rows.sparkSession)


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan ``rows`` to check whether their estimated size is within the broadcast threshold."""
    return (
        _get_broadcast_threshold(rows.sparkSession) >= 0
        and rows.agg(fits_broadcast_expr(rows)).first()[0]
    )


def fits_broadcast_expr(rows: DataFrame) -> Column:
    """Return :func:`fits_broadcast` as an expression to compute alongside other aggregates."""
    row_bytes = sum(
        _estimate_bytes(rows[field.name], field.dataType) for field in rows.schema
    )
    return zeroifnull(F.sum(row_bytes)) <= _get_broadcast_threshold(rows.sparkSession)


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input by ``keys`` so that it is not processed on a single core.

    A larger input already has multiple splits and is returned unchanged, without a shuffle.
    """
    if not is_small_input(rows):
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(min(parallelism, _MAX_TASKS_FOR_SMALL_INPUT), *keys)


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    """Conservatively estimate the in-memory size of a value. Map types are not supported."""
    overhead = lit(_BYTES_PER_FIELD).cast("long")
    if isinstance(dtype, StringType | BinaryType):
        return overhead + zeroifnull(octet_length(value))
    if isinstance(dtype, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in dtype),
            overhead,
        )
    if isinstance(dtype, ArrayType):
        element_sizes = transform(
            value, lambda x: _estimate_bytes(x, dtype.elementType)
        )
        total_bytes = aggregate(element_sizes, overhead, lambda acc, x: acc + x)
        return coalesce(total_bytes, overhead)
    return overhead


def _get_broadcast_threshold(spark: SparkSession) -> int:
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
