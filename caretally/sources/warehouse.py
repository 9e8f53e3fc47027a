"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new one, so a job that fails midway loses
the data. Here each write goes to a new Parquet folder and is then committed by a numbered manifest
listing the table's folders. Nothing is ever deleted or modified in place::

    <table>/data/<write id>/[part=<value>/]*.parquet
    <table>/versions/<number>.json

A table supports one writer at a time and any number of concurrent readers.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from caretally.cluster import new_scratch_dir
from caretally.operators.frames import empty_frame
from caretally.sources.folders import Folder

MOST_FOLDERS = 32

_PARTITION_COLUMN = "part"
_BUCKET_COLUMN = "_stretch"
_DEFAULT_PARTITION = "all"

# Maps each partition to its data folders.
_PartitionFolders = dict[str, list[str]]


@dataclass(frozen=True)
class _TableVersion:
    schema: dict
    folders: _PartitionFolders
    notes: dict


class Table:
    """A versioned table, optionally partitioned by a non-null date or numeric expression.

    Every write can attach ``notes``: metadata that is committed atomically with the rows and
    persists until a later write overwrites it. Streaming jobs use it to track their progress.

    Columns prefixed with an underscore are internal and hidden from readers. Files are sorted by
    ``sorted_by``, so that filters on those columns can skip most of each file.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition: Column | None = None,
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location
        self._partition = (
            None
            if partition is None
            else partition.cast("string").alias(_PARTITION_COLUMN)
        )
        self._sorted_by = sorted_by
        self._versions = Folder(spark, f"{location}/versions")
        stems = [name.removesuffix(".json") for name in self._versions.names()]
        self._last_seen = max(
            (int(stem) for stem in stems if stem.isdigit()), default=0
        )

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        while self._versions.has(f"{self._last_seen + 1}.json"):
            self._last_seen += 1
        return self._last_seen

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() > 0

    def notes(self) -> dict:
        """Return the metadata accumulated across commits."""
        return self._load().notes if self.exists() else {}

    def partitions(self, version: int | None = None) -> list[str]:
        """List the partitions that contain data."""
        return sorted(self._load(version).folders)

    def changed_since(self, version: int) -> list[str]:
        """List the partitions added, changed or dropped after ``version``. Version 0 is empty."""
        previous = self._load(version).folders if version else {}
        current = self._load().folders
        return sorted(
            part
            for part in previous | current
            if previous.get(part) != current.get(part)
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """List the partitions that ``rows`` map to."""
        if self._partition is None:
            return [] if rows.isEmpty() else [_DEFAULT_PARTITION]
        return sorted(
            row[_PARTITION_COLUMN]
            for row in rows.select(self._partition).distinct().collect()
        )

    def paths(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> list[str]:
        """Return the Parquet folder paths for the given partitions (default: all)."""
        return [
            self._path(folder)
            for partition, folders in self._load(version).folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        return drop_internal_columns(self.read_stored(partitions, version))

    def read_stored(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the rows as stored, including internal columns."""
        return self._scan(self.paths(partitions, version), version)

    def create(self, schema: StructType) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.clear(schema)
        return self

    def clear(self, schema: StructType, **notes: object) -> None:
        """Truncate the table by committing an empty version."""
        self._commit(schema, {}, notes)

    def annotate(self, **notes: object) -> None:
        """Make a metadata-only commit of ``notes``, unless they are already set."""
        if self.notes() | notes != self.notes():
            self._extend(StructType.fromJson(self._load().schema), {}, (), notes)

    def replace(
        self,
        rows: DataFrame,
        *,
        rebalance: bool = True,
        stretch: Column | None = None,
        **notes: object,
    ) -> None:
        """Overwrite the table with ``rows``.

        With ``rebalance=False`` there is no shuffle, and each task writes a file per partition.

        Rebalancing cannot split one input task's share of a partition, which for sorted input is
        the whole partition. ``stretch`` adds a bucket expression to the rebalance key, so that
        those rows can still be spread across tasks.
        """
        self._commit(rows.schema, self._write(rows, rebalance, stretch), notes)

    def replace_partitions(
        self, rows: DataFrame, emptied: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions in ``rows``, and drop those in ``emptied`` that get no rows."""
        written = self._write(rows)
        existing = self._load().folders if self.exists() else {}
        replaced = {
            folder for part in {*written, *emptied} for folder in existing.get(part, [])
        }
        self._extend(rows.schema, written, replaced, {})

    def add(self, rows: DataFrame, **notes: object) -> None:
        """Append ``rows``, compacting the smallest folders of any partition that has too many."""
        to_compact = [
            folder
            for folders in self._load().folders.values()
            if len(folders) >= MOST_FOLDERS
            for folder in sorted(folders, key=self._size)[: len(folders) * 3 // 4]
        ]
        output_df = (
            rows.unionByName(self._scan([*map(self._path, to_compact)]))
            if to_compact
            else rows
        )
        self._extend(rows.schema, self._write(output_df), set(to_compact), notes)

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List the data folders not referenced by the latest versions, for a retention job.

        The folder of an in-progress write is also listed, so only call this between writes.
        """
        latest_version = self.version()
        referenced = {
            folder
            for version in range(
                max(latest_version - keep_versions, 0) + 1, latest_version + 1
            )
            for folders in self._load(version).folders.values()
            for folder in folders
        }
        unused = []
        for write_id in Folder(self.spark, f"{self.location}/data").names():
            folders = list(self._partition_folders(write_id).values()) or [write_id]
            unused += (
                [write_id]
                if referenced.isdisjoint(folders)
                else sorted(set(folders) - referenced)
            )
        return [*map(self._path, unused)]

    def _path(self, folder: str) -> str:
        return f"{self.location}/data/{folder}"

    def _size(self, folder: str) -> int:
        return Folder(self.spark, self._path(folder)).size()

    def _scan(self, paths: list[str], version: int | None = None) -> DataFrame:
        schema = StructType.fromJson(self._load(version).schema)
        if not paths:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self, rows: DataFrame, rebalance: bool = True, stretch: Column | None = None
    ) -> _PartitionFolders:
        write_id = uuid.uuid4().hex
        partition_cols = [] if self._partition is None else [_PARTITION_COLUMN]
        if partition_cols:
            bucket_cols = {} if stretch is None else {_BUCKET_COLUMN: stretch}
            rows = rows.select("*", self._partition).withColumns(bucket_cols)
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            rows = (
                rows.hint("rebalance", _PARTITION_COLUMN, *bucket_cols)
                if rebalance
                else rows
            )
        if self._sorted_by:
            rows = rows.sortWithinPartitions(*partition_cols, *self._sorted_by)
        if stretch is not None:
            rows = rows.drop(_BUCKET_COLUMN)
        rows.write.parquet(
            self._path(write_id), partitionBy=partition_cols or None, compression="zstd"
        )
        if not partition_cols:
            return {_DEFAULT_PARTITION: [write_id]}
        return {
            part: [folder] for part, folder in self._partition_folders(write_id).items()
        }

    def _partition_folders(self, write_id: str) -> dict[str, str]:
        prefix = f"{_PARTITION_COLUMN}="
        names = Folder(self.spark, self._path(write_id)).names()
        return {
            n.removeprefix(prefix): f"{write_id}/{n}"
            for n in names
            if n.startswith(prefix)
        }

    def _load(self, version: int | None = None) -> _TableVersion:
        if not self.exists():
            raise FileNotFoundError(f"No table has been stored at {self.location}")
        return _TableVersion(
            **json.loads(self._versions.read_text(f"{version or self.version()}.json"))
        )

    def _extend(
        self,
        schema: StructType,
        written: _PartitionFolders,
        dropped: Collection[str],
        notes: dict,
    ) -> None:
        existing = self._load().folders if self.exists() else {}
        folders = {
            part: [folder for folder in existing.get(part, []) if folder not in dropped]
            + written.get(part, [])
            for part in existing | written
        }
        self._commit(
            schema, {part: paths for part, paths in folders.items() if paths}, notes
        )

    def _commit(
        self, schema: StructType, folders: _PartitionFolders, notes: dict
    ) -> None:
        manifest = _TableVersion(schema.jsonValue(), folders, self.notes() | notes)
        self._versions.create_text(
            f"{self.version() + 1}.json", json.dumps(asdict(manifest))
        )


class Warehouse:
    """A directory of tables. ``location`` defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = str(location or new_scratch_dir(spark)).rstrip("/")

    def table(
        self, name: str, partition: Column | None = None, sorted_by: Sequence[str] = ()
    ) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, f"{self.location}/{name}", partition, sorted_by)

    def tables(self) -> Iterator[Table]:
        """Recursively yield every existing table in the warehouse."""
        for name in Folder(self.spark, self.location).subfolders():
            if (table := self.table(name)).exists():
                yield table
            else:
                yield from self.area(name).tables()

    def area(self, name: str) -> "Warehouse":
        """Return a nested warehouse that namespaces a job's tables."""
        return Warehouse(self.spark, f"{self.location}/{name}")


def drop_internal_columns(rows: DataFrame) -> DataFrame:
    """Drop the columns whose names begin with an underscore."""
    internal_cols = [column for column in rows.columns if column.startswith("_")]
    return rows.drop(*internal_cols) if internal_cols else rows
