"""Incremental table updates whose cost scales with the size of the change.

Updates are idempotent.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    concat,
    desc,
    lead,
    left,
    lit,
    row_number,
    shiftright,
    when,
)
from pyspark.sql.types import StringType, StructType

from caretally.cluster import checkpoint, fits_broadcast, is_small_input
from caretally.operators.dedup import deduplicate
from caretally.operators.key_filter import split_by_possible_match
from caretally.sources.folders import Folder
from caretally.sources.warehouse import Table, Warehouse, drop_internal_columns

# Compact a partition once its corrections reach this fraction of its base size and are large
# enough to justify a separate job.
COMPACTION_THRESHOLD = 0.25
LEAST_CORRECTED_BYTES = 1024**2

MAX_KEY_RANGES = 64

_CORRECTIONS_SUFFIX = ".corrections"
_MAX_PREFIX_LENGTH = 24


class KeyedTable(Table):
    """A merge-on-read table with one current row per non-null key.

    The key must determine the partition. Updates are appended to a corrections partition, which
    is merged with the base partition on read until it grows large enough to trigger compaction.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: list[str],
        partition: Column | None = None,
    ):
        self.keys = keys
        self._home = lit("all") if partition is None else partition.cast("string")
        partition_expr = concat(
            self._home, when(col("_corrects"), _CORRECTIONS_SUFFIX).otherwise("")
        )
        super().__init__(
            warehouse.spark, f"{warehouse.location}/{name}", partition_expr, keys[:1]
        )

    def create(self, schema: StructType) -> "KeyedTable":
        internal_fields = StructType.fromDDL("_corrects boolean, _since int")
        return super().create(StructType([*schema, *internal_fields]))

    def replace(self, rows: DataFrame, **options: object) -> None:
        versioned_df = rows.withColumns(
            {"_corrects": lit(False), "_since": lit(self.version() + 1)}
        )
        super().replace(versioned_df, **options, replaced_in=self.version() + 1)

    def changed_since(self, version: int) -> list[str]:
        return sorted(
            {
                part.removesuffix(_CORRECTIONS_SUFFIX)
                for part in super().changed_since(version)
            }
        )

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        return drop_internal_columns(self._current(partitions, version))

    def settled_and_corrections(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> tuple[list[str], list[str]]:
        """Return the base and corrections partition names for ``partitions`` (default: all)."""
        selected = [
            part
            for part in self.partitions(version)
            if partitions is None
            or part.removesuffix(_CORRECTIONS_SUFFIX) in partitions
        ]
        correction_parts = [
            part for part in selected if part.endswith(_CORRECTIONS_SUFFIX)
        ]
        return sorted({*selected} - {*correction_parts}), correction_parts

    def matching(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows whose keys appear in ``keys_df``, which is evaluated several times.

        The scan is pruned by partition and key range. If the keys are too large to broadcast,
        stored rows are prefiltered so that only possible matches are shuffled.
        """
        keys_df, stored_df = keys_df.select(*self.keys), self.read_stored([], version)
        if self.partitions(version):
            key_parts = [
                part for (part,) in keys_df.select(self._home).distinct().collect()
            ]
            base_parts, correction_parts = self.settled_and_corrections(
                key_parts, version
            )
            stored_df = self.read_stored(base_parts + correction_parts, version)
        if not is_small_input(stored_df):
            stored_df = filter_by_key_ranges(stored_df, keys_df, self.keys[0])
            if fits_broadcast(keys_df):
                keys_df = broadcast(keys_df)
            else:
                stored_df, _ = split_by_possible_match(stored_df, keys_df, self.keys)
        return drop_internal_columns(
            self._newest(stored_df.join(keys_df, self.keys, "left_semi"))
        )

    def written_between(self, start: int, end: int | None = None) -> DataFrame:
        """Return the rows of version ``end`` that were written after version ``start``."""
        parts = super().changed_since(start) if end in (None, self.version()) else None
        written_df = self.read_stored(parts, end).filter(col("_since") > start)
        return drop_internal_columns(self._newest(written_df))

    def changes(self, start: int, end: int | None = None) -> DataFrame:
        """Return the changes between two versions: ``sign`` is 1 if added, -1 if replaced."""
        added_df = checkpoint(self.written_between(start, end))
        replaced_df = self.matching(added_df, start).withColumn("sign", lit(-1))
        return added_df.withColumn("sign", lit(1)).unionByName(replaced_df)

    def unchanged_since(self, version: int) -> DataFrame:
        """Return the current rows that have not changed since ``version``."""
        return drop_internal_columns(
            self._current(None, None).filter(col("_since") <= version)
        )

    def upsert(
        self,
        incoming_df: DataFrame,
        order_by: list[Column],
        keep_matched: bool = False,
        **notes: object,
    ) -> DataFrame:
        """Upsert rows, keeping the stored or incoming row ranked first by ``order_by`` per key.

        The result is the same regardless of how the input is batched, ordered or replayed.

        Return the previously stored rows for the incoming keys. Set ``keep_matched`` if they will
        be read, to checkpoint them and avoid a second table scan.
        """
        incoming_df = checkpoint(deduplicate(incoming_df, self.keys, order_by))
        matched_df = self.matching(incoming_df)
        if keep_matched:
            matched_df = checkpoint(matched_df)
        upserts_df = _select_upserts(matched_df, incoming_df, self.keys, order_by)
        self.put(checkpoint(upserts_df), **notes)
        return matched_df

    def put(self, rows: DataFrame, **notes: object) -> None:
        """Write rows with unique keys. Their ``_corrects`` column must flag existing keys."""
        if rows.isEmpty():
            self.annotate(**notes)
            return
        prev_version = self.version()
        columns = self.read_stored([]).columns
        self.add(
            rows.withColumn("_since", lit(prev_version + 1)).select(*columns), **notes
        )
        correction_parts = [
            part
            for part in super().changed_since(prev_version)
            if part.endswith(_CORRECTIONS_SUFFIX)
        ]
        if to_compact := [part for part in correction_parts if self._is_due(part)]:
            current_df = self._current(
                [part.removesuffix(_CORRECTIONS_SUFFIX) for part in to_compact], None
            )
            self.replace_partitions(
                current_df.withColumn("_corrects", lit(False)), emptied=to_compact
            )

    def _is_due(self, correction_part: str) -> bool:
        def get_size(part: str) -> int:
            return sum(Folder(self.spark, path).size() for path in self.paths([part]))

        correction_bytes = get_size(correction_part)
        return (
            correction_bytes >= LEAST_CORRECTED_BYTES
            and correction_bytes
            >= COMPACTION_THRESHOLD
            * get_size(correction_part.removesuffix(_CORRECTIONS_SUFFIX))
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        return deduplicate(rows, self.keys, [desc("_since")])

    def _current(
        self, partitions: Collection[str] | None, version: int | None
    ) -> DataFrame:
        base_parts, correction_parts = self.settled_and_corrections(partitions, version)
        updated_parts = {
            part.removesuffix(_CORRECTIONS_SUFFIX) for part in correction_parts
        }
        rows = self.read_stored({*base_parts} - updated_parts, version)
        if not correction_parts:
            return rows
        corrections_df = self.read_stored(correction_parts, version)
        base_df = self.read_stored(updated_parts, version)
        if not is_small_input(corrections_df):
            base_df, unmatched_df = split_by_possible_match(
                base_df, corrections_df, self.keys
            )
            rows = rows.unionByName(unmatched_df)
        unchanged_df = base_df.join(
            corrections_df.select(*self.keys), self.keys, "left_anti"
        )
        return rows.unionByName(unchanged_df).unionByName(self._newest(corrections_df))


def filter_by_key_ranges(
    stored_df: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Filter ``stored_df`` to a few ranges of a string or integer ``key`` that cover ``keys_df``.

    The predicate is pushed down to the scan, which skips data between the ranges in sorted files.
    """
    if is_small_input(stored_df):
        return stored_df
    if isinstance(keys_df.schema[key].dataType, StringType):
        bucket_exprs = [
            left(key, lit(length)) for length in range(_MAX_PREFIX_LENGTH + 1)
        ]
    else:
        bucket_exprs = [
            shiftright(col(key).cast("long"), bits) for bits in range(63, -1, -3)
        ]
    counts = keys_df.agg(*map(approx_count_distinct, bucket_exprs)).first()
    finest_expr = [
        expr for expr, count in zip(bucket_exprs, counts) if count <= MAX_KEY_RANGES
    ][-1]
    ranges = keys_df.groupBy(finest_expr).agg(F.min(key), F.max(key)).collect()

    def build_predicate(ranges: list[tuple]) -> Column:
        """Nest the range checks as a binary tree to reduce comparisons per row."""
        in_bounds = col(key).between(ranges[0][0], ranges[-1][1])
        mid = len(ranges) // 2
        return (
            in_bounds & (build_predicate(ranges[:mid]) | build_predicate(ranges[mid:]))
            if mid
            else in_bounds
        )

    return (
        stored_df.filter(build_predicate(sorted(row[1:] for row in ranges)))
        if ranges
        else stored_df.limit(0)
    )


def append_new(table: Table, incoming_df: DataFrame, key: str) -> None:
    """Append the rows whose key is not yet in the table. Skip the write if there are none.

    ``incoming_df`` must have one row per key and is evaluated twice. A key must always map to the
    same partition, because only the partitions with incoming rows are searched.
    """
    affected_parts = table.create(incoming_df.schema).partitions_of(incoming_df)
    if set(affected_parts) & set(table.partitions()):
        new_df = incoming_df.join(
            table.read(affected_parts).select(key), key, "left_anti"
        )
        incoming_df = checkpoint(new_df.select(*incoming_df.columns))
        affected_parts = table.partitions_of(incoming_df)
    if affected_parts:
        table.add(incoming_df)


def refresh_summary(
    summary: Table,
    detail: Table,
    partition_col: str,
    summarize: Callable[[DataFrame], DataFrame],
    finalize: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Re-aggregate the partitions of ``detail`` that changed since ``summary`` was written.

    ``partition_col`` holds each summary row's source partition. ``finalize`` receives the whole
    summary, so it can add cross-partition columns such as running totals.
    """
    summarized_version = summary.notes().get("detail_version", 0)
    stale_parts = detail.changed_since(summarized_version)
    rows = summarize(detail.read(stale_parts))
    if summarized_version:
        if not stale_parts:
            return
        unaffected_df = summary.read().filter(
            ~col(partition_col).cast("string").isin(stale_parts)
        )
        rows = rows.unionByName(unaffected_df.select(*rows.columns))
    summary.replace(finalize(rows), detail_version=detail.version())


def _select_upserts(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    keys: list[str],
    order_by: list[Column],
) -> DataFrame:
    """Return incoming rows that are new or outrank the stored row; ``_corrects`` flags updates.

    Each side has one row per key, so each window holds at most two rows. Ranking uses only the keys
    and the ``order_by`` columns, which lets Spark prune the stored table's other columns.
    """
    candidates_df = stored_df.withColumn("_stored", lit(True)).unionByName(
        incoming_df.withColumn("_stored", lit(False))
    )
    window = Window.partitionBy(*keys).orderBy(*order_by, desc("_stored"))
    ranked_df = candidates_df.select(
        *keys,
        ((row_number().over(window) == 1) & ~col("_stored")).alias("_wins"),
        lead("_stored", default=False).over(window).alias("_corrects"),
    )
    return incoming_df.join(ranked_df.filter("_wins").drop("_wins"), keys)
