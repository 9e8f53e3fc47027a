"""Skew-aware exact deduplication that avoids shuffling the rows of very frequent texts.

A Misra-Gries summary finds candidate heavy-hitter digests. Aggregating only those gives their exact
group sizes and the rows to keep, which are broadcast. All remaining groups are then known to be
small and are deduplicated with a regular shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from caretally.cluster import write_scratch_table, get_shuffle_partitions
from caretally.llm.bloom import split_by_id
from caretally.llm.corpus import nest_documents
from caretally.llm.tasks import Columns, map_partitions
from caretally.operators.dedup import deduplicate

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_MIN_COUNTERS = 1024
_COUNTERS_PER_PARTITION = 4


def find_exact_duplicates(
    documents: DataFrame, counters: int | None = None
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, digest`` for every row.

    Texts are compared with ASCII whitespace removed and null treated as empty. ``digest`` is the
    SHA-256 of the normalized text. Exactly one row per group is ``kept``: the one with the longest
    original text, then the lowest id, nulls last. At most one of several identical rows is kept.

    ``counters`` limits the size of the summary and the broadcast, and does not affect the result.
    Groups with more than ``1 / counters`` of the rows are never shuffled; by default, that
    threshold is at most a quarter of a shuffle partition.
    """
    digests = write_scratch_table(nest_documents(documents).select(*_digest_columns()))
    joined = digests.join(
        broadcast(find_heavy_hitters(digests, counters)), "digest", "left"
    )
    window = Window.partitionBy("digest")
    frequent = joined.filter(isnotnull("group_size"))
    rare = joined.filter(isnull("group_size")).select(
        *digests.columns,
        count("*").over(window).alias("group_size"),
        F.min(_dedup_sort_key()).over(window).alias("winner"),
    )
    return frequent.unionByName(rare).select(
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("winner.row")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    documents: DataFrame, counters: int | None = None
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps.

    Unique texts bypass the shuffle, and duplicates of frequent texts are filtered out before it.
    Only the rows of small duplicate groups are shuffled.
    """
    digests = write_scratch_table(nest_documents(documents).select(*_digest_columns()))
    heavy_hitters = broadcast(find_heavy_hitters(digests, counters))
    rare = digests.join(heavy_hitters, "digest", "left_anti").select(
        "doc_id", count("*").over(Window.partitionBy("digest")).alias("group_size")
    )
    frequent = digests.join(heavy_hitters, "digest").select(*rare.columns)
    duplicate_ids = write_scratch_table(
        frequent.union(rare).filter(col("group_size") > 1).select("doc_id")
    )
    candidates, unique = split_by_id(documents, duplicate_ids)

    joined = (
        nest_documents(candidates)
        .select("document", *_digest_columns())
        .join(heavy_hitters, "digest", "left")
    )
    prefiltered = joined.filter(
        isnull("winner") | col("doc_id").eqNullSafe(col("winner.doc_id"))
    )
    order = [desc("length"), asc_nulls_last("doc_id"), col("document.text")]
    return unique.union(
        deduplicate(prefiltered, ["digest"], order).select("document.*")
    )


def find_heavy_hitters(digests: DataFrame, counters: int | None) -> DataFrame:
    """Return the group size and row to keep for digests in over 1 / (counters + 1) of the rows."""
    num_partitions = get_shuffle_partitions(digests.sparkSession)
    counters = counters or max(_MIN_COUNTERS, _COUNTERS_PER_PARTITION * num_partitions)
    summarize = partial(misra_gries, counters=counters)
    summaries = map_partitions(
        digests.select("digest"), summarize, "digest binary, count long"
    )
    # Merge the per-partition summaries by summing their counts and keeping the largest.
    merged = summaries.groupBy("digest").agg(F.sum("count").alias("count"))
    candidates = (
        merged.orderBy(desc("count"), "digest").limit(counters).select("digest")
    )
    exact_counts = (
        digests.join(broadcast(candidates), "digest")
        .groupBy("digest")
        .agg(count("*").alias("group_size"), F.min(_dedup_sort_key()).alias("winner"))
    )
    return write_scratch_table(
        exact_counts.filter(col("group_size") > digests.count() // (counters + 1))
    )


def misra_gries(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[Columns]:
    """Build a Misra-Gries summary of a digest stream with at most ``counters`` entries.

    Counts never overestimate, and underestimate by at most ``n / (counters + 1)`` for ``n`` rows.
    """
    summary = pa.table(
        [pa.array([], pa.binary()), pa.array([], pa.int64())], ["digest", "count"]
    )
    for batch in batches:
        new_rows = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=summary.schema
        )
        grouped = pa.concat_tables([summary, new_rows]).group_by(
            "digest", use_threads=False
        )
        totals = grouped.aggregate([("count", "sum")])
        counts = totals["count_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table([totals["digest"], counts], schema=summary.schema).filter(
            counts > 0
        )
    yield [column.combine_chunks() for column in summary.columns]


def _digest_columns() -> list[Column]:
    text = coalesce(col("document.text"), lit(""))
    return [
        monotonically_increasing_id().alias("row"),
        col("document.doc_id").cast("long").alias("doc_id"),
        length(text).alias("length"),
        unhex(sha2(regexp_replace(text, _WHITESPACE_PATTERN, ""), 256)).alias("digest"),
    ]


def _dedup_sort_key() -> Column:
    """Return a sort key whose minimum identifies the row to keep in a duplicate group."""
    neg_length = (-col("length")).alias("shortness")
    id_is_null = isnull("doc_id").alias("unnamed")
    return struct(neg_length, id_is_null, "doc_id", "row")
