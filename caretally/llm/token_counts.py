"""Count tokens using a vocabulary of pre-tokens, without encoding whole documents.

The first pass finds the distinct pre-tokens in the corpus and counts the subword pieces of each
once. The second pass joins each document's pre-token frequencies to those counts. The most frequent
pre-tokens are the hot keys of that join and account for most of its rows, so they are broadcast and
summed map-side. Only the remaining pre-tokens are shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from caretally.cluster import write_scratch_table
from caretally.llm.corpus import id_and_text
from caretally.llm.tasks import Columns, to_list_array, map_partitions, map_slices
from caretally.llm.tokenizer import load_tokenizer, broadcast_tokenizer
from caretally.operators.joins import LookupTable

_MAX_BROADCAST_PRE_TOKEN_BYTES = 64
_COUNTING_BYTES = 8 * 1024**2
_JOINING_BYTES = 4 * 1024**2


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    broadcast_pre_tokens: int = 250_000,
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for every row, including duplicates and null ids.

    Counts match the ``tokenizers`` library on the full text, without added special tokens. Null
    text is treated as empty and has no tokens. At most ``broadcast_pre_tokens`` pre-tokens of up to
    64 bytes are broadcast; this limit does not affect the result.
    """
    spark = documents.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    texts = documents.select(*id_and_text())
    vocabulary = write_scratch_table(_build_vocabulary(texts, tokenizer))
    frequent, rare = _split_by_frequency(vocabulary, broadcast_pre_tokens)

    count_frequent = partial(
        _count_frequent_tokens,
        tokenizer=tokenizer,
        frequent=spark.sparkContext.broadcast(frequent),
    )
    schema = (
        "doc_id long, n_bytes long, frequent_tokens long,"
        " rare array<struct<pre_token: string, frequency: long>>"
    )
    partial_counts = map_slices(
        texts, count_frequent, schema, slice_bytes=_JOINING_BYTES
    )
    partial_counts = write_scratch_table(
        partial_counts.withColumn("row", monotonically_increasing_id())
    )
    rare_counts = (
        LookupTable(rare, ["pre_token"], row_count="occurrences", stored=True)
        .join(partial_counts.select("row", inline("rare")), "inner")
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("pieces")).alias("rare_tokens"))
    )
    n_tokens = col("frequent_tokens") + coalesce("rare_tokens", lit(0))
    joined = partial_counts.join(rare_counts, "row", "left")
    return joined.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"))


def _build_vocabulary(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return each distinct pre-token with its ``occurrences`` and its number of ``pieces``."""

    def count_occurrences(batch: pa.RecordBatch) -> Columns:
        pre_tokens = load_tokenizer(tokenizer.value).pre_tokens(batch["text"])
        return pc.value_counts(pre_tokens.values).flatten()

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            pieces = load_tokenizer(tokenizer.value).pieces(batch["pre_token"])
            yield *batch.columns, pieces.value_lengths()

    schema = "pre_token string, occurrences long"
    partial_counts = map_slices(
        texts.select("text"), count_occurrences, schema, slice_bytes=_COUNTING_BYTES
    )
    total_counts = partial_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return map_partitions(total_counts, count_pieces, f"{schema}, pieces int")


def _split_by_frequency(
    vocabulary: DataFrame, limit: int
) -> tuple[pa.Table, DataFrame]:
    """Collect up to ``limit`` of the most frequent short pre-tokens; leave the rest distributed."""
    is_short = octet_length("pre_token") <= _MAX_BROADCAST_PRE_TOKEN_BYTES
    # n total occurrences give at most sqrt(2 n) distinct counts, so the histogram is small.
    histogram = vocabulary.filter(is_short).groupBy("occurrences").count()
    top_bins = histogram.orderBy(desc("occurrences")).limit(limit + 1).toArrow()
    excluded_frequencies = top_bins["occurrences"].to_numpy()[
        np.cumsum(top_bins["count"].to_numpy()) > limit
    ]
    is_frequent = is_short & (
        col("occurrences") > int(excluded_frequencies.max(initial=0))
    )
    frequent = vocabulary.filter(is_frequent).select("pre_token", "pieces").toArrow()
    return frequent.combine_chunks(), vocabulary.filter(~is_frequent)


def _count_frequent_tokens(
    batch: pa.RecordBatch, tokenizer: Broadcast, frequent: Broadcast
) -> Columns:
    """Sum the piece counts of each document's frequent pre-tokens, and list its rare pre-tokens."""
    pre_tokens = load_tokenizer(tokenizer.value).pre_tokens(batch["text"])
    encoded = pre_tokens.values.dictionary_encode()
    row_indices = pre_tokens.value_parent_indices().to_numpy().astype(np.int64)
    packed_keys, frequencies = np.unique(
        row_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    row_indices = packed_keys >> 32
    dict_indices = packed_keys & 0xFFFFFFFF

    matches = (
        pc.index_in(frequent.value["pre_token"], encoded.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    piece_counts = np.full(len(encoded.dictionary), -1)
    piece_counts[matches[matches >= 0]] = frequent.value["pieces"].to_numpy()[
        matches >= 0
    ]
    piece_counts = piece_counts[dict_indices]

    frequent_counts = np.bincount(
        row_indices, frequencies * np.maximum(piece_counts, 0), len(batch)
    ).astype(np.int64)
    rare_indices = np.flatnonzero(piece_counts < 0)
    fields = [
        encoded.dictionary.take(dict_indices[rare_indices]),
        frequencies[rare_indices],
    ]
    rare = pa.StructArray.from_arrays(fields, ["pre_token", "frequency"])
    offsets = np.searchsorted(row_indices[rare_indices], np.arange(len(batch) + 1))
    return (
        batch["doc_id"],
        pc.binary_length(batch["text"]),
        frequent_counts,
        to_list_array(rare, offsets),
    )
