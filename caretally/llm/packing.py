"""Pack documents into full training sequences with balanced compute cost.

With attention masked between documents, a piece of n tokens costs ``linear * n + quadratic * n^2``.
Documents are hash-partitioned into pools of equal size. Within a pool they are assigned, longest
first, to the lowest-cost sequence with enough remaining capacity.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    repeat,
    struct,
    unhex,
    when,
)

from caretally.llm.corpus import id_and_text
from caretally.llm.tasks import Columns, map_partitions, slice_by_bytes, rows_to_columns
from caretally.llm.tokenizer import load_tokenizer, broadcast_tokenizer

_ENCODING_BYTES = 2 * 1024**2
_CHUNKS_SCHEMA = (
    "pool long, doc_id long, start long, length long, doc_tokens long, ids binary"
)
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " cost double, ids binary"
)


class AttentionCost(NamedTuple):
    """Training cost of a piece, in units of one token's pass through the dense layers.

    A transformer of width d spends about 24 d^2 operations per token on those layers and 4 d on
    each pair of tokens. The default is that ratio for a width of 1,024.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 1024)

    def __call__(self, num_tokens: int | np.ndarray) -> float | np.ndarray:
        return self.linear * num_tokens + self.quadratic * num_tokens * num_tokens


class Placement(NamedTuple):
    """Assignment of ``length`` tokens of an item, starting at ``skip``, to a sequence offset."""

    sequence: int
    offset: int
    item: int
    skip: int
    length: int


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    end_id: int = 1,
    cost: AttentionCost = AttentionCost(),
    pool_bytes: int = 4 * 1024**2,
) -> DataFrame:
    """Tokenize documents and place every token in exactly one sequence of at most ``capacity``.

    The result has a row per piece: ``doc_id, start, length, doc_tokens, sequence_id, offset, cost``
    and ``ids``, the tokens as little-endian unsigned 32-bit integers. Every document ends in
    ``end_id``, so null or empty text yields only that token. Duplicate rows and null ids are packed
    like any other row. Sequence ids are unique but not consecutive.

    A document is split only if it exceeds the capacity or no sequence has room for it. Each pool
    holds about ``pool_bytes`` of text and needs less than one sequence's worth of padding. Unless
    there are duplicate rows, the result is independent of input order and partitioning.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1.")
    texts = documents.select(*id_and_text())
    max_tokens = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    tokenize = partial(
        _tokenize,
        tokenizer=broadcast_tokenizer(documents.sparkSession, tokenizer_path),
        capacity=capacity,
        end_id=end_id,
        pools=math.ceil(max_tokens / pool_bytes),
    )

    def pack(chunks: pa.Table) -> pa.Table:
        return _pack_pool(chunks, capacity, cost)

    return (
        map_partitions(texts, tokenize, _CHUNKS_SCHEMA)
        .groupBy("pool")
        .applyInArrow(pack, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training rows of ``sequence_id, tokens, cost, piece_lengths, ids``.

    ``ids`` is padded to ``capacity``, unless the number of ``tokens`` is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        F.sum("cost").alias("cost"),
        array_sort(collect_list(struct("offset", "length", "ids"))).alias("pieces"),
    )
    pad_length = when(bit_count("tokens") == 1, 0).otherwise(capacity - col("tokens"))
    padding = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        "tokens",
        "cost",
        col("pieces.length").alias("piece_lengths"),
        concat(token_ids, padding).alias("ids"),
    )


def pack_balanced(
    lengths: list[int], capacity: int, cost: AttentionCost
) -> list[Placement]:
    """Pack items of at most ``capacity`` tokens into the minimum number of sequences.

    The longest pending item goes to the lowest-cost sequence with room for it. If there is none,
    it is split to fill the largest gap and the remainder is requeued. Ties go to the lower index.
    """
    pending = [(-length, item, 0) for item, length in enumerate(lengths)]
    heapq.heapify(pending)
    # ``available`` is a min-heap of sequences by cost. Sequences too full for the current item move
    # to ``deferred``, a min-heap by tokens used, until the pending items are short enough to fit.
    available = [
        (0.0, sequence, 0) for sequence in range(math.ceil(sum(lengths) / capacity))
    ]
    deferred: list[tuple[int, float, int]] = []
    placements = []
    while pending:
        neg_length, item, skip = heapq.heappop(pending)
        length = -neg_length
        while deferred and deferred[0][0] + length <= capacity:
            used, total_cost, sequence = heapq.heappop(deferred)
            heapq.heappush(available, (total_cost, sequence, used))
        while available and available[0][2] + length > capacity:
            total_cost, sequence, used = heapq.heappop(available)
            heapq.heappush(deferred, (used, total_cost, sequence))
        if available:
            total_cost, sequence, used = heapq.heappop(available)
        else:
            used, total_cost, sequence = heapq.heappop(deferred)
            free_capacity = capacity - used
            heapq.heappush(
                pending, (free_capacity - length, item, skip + free_capacity)
            )
            length = free_capacity
        placements.append(Placement(sequence, used, item, skip, length))
        heapq.heappush(available, (total_cost + cost(length), sequence, used + length))
    return placements


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    capacity: int,
    end_id: int,
    pools: int,
) -> Iterator[Columns]:
    """Tokenize documents, split them into chunks that fit a sequence, and assign each a pool."""
    bpe = load_tokenizer(tokenizer.value)
    end_token = np.array(
        [end_id], np.promote_types(bpe.id_type, np.min_scalar_type(end_id))
    )
    partition_id = TaskContext.get().partitionId()
    seen_counts = Counter()
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _ENCODING_BYTES):
            rows, chunks = batch[row_slice], []
            for doc_id, ids in zip(
                rows["doc_id"].to_pylist(), bpe.encode(rows["text"])
            ):
                ids = np.concatenate([ids, end_token])
                doc_key = doc_id, xxhash.xxh3_64_intdigest(ids)
                # Salt duplicate rows to spread them across pools and avoid skew.
                salt = seen_counts[doc_key] and (partition_id, seen_counts[doc_key])
                seen_counts[doc_key] += 1
                for start in range(0, len(ids), capacity):
                    pool = (
                        xxhash.xxh3_64_intdigest(repr((doc_key, start, salt)).encode())
                        % pools
                    )
                    chunk = ids[start : start + capacity]
                    chunks.append(
                        (pool, doc_id, start, len(chunk), len(ids), chunk.tobytes())
                    )
            yield rows_to_columns(chunks, 6)


def _pack_pool(chunks: pa.Table, capacity: int, cost: AttentionCost) -> pa.Table:
    chunks = chunks.sort_by(
        [(c, "ascending") for c in ("doc_id", "start", "doc_tokens", "ids")]
    )
    lengths = chunks["length"].to_pylist()
    # Token ids are shuffled in the narrowest integer type that fits the vocabulary.
    ids = [
        np.frombuffer(raw, f"<u{len(raw) // length}")
        for raw, length in zip(chunks["ids"].to_pylist(), lengths)
    ]
    placements = sorted(pack_balanced(lengths, capacity, cost))
    pieces = [
        ids[p.item][p.skip : p.skip + p.length].astype("<u4").tobytes()
        for p in placements
    ]
    sequence, offset, item, skip, length = np.array(placements, np.int64).T
    return pa.table(
        {
            "doc_id": chunks["doc_id"].take(item),
            "start": chunks["start"].to_numpy()[item] + skip,
            "length": length,
            "doc_tokens": chunks["doc_tokens"].take(item),
            "sequence_id": chunks["pool"][0].as_py() << 32 | sequence,
            "offset": offset,
            "cost": cost(length.astype(float)),
            "ids": pa.array(pieces, pa.binary()),
        }
    )
