"""A size-bounded Bloom filter for dropping non-matching rows before a shuffle."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from caretally.llm.tasks import prepare_executors

MAX_FILTER_BYTES = 32 * 1024**2

_KEYS_PER_CELL = 2
# A key's low bits select a 64-bit cell; the six-bit fields at these offsets select the bits to set.
_BIT_FIELDS = (40, 46, 52, 58)


class BloomFilter:
    """A broadcast Bloom filter for approximate membership tests on 64-bit hashes.

    The filter grows with the set up to ``MAX_FILTER_BYTES``, after which the false positive rate
    rises. There are no false negatives, but matches must always be verified with an exact check.
    """

    def __init__(self, hashes: DataFrame, keys_per_cell: float = _KEYS_PER_CELL):
        """Build the filter from a single column of longs. The input is scanned twice."""
        target_cells = min(
            int(hashes.count() / keys_per_cell), MAX_FILTER_BYTES // 8 - 1
        )
        cells = np.zeros(1 << target_cells.bit_length(), np.int64)
        key = col(hashes.columns[0])
        bit_positions = [
            shiftright(key, offset).bitwiseAND(63).cast("int") for offset in _BIT_FIELDS
        ]
        bit_masks = [
            call_function("shiftleft", lit(1).cast("long"), pos)
            for pos in bit_positions
        ]
        populated_cells = (
            hashes.groupBy(key.bitwiseAND(len(cells) - 1).alias("cell"))
            .agg(bit_or(reduce(lambda a, b: a.bitwiseOR(b), bit_masks)).alias("bits"))
            .toArrow()
        )
        cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
        prepare_executors(hashes.sparkSession)
        self._cells = hashes.sparkSession.sparkContext.broadcast(cells)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        hashes = hashes.view(np.int64)
        cells = self._cells.value
        bits = cells.take(hashes & (len(cells) - 1))
        indices = np.flatnonzero(bits != 0)
        for offset in _BIT_FIELDS:
            indices = indices[
                (bits[indices] >> ((hashes[indices] >> offset) & 63)) & 1 == 1
            ]
        return indices

    def admits(self, hashes: Column) -> Column:
        """Return a boolean column marking hashes that may be in the set. Input must be non-null."""

        def probe(values: pa.Array) -> pa.Array:
            mask = np.zeros(len(values), bool)
            mask[self.may_hold(values.to_numpy())] = True
            return pa.array(mask)

        return arrow_udf(probe, "boolean")(hashes)


def split_by_id(
    documents: DataFrame, doc_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose ``doc_id`` may be in ``doc_ids`` and the rest, without a shuffle."""
    key = xxhash64(col("doc_id").cast("long"))
    is_candidate = BloomFilter(doc_ids.select(key.alias("key"))).admits(key)
    return documents.filter(is_candidate), documents.filter(~is_candidate)
