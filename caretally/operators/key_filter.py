"""Bloom filters for pre-filtering rows by key to reduce shuffle volume."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

# A digest selects one of 2^20 64-bit words, and three bits within that word.
_WORD_BITS = 20
_BIT_INDEX_BITS = 6
_NUM_HASHES = 3


def key_digest(*keys: Column | str) -> Column:
    """Hash a key to the number of bits a :class:`KeyFilter` uses. The result is never null."""
    return shiftrightunsigned(
        xxhash64(*keys), 64 - _WORD_BITS - _NUM_HASHES * _BIT_INDEX_BITS
    )


class KeyFilter:
    """A Bloom filter of the :func:`key_digest` values in ``digest``, held as a broadcast table.

    The table has two numeric columns and at most about a million rows. There are no false
    negatives; the false positive rate is about 1% at five million keys and 20% at twenty million.
    Rows that match the filter still need an exact check, and all other rows can skip it.
    """

    def __init__(self, rows: DataFrame, digest: Column):
        self._words = rows.groupBy(bloom_word_index(digest).alias("_word")).agg(
            bit_or(bloom_bit_mask(digest)).alias("_bits")
        )

    def split(
        self, rows: DataFrame, keys: list[str], also: Column | bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those that match the filter or satisfy ``also``, and the rest.

        Key types must match those used to build the digests, and ``also`` must never be null.
        """
        flagged = self.mark(rows, keys, "_found")
        is_match = col("_found") | also
        return flagged.filter(is_match).select(rows.columns), flagged.filter(
            ~is_match
        ).select(rows.columns)

    def mark(self, rows: DataFrame, keys: list[str], flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` indicating whether the filter might contain the row's key."""
        digest = key_digest(*keys)
        hashed = rows.withColumns(
            {"_word": bloom_word_index(digest), "_mask": bloom_bit_mask(digest)}
        )
        joined = hashed.join(broadcast(self._words), "_word", "left")
        might_contain = zeroifnull("_bits").bitwiseAND(col("_mask")) == col("_mask")
        return joined.select(*rows.columns, might_contain.alias(flag_col))


def find_duplicate_digests(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return each :func:`key_digest` that occurs more than once, in the column ``digest``."""
    digest_counts = rows.groupBy(key_digest(*keys).alias("digest")).count()
    return digest_counts.filter(col("count") > 1).select("digest")


def flag_possible_duplicates(
    rows: DataFrame, keys: list[str], flag_col: str, candidates: DataFrame | None = None
) -> DataFrame:
    """Flag possible duplicates in ``flag_col``. False guarantees that the row's key is unique.

    ``rows`` is scanned twice, and only key digests are shuffled. If ``candidates`` is given, the
    first pass scans only that subset, which must contain every row with a duplicate key.
    """
    duplicate_digests = find_duplicate_digests(
        rows if candidates is None else candidates, keys
    )
    return KeyFilter(duplicate_digests, col("digest")).mark(rows, keys, flag_col)


def split_by_possible_match(
    rows: DataFrame, other: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches with ``other`` and definite non-matches."""
    cast_keys = [col(key).try_cast(rows.schema[key].dataType) for key in keys]
    return KeyFilter(other, key_digest(*cast_keys)).split(rows, keys)


def bloom_word_index(digest: Column) -> Column:
    """Return the index of the Bloom filter word that a digest maps to."""
    return shiftright(digest, _NUM_HASHES * _BIT_INDEX_BITS)


def bloom_bit_mask(digest: Column) -> Column:
    """Return the mask of bits that a digest sets in its word."""
    offsets = [
        shiftright(digest, n * _BIT_INDEX_BITS) % 2**_BIT_INDEX_BITS
        for n in range(_NUM_HASHES)
    ]
    one = lit(1).cast("long")
    bits = [call_function("shiftleft", one, offset.cast("int")) for offset in offsets]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
