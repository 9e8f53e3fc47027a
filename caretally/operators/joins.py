"""Joins that handle skewed join keys."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from caretally.cluster import (
    fits_broadcast_expr,
    checkpoint,
    is_small_input,
    get_shuffle_partitions,
)

# Size each salt bucket at a quarter of an average partition, as several may hash to the same one.
_SALTS_PER_PARTITION = 4


def salted_join(
    skewed: DataFrame, other: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join on ``keys``, salting hot keys to spread their rows across tasks.

    ``other`` must have a bounded number of rows per key, and ``how`` must be inner or any left join
    type. A key's salt count is proportional to its row count in ``skewed``, so ``other`` is only
    replicated for hot keys. Detecting them takes an extra pass over ``skewed``, unless it is small.
    """
    if is_small_input(skewed):
        return skewed.join(other, keys, how)
    key_counts = skewed.groupBy(xxhash64(*keys).alias("_digest")).count()
    rows_per_salt = key_counts.agg(
        ceil(F.sum("count") / _total_salts(key_counts))
    ).scalar()
    return _join_with_salts(
        skewed, other, keys, how, _find_hot_keys(key_counts, rows_per_salt)
    )


def _join_with_salts(
    skewed: DataFrame, other: DataFrame, keys: list[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    def with_salt_count(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_digest", xxhash64(*keys))
        return hashed.join(broadcast(hot_keys), "_digest", "left")

    # The partition id spreads exact duplicates across salts. Unlike a random number or row
    # position, it is stable across task retries, so a retry cannot drop or duplicate rows.
    salt_seed = F.hash(*skewed.columns).cast("long") + spark_partition_id()
    salt = when(isnull("_salts"), 0).otherwise(pmod(salt_seed, "_salts"))
    exploded_salts = explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))

    left = with_salt_count(skewed).select(*skewed.columns, salt.alias("_salt"))
    right = with_salt_count(other).select(*other.columns, exploded_salts.alias("_salt"))
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def _total_salts(df: DataFrame) -> int:
    return _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)


def _find_hot_keys(key_counts: DataFrame, rows_per_salt: Column | int) -> DataFrame:
    """Return the digest and salt count of each key with more than ``rows_per_salt`` rows.

    The number of keys that can exceed a fixed share of all rows is bounded. The result has at most
    a few two-column rows per shuffle partition regardless of input size, so it can be broadcast.
    """
    num_salts = ceil(col("count") / rows_per_salt)
    return key_counts.select("_digest", num_salts.alias("_salts")).filter(
        col("_salts") > 1
    )


class LookupTable:
    """A lookup table with one row per key, for joining to larger tables.

    Unless all its inputs are small, the lookup is checkpointed and its size is measured. If it fits
    the session's broadcast threshold, it is broadcast to avoid shuffling the larger table.
    Otherwise it uses a :func:`salted_join`. ``row_count`` can name a lookup column that holds each
    key's row count in the larger table, which avoids the extra pass to detect hot keys. Set
    ``stored`` to skip the checkpoint for a table that is already materialized.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: list[str],
        row_count: str | None = None,
        stored: bool = False,
    ):
        self.keys = keys
        self._row_count = row_count
        self.table = table
        self.is_small = is_small_input(table)
        if not self.is_small:
            self.table = table if stored else checkpoint(table)
            rows_per_key = col(row_count) if row_count else lit(0)
            stats = fits_broadcast_expr(self.table), *map(
                zeroifnull, [F.sum(rows_per_key), F.max(rows_per_key)]
            )
            self.is_small, self._all_rows, self._most_rows = self.table.agg(
                *stats
            ).first()

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` (the left side) to the lookup. Null keys never match."""
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)
        if self._row_count is None:
            return salted_join(df, self.table, self.keys, how)
        rows_per_salt = math.ceil(self._all_rows / _total_salts(df))
        if self._most_rows <= rows_per_salt:
            return df.join(self.table, self.keys, how)
        key_counts = self.table.select(xxhash64(*self.keys), self._row_count).toDF(
            "_digest", "count"
        )
        return _join_with_salts(
            df, self.table, self.keys, how, _find_hot_keys(key_counts, rows_per_salt)
        )

    def fill(self, df: DataFrame, target_col: str, source_col: str) -> DataFrame:
        """Fill nulls in ``target_col`` from the lookup's ``source_col``."""

        def fill_nulls(subset_df: DataFrame) -> DataFrame:
            joined = self.join(subset_df).withColumn(
                target_col, coalesce(target_col, source_col)
            )
            return joined.select(*df.columns)

        if self.is_small:
            return fill_nulls(df)
        # A second scan is cheaper than shuffling the many rows that already have a value.
        return df.filter(isnotnull(target_col)).unionByName(
            fill_nulls(df.filter(isnull(target_col)))
        )


def join_aggregates(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join two aggregates of the same grain using null-safe key equality."""
    join_key = struct(*keys)
    right = right.withColumn("_group", join_key).drop(*keys)
    return (
        left.withColumn("_group", join_key).join(right, "_group", "left").drop("_group")
    )
