"""Key-based deduplication and duplicate detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    xxhash64,
)

from caretally.cluster import checkpoint
from caretally.functions import all_not_null
from caretally.operators.frames import ascending
from caretally.operators.joins import LookupTable


def deduplicate(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row for each key, sorted by ``order``.

    Spark applies the limit both before and after the shuffle, so each input partition shuffles at
    most one row per key, regardless of skew.
    """
    # Spark compares a prefix of the first sort key first, and ids often share that prefix.
    # Leading with a hash lets the prefix comparison resolve nearly every case.
    row_number = F.row_number().over(
        Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order)
    )
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def most_frequent_per_key(
    df: DataFrame, key: str, value_col: str, count_col: str, weight: str | None = None
) -> DataFrame:
    """Return the most frequent value for each key, with its frequency in ``count_col``.

    Unlike ``mode``, this counts null as a value. Ties go to the smallest value.
    For pre-aggregated input, ``weight`` names the column that holds each row's count.
    """
    counts = df.groupBy(key, value_col).agg(
        (F.sum(weight) if weight else count("*")).alias(count_col)
    )
    return deduplicate(counts, [key], [desc(count_col), *ascending(value_col)])


def find_rows_with_duplicate_keys(
    df: DataFrame, keys: list[str], count_col: str
) -> DataFrame:
    """Return all rows with a duplicate non-null key, with the key's row count in ``count_col``."""
    non_null_df = df.filter(all_not_null(*keys))
    duplicate_keys = (
        non_null_df.groupBy(*keys)
        .agg(count("*").alias(count_col))
        .filter(col(count_col) > 1)
    )
    return (
        LookupTable(duplicate_keys, keys, row_count=count_col)
        .join(non_null_df, "inner")
        .select(*df.columns, count_col)
    )


def find_dropped_duplicates(
    df: DataFrame, keys: list[str], order: list[Column]
) -> DataFrame:
    """Return the rows that :func:`deduplicate` drops, including exact copies of the retained row.

    Ranking all rows of a key would shuffle them to one task. Instead, row ids are assigned without
    a shuffle, and the retained rows are removed with an anti join.
    """
    with_ids = checkpoint(df.withColumn("_id", monotonically_increasing_id()))
    retained_ids = deduplicate(with_ids, keys, order).select("_id")
    return with_ids.join(retained_ids, "_id", "left_anti").select(*df.columns)
