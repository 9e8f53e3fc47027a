"""Null-rate and freshness metrics for detecting degraded sources and stale models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from caretally.functions.dates import as_utc_timestamp
from caretally.functions.numbers import exceeds_share
from caretally.operators.frames import aggregate_to_rows

NULL_THRESHOLD = 0.1


def compute_null_rates(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Return each column's null rate, setting ``alert`` where it exceeds ``threshold``."""

    def build_null_metrics(column: str) -> dict[str, Column]:
        null_count = count_if(isnull(column))
        row_count = count("*")
        return {
            "column_name": lit(column),
            "row_count": row_count,
            "null_count": null_count,
            "null_rate": try_divide(null_count, row_count),
            "alert": exceeds_share(null_count, row_count, threshold),
        }

    return aggregate_to_rows(df, map(build_null_metrics, columns))


def compute_freshness(staged: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row with the last load time of ``staged`` and the count of newer feed rows."""
    row_count, loaded_micros = staged.agg(
        count("*"), unix_micros(F.max("loaded_at"))
    ).first()
    loaded_at = timestamp_micros(lit(loaded_micros).cast("long"))
    received_at = as_utc_timestamp("received_at")
    pending_row_id = when(
        loaded_at.isNull() | (received_at > loaded_at), col("load_row_id")
    )
    return feed.agg(
        lit(row_count).cast("long").alias("row_count"),
        loaded_at.alias("last_loaded_at"),
        F.max(received_at).alias("last_received_at"),
        count_distinct(pending_row_id).alias("waiting_rows"),
    ).withColumn("stale", col("waiting_rows") > 0)
