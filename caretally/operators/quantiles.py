"""Exact quantiles computed without holding a group's values in memory."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, ceil, col, count, floor, isnotnull, when

from caretally.cluster import is_small_input, write_scratch_table
from caretally.functions.numbers import to_decimal
from caretally.operators.ranking import with_running_total


def quantiles(
    df: DataFrame, group: list[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with the named quantiles of ``value_col``, as unrounded decimals.

    Quantile ``p`` of ``n`` non-null values is interpolated at position ``p * (n - 1)`` in ascending
    order, so 0.5 is the median, 0 the minimum and 1 the maximum. All-null groups are omitted.
    Spark's ``percentile`` collects each group in one task and returns floating-point results; this
    function uses cumulative counts of the distinct values instead.
    """
    return (
        _cumulative_counts(df, group, value_col)
        .groupBy(*group)
        .agg(
            *[
                _interpolate(value_col, fraction).alias(name)
                for name, fraction in fractions.items()
            ]
        )
    )


def order_statistics(
    df: DataFrame,
    group: list[str],
    value_col: str,
    fractions: Mapping[str, float],
    count_col: str,
) -> DataFrame:
    """Return discrete :func:`quantiles`: the smallest value with a cumulative share >= ``p``.

    ``count_col`` holds the number of non-null values in each group.
    """

    def discrete_quantile(fraction: float) -> Column:
        meets_threshold = col("_through") >= col("_size") * Decimal(str(fraction))
        return F.min(when(meets_threshold, col(value_col)))

    quantile_exprs = [
        discrete_quantile(fraction).alias(name) for name, fraction in fractions.items()
    ]
    cumulative_counts = _cumulative_counts(df, group, value_col)
    return cumulative_counts.groupBy(*group).agg(
        F.max("_size").alias(count_col), *quantile_exprs
    )


def _cumulative_counts(df: DataFrame, group: list[str], value_col: str) -> DataFrame:
    """Return each distinct value's cumulative count (``_through``) and group size (``_size``)."""
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*group, value_col)
        .agg(count("*").alias("_rows"))
    )
    counts = counts if is_small_input(counts) else write_scratch_table(counts)
    return with_running_total(
        counts, group, [asc(value_col)], col("_rows"), "_through", "_size"
    )


def _interpolate(value_col: str, fraction: float) -> Column:
    position = (col("_size") - 1) * Decimal(str(fraction))

    def value_at(index: Column) -> Column:
        return to_decimal(F.min(when(col("_through") > index, col(value_col))))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position % 1)
