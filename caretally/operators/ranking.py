"""Exact ranks and running totals within groups that may be too large for one task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    greatest,
    lit,
    nullifzero,
    spark_partition_id,
    struct,
)

from caretally.cluster import checkpoint, fits_one_task


def with_running_total(
    rows: DataFrame,
    group: list[str],
    order: list[Column],
    weight: Column,
    output_col: str,
    total_col: str | None = None,
) -> DataFrame:
    """Add ``output_col``, the inclusive running total of a non-null ``weight`` within each group.

    ``total_col`` optionally names a column for the group total. Null keys form their own group,
    and an empty ``group`` treats all rows as one group. ``order`` should have no ties.

    The input may be counted first, so it should be cheap to rescan. If it fits in one task, a
    plain window is used; otherwise groups are range-partitioned into slices summed separately.
    """
    summed = (
        _running_total_by_window if fits_one_task(rows) else _running_total_by_slice
    )(rows, group, order, weight)
    output_exprs = [
        col("_so_far").alias(output_col),
        *([col("_total").alias(total_col)] if total_col else []),
    ]
    return summed.select(*rows.columns, *output_exprs)


def with_row_number(
    rows: DataFrame,
    group: list[str],
    order: list[Column],
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group, and optionally the group's row count as ``size``."""
    return with_running_total(rows, group, order, lit(1), output_col, size)


def with_ranks(
    rows: DataFrame,
    key: str,
    group: list[str],
    orders: Mapping[str, list[Column]],
    sort_cols: list[str],
    size: str,
) -> DataFrame:
    """Add a rank column for each entry in ``orders``, and the group's row count as ``size``.

    The sort orders use ``sort_cols`` and the unique, non-null ``key``. The input is counted once.
    For large inputs, only those columns are sorted, and the ranks are joined back on ``key``.
    """
    is_small = fits_one_task(rows)
    projected = rows.select(key, *group, *sort_cols)
    for rank_col, order in orders.items():
        output_exprs = [col("_so_far").alias(rank_col), col("_total").alias(size)]
        rows = rows.drop(size)
        if is_small:
            rows = _running_total_by_window(rows, group, order, lit(1)).select(
                *rows.columns, *output_exprs
            )
        else:
            rows = rows.join(
                _running_total_by_slice(projected, group, order, lit(1)).select(
                    key, *output_exprs
                ),
                key,
            )
    return rows


def ntile_from_rank(rank_col: str, size: str, num_tiles: int) -> Column:
    """Compute ``ntile(num_tiles)`` from a row number and its group size.

    The first tiles each take one remainder row. Dividing by the larger tile size is exact for those
    tiles; subtracting the remainder and dividing by the base size is exact for the rest. Each
    formula is a lower bound elsewhere, so the greater result is used.
    """

    def divide(dividend: Column, divisor: Column) -> Column:
        return call_function("div", dividend, nullifzero(divisor))

    row_index = col(rank_col) - 1
    base_tile_size = divide(col(size), lit(num_tiles))
    remainder = col(size) % num_tiles
    return 1 + greatest(
        divide(row_index, base_tile_size + 1),
        divide(row_index - remainder, base_tile_size),
    )


def _running_total_by_window(
    rows: DataFrame, group: list[str], order: list[Column], weight: Column
) -> DataFrame:
    """Add ``_so_far`` and ``_total`` using window functions. Each group must fit in one task."""
    if not group:
        rows = rows.repartition(1).withColumn("_task", spark_partition_id())
        group = ["_task"]
    group_window = Window.partitionBy(*group)
    cumulative_window = group_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return rows.withColumns(
        {
            "_so_far": F.sum(weight).over(cumulative_window),
            "_total": F.sum(weight).over(group_window),
        }
    )


def _running_total_by_slice(
    rows: DataFrame, group: list[str], order: list[Column], weight: Column
) -> DataFrame:
    """Compute running totals per range-partitioned slice, offset by the sum of preceding slices.

    A group has at most one slice per shuffle partition. Spark resamples the range boundaries on
    every evaluation, so a checkpoint keeps them stable.
    """
    partitioned = checkpoint(
        rows.repartitionByRange(*group, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    # Wrap the join key in a struct to make the comparison null-safe.
    slice_id = struct(*group, "_range").alias("_slice")
    subtotals = partitioned.groupBy(*group, "_range").agg(
        F.sum(weight).alias("_subtotal")
    )
    offsets = _running_total_by_window(
        subtotals, group, [col("_range")], col("_subtotal")
    ).select(
        slice_id,
        (col("_so_far") - col("_subtotal")).alias("_before"),
        col("_total").alias("_group_total"),
    )
    with_offsets = partitioned.select(*rows.columns, slice_id).join(offsets, "_slice")
    return _running_total_by_window(
        with_offsets, ["_slice"], order, weight
    ).withColumns(
        {"_so_far": col("_before") + col("_so_far"), "_total": col("_group_total")}
    )
