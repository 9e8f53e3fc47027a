"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, inline, lit, struct
from pyspark.sql.types import StructType


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last (Spark defaults to nulls first)."""
    return [asc_nulls_last(column) for column in columns]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    nulls = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*nulls).limit(0)


def literal_rows(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Build a small DataFrame from tuples, avoiding the Python workers ``createDataFrame`` uses."""
    structs = [struct(*map(lit, row)).cast(schema) for row in rows]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def with_label_columns(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify each row's source after a union."""
    return df.select(*[lit(value).alias(name) for name, value in labels.items()], "*")


def aggregate_to_rows(df: DataFrame, outputs: Iterable[dict[str, Column]]) -> DataFrame:
    """Compute one row per dict of named aggregates in ``outputs``, in a single pass.

    The equivalent union would scan the input once per branch. All output rows are returned even
    when the input is empty.
    """
    structs = [
        struct(*[value.alias(name) for name, value in row.items()]) for row in outputs
    ]
    return df.agg(array(*structs).alias("outputs")).select(inline("outputs"))


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of a whole column as a scalar subquery, for use as a denominator."""
    return df.agg(F.sum(column)).scalar()
