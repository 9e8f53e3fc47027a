"""Shared column expressions and table reader for the corpus operators and queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``source_dir``."""
    return spark.read.parquet(f"{str(source_dir).rstrip('/')}/{name}.parquet")


def id_and_text() -> list[Column]:
    """Select ``doc_id`` as a long and ``text``, replacing null text with an empty string."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    ]


def page_columns() -> list[Column]:
    """Select ``page_id`` as a long, ``url`` and ``html``. Null HTML becomes an empty string."""
    return [
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        coalesce(col("html").cast("string"), lit("")).alias("html"),
    ]


def nest_documents(documents: DataFrame) -> DataFrame:
    """Nest all columns in a ``document`` struct to avoid name collisions with temporary columns."""
    return documents.select(struct("*").alias("document"))


def fold(num_folds: int) -> Column:
    """Assign each document a deterministic fold by hashing its id. Null ids yield null."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def text_digest(column: str) -> Column:
    """Hash a text column with SHA-256 truncated to 128 bits, treating null as an empty string."""
    return unhex(substring(sha2(coalesce(col(column), lit("")), 256), 1, 32))
