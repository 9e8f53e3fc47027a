"""Readers for HR and billing data in the landing zone."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, input_file_name, least

from caretally.operators.frames import empty_frame
from caretally.sources.folders import Folder
from caretally.sources.schemas import FEEDS, SCHEMAS

CATALOG_PREFIX = "catalog:"

_FILE = "_file"


class SourceSchemaError(ValueError):
    """Raised when a source table is missing a declared column."""


class Sources:
    """Reads the source tables at one location and conforms them to their declared schemas.

    ``location`` is a directory with one ``<table>.parquet`` file or directory per table, or
    ``catalog:<database>`` for tables of any format registered in the session catalog.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def qualified(self) -> str:
        """Return the fully qualified location, usable by other jobs from any working directory."""
        if self.location.startswith(CATALOG_PREFIX):
            return self.location
        return Folder(self.spark, self.location).qualified()

    def catalog_name(self, name: str) -> str | None:
        """Return a table's name in the catalog, or None for file-based sources."""
        if self.location.startswith(CATALOG_PREFIX):
            return f"{self.location.removeprefix(CATALOG_PREFIX)}.{name}"
        return None

    def path(self, name: str) -> str:
        """Return the Parquet path of a file-based table."""
        return f"{self.location}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table. A missing table or column is an error; a feed directory may be empty."""
        if table := self.catalog_name(name):
            return _conform_to_schema(self.spark.table(table), name)
        if (
            name in FEEDS.values()
            and (folder := Folder(self.spark, self.path(name))).exists()
        ):
            if not folder.size():
                return empty_frame(self.spark, SCHEMAS[name])
        return _conform_to_schema(self.spark.read.parquet(self.path(name)), name)

    def read_feed(self, name: str) -> DataFrame:
        """Read a nightly feed, validating each file's schema since files come from many runs."""
        feed_df = self.read(name)
        if len(feed_df.inputFiles()) > 1:
            self.checked(name, feed_df.select("*", input_file_name().alias(_FILE)))
        return feed_df

    def read_with_loads(self, name: str) -> DataFrame:
        """Return the union of an extract and all rows from its nightly feed."""
        extract_df = self.read(name)
        return extract_df.unionByName(
            self.read_feed(FEEDS[name]).select(*extract_df.columns)
        )

    def stream(self, name: str, max_batch_bytes: int) -> DataFrame:
        """Stream a feed in batches of about ``max_batch_bytes``; pass each to :meth:`checked`."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
        if table := self.catalog_name(name):
            feed_df = _conform_to_schema(reader.table(table), name)
        else:
            # The file source treats a plain path as a directory; a glob also matches a single file.
            # The default maxFileAge would skip files over a week older than the newest one seen.
            reader = reader.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
            feed_df = reader.parquet(f"{self.location}/{{{name}.parquet}}")
        return feed_df.select("*", input_file_name().alias(_FILE))

    def checked(self, name: str, batch_df: DataFrame) -> DataFrame:
        """Validate and return a feed batch, raising if a Parquet file is missing a declared column.

        Spark reads a missing column as nulls, so only files with an all-null column are opened.
        """
        min_non_null_count = least(*map(count, SCHEMAS[name].names)).alias("values")
        suspect_files_df = (
            batch_df.groupBy(_FILE).agg(min_non_null_count).filter(col("values") == 0)
        )
        for file_uri, _ in suspect_files_df.collect():
            if file_uri.endswith(".parquet") or not self.catalog_name(name):
                _conform_to_schema(self.spark.read.parquet(unquote(file_uri)), name)
        return batch_df.drop(_FILE)


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    schema = SCHEMAS[name]
    if df.schema == schema:
        return df
    actual_cols = {column.lower() for column in df.columns}
    if missing_cols := [column for column in schema.names if column not in actual_cols]:
        raise SourceSchemaError(
            f"{name} lacks the declared columns: {', '.join(missing_cols)}"
        )
    return df.select(*[col(f.name).cast(f.dataType).alias(f.name) for f in schema])
