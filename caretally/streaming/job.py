"""Base class for streaming jobs.

Corrections and duplicates can arrive arbitrarily late, so no watermark could safely evict state.
The jobs therefore keep their state in partitioned tables rather than executor memory, and each
micro-batch reads only the partitions and key ranges it affects.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caretally.cluster import scratch_scope
from caretally.operators.frames import empty_frame
from caretally.sources.landing import Sources
from caretally.sources.schemas import SCHEMAS
from caretally.sources.warehouse import Warehouse

MAX_BATCH_BYTES = 256 * 1024**3


class StreamJob(ABC):
    """Consumes ``feed``, storing its tables and checkpoint under ``name`` in the warehouse.

    A job created with the same ``warehouse_dir`` as an earlier run resumes from its checkpoint.
    A missing feed, or a file with a missing column, fails the job before anything is committed.
    """

    name: str
    feed: str

    def __init__(
        self, spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
    ):
        self.sources = Sources(spark, source_dir)
        self.sources.read(self.feed)
        self.area = Warehouse(spark, warehouse_dir).area(self.name)
        self.prepare(empty_frame(spark, SCHEMAS[self.feed]))

    @abstractmethod
    def prepare(self, empty_batch: DataFrame) -> None:
        """Open the job's tables, creating any missing. ``empty_batch`` has the feed's schema."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the job's tables.

        Must be idempotent: on restart Spark replays the last batch, which may already have been
        written to some or all of the tables.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's output as of the last batch."""

    def start(
        self, interval: str | None = None, max_batch_bytes: int = MAX_BATCH_BYTES
    ) -> StreamingQuery:
        """Poll for new loads every ``interval``; if unset, process the available loads and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.sources.stream(self.feed, max_batch_bytes)
            .writeStream.foreachBatch(self._check_and_apply)
            .option("checkpointLocation", f"{self.area.location}/progress")
            .trigger(**trigger)
            .start()
        )

    def run(self, interval: str | None = None) -> DataFrame:
        """Start the job, await termination, and return its output."""
        self.start(interval).awaitTermination()
        return self.result()

    def _check_and_apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.sources.spark):
            self.apply(self.sources.checked(self.feed, batch_df), batch_id)
