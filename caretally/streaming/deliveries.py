"""Streaming jobs that treat each billing load row as an independent record.

All deliveries of a load row share the same ``received_at``. The tables are partitioned by load
date, so deduplicating a row only requires reading one partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, least

from caretally.cluster import checkpoint
from caretally.domain import STATUSES
from caretally.functions.dates import days_between
from caretally.functions.numbers import exceeds_share
from caretally.functions.text import standardize_text
from caretally.models.encounters import (
    VISIT_COLUMNS,
    EncounterCleaner,
    build_npi_lookup,
    is_missing_key,
)
from caretally.quality.monitoring import NULL_THRESHOLD
from caretally.quality.reconciliation import find_encounters_missing_key
from caretally.sources.merging import append_new, refresh_summary
from caretally.streaming.job import StreamJob

LATE_AFTER_DAYS = 30


def _load_date() -> Column:
    return col("received_at").cast("date").alias("load_date")


def _days_late() -> Column:
    return days_between("encounter_date", _load_date())


class CleanEncounters(StreamJob):
    """Cleans, deduplicates and appends load rows, quarantining those missing a visit key."""

    name = "stream_clean_encounters"
    feed = "encounter_loads"

    def prepare(self, empty_batch: DataFrame) -> None:
        npi_lookup = self.area.table("provider_npis")
        if not npi_lookup.exists():
            npi_lookup.replace(build_npi_lookup(self.sources.read("raw_encounters")))
        self._cleaner = EncounterCleaner(npi_lookup.read())
        self.cleaned = self.area.table("cleaned", col("load_date"))
        self.quarantine = self.area.table("quarantine", _load_date())
        self.cleaned.create(self._clean(empty_batch).schema)
        self.quarantine.create(find_encounters_missing_key(empty_batch).schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = checkpoint(batch_df.distinct())
        append_new(self.cleaned, self._clean(deduped_df), "load_row_id")
        append_new(
            self.quarantine, find_encounters_missing_key(deduped_df), "load_row_id"
        )

    def result(self) -> DataFrame:
        return self.cleaned.read()

    def _clean(self, batch_df: DataFrame) -> DataFrame:
        return self._cleaner.clean(batch_df).select(
            "load_row_id", _load_date(), *VISIT_COLUMNS, _days_late().alias("days_late")
        )


class LoadQuality(StreamJob):
    """Maintains data quality issue counts per load date and flags high null rates for NPI."""

    name = "stream_load_quality"
    feed = "encounter_loads"

    def prepare(self, empty_batch: DataFrame) -> None:
        empty_ledger = _flag_issues(empty_batch)
        self.ledger = self.area.table("ledger", col("load_date")).create(
            empty_ledger.schema
        )
        self.quality = self.area.table("quality").create(
            _aggregate_nightly_quality(empty_ledger).schema
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Duplicates are counted here, so only the batch ID can tell a replay from a redelivery.
        if self.ledger.notes().get("batch_id") != batch_id:
            self.ledger.add(_flag_issues(batch_df), batch_id=batch_id)
        refresh_summary(
            self.quality, self.ledger, "load_date", _aggregate_nightly_quality
        )

    def result(self) -> DataFrame:
        return self.quality.read()


def _issue_conditions() -> dict[str, Column]:
    return {
        "null_key_rows": is_missing_key(),
        "null_npi_rows": isnull("provider_npi"),
        "negative_amount_rows": least("wrvu", "charge_amount") < 0,
        "unexpected_status_rows": ~standardize_text("encounter_status", "upper").isin(
            *STATUSES
        ),
        "late_rows": _days_late() > LATE_AFTER_DAYS,
    }


def _flag_issues(batch_df: DataFrame) -> DataFrame:
    """Return the issue flags and delivery count for each load row in a batch."""
    issue_flags = [
        condition.alias(name) for name, condition in _issue_conditions().items()
    ]
    return batch_df.groupBy(_load_date(), "load_row_id", *issue_flags).agg(
        count("*").alias("deliveries")
    )


def _aggregate_nightly_quality(ledger: DataFrame) -> DataFrame:
    issue_cols = list(_issue_conditions())
    alert = exceeds_share(col("null_npi_rows"), col("distinct_rows"), NULL_THRESHOLD)
    return (
        ledger.groupBy("load_date", "load_row_id", *issue_cols)
        .agg(F.sum("deliveries").alias("deliveries"))
        .groupBy("load_date")
        .agg(
            F.sum("deliveries").alias("delivered_rows"),
            count("*").alias("distinct_rows"),
            *[count_if(column).alias(column) for column in issue_cols],
        )
        .withColumn("npi_alert", alert)
    )
