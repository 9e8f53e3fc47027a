"""Completed encounter and wRVU totals per NPI, maintained incrementally from changed visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, signum, zeroifnull

from caretally.cluster import checkpoint, fits_one_task, get_shuffle_partitions
from caretally.functions import all_not_null
from caretally.models.encounters import is_completed
from caretally.sources.merging import KeyedTable
from caretally.sources.warehouse import Table, Warehouse

_ID_AND_NPI = ["encounter_id", "npi"]
_WRVU_TYPE = "decimal(26,2)"


class ProviderTotals:
    """The distinct count of completed encounter ids and the total wRVU for each NPI.

    wRVU is additive, but an id counts once per NPI however many visits share it. A narrow table
    therefore counts visits per id and NPI, and the distinct count changes only when a visit count
    goes to or from zero. Both tables record the visits version applied, so replays are idempotent.
    """

    def __init__(self, warehouse: Warehouse, visits: KeyedTable):
        self._visits = visits
        self._totals = warehouse.table("provider_output")
        self._ids = KeyedTable(warehouse, "provider_encounter_ids", _ID_AND_NPI)

    def current(self) -> DataFrame:
        """Apply pending visit changes and return ``npi, completed_encounters, total_wrvu``."""
        latest_version = self._visits.version()
        if _get_applied_version(self._ids) < self._visits.notes()["replaced_in"]:
            self._count_all(latest_version)
        # Totals are written first, so the ids table may lag behind them after an interrupted run.
        for version in (_get_applied_version(self._totals), latest_version):
            if _get_applied_version(self._ids) < version:
                self._advance(_get_applied_version(self._ids), version)
        return self._totals.read()

    def _count_all(self, version: int) -> None:
        """Recompute and write all counts with their wRVU (``_work``), then sum them into totals.

        The ids table records the version last, so an interrupted run triggers another recompute.
        """
        stored = self._visits.read_stored()
        num_partitions = (
            1 if fits_one_task(stored) else get_shuffle_partitions(stored.sparkSession)
        )
        # Ids rarely repeat, so map-side aggregation would only fill memory and spill.
        shuffled = self._visits.read().repartition(
            num_partitions, "encounter_id", "provider_npi"
        )
        counts = _aggregate_by_id_and_npi(shuffled.withColumn("sign", lit(1)))
        self._ids.replace(
            counts.withColumnRenamed("total_wrvu", "_work"), rebalance=False
        )
        totals = self._ids.read_stored().select(
            "npi",
            lit(1).alias("completed_encounters"),
            col("_work").alias("total_wrvu"),
        )
        self._totals.replace(_sum_totals(totals), visits_version=version)
        self._ids.annotate(visits_version=version)

    def _advance(self, start_version: int, end_version: int) -> None:
        changes = _aggregate_by_id_and_npi(
            self._visits.changes(start_version, end_version)
        )
        changes = checkpoint(changes.withColumnRenamed("visits", "change"))

        # A wRVU-only correction leaves the visit count unchanged, so it needs no lookup.
        count_deltas = changes.filter(col("change") != 0)
        before = zeroifnull("visits")
        counts = checkpoint(
            count_deltas.join(
                self._ids.matching(count_deltas), _ID_AND_NPI, "left"
            ).select(
                *_ID_AND_NPI,
                (before + col("change")).alias("visits"),
                isnotnull("visits").alias("_corrects"),
                (signum(before + col("change")) - signum(before))
                .cast("long")
                .alias("ids"),
            )
        )
        if _get_applied_version(self._totals) < end_version:
            totals = self._totals.read()
            totals = totals.union(counts.select("npi", "ids", lit(0)))
            totals = totals.union(changes.select("npi", lit(0), "total_wrvu"))
            self._totals.replace(_sum_totals(totals), visits_version=end_version)
        counts = counts.drop("ids").withColumn("_work", lit(None).cast(_WRVU_TYPE))
        self._ids.put(counts, visits_version=end_version)


def _get_applied_version(table: Table) -> int:
    return table.notes().get("visits_version", 0)


def _aggregate_by_id_and_npi(visits: DataFrame) -> DataFrame:
    """Sum completed visits and their wRVU per encounter id and NPI, weighted by ``sign``."""
    return (
        visits.filter(is_completed() & all_not_null("provider_npi"))
        .groupBy("encounter_id", col("provider_npi").alias("npi"))
        .agg(
            F.sum("sign").alias("visits"),
            F.sum(col("sign") * col("wrvu")).cast(_WRVU_TYPE).alias("total_wrvu"),
        )
    )


def _sum_totals(totals: DataFrame) -> DataFrame:
    summed = totals.groupBy("npi").agg(
        F.sum("completed_encounters").alias("completed_encounters"),
        F.sum("total_wrvu").cast(_WRVU_TYPE).alias("total_wrvu"),
    )
    return summed.filter(col("completed_encounters") > 0)
