"""Streaming jobs that maintain models by upsert, so that newer records supersede older ones."""

from pyspark.sql import DataFrame

from caretally.cluster import checkpoint
from caretally.domain import LOADED_AT
from caretally.models.cost import compute_clinician_costs
from caretally.models.employees import stage_employees
from caretally.models.encounters import VISIT_KEY, clean_encounters
from caretally.models.staging import visit_table
from caretally.models.volume import apply_count_deltas, monthly_counts
from caretally.plans.employee_store import EmployeeStore
from caretally.plans.encounter_store import EncounterStore, load_order
from caretally.plans.provider_totals import ProviderTotals
from caretally.sources.schemas import LOAD_METADATA
from caretally.streaming.job import StreamJob


class CurrentEmployees(StreamJob):
    """Maintains the employee dimension from HR records that may arrive out of order."""

    name = "stream_current_employees"
    feed = "employee_loads"

    def prepare(self, empty_batch: DataFrame) -> None:
        self.store = EmployeeStore(self.area, self.sources)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.merge(batch_df)

    def result(self) -> DataFrame:
        return self.store.dimension()


class MonthlyVolume(StreamJob):
    """Incrementally updates the monthly volume of loaded visits from the visits that changed."""

    name = "stream_monthly_volume"
    feed = "encounter_loads"

    def prepare(self, empty_batch: DataFrame) -> None:
        empty_visits = self._visits(empty_batch)
        self.visits = visit_table(self.area).create(empty_visits.schema)
        self.volume = self.area.table("volume").create(
            monthly_counts(empty_visits).schema
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.visits.upsert(self._visits(batch_df), load_order())
        counted_version = self.volume.notes().get("visits_version")
        if counted_version is None:
            counts = monthly_counts(self.visits.read())
        else:
            counts = apply_count_deltas(
                self.volume.read(), self.visits.changes(counted_version)
            )
        self.volume.replace(counts, visits_version=self.visits.version())

    def result(self) -> DataFrame:
        return self.volume.read()

    @staticmethod
    def _visits(batch_df: DataFrame) -> DataFrame:
        volume_cols = ["visit_type", "encounter_status", "wrvu"]
        return clean_encounters(batch_df).select(
            *VISIT_KEY, *volume_cols, *LOAD_METADATA.names
        )


class CostPerWrvu(StreamJob):
    """Maintains each clinician's productivity and cost, initialized from the staged extracts.

    Every batch, regardless of size, applies its added and replaced visits as deltas to the per-NPI
    totals.
    """

    name = "stream_cost_per_wrvu"
    feed = "encounter_loads"

    def prepare(self, empty_batch: DataFrame) -> None:
        self._employees = checkpoint(
            stage_employees(self.sources.read("raw_employees"), LOADED_AT)
        )
        required_cols = [*VISIT_KEY, "provider_npi", "encounter_status", "wrvu"]
        self.store = EncounterStore(self.area, self.sources, columns=required_cols)
        self._totals = ProviderTotals(self.area, self.store.table)
        self.costs = self.area.table("costs")
        if not self.costs.exists():
            self._publish()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.merge(batch_df)
        self._publish()

    def result(self) -> DataFrame:
        return self.costs.read()

    def _publish(self) -> None:
        costs = compute_clinician_costs(self._employees, self._totals.current())
        self.costs.replace(costs.drop("full_name", "annual_salary", "fte"))
