"""The employee staging table, updated by nightly incremental loads."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from caretally.domain import LOADED_AT
from caretally.functions import all_not_null
from caretally.models import staging
from caretally.models.employees import (
    EMPLOYEE_COLUMNS,
    get_valid_versions,
    version_order,
)
from caretally.sources.landing import Sources
from caretally.sources.warehouse import Warehouse


class EmployeeStore:
    """The ``stg_employees`` table, materialized on first use if it is a view or missing."""

    def __init__(
        self, warehouse: Warehouse, sources: Sources, loaded_at: datetime = LOADED_AT
    ):
        self._loaded_at = loaded_at
        recipe = staging.ensure_stored(warehouse, staging.EMPLOYEES, sources, loaded_at)
        self._recipe = recipe.plus_loads(sources)
        self.table = staging.employee_table(warehouse)

    def merge(self, loads: DataFrame) -> None:
        """Clean ``loads`` and upsert the employee versions that supersede the stored ones."""
        incoming = get_valid_versions(loads).withColumn(
            "loaded_at", lit(self._loaded_at)
        )
        self.table.upsert(incoming, version_order(), recipe=self._recipe.to_note())

    def dimension(self) -> DataFrame:
        """Return the current employees."""
        return self.table.read().filter(all_not_null("fte")).select(*EMPLOYEE_COLUMNS)

    def changes_since(self, version: int) -> DataFrame:
        """Return the employees inserted, updated or removed since ``version``.

        Removed employees are returned with their last known values.
        """

        def select_state(alias: str, df: DataFrame) -> DataFrame:
            state = struct(*EMPLOYEE_COLUMNS).alias(alias)
            return df.filter(all_not_null("fte")).select("employee_id", state)

        written = self.table.written_between(version)
        before, after = col("before"), col("after")
        change_type = when(before.isNull(), "inserted").when(after.isNull(), "removed")
        return (
            select_state("before", self.table.matching(written, version))
            .join(select_state("after", written), "employee_id", "full")
            .filter(~before.eqNullSafe(after))
            .withColumn("shown", coalesce(after, before))
            .select("shown.*", change_type.otherwise("updated").alias("change_type"))
        )
