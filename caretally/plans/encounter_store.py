"""The encounter staging table, updated by nightly incremental loads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, isnull, lit, struct, when

from caretally.domain import LOADED_AT
from caretally.models import staging
from caretally.models.encounters import VISIT_COLUMNS, VISIT_KEY, EncounterCleaner
from caretally.sources.landing import Sources
from caretally.sources.schemas import LOAD_METADATA
from caretally.sources.warehouse import Warehouse


def load_order() -> list[Column]:
    """Order a visit's rows by latest arrival. Extract rows have no load metadata and sort last."""
    return [desc_nulls_last("received_at"), desc_nulls_last("load_row_id")]


class EncounterStore:
    """The ``stg_encounters`` table, materialized on first use if it is a view or missing.

    After that, only incremental loads are read. A job with its own storage location can
    materialize a subset of ``columns``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        sources: Sources,
        loaded_at: datetime = LOADED_AT,
        columns: list[str] = VISIT_COLUMNS,
    ):
        self._loaded_at = loaded_at
        self._columns = columns
        recipe = staging.ensure_stored(
            warehouse, staging.ENCOUNTERS, sources, loaded_at, columns
        )
        self._recipe = recipe.plus_loads(sources)
        self._cleaner = EncounterCleaner(
            staging.read_npi_lookup(warehouse), recipe.repair_npis
        )
        self.table = staging.visit_table(warehouse)

    def merge(self, loads: DataFrame, keep_matched: bool = False) -> DataFrame:
        """Clean ``loads`` and upsert the latest row for each visit.

        Return the pre-merge rows for those visits. ``keep_matched`` makes them cheap to read.
        """
        incoming = self._cleaner.clean(loads).select(
            *self._columns,
            lit(self._loaded_at).alias("loaded_at"),
            *LOAD_METADATA.names
        )
        recipe = self._recipe.to_note()
        return self.table.upsert(incoming, load_order(), keep_matched, recipe=recipe)

    def compared_with(self, version: int, matched: DataFrame) -> DataFrame:
        """Return all visits, each with its ``merge_action`` since ``version``.

        Rows written by the merge are compared with the ``matched`` rows from that version.
        """
        written = self.table.written_between(version)
        values = struct(
            *[column for column in self._columns if column not in VISIT_KEY]
        )
        before = matched.select(*VISIT_KEY, values.alias("before"))
        action = (
            when(isnull("before"), "inserted")
            .when(col("before") != values, "updated")
            .otherwise("unchanged")
        )
        loaded = written.join(before, VISIT_KEY, "left")
        unchanged = self.table.unchanged_since(version).select(
            *self._columns, lit("unchanged")
        )
        return loaded.select(*self._columns, action.alias("merge_action")).union(
            unchanged
        )
