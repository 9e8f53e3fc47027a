"""Define, materialize and read the two staging models in a warehouse.

A view persists only its recipe, and readers compute it from the sources. A table persists the
model's data plus the extra rows and columns needed for incremental merges.
"""

import math
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, floor, isnull, lit
from pyspark.sql.types import StructType

from caretally.cluster import is_small_input, get_rows_per_task
from caretally.functions.dates import month_start
from caretally.functions.numbers import sum_if
from caretally.models.employees import to_staged_employees, get_latest_versions
from caretally.models.encounters import (
    VISIT_COLUMNS,
    VISIT_KEY,
    to_staged_encounters,
    profile_extract,
    clean_and_deduplicate_visits,
    build_npi_lookup,
)
from caretally.operators.frames import union_all
from caretally.sources.exports import accepted_lines_table
from caretally.sources.landing import Sources
from caretally.sources.merging import KeyedTable
from caretally.sources.schemas import FEEDS, LOAD_METADATA, SCHEMAS
from caretally.sources.warehouse import Warehouse

EMPLOYEES = "stg_employees"
ENCOUNTERS = "stg_encounters"
STAGING_MODEL_BY_SOURCE = {"raw_employees": EMPLOYEES, "raw_encounters": ENCOUNTERS}


@dataclass(frozen=True)
class Recipe:
    """Staging options for the extract at ``source`` and incremental loads at ``load_sources``."""

    source: str
    loaded_at: datetime
    load_sources: tuple[str, ...] = ()
    with_exports: bool = False
    repair_npis: bool = False

    def raw_rows(
        self, spark: SparkSession, table: str, warehouse: Warehouse | None
    ) -> DataFrame:
        """Union an extract with its incremental loads and, if enabled, accepted export lines."""
        source_dfs = [Sources(spark, self.source).read(table)]
        for location in self.load_sources:
            loads = Sources(spark, location).read_feed(FEEDS[table])
            source_dfs.append(loads.select(*SCHEMAS[table].names))
        if self.with_exports and STAGING_MODEL_BY_SOURCE[table] == ENCOUNTERS:
            source_dfs.append(accepted_lines_table(warehouse).read())
        return union_all(source_dfs)

    def arguments(self, model: str) -> tuple:
        """Return the arguments passed to the model's transformation after the raw DataFrame."""
        return (
            (self.loaded_at, self.repair_npis)
            if model == ENCOUNTERS
            else (self.loaded_at,)
        )

    def plus_loads(self, sources: Sources) -> "Recipe":
        """Return a copy with ``sources`` added to the load locations, unless already present."""
        locations = dict.fromkeys([*self.load_sources, sources.qualified()])
        return replace(self, load_sources=tuple(locations))

    def to_note(self) -> dict:
        """Serialize the recipe for storage in table metadata."""
        encoded = {
            "loaded_at": self.loaded_at.isoformat(),
            "load_sources": list(self.load_sources),
        }
        return asdict(self) | encoded


def get_published_recipe(warehouse: Warehouse, model: str) -> Recipe | None:
    """Return the recipe a staging model was published with, or None if it is unpublished."""
    config = warehouse.table(model).notes().get("recipe")
    if config is None:
        return None
    loaded_at = datetime.fromisoformat(config["loaded_at"])
    load_sources = tuple(config["load_sources"])
    return Recipe(**config | {"loaded_at": loaded_at, "load_sources": load_sources})


def is_stored(warehouse: Warehouse, model: str) -> bool:
    """Return True if a staging model is a table, and False if it is a view or does not exist."""
    return warehouse.table(model).notes().get("stored", False)


def employee_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding the latest version of each employee.

    A latest version without an FTE is excluded from the model but kept as a tombstone, so that a
    late-arriving stale version cannot reinsert the employee.
    """
    return KeyedTable(warehouse, EMPLOYEES, ["employee_id"])


def visit_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding the latest row for each visit, partitioned by visit month.

    Each row keeps its load metadata, so that an older load that arrives late or is replayed cannot
    overwrite a correction.
    """
    return KeyedTable(warehouse, ENCOUNTERS, VISIT_KEY, month_start("encounter_date"))


def define_view(
    warehouse: Warehouse, model: str, recipe: Recipe, schema: StructType
) -> None:
    """Define a staging model as a view, replacing any existing table or view."""
    warehouse.table(model).clear(schema, recipe=recipe.to_note(), stored=False)


def store(
    warehouse: Warehouse,
    model: str,
    recipe: Recipe,
    visit_columns: list[str] = VISIT_COLUMNS,
) -> None:
    """Materialize a staging model. For visits, also persist the NPI lookup for later loads."""
    metadata = {"recipe": recipe.to_note(), "stored": True}
    audit_columns = {"loaded_at": lit(recipe.loaded_at)}
    if model == EMPLOYEES:
        raw_df = recipe.raw_rows(warehouse.spark, "raw_employees", warehouse)
        employee_table(warehouse).replace(
            get_latest_versions(raw_df).withColumns(audit_columns), **metadata
        )
        return
    raw_df = recipe.raw_rows(warehouse.spark, "raw_encounters", warehouse)
    npi_table = warehouse.table("provider_npis")
    profile = (
        None if is_small_input(raw_df) else profile_extract(raw_df, recipe.repair_npis)
    )
    npi_table.replace(build_npi_lookup(raw_df, recipe.repair_npis, profile))
    visits = clean_and_deduplicate_visits(
        raw_df, recipe.repair_npis, profile, stored=True, set_aside=True
    )
    audit_columns |= {
        field.name: lit(None).cast(field.dataType) for field in LOAD_METADATA
    }
    day_bucket = None if profile is None else _day_range_bucket(raw_df, profile)
    metadata["npis_version"] = npi_table.version()
    staged_df = visits.select(*visit_columns).withColumns(audit_columns)
    visit_table(warehouse).replace(staged_df, stretch=day_bucket, **metadata)


def _day_range_bucket(raw_df: DataFrame, profile: DataFrame) -> Column | None:
    """Return a day-range bucket expression, or None if every month can be sorted in one task."""
    rows_per_task = get_rows_per_task(raw_df.sparkSession)
    (total_rows,) = profile.agg(sum_if(isnull("digest"), "rows")).first()
    if total_rows <= rows_per_task:
        return None
    (max_month_rows,) = (
        raw_df.groupBy(month_start("encounter_date"))
        .count()
        .agg(F.max("count"))
        .first()
    )
    num_buckets = math.ceil(max_month_rows / rows_per_task)
    return (
        floor((dayofmonth("encounter_date") - 1) / 31 * num_buckets)
        if num_buckets > 1
        else None
    )


def ensure_stored(
    warehouse: Warehouse,
    model: str,
    sources: Sources,
    loaded_at: datetime,
    visit_columns: list[str] = VISIT_COLUMNS,
) -> Recipe:
    """Materialize a model if needed, from ``sources`` if unpublished, and return its recipe."""
    recipe = get_published_recipe(warehouse, model) or Recipe(
        sources.qualified(), loaded_at
    )
    if not is_stored(warehouse, model):
        store(warehouse, model, recipe, visit_columns)
    return recipe


def read_npi_lookup(warehouse: Warehouse) -> DataFrame:
    """Read the version of the NPI lookup that was used to stage the stored visits."""
    version = visit_table(warehouse).notes()["npis_version"]
    return warehouse.table("provider_npis").read(version=version)


def read(warehouse: Warehouse, model: str) -> DataFrame:
    """Read a materialized staging model, including all loads merged into it."""
    if model == EMPLOYEES:
        return to_staged_employees(employee_table(warehouse).read())
    return to_staged_encounters(visit_table(warehouse).read())
