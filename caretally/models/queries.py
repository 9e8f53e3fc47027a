"""Entry points for building individual models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caretally.domain import LOADED_AT
from caretally.models.employees import build_employment_periods
from caretally.models.encounters import build_npi_lookup
from caretally.models.layers import Layers, publish_view
from caretally.models.providers import build_provider_dimension, with_provider_key
from caretally.plans.publishing import refresh_catalog
from caretally.sources.landing import Sources
from caretally.sources.warehouse import Warehouse


def stg_employees(
    spark: SparkSession, source_dir: str, *, loaded_at: datetime = LOADED_AT
) -> DataFrame:
    """Publish the employee staging view, with one cleaned, current row per employee."""
    layers = Layers(spark, source_dir, loaded_at=loaded_at)
    return publish_view("stg_employees", layers["stg_employees"])


def stg_encounters(
    spark: SparkSession, source_dir: str, *, loaded_at: datetime = LOADED_AT
) -> DataFrame:
    """Publish the staging view of cleaned, deduplicated visits, with missing NPIs filled in."""
    layers = Layers(spark, source_dir, loaded_at=loaded_at)
    return publish_view("stg_encounters", layers["stg_encounters"])


def provider_npi_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the NPI that staging fills in for each provider name, with its frequency."""
    return build_npi_lookup(Sources(spark, source_dir).read("raw_encounters"))


def employee_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each employee's title, department, FTE and salary history, including nightly loads."""
    return build_employment_periods(
        Sources(spark, source_dir).read_with_loads("raw_employees")
    )


def int_encounter_volume(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of visit counts and wRVUs per month, visit type and status."""
    return _rebuild(spark, source_dir, warehouse_dir, ["int_encounter_volume"])


def int_cost_per_wrvu(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of clinician productivity and cost, with service line benchmarks."""
    return _rebuild(spark, source_dir, warehouse_dir, ["int_cost_per_wrvu"])


def mart_encounter_volume_trend(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the volume mart: completed visits per month and type, with share and rank."""
    models = ["int_encounter_volume", "mart_encounter_volume_trend"]
    return _rebuild(spark, source_dir, warehouse_dir, models)


def mart_cost_per_wrvu(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the cost mart: each clinician's cost per wRVU, ranked within their service line."""
    return _rebuild(
        spark, source_dir, warehouse_dir, ["int_cost_per_wrvu", "mart_cost_per_wrvu"]
    )


def provider_dimension(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the provider dimension, including its unknown member, and the visits keyed to it."""
    layers = Layers(spark, source_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    visits = warehouse.table("provider_visits")
    dimension = warehouse.table("provider_dimension")
    visits.replace(with_provider_key(layers["stg_encounters"]))
    dimension.replace(build_provider_dimension(visits.read(), layers["stg_employees"]))
    publish_view("provider_visits", visits.read())
    return publish_view("provider_dimension", dimension.read())


def _rebuild(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, models: list[str]
) -> DataFrame:
    """Rebuild ``models``, using the warehouse's staging layer if present, and return the last."""
    layers = Layers(spark, source_dir, Warehouse(spark, warehouse_dir).location)
    for name in models:
        layers.store(name)
    refresh_catalog(layers.warehouse)
    return layers[models[-1]]
