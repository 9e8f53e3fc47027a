"""Builds, merges and other jobs that write to the warehouse."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from caretally.domain import AS_OF, LOADED_AT
from caretally.models.layers import MODELS, Build, Layers
from caretally.operators.frames import with_label_columns, union_all
from caretally.plans import archive, builds, publishing, refreshes
from caretally.plans.employee_store import EmployeeStore
from caretally.plans.encounter_store import EncounterStore
from caretally.sources import exports
from caretally.sources.landing import Sources
from caretally.sources.warehouse import Warehouse


def run_all_models(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    loaded_at: datetime = LOADED_AT,
    as_of: date = AS_OF,
    with_exports: bool = False,
    repair_npis: bool = False,
    store_staging: bool = False,
) -> DataFrame:
    """Build every model and check suite from the sources, and list what was published.

    Optionally ingest the visit exports, strip ".0" from visit NPIs, and materialize the staging
    models as tables instead of views.
    """
    build = Build(
        spark,
        source_dir,
        warehouse_dir,
        loaded_at,
        with_exports=with_exports,
        repair_npis=repair_npis,
        store_staging=store_staging,
    )
    published = builds.build_and_audit(build, as_of)
    publishing.refresh_catalog(build.warehouse)
    return published


def backfill_and_repair_build(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Build with the visit exports and with ".0" stripped from NPIs, and summarize the marts."""
    build = Build(
        spark,
        source_dir,
        warehouse_dir,
        loaded_at,
        with_exports=True,
        repair_npis=True,
        models_only=True,
    )
    layers = build.publish_all()
    publishing.refresh_catalog(build.warehouse)
    return builds.summarize_marts(layers)


def build_with_test_gates(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    mode: str = "",
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Build and test each model, skipping everything downstream of a failed test.

    The mode is ``strict`` (the default) or ``warn_sources``, which continues past source failures.
    If neither a warehouse nor a mode is given, both modes run, each in its own scratch warehouse.
    """

    def run_build(mode: str) -> DataFrame:
        build = Build(spark, source_dir, warehouse_dir, loaded_at, store_staging=True)
        results = builds.run_gated_build(build, mode)
        publishing.refresh_catalog(build.warehouse)
        return with_label_columns(results, build_mode=mode)

    modes = [mode or "strict"] if mode or warehouse_dir else builds.BUILD_MODES
    return union_all(map(run_build, modes))


def daily_full_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Rebuild all models in place from the extracts and all loads, and return the cost mart.

    The previous build's options are reused. A new warehouse is first built from the extracts
    alone, as the baseline before any load.
    """
    layers = _ensure_built(spark, source_dir, warehouse_dir, loaded_at)
    previous_recipe = layers.recipe("stg_encounters")
    refresh = Build(
        spark,
        source_dir,
        layers.warehouse.location,
        loaded_at,
        with_loads=True,
        with_exports=previous_recipe.with_exports,
        repair_npis=previous_recipe.repair_npis,
        store_staging=layers.is_stored("stg_encounters"),
        models_only=True,
    )
    mart = refresh.publish_all()["mart_cost_per_wrvu"]
    publishing.refresh_catalog(refresh.warehouse)
    return mart


def publish_clustered_marts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Build all models with both marts sorted for file skipping, and return summary totals."""
    build = Build(spark, source_dir, warehouse_dir, loaded_at, models_only=True)
    layers = build.publish_all(clustered=True)
    publishing.refresh_catalog(layers.warehouse)
    return builds.summarize_clustered_models(layers)


def publish_catalog(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    schema: str = "caretally",
    loaded_at: datetime = LOADED_AT,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build, publish all models and check suites in a catalog schema, and list their columns."""
    build = Build(spark, source_dir, warehouse_dir, loaded_at, models_only=True)
    warehouse = build.publish_all().warehouse
    publishing.refresh_catalog(warehouse, {schema: as_of})
    return publishing.describe_published(spark, schema)


def merge_encounter_loads(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Upsert the billing loads into staging, and return all visits with their merge action."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    loads = sources.read_feed("encounter_loads")
    store = EncounterStore(warehouse, sources, loaded_at)
    start_version = store.table.version()
    matched = store.merge(loads, keep_matched=True)
    publishing.refresh_catalog(warehouse)
    return store.compared_with(start_version, matched)


def merge_employee_loads(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Upsert the HR loads into staging, and return the inserted, updated and removed employees."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    loads = sources.read_feed("employee_loads")
    store = EmployeeStore(warehouse, sources, loaded_at)
    start_version = store.table.version()
    store.merge(loads)
    publishing.refresh_catalog(warehouse)
    return store.changes_since(start_version)


def incremental_volume_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Merge the billing loads and recompute the stored volume for the affected months only."""
    layers = Layers(spark, source_dir, Warehouse(spark, warehouse_dir).location)
    loads = layers.sources.read_feed("encounter_loads")
    store = EncounterStore(layers.warehouse, layers.sources, loaded_at)
    if not layers.is_stored("int_encounter_volume"):
        layers.store("int_encounter_volume")
    store.merge(loads)
    volume = refreshes.refresh_volume(layers)
    publishing.refresh_catalog(layers.warehouse)
    return volume


def incremental_marts_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Apply both feeds' loads incrementally to every layer, and return the cost mart.

    A new warehouse is first built from the extracts. A missing feed or column leaves the warehouse
    unchanged.
    """
    sources = Sources(spark, source_dir)
    employees = sources.read_feed("employee_loads")
    visits = sources.read_feed("encounter_loads")
    layers = _ensure_built(
        spark, source_dir, warehouse_dir, loaded_at, store_staging=True
    )
    EmployeeStore(layers.warehouse, sources, loaded_at).merge(employees)
    EncounterStore(layers.warehouse, sources, loaded_at).merge(visits)
    refreshes.refresh_volume(layers)
    mart = refreshes.refresh_costs(layers)
    publishing.refresh_catalog(layers.warehouse)
    return mart


def annual_cost_snapshots(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    years: tuple[int, ...] = (),
) -> DataFrame:
    """Archive annual costs for all or selected years, and return a year-over-year comparison."""
    layers = Layers(spark, source_dir, warehouse_dir)
    snapshots = archive.archive_years(
        Warehouse(spark, warehouse_dir),
        layers["stg_employees"],
        layers["stg_encounters"],
        years,
    )
    return archive.with_prior_year(snapshots)


def load_encounter_exports(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load CSV visit exports, quarantining malformed lines."""
    lines = Sources(spark, source_dir).read("encounter_exports")
    return exports.load_lines(Warehouse(spark, warehouse_dir), lines)


def _ensure_built(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    loaded_at: datetime,
    store_staging: bool = False,
) -> Layers:
    """Build any missing models from the extracts, and return the warehouse's layers."""
    warehouse = Warehouse(spark, warehouse_dir)
    if missing := [name for name in MODELS if not warehouse.table(name).exists()]:
        build = Build(
            spark,
            source_dir,
            warehouse.location,
            loaded_at,
            store_staging=store_staging,
        )
        for name in missing:
            build.publish(name)
    return Layers(spark, source_dir, warehouse.location)
