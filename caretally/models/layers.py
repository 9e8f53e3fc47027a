"""Registry of the six models, with their dependencies and materialization.

::

    raw_encounters -> stg_encounters -+-> int_encounter_volume -> mart_encounter_volume_trend
                                      +-> int_cost_per_wrvu    -> mart_cost_per_wrvu
    raw_employees  -> stg_employees  -----^
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caretally.cluster import is_small_input, write_scratch_table
from caretally.domain import LOADED_AT
from caretally.models import staging
from caretally.models.cost import cost_per_wrvu, cost_rankings
from caretally.models.employees import stage_employees
from caretally.models.encounters import (
    COUNTED_COLUMNS,
    VISIT_COLUMNS,
    stage_encounters,
    stage_working_copy,
)
from caretally.models.staging import Recipe
from caretally.models.volume import encounter_volume, volume_trend
from caretally.sources.exports import load_lines
from caretally.sources.landing import Sources
from caretally.sources.warehouse import Warehouse

SOURCE = "source"
STAGING = "staging"
INTERMEDIATE = "intermediate"
MART = "mart"


@dataclass(frozen=True)
class Model:
    """A transformation, its inputs, and the clustering columns that reports filter on."""

    layer: str
    transform: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    clustering: tuple[str, ...] = ()


RAW_TABLES = tuple(staging.STAGING_MODEL_BY_SOURCE)

# Models are listed in dependency order.
MODELS = {
    "stg_employees": Model(STAGING, stage_employees, ("raw_employees",)),
    "stg_encounters": Model(STAGING, stage_encounters, ("raw_encounters",)),
    "int_encounter_volume": Model(INTERMEDIATE, encounter_volume, ("stg_encounters",)),
    "int_cost_per_wrvu": Model(
        INTERMEDIATE, cost_per_wrvu, ("stg_employees", "stg_encounters")
    ),
    "mart_encounter_volume_trend": Model(
        MART, volume_trend, ("int_encounter_volume",), ("encounter_month", "visit_type")
    ),
    "mart_cost_per_wrvu": Model(
        MART,
        cost_rankings,
        ("int_cost_per_wrvu",),
        ("service_line", "cost_efficiency_rank"),
    ),
}


def get_layer(relation: str) -> str:
    """Return the layer of a model or source table."""
    return MODELS[relation].layer if relation in MODELS else SOURCE


class Layers:
    """Resolves any model or source table by name, as in ``layers["mart_cost_per_wrvu"]``.

    Builds, merges and reports all resolve names here. A model that is stored in ``warehouse_dir``
    is read from there. Any other is computed from its inputs, once per instance. Raw tables resolve
    to the sources that the warehouse was built from, including ingested loads and exports.

    If staging has set ``may_share_ids``, only those visits are checked for duplicate ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        warehouse_dir: str | None = None,
        loaded_at: datetime = LOADED_AT,
    ):
        self.sources = Sources(spark, source_dir)
        self.warehouse = Warehouse(spark, warehouse_dir) if warehouse_dir else None
        self.may_share_ids: DataFrame | None = None
        self._plain_recipe = Recipe(self.sources.location, loaded_at)
        self._recipes: dict[str, Recipe] = {}
        self._kept: dict[str, Sequence[str]] = {}
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._obtain(name)
        return self._frames[name]

    def __setitem__(self, name: str, rows: DataFrame) -> None:
        """Override a relation with ``rows`` for all subsequent computations."""
        self._frames[name] = rows
        if name == staging.ENCOUNTERS:
            self.may_share_ids = None

    def several(self, names: Iterable[str]) -> list[DataFrame]:
        """Return the DataFrame for each named relation."""
        return [self[name] for name in names]

    def follow(self, recipe: Recipe) -> "Layers":
        """Use ``recipe`` to read and stage the sources, overriding any published recipe."""
        self._recipes = dict.fromkeys(staging.STAGING_MODEL_BY_SOURCE.values(), recipe)
        return self

    def recipe(self, model: str) -> Recipe:
        """Return the recipe (sources and options) for a staging model."""
        if model not in self._recipes:
            published_recipe = self.warehouse and staging.get_published_recipe(
                self.warehouse, model
            )
            self._recipes[model] = published_recipe or self._plain_recipe
        return self._recipes[model]

    def is_stored(self, name: str) -> bool:
        """Return whether a model is materialized in the warehouse."""
        if self.warehouse is None:
            return False
        if get_layer(name) == STAGING:
            return staging.is_stored(self.warehouse, name)
        return self.warehouse.table(name).exists()

    def compute(self, name: str) -> DataFrame:
        """Apply a model's transformation to its inputs."""
        model = MODELS[name]
        staging_args = (
            self.recipe(name).arguments(name) if model.layer == STAGING else ()
        )
        options = {}
        if name == "stg_encounters":
            options["stored"] = name in self._kept
        if name == "int_cost_per_wrvu":
            options["stored"] = "stg_encounters" in self._kept or self.is_stored(
                "stg_encounters"
            )
            options["may_share_ids"] = self.may_share_ids
        return model.transform(*self.several(model.inputs), *staging_args, **options)

    def keep(self, *names: str, columns: Sequence[str] = ("*",)) -> "Layers":
        """Materialize ``columns`` of these models when first computed, for repeated reads."""
        self._kept |= dict.fromkeys(names, columns)
        return self

    def store(
        self, name: str, rows: DataFrame | None = None, clustered: bool = False
    ) -> DataFrame:
        """Overwrite an intermediate table or mart with ``rows``, or recompute it from its inputs.

        Downstream models and the model's temp view read the stored rows. ``clustered``
        range-partitions and sorts a mart into non-overlapping files to enable file skipping. Once
        clustered, a mart stays clustered on later writes.
        """
        table = self.warehouse.table(name)
        cluster_columns = MODELS[name].clustering
        metadata = {}
        rows = self.compute(name) if rows is None else rows
        if cluster_columns and (clustered or table.notes().get("clustered")):
            rows = rows.repartitionByRange(*cluster_columns).sortWithinPartitions(
                *cluster_columns
            )
            metadata["clustered"] = True
        if name == "int_encounter_volume":
            # An incremental refresh recomputes the months that have changed since this version.
            visit_table = staging.visit_table(self.warehouse)
            metadata["detail_version"] = (
                visit_table.version() if self.is_stored("stg_encounters") else 0
            )
        table.replace(rows, **metadata)
        self[name] = publish_view(name, table.read())
        return self[name]

    def _obtain(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            recipe = self.recipe(staging.STAGING_MODEL_BY_SOURCE[name])
            return recipe.raw_rows(self.sources.spark, name, self.warehouse)
        if name not in MODELS:
            return self.sources.read(name)
        if not self.is_stored(name):
            rows = self.compute(name)
            return (
                _materialize_model(name, rows.select(*self._kept[name]))
                if name in self._kept
                else rows
            )
        if get_layer(name) == STAGING:
            return staging.read(self.warehouse, name)
        return self.warehouse.table(name).read()


class Build:
    """A full-refresh run that recomputes models from the sources and publishes them.

    ``with_loads`` and ``with_exports`` append all nightly load rows and all parseable export lines
    to the raw input. ``repair_npis`` strips a trailing ".0" from visit NPIs. Staging models are
    published as views and computed once per run in scratch storage, unless ``store_staging``
    materializes them as tables for later incremental merges.

    Set ``models_only`` if the run does not audit the visits afterwards. ``layers`` then holds only
    the visit columns that downstream models read, while the view still exposes all columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        warehouse_dir: str | None = None,
        loaded_at: datetime = LOADED_AT,
        *,
        with_loads: bool = False,
        with_exports: bool = False,
        repair_npis: bool = False,
        store_staging: bool = False,
        models_only: bool = False,
    ):
        source = Sources(spark, source_dir).qualified()
        load_sources = (source,) if with_loads else ()
        self.recipe = Recipe(source, loaded_at, load_sources, with_exports, repair_npis)
        self.warehouse = Warehouse(spark, warehouse_dir)
        self.layers = Layers(spark, source, self.warehouse.location).follow(self.recipe)
        self.layers.keep(staging.ENCOUNTERS)
        self._store_staging = store_staging
        self._models_only = models_only

    def publish(self, name: str, clustered: bool = False) -> DataFrame:
        """Rebuild a model and register it as a temp view of the same name."""
        if get_layer(name) != STAGING:
            return self.layers.store(name, clustered=clustered)
        if self._store_staging:
            staging.store(self.warehouse, name, self.recipe)
            rows = materialized = staging.read(self.warehouse, name)
        elif name == staging.ENCOUNTERS and not is_small_input(
            self.layers["raw_encounters"]
        ):
            return self._publish_many_visits()
        else:
            rows = self.layers.compute(name)
            if self._models_only and name == staging.ENCOUNTERS:
                materialized = _materialize_model(name, rows.select(*COUNTED_COLUMNS))
            else:
                rows = materialized = _materialize_model(name, rows)
            staging.define_view(self.warehouse, name, self.recipe, rows.schema)
        self.layers[name] = materialized
        return publish_view(name, rows)

    def publish_all(self, clustered: bool = False) -> Layers:
        """Publish all six models in order, or none if a source is missing or lacks a column."""
        if self.recipe.with_exports:
            *_, export_lines = map(
                self.layers.sources.read, [*RAW_TABLES, "encounter_exports"]
            )
            load_lines(self.warehouse, export_lines)
        self.layers.several(RAW_TABLES)
        for name in MODELS:
            self.publish(name, clustered)
        return self.layers

    def _publish_many_visits(self) -> DataFrame:
        name = staging.ENCOUNTERS
        raw = self.layers["raw_encounters"]
        columns = COUNTED_COLUMNS if self._models_only else VISIT_COLUMNS
        working_copy = stage_working_copy(raw, *self.recipe.arguments(name), columns)
        staging.define_view(
            self.warehouse, name, self.recipe, working_copy.visits.schema
        )
        self.layers[name] = (
            working_copy.written if self._models_only else working_copy.visits
        )
        self.layers.may_share_ids = working_copy.may_share_ids
        return publish_view(name, working_copy.visits)


def _materialize_model(model: str, rows: DataFrame) -> DataFrame:
    """Write a model to scratch storage. ``encounter_key`` copies the id, so is derived on read."""
    if model != staging.ENCOUNTERS:
        return write_scratch_table(rows)
    derived_columns = (
        {"encounter_key": col("encounter_id")} if "encounter_id" in rows.columns else {}
    )
    materialized = write_scratch_table(
        rows.drop(*derived_columns) if derived_columns else rows, compression="zstd"
    )
    return materialized.withColumns(derived_columns).select(*rows.columns)


def publish_view(name: str, rows: DataFrame) -> DataFrame:
    """Register ``rows`` as the temp view ``name`` and return the DataFrame."""
    rows.createOrReplaceTempView(name)
    return rows
