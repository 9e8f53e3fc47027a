"""Full builds of all models, with optional data quality tests between layers."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from caretally.functions.numbers import total
from caretally.models.layers import MODELS, RAW_TABLES, Build, Layers, publish_view
from caretally.operators.frames import with_label_columns, literal_rows, union_all
from caretally.quality.column_tests import DECLARED_TESTS, run_tests
from caretally.quality.suites import audit_all

# Maps each gated build mode to the relations whose test failures are warnings instead of errors.
BUILD_MODES = {"strict": (), "warn_sources": RAW_TABLES}


class RelationBuildResult(NamedTuple):
    """The outcome for one relation in a gated build."""

    relation: str
    status: str
    row_count: int | None = None
    failed_tests: int | None = None


def build_and_audit(build: Build, as_of: date) -> DataFrame:
    """Publish all models and the four audit suites, and return the row count of each."""
    layers = build.publish_all()
    published = [
        (name, "table" if layers.is_stored(name) else "view", layers[name])
        for name in MODELS
    ]
    for name, audit in audit_all(layers, as_of).items():
        published.append((name, "view", publish_view(name, audit)))
    return union_all(
        with_label_columns(
            df.agg(count("*").alias("row_count")),
            relation=name,
            materialization=materialization,
        )
        for name, materialization, df in published
    )


def run_gated_build(build: Build, mode: str) -> DataFrame:
    """Test the sources, then publish and test each model, skipping those downstream of an error.

    A skipped model keeps its previous version; a model that fails its own tests stays published.
    Staging models should be materialized, since a view would still expose invalid source data.
    """
    if mode not in BUILD_MODES:
        raise ValueError(f"Unknown build mode: {mode}")
    results: dict[str, RelationBuildResult] = {}
    for name in [*RAW_TABLES, *MODELS]:
        inputs = MODELS[name].inputs if name in MODELS else ()
        if any(results[upstream].status in ("error", "skipped") for upstream in inputs):
            results[name] = RelationBuildResult(name, "skipped")
            continue
        df = build.publish(name) if name in MODELS else build.layers[name]
        num_failed = sum(
            not test.passed for test in run_tests(df, DECLARED_TESTS[name]).collect()
        )
        severity = "warn" if name in BUILD_MODES[mode] else "error"
        results[name] = RelationBuildResult(
            name, severity if num_failed else "pass", df.count(), num_failed
        )
    schema = StructType.fromDDL(
        "relation string, status string, row_count long, failed_tests long"
    )
    return literal_rows(build.warehouse.spark, schema, results.values())


def summarize_clustered_models(layers: Layers) -> DataFrame:
    """Aggregate row counts and wRVUs for each clustered model by its first clustering column."""

    def summarize_model(name: str) -> DataFrame:
        cluster_value = (
            col(MODELS[name].clustering[0]).cast("string").alias("cluster_value")
        )
        totals = [
            count("*").alias("row_count"),
            total("total_wrvu").alias("total_wrvu"),
        ]
        return with_label_columns(
            layers[name].groupBy(cluster_value).agg(*totals), relation=name
        )

    return union_all(
        summarize_model(name) for name, model in MODELS.items() if model.clustering
    )


def summarize_marts(layers: Layers) -> DataFrame:
    """Union the main measures of both marts, filling missing columns with nulls."""
    volume_mart = "mart_encounter_volume_trend"
    cost_mart = "mart_cost_per_wrvu"
    volume = with_label_columns(
        layers[volume_mart], relation=volume_mart
    ).withColumnsRenamed(
        {"completed_visits": "completed_count", "rank_in_month": "mart_rank"}
    )
    costs = with_label_columns(
        layers[cost_mart], relation=cost_mart
    ).withColumnsRenamed(
        {"completed_encounters": "completed_count", "cost_efficiency_rank": "mart_rank"}
    )
    keys = ["relation", "encounter_month", "visit_type", "employee_key"]
    measures = ["completed_count", "total_wrvu", "cost_per_wrvu", "mart_rank"]
    return volume.unionByName(costs, allowMissingColumns=True).select(*keys, *measures)
