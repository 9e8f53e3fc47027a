"""Query entry points for data quality checks, column tests and reconciliations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caretally.domain import AS_OF, LOADS_AS_OF
from caretally.models.encounters import COUNTED_COLUMNS, VISIT_COLUMNS
from caretally.models.layers import (
    MODELS,
    RAW_TABLES,
    Build,
    Layers,
    get_layer,
    publish_view,
)
from caretally.operators.frames import with_label_columns, union_all
from caretally.plans.publishing import refresh_catalog
from caretally.quality import column_tests, history, monitoring, reconciliation, suites
from caretally.quality.column_tests import ADVISORY_TESTS, DECLARED_TESTS
from caretally.sources.landing import Sources
from caretally.sources.schemas import FEEDS, SCHEMAS
from caretally.sources.warehouse import Warehouse


def quality_checks_employees(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run the 21 checks on staged employees and publish the results as a view."""
    employees = Layers(spark, source_dir, warehouse_dir)["stg_employees"]
    return publish_view(
        "quality_checks_employees", suites.audit_employees(employees, as_of)
    )


def quality_checks_encounters(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run the 18 checks on staged encounters and publish the results as a view."""
    encounters = Layers(spark, source_dir, warehouse_dir)["stg_encounters"]
    return publish_view(
        "quality_checks_encounters", suites.audit_encounters(encounters, as_of)
    )


def quality_checks_intermediate(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the 21 checks on the intermediate tables and their derived metrics; publish a view."""
    layers = _materialize_shared_layers(
        spark, source_dir, warehouse_dir, COUNTED_COLUMNS
    )
    audit = suites.audit_intermediate(
        layers["int_encounter_volume"], layers["int_cost_per_wrvu"]
    )
    return publish_view("quality_checks_intermediate", audit)


def quality_checks_mart(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the 20 checks on the marts and publish the results as a view."""
    layers = _materialize_shared_layers(
        spark, source_dir, warehouse_dir, COUNTED_COLUMNS
    )
    audit = suites.audit_marts(
        layers["mart_encounter_volume_trend"], layers["mart_cost_per_wrvu"]
    )
    return publish_view("quality_checks_mart", audit)


def quality_checks_employees_draft(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run the analysts' 24 employee checks, with draft worker types and data type checks."""
    employees = Layers(spark, source_dir, warehouse_dir)["stg_employees"]
    return suites.audit_employees(employees, as_of, draft=True)


def quality_checks_encounters_draft(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run the analysts' 20 encounter checks, with draft accepted values and data type checks."""
    encounters = Layers(spark, source_dir, warehouse_dir)["stg_encounters"]
    return suites.audit_encounters(encounters, as_of, draft=True)


def failing_checks(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    include_totals: bool = True,
) -> DataFrame:
    """List the findings of all four check suites for post-build triage."""
    layers = _materialize_shared_layers(spark, source_dir, warehouse_dir, VISIT_COLUMNS)
    return suites.list_findings(suites.audit_all(layers, as_of), include_totals)


def record_quality_checks(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Audit the current warehouse, record the run and return its results with regression flags."""
    location = Warehouse(spark, warehouse_dir).location
    layers = _materialize_shared_layers(spark, source_dir, location, VISIT_COLUMNS)
    history.record_run(layers, as_of)
    return history.with_regressions(layers.warehouse).filter(col("run_date") == as_of)


def quality_check_history(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    extract_date: date = AS_OF,
    refresh_date: date = LOADS_AS_OF,
) -> DataFrame:
    """Build and audit without the nightly loads, then with them, and return the check history."""
    warehouse = Warehouse(spark, warehouse_dir)
    for run_date, with_loads in ((extract_date, False), (refresh_date, True)):
        build = Build(spark, source_dir, warehouse.location, with_loads=with_loads)
        history.record_run(build.publish_all(), run_date)
    refresh_catalog(warehouse)
    return history.with_regressions(warehouse)


def checks_before_and_after_staging(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compare issue counts in raw and staged data to show which issues cleaning resolves."""
    return suites.compare_raw_and_staged(
        Layers(spark, source_dir, warehouse_dir), as_of
    )


def schema_test_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    layer: str = "all",
) -> DataFrame:
    """Run the 74 declared column tests, or those of one layer, and count failures per test.

    The layers are ``source``, ``staging``, ``intermediate`` and ``mart``.
    """
    relations = [name for name in DECLARED_TESTS if layer in ("all", get_layer(name))]
    if not relations:
        raise ValueError(f"Unknown layer: {layer}")
    encounter_cols = sorted(
        {*COUNTED_COLUMNS, *DECLARED_TESTS["stg_encounters"].not_null}
    )
    layers = _materialize_shared_layers(
        spark, source_dir, warehouse_dir, encounter_cols
    )
    return union_all(
        with_label_columns(
            column_tests.run_tests(layers[name], DECLARED_TESTS[name]), relation=name
        )
        for name in relations
    )


def source_test_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return raw rows with nulls in required columns, for the source owners to fix."""
    sources = Sources(spark, source_dir)
    return union_all(
        column_tests.find_failing_source_rows(name, sources.read(name))
        for name in RAW_TABLES
    )


def column_test_failing_values(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the values that fail a unique or accepted-values test in any model."""
    layers = _materialize_shared_layers(
        spark, source_dir, warehouse_dir, [*COUNTED_COLUMNS, "encounter_key"]
    )
    return union_all(
        with_label_columns(
            column_tests.find_failing_values(layers[name], spec), relation=name
        )
        for name, spec in [*DECLARED_TESTS.items(), *ADVISORY_TESTS.items()]
        if spec.value_tests
    )


def null_rate_alert(
    spark: SparkSession,
    source_dir: str,
    *,
    threshold: float = monitoring.NULL_THRESHOLD,
) -> DataFrame:
    """Compute the null rate of every source column and flag those above the threshold."""
    sources = Sources(spark, source_dir)

    def get_null_rates(name: str) -> DataFrame:
        return monitoring.compute_null_rates(
            sources.read(name), SCHEMAS[name].names, threshold
        )

    return union_all(
        with_label_columns(get_null_rates(name), relation=name) for name in RAW_TABLES
    )


def data_freshness(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each staged relation's last load time and its count of pending feed rows."""
    layers = Layers(spark, source_dir, warehouse_dir)

    def get_freshness(name: str) -> DataFrame:
        (extract,) = MODELS[name].inputs
        return with_label_columns(
            monitoring.compute_freshness(layers[name], layers[FEEDS[extract]]),
            relation=name,
        )

    return union_all(map(get_freshness, ["stg_employees", "stg_encounters"]))


def staging_row_reconciliation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw rows that staging drops and reconcile row counts for both sources."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    reports = []
    for name, (find_dropped, reasons) in reconciliation.DROP_RULES.items():
        raw = sources.read(name)
        quarantine = warehouse.table(f"quarantine_{name}")
        quarantine.replace(find_dropped(raw))
        outcomes = reconciliation.count_row_outcomes(
            quarantine.read(), reasons, raw.count()
        )
        reports.append(with_label_columns(outcomes, relation=name))
    return union_all(reports)


def wrvu_attribution_gaps(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report monthly completed wRVUs the cost mart attributes to one, multiple or no employees."""
    layers = Layers(spark, source_dir, warehouse_dir)
    return reconciliation.compute_wrvu_attribution(
        layers["stg_employees"], layers["stg_encounters"]
    )


def _materialize_shared_layers(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    encounter_cols: list[str],
) -> Layers:
    """Materialize the expensive models that a multi-layer audit reads more than once."""
    layers = Layers(spark, source_dir, warehouse_dir).keep(
        "stg_encounters", columns=encounter_cols
    )
    return layers.keep("stg_employees", "int_encounter_volume", "int_cost_per_wrvu")
