"""Test the warehouse state after batch jobs, including interrupted runs and reruns."""

from datetime import date, datetime, timezone
from itertools import pairwise, product
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from caretally.models.layers import MODELS, Build, Layers
from caretally.plans import queries as jobs
from caretally.sources.landing import SourceSchemaError
from caretally.sources.schemas import FEEDS, RAW_ENCOUNTERS
from caretally.sources.warehouse import Warehouse
from tests.awkward_sources import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    employee,
    make_encounter,
    list_files,
    make_dataframe,
    append_source_rows,
    make_load_row,
    collect_rows,
    settings,
    stop_before_commit,
    write_sources,
)

NIGHT_1 = "2025-01-02 02:00"
NIGHT_2 = "2025-01-03 02:00"


@pytest.fixture
def source(tmp_path):
    """Write sources that pass all data tests: one clinician, one encounter in 2023, two in 2024."""
    encounters = [
        make_encounter("X1", encounter_date="2023-05-05"),
        make_encounter("X2"),
        make_encounter("X3"),
    ]
    clinician = employee("E1", npi="1000000001")
    return write_sources(
        tmp_path / "source", raw_employees=[clinician], raw_encounters=encounters
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


def test_build_interrupted_between_tables_completes_on_rerun(spark, source, warehouse):
    with stop_before_commit("int_cost_per_wrvu"):
        jobs.run_all_models(spark, source, warehouse.location)
    run_time = datetime(2025, 2, 3, 4, tzinfo=timezone.utc)
    report = jobs.run_all_models(spark, source, warehouse.location, loaded_at=run_time)

    assert_matches_sql(report, "run_all_models", source)
    assert_matches_sql(
        spark.table("quality_checks_mart"), "quality_checks_mart", source
    )
    assert collect_rows(spark.table("stg_employees"), "loaded_at") == [
        (run_time.replace(tzinfo=None),)
    ]
    for name in ("mart_encounter_volume_trend", "mart_cost_per_wrvu"):
        assert_matches_sql(warehouse.table(name).read(), name, source)


def test_build_publishes_nothing_if_source_is_missing_a_column(
    spark, tmp_path, warehouse
):
    append_source_rows(tmp_path, "raw_employees", [employee("E1")])
    incomplete_df = make_dataframe(spark, "raw_encounters", [make_encounter("X")]).drop(
        "wrvu"
    )
    incomplete_df.write.parquet(str(tmp_path / "raw_encounters.parquet"))
    with pytest.raises(SourceSchemaError, match="wrvu"):
        jobs.run_all_models(spark, tmp_path, warehouse.location)
    assert not list(warehouse.tables())


def test_failed_data_test_skips_only_downstream_models(spark, source, warehouse):
    def build(mode):
        report = jobs.build_with_test_gates(
            spark, source, warehouse.location, mode=mode
        )
        statuses = collect_by_key(report, "relation", "status")
        return {
            relation: status
            for relation, status in statuses.items()
            if status != "pass"
        }

    assert build("strict") == {}
    append_source_rows(
        source, "raw_employees", [employee(None), employee("E2", hire_date=None)]
    )
    skipped_models = {"int_cost_per_wrvu": "skipped", "mart_cost_per_wrvu": "skipped"}
    assert (
        build("strict")
        == {"raw_employees": "error", "stg_employees": "skipped"} | skipped_models
    )
    assert warehouse.table("stg_employees").read().count() == 1

    assert (
        build("warn_sources")
        == {"raw_employees": "warn", "stg_employees": "error"} | skipped_models
    )
    assert warehouse.table("stg_employees").read().count() == 2
    assert warehouse.table("mart_encounter_volume_trend").version() == 3
    assert warehouse.table("mart_cost_per_wrvu").version() == 1
    with pytest.raises(ValueError, match="Unknown build mode"):
        build("lenient")


def test_gated_warehouse_build_defaults_to_strict_mode(spark, source, warehouse):
    jobs.build_with_test_gates(spark, source, warehouse.location)
    append_source_rows(
        source, "raw_encounters", [make_encounter(None), make_encounter("X4")]
    )
    report = jobs.build_with_test_gates(spark, source, warehouse.location)
    assert set(collect_rows(report, "build_mode")) == {("strict",)}
    assert Layers(spark, source, warehouse.location)["stg_encounters"].count() == 3
    assert warehouse.table("int_encounter_volume").version() == 1


def test_staging_materialization_is_opt_in_and_reported(spark, source, warehouse):
    def build_then_append(new_id, **options):
        report = jobs.run_all_models(spark, source, warehouse.location, **options)
        append_source_rows(source, "raw_encounters", [make_encounter(new_id)])
        staged = Layers(spark, source, warehouse.location)["stg_encounters"]
        return (
            collect_by_key(report, "relation", "materialization")["stg_encounters"],
            staged.count(),
        )

    assert build_then_append("X4") == ("view", 4)
    assert not list_files(f"{warehouse.location}/stg_encounters/data")
    assert build_then_append("X5", store_staging=True) == ("table", 4)


def test_backfill_propagates_exported_and_repaired_encounters(spark, source, warehouse):
    line_template = (
        "{},P-{},B,1000000001.0,12/05/2024,Clinic,Follow-up,Completed,{},100"
    )
    lines = [
        line_template.format("X2", "X2", 1),
        line_template.format("X7", "X7", 4),
        "cut,off",
    ]
    append_source_rows(
        source,
        "encounter_exports",
        [(n, "a.csv", n, line) for n, line in enumerate(lines, 2)],
    )
    invalid_npi_encounters = [
        make_encounter("X8", provider_npi="1000000001.0", wrvu="8"),
        make_encounter("X9", provider_name="B", provider_npi=None, wrvu="10"),
    ]
    append_source_rows(source, "raw_encounters", invalid_npi_encounters)
    for _ in range(2):
        metrics = jobs.backfill_and_repair_build(spark, source, warehouse.location)
    assert sorted(collect_rows(metrics), key=str) == [
        ("mart_cost_per_wrvu", None, None, "E1", 6, 25.0, 4000.0, 1),
        (
            "mart_encounter_volume_trend",
            date(2023, 5, 1),
            "FOLLOW-UP",
            None,
            1,
            1.0,
            None,
            1,
        ),
        (
            "mart_encounter_volume_trend",
            date(2024, 12, 1),
            "FOLLOW-UP",
            None,
            5,
            24.0,
            None,
            1,
        ),
    ]
    staged = Layers(spark, source, warehouse.location)["stg_encounters"]
    assert collect_rows(staged.groupBy("provider_npi").count()) == [("1000000001", 6)]
    assert warehouse.table("quarantine_encounter_exports").read().count() == 1

    jobs.run_all_models(spark, source, warehouse.location)
    for name in ("stg_encounters", "mart_cost_per_wrvu"):
        assert_matches_sql(
            Layers(spark, source, warehouse.location)[name], name, source
        )


def test_full_refresh_matches_initial_build_on_extracts_plus_loads(
    spark, tmp_path, warehouse
):
    tables = make_edge_case_tables(seed=11)
    source = write_sources(tmp_path / "source", **tables)
    combined_tables = {
        name: tables[name] + tables[feed] for name, feed in FEEDS.items()
    }
    combined_source = write_sources(tmp_path / "grown", **combined_tables)

    jobs.daily_full_refresh(spark, source, warehouse.location)
    mart = warehouse.table("mart_cost_per_wrvu")
    assert_matches_sql(mart.read(version=1), "mart_cost_per_wrvu", source)
    with stop_before_commit("mart_cost_per_wrvu"):
        jobs.daily_full_refresh(spark, source, warehouse.location)
    assert_matches_sql(mart.read(), "mart_cost_per_wrvu", combined_source)

    result = jobs.daily_full_refresh(spark, source, warehouse.location)
    assert_matches_sql(result, "mart_cost_per_wrvu", combined_source)
    for name in MODELS:
        assert_matches_sql(
            Layers(spark, source, warehouse.location)[name], name, combined_source
        )


def test_clustered_mart_files_stay_sorted_and_non_overlapping(
    spark, awkward_dir, warehouse
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        jobs.publish_clustered_marts(spark, awkward_dir, warehouse.location)
        jobs.daily_full_refresh(spark, awkward_dir, warehouse.location)

    def read_clustering_keys(path, columns):
        rows = pq.read_table(urlparse(path).path).to_pylist()
        return [[(row[c] is not None, row[c]) for c in columns] for row in rows]

    for name, version in product(
        ["mart_encounter_volume_trend", "mart_cost_per_wrvu"], [1, 2]
    ):
        paths = warehouse.table(name).read(version=version).inputFiles()
        keys_per_file = sorted(
            read_clustering_keys(path, MODELS[name].clustering) for path in paths
        )
        assert len(keys_per_file) > 1
        assert all(
            a < b for a, b in pairwise(key for keys in keys_per_file for key in keys)
        )


def test_late_arriving_load_does_not_overwrite_newer_correction(
    spark, source, warehouse
):
    def merge(*loads):
        # This directory has no extract: merging into an existing table must not depend on one.
        loads_dir = f"{source}-{loads[0]['load_row_id']}"
        append_source_rows(loads_dir, "encounter_loads", loads)
        result = jobs.merge_encounter_loads(spark, loads_dir, warehouse.location)
        return collect_by_key(result, "encounter_id", "wrvu", "merge_action")

    jobs.merge_encounter_loads(spark, source, warehouse.location)
    newer_loads = [
        make_load_row(1, NIGHT_2, make_encounter(encounter_id, wrvu="9"))
        for encounter_id in ("X2", "X4")
    ]
    with stop_before_commit("stg_encounters"):
        merge(*newer_loads)
    unchanged = {"X1": (1, "unchanged"), "X3": (1, "unchanged")}
    assert merge(*newer_loads) == unchanged | {
        "X2": (9, "updated"),
        "X4": (9, "inserted"),
    }

    older_loads = [
        make_load_row(7, NIGHT_1, make_encounter("X2", wrvu="5")),
        make_load_row(8, NIGHT_1, make_encounter("X3")),
    ]
    assert merge(*older_loads) == unchanged | {
        "X2": (9, "unchanged"),
        "X4": (9, "unchanged"),
    }


def test_stale_version_does_not_reinsert_removed_employee(spark, source, warehouse):
    def merge(row_id, **overrides):
        append_source_rows(
            source,
            "employee_loads",
            [make_load_row(row_id, NIGHT_1, employee("E1", **overrides))],
        )
        changes = jobs.merge_employee_loads(spark, source, warehouse.location)
        return collect_by_key(changes, "employee_id", "change_type")

    assert merge(1, fte=None, last_updated="2025-01-10") == {"E1": "removed"}
    assert merge(2, last_updated="2025-01-05") == {}
    assert merge(3, last_updated="2025-01-20") == {"E1": "inserted"}


def test_annual_snapshot_rerun_overwrites_only_requested_year(spark, source, warehouse):
    jobs.annual_cost_snapshots(spark, source, warehouse.location)
    salary_update = employee(
        "E1", npi="1000000001", annual_salary="300000", last_updated="2025-02-01"
    )
    append_source_rows(source, "raw_employees", [salary_update])
    snapshots = jobs.annual_cost_snapshots(
        spark, source, warehouse.location, years=(2024,)
    )
    expected = {2023: (100_000.0, None), 2024: (150_000.0, 50.0)}
    assert (
        collect_by_key(snapshots, "snapshot_year", "cost_per_wrvu", "pct_cost_change")
        == expected
    )


def test_loading_exports_is_idempotent(spark, source, warehouse):
    valid_line = 'X9,P9,"DOE, JO",1,17-Apr-2023,Clinic,Procedure,Completed,1.5,'
    lines = [
        (1, "a.csv", 1, "header"),
        (2, "a.csv", 2, valid_line),
        (3, "a.csv", 3, "cut,off"),
    ]
    append_source_rows(source, "encounter_exports", lines)
    with stop_before_commit("quarantine_encounter_exports"):
        jobs.load_encounter_exports(spark, source, warehouse.location)
    append_source_rows(source, "encounter_exports", [(4, "b.csv", 2, valid_line)])
    jobs.load_encounter_exports(spark, source, warehouse.location)
    files = list_files(warehouse.location)
    result = jobs.load_encounter_exports(spark, source, warehouse.location)
    assert list_files(warehouse.location) == files

    accepted = warehouse.table("exported_encounters").read()
    assert accepted.schema == RAW_ENCOUNTERS and accepted.count() == 2
    assert collect_by_key(result, "line_id", "provider_name") == {
        2: "DOE, JO",
        3: None,
        4: "DOE, JO",
    }
    quarantine = warehouse.table("quarantine_encounter_exports").read()
    assert collect_rows(quarantine) == [(3, "a.csv", 3, "cut,off", "bad_layout")]


def test_encounter_key_is_derived_on_read_and_not_stored(spark, awkward_dir):
    encounters = Build(spark, awkward_dir).publish("stg_encounters")
    assert "encounter_key" not in spark.read.parquet(*encounters.inputFiles()).columns
    keys, ids = zip(*collect_rows(encounters, "encounter_key", "encounter_id"))
    assert keys == ids
