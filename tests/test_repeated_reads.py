"""Test that jobs limit repeated scans of large inputs and match the reference SQL on edge cases."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from caretally.cluster import PartitionedScratchTable, scratch_scope
from caretally.domain import AS_OF, LOADED_AT
from caretally.models.encounters import (
    COUNTED_COLUMNS,
    stage_encounters,
    stage_working_copy,
)
from caretally.models.layers import Build
from caretally.plans.queries import merge_encounter_loads, publish_catalog
from caretally.plans.view_statements import build_staging_sql
from caretally.quality.queries import quality_check_history
from caretally.quality.suites import encounter_suite, run_suite
from caretally.sources.landing import Sources
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    employee,
    make_encounter,
    list_files,
    append_source_rows,
    make_load_row,
    get_physical_plan,
    rows_moved,
    collect_rows,
    settings,
    write_sources,
)

VISIT_COUNT = 20_000


@pytest.fixture(scope="module")
def many_visits_dir(tmp_path_factory):
    """Valid visits, a duplicate, a reused ID and a null NPI, followed by an update and an insert."""
    visits = [make_encounter(f"X{n}") for n in range(VISIT_COUNT)]
    dirty_visits = [
        visits[0],
        make_encounter("X1", patient_mrn="P-other"),
        make_encounter("Y", provider_npi=None),
    ]
    loads = [
        make_encounter("X2", wrvu="5"),
        make_encounter("X3", patient_mrn="P-other"),
    ]
    return write_sources(
        tmp_path_factory.mktemp("many_visits"),
        raw_employees=[employee("E1", npi="1000000001")],
        raw_encounters=visits + dirty_visits,
        encounter_loads=[
            make_load_row(n, "2025-02-02", row) for n, row in enumerate(loads)
        ],
    )


@pytest.fixture
def only_visits_are_large(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        yield


def test_build_and_audit_read_each_visit_five_times(
    spark, many_visits_dir, only_visits_are_large
):
    with rows_moved(spark) as metrics:
        history = quality_check_history(spark, many_visits_dir)
    duplicate_checks = history.filter("check_name = 'duplicate_encounter_ids'").orderBy(
        "run_date"
    )
    assert collect_rows(duplicate_checks, "issue_count", "regressed") == [
        (1, False),
        (2, True),
    ]
    assert metrics["read"] / VISIT_COUNT < 2 * 5.1


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_large_build_and_audit_match_sql_on_edge_cases(
    spark, request, tables, as_if_large
):
    source = request.getfixturevalue(tables)
    build = Build(spark, source)
    for name in ("stg_encounters", "int_cost_per_wrvu"):
        assert_matches_sql(build.publish(name), name, source)
    audit = run_suite(encounter_suite(AS_OF), build.layers)
    assert_matches_sql(audit, "quality_checks_encounters", source)


def test_working_copy_npi_repair_matches_staging(spark, awkward_dir):
    raw = Sources(spark, awkward_dir).read_with_loads("raw_encounters")
    working_copy = stage_working_copy(raw, LOADED_AT, strip_float_suffix=True)
    expected = stage_encounters(raw, LOADED_AT, strip_float_suffix=True)
    assert_same_rows(collect_rows(working_copy.visits), collect_rows(expected))


def test_visits_that_only_share_an_id_are_not_shuffled(spark, as_if_large):
    # Each synthetic department holds 64 pseudorandom bytes, so compression cannot hide a shuffle.
    raw = spark.range(VISIT_COUNT, numPartitions=2).selectExpr(
        "'X' AS encounter_id",
        "CAST(id AS string) AS patient_mrn",
        "'A' AS provider_name",
        "'1000000001' AS provider_npi",
        "DATE '2024-01-01' AS encounter_date",
        "sha2(CAST(id AS string), 512) AS department",
        "'Follow-up' AS visit_type",
        "'Completed' AS encounter_status",
        "CAST(1 AS decimal(12,2)) AS wrvu",
        "CAST(100 AS decimal(12,2)) AS charge_amount",
    )
    with rows_moved(spark) as metrics:
        working_copy = stage_working_copy(raw, LOADED_AT)
    assert (
        working_copy.visits.count() == working_copy.may_share_ids.count() == VISIT_COUNT
    )
    assert metrics["bytes_shuffled"] < VISIT_COUNT * 32


def test_scratch_table_prunes_partitions_and_is_cleaned_up(spark):
    df = spark.range(100).selectExpr("id", "IF(id < 2, 'few', 'many') AS kind")
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    with settings(spark, {max_writers_key: 1}), scratch_scope(spark):
        scratch_table = PartitionedScratchTable(df, by="kind")
        assert spark.conf.get(max_writers_key) == "1"
        with rows_moved(spark) as metrics:
            assert sorted(collect_rows(scratch_table.read("few"))) == [(0,), (1,)]
        folder = Path(urlparse(scratch_table.read("few").inputFiles()[0]).path).parents[
            1
        ]
        assert metrics["read"] == 2 and list_files(folder)
    assert not folder.exists()


def test_publishing_deduplicates_visits_once_for_all_views(
    spark, many_visits_dir, only_visits_are_large
):
    with rows_moved(spark) as metrics:
        catalog_df = publish_catalog(spark, many_visits_dir, schema="many_visits")
    encounter_stats = catalog_df.filter("relation = 'stg_encounters'")
    assert set(collect_rows(encounter_stats, "row_count", "null_count")) == {
        (VISIT_COUNT + 2, 0)
    }
    # Each visit is read four times by the build and seven times by the views.
    assert metrics["read"] / VISIT_COUNT < 11.1


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_column_pruned_copy_and_both_views_match_on_edge_cases(
    spark, request, tables, as_if_large
):
    source = request.getfixturevalue(tables)
    name = "stg_encounters"
    build = Build(spark, source, models_only=True)
    view = build.publish(name)
    assert_matches_sql(view, name, source)
    assert_matches_sql(
        spark.sql(build_staging_sql(build.warehouse, name)), name, source
    )
    assert_same_rows(
        collect_rows(build.layers[name]), collect_rows(view, *COUNTED_COLUMNS)
    )


def test_view_imputes_most_frequent_npi_with_partial_window_group_limit(
    spark, tmp_path
):
    npis_by_name = {
        "most": ["1", "2", "2"],
        "tie": ["2", "10"],
        "tie with junk": ["junk", "3"],
        "junk wins": ["junk", "junk", "4"],
        "nulls abstain": [None, None, "5"],
        "no votes": [],
        None: ["6"],
    }
    reference_visits = [
        make_encounter(f"{name} {n}", provider_name=name, provider_npi=npi)
        for name, npis in npis_by_name.items()
        for n, npi in enumerate(npis)
    ]
    null_npi_visits = [
        make_encounter(
            "Y", patient_mrn=f"P-{name}", provider_name=name, provider_npi=None
        )
        for name in npis_by_name
    ]
    build = Build(
        spark,
        write_sources(tmp_path, raw_encounters=reference_visits + null_npi_visits),
    )
    build.publish("stg_encounters")
    view = spark.sql(build_staging_sql(build.warehouse, "stg_encounters"))
    imputed_npis = collect_by_key(
        view.filter("encounter_id = 'Y'"), "provider_name", "provider_npi"
    )
    assert imputed_npis == dict(
        zip(npis_by_name, ["2", "10", "3", None, "5", None, None])
    )
    assert re.search(
        r"WindowGroupLimit \[provider_name.*, 2, Partial", get_physical_plan(view)
    )


def test_merge_scans_stored_visits_once_for_matches(spark, many_visits_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with rows_moved(spark) as metrics:
            merged = merge_encounter_loads(spark, many_visits_dir)
            actions = collect_rows(merged, "encounter_id", "merge_action")
    changed = sorted(row for row in actions if row[1] != "unchanged")
    assert (
        changed == [("X2", "updated"), ("X3", "inserted")]
        and len(actions) == VISIT_COUNT + 3
    )
    # Each visit is read three times for staging, once for the key lookup and twice for the result.
    assert metrics["read"] / VISIT_COUNT < 6.1


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_large_merge_matches_sql_on_edge_cases(spark, request, tables, as_if_large):
    source = request.getfixturevalue(tables)
    assert_matches_sql(
        merge_encounter_loads(spark, source), "merge_encounter_loads", source
    )


def test_second_merge_compares_against_previously_merged_rows(spark, tmp_path):
    first_batch = [
        make_encounter("X1", wrvu="5"),
        make_encounter("X2", wrvu="5"),
        make_encounter("X3"),
    ]
    source = write_sources(
        tmp_path / "source",
        raw_encounters=[make_encounter("X1"), make_encounter("X2")],
        encounter_loads=[
            make_load_row(n, "2025-02-02", row) for n, row in enumerate(first_batch)
        ],
    )
    merge_encounter_loads(spark, source, tmp_path / "warehouse")
    second_batch = [
        make_encounter("X1"),
        first_batch[1],
        make_encounter("X3", department=None),
        make_encounter(None),
    ]
    loads = [
        make_load_row(n, "2025-02-03", row)
        for n, row in enumerate(second_batch, len(first_batch))
    ]
    append_source_rows(source, "encounter_loads", loads * 2)
    merged = merge_encounter_loads(spark, source, tmp_path / "warehouse")
    actions = collect_by_key(merged, "encounter_id", "merge_action")
    assert actions == {"X1": "updated", "X2": "unchanged", "X3": "updated"}
