"""Test that merged loads are visible to all readers and that merge cost scales with load size."""

import pyarrow.parquet as pq
import pytest

from caretally.catalog import sql_statement
from caretally.investigations.queries import coverage_gap
from caretally.models.layers import MODELS, STAGING, Layers
from caretally.plans import queries as jobs
from caretally.quality.queries import checks_before_and_after_staging
from caretally.reports.queries import cancellation_rates
from caretally.sources.landing import SourceSchemaError
from caretally.sources.schemas import FEEDS
from caretally.streaming.metrics import CostPerWrvu, CurrentEmployees, MonthlyVolume
from tests.awkward_sources import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_by_key,
    connect_duckdb,
    employee,
    make_encounter,
    list_files,
    make_dataframe,
    append_source_rows,
    make_load_row,
    rows_moved,
    collect_rows,
    settings,
    stop_before_commit,
    write_sources,
)

NIGHTLY_LOAD_TIME = "2025-01-02 02:00"
STORED_ROWS = 300_000


def assert_models_match_merge_sql(layers, source):
    """Assert that the four downstream models match their SQL run on the merge SQL's output."""
    connection = connect_duckdb(source)
    employees_sql, encounters_sql = map(
        sql_statement, ["stream_current_employees", "merge_encounter_loads"]
    )
    connection.execute(
        f"""CREATE TABLE stg_employees AS SELECT employee_id AS employee_key, * FROM ({employees_sql});
        CREATE TABLE stg_encounters AS {encounters_sql}"""
    )
    staging_models = [name for name, model in MODELS.items() if model.layer == STAGING]
    for name in MODELS.keys() - staging_models:
        expected = connection.execute(
            sql_statement(name, given=staging_models)
        ).fetchall()
        assert expected
        assert_same_rows(collect_rows(layers[name]), expected)


@pytest.fixture
def source(tmp_path):
    """Write extracts with one clinician and two encounters.

    The incremental loads add a new hire, a no-show update and an encounter for the new hire.
    """
    return write_sources(
        tmp_path / "source",
        raw_employees=[employee("E1", npi="1000000001")],
        raw_encounters=[make_encounter("X1"), make_encounter("X2")],
        employee_loads=[
            make_load_row(1, NIGHTLY_LOAD_TIME, employee("E2", npi="1000000002"))
        ],
        encounter_loads=[
            make_load_row(
                1, NIGHTLY_LOAD_TIME, make_encounter("X2", encounter_status="No-Show")
            ),
            make_load_row(
                2,
                NIGHTLY_LOAD_TIME,
                make_encounter("X3", provider_npi="1000000002", wrvu="4"),
            ),
        ],
    )


def test_reports_reflect_loads_merged_into_existing_warehouse(spark, source, tmp_path):
    job_args = spark, source, str(tmp_path / "warehouse")

    def collect_record_counts():
        checks = checks_before_and_after_staging(*job_args).filter(
            "check_name = 'total_records'"
        )
        return sorted(
            collect_rows(checks, "raw_issues", "staged_issues", "resolved_issues")
        )

    def collect_wrvu_by_employee(mart):
        return collect_by_key(mart, "employee_key", "total_wrvu")

    jobs.run_all_models(*job_args)
    assert collect_rows(coverage_gap(*job_args)) == [(1, 1, 0, 0.0)]
    jobs.merge_employee_loads(*job_args)
    assert collect_rows(coverage_gap(*job_args)) == [(2, 1, 1, 50.0)]
    jobs.incremental_volume_refresh(*job_args)
    assert collect_rows(
        cancellation_rates(*job_args), "completed", "no_show", "total"
    ) == [(2, 1, 3)]
    assert collect_rows(
        Layers(*job_args)["mart_encounter_volume_trend"], "total_wrvu"
    ) == [(5.0,)]
    assert collect_wrvu_by_employee(jobs.incremental_marts_refresh(*job_args)) == {
        "E1": 1,
        "E2": 4,
    }
    assert collect_record_counts() == [(2, 2, 0), (4, 3, 1)]

    # A full refresh does not prefer the latest row for X2, but a subsequent merge restores it.
    assert collect_wrvu_by_employee(jobs.daily_full_refresh(*job_args)) == {
        "E1": 2,
        "E2": 4,
    }
    assert collect_record_counts() == [(2, 2, 0), (4, 3, 1)]
    assert collect_wrvu_by_employee(jobs.incremental_marts_refresh(*job_args)) == {
        "E1": 1,
        "E2": 4,
    }


def test_incremental_refresh_matches_sql_on_sample_loads(spark, sample_dir, tmp_path):
    jobs.incremental_marts_refresh(spark, sample_dir, tmp_path)
    assert_models_match_merge_sql(Layers(spark, sample_dir, tmp_path), sample_dir)


def test_incremental_refresh_matches_sql_across_batches_and_interruptions(
    spark, tmp_path
):
    tables = make_edge_case_tables(seed=3)
    full_source = write_sources(tmp_path / "all", **tables)
    warehouse = tmp_path / "warehouse"
    jobs.run_all_models(spark, full_source, warehouse, store_staging=True)

    # This directory holds only loads: an incremental refresh must not depend on the extracts.
    loads_dir = tmp_path / "loads"
    for batch_index, interrupted_table in enumerate(
        [None, "provider_encounter_ids", None]
    ):
        for feed in FEEDS.values():
            append_source_rows(loads_dir, feed, tables[feed][batch_index::3])
        if interrupted_table:
            with stop_before_commit(interrupted_table):
                jobs.incremental_marts_refresh(spark, loads_dir, warehouse)
        else:
            jobs.incremental_marts_refresh(spark, loads_dir, warehouse)
    assert_models_match_merge_sql(Layers(spark, loads_dir, warehouse), full_source)


def test_refresh_writes_nothing_if_any_file_is_missing_a_column(
    spark, source, tmp_path
):
    path = append_source_rows(
        source,
        "encounter_loads",
        [make_load_row(3, NIGHTLY_LOAD_TIME, make_encounter("X4"))],
    )
    pq.write_table(
        pq.read_table(path).drop_columns("wrvu"), path.with_name("zzz.parquet")
    )
    with pytest.raises(SourceSchemaError, match="wrvu"):
        jobs.incremental_marts_refresh(spark, source, tmp_path / "warehouse")
    assert not list_files(tmp_path / "warehouse")


def append_row_copies(spark, folder, table, row, id_column):
    """Append STORED_ROWS copies of a row to a source table, each with a unique ID."""
    id_expr = f"explode(transform(sequence(1, {STORED_ROWS}), n -> format_string('N%07d', n)))"
    template_df = make_dataframe(spark, table, [row])
    copies_df = template_df.selectExpr(
        *[f"{id_expr} AS {c}" if c == id_column else c for c in template_df.columns]
    )
    copies_df.write.mode("append").parquet(f"{folder}/{table}.parquet")


@pytest.mark.parametrize("limit", ["64k", -1], ids=["with broadcasts", "without"])
def test_small_load_into_large_table_reads_and_writes_few_rows(spark, tmp_path, limit):
    billing_source = write_sources(
        tmp_path / "billing", raw_employees=[employee("E1", npi="1000000001")]
    )
    append_row_copies(
        spark, billing_source, "raw_encounters", make_encounter("X"), "encounter_id"
    )
    staff_source = write_sources(tmp_path / "staff")
    append_row_copies(
        spark, staff_source, "raw_employees", employee("E"), "employee_id"
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        cost_job = CostPerWrvu(spark, billing_source)
        employee_job = CurrentEmployees(spark, staff_source)
        cancelled = make_encounter("X", encounter_status="Cancelled") | {
            "encounter_id": "N0000007"
        }
        encounter_loads = [
            make_load_row(1, NIGHTLY_LOAD_TIME, cancelled),
            make_load_row(2, NIGHTLY_LOAD_TIME, make_encounter("Z", wrvu="3")),
        ]
        append_source_rows(billing_source, "encounter_loads", encounter_loads)
        removed_employee = employee("N0000007", fte=None, last_updated="2025-01-01")
        append_source_rows(
            staff_source,
            "employee_loads",
            [make_load_row(1, NIGHTLY_LOAD_TIME, removed_employee)],
        )
        for job in (cost_job, employee_job):
            with rows_moved(spark) as row_metrics:
                job.run()
            # Each lookup reads only the Parquet page containing its key (up to 20,000 rows).
            assert 0 < row_metrics["written"] <= 6 and 0 < row_metrics["read"] < 61_000

    totals = collect_rows(cost_job.result(), "completed_encounters", "total_wrvu")
    assert totals == [(STORED_ROWS, STORED_ROWS + 2)]
    assert employee_job.result().count() == STORED_ROWS - 1


def test_correction_does_not_reaggregate_entire_month(spark, tmp_path, as_if_large):
    source = write_sources(tmp_path)
    append_row_copies(
        spark,
        source,
        "encounter_loads",
        make_load_row(1, NIGHTLY_LOAD_TIME, make_encounter("X")),
        "encounter_id",
    )
    job = MonthlyVolume(spark, source)
    job.run()
    cancelled = make_encounter("X", encounter_status="Cancelled") | {
        "encounter_id": "N0000007"
    }
    append_source_rows(
        source, "encounter_loads", [make_load_row(2, NIGHTLY_LOAD_TIME, cancelled)]
    )
    with rows_moved(spark) as row_metrics:
        volume = job.run()
    assert row_metrics["written"] == 3 and row_metrics["read"] < 41_000
    counts = collect_by_key(volume, "encounter_status", "encounter_count")
    assert counts == {"COMPLETED": STORED_ROWS - 1, "CANCELLED": 1}


def test_initial_aggregation_writes_each_encounter_id_once(spark, tmp_path):
    encounters = [make_encounter(f"X{n}") for n in range(100)]
    employees = [employee("E1", npi="1000000001")]
    source = write_sources(tmp_path, raw_employees=employees, raw_encounters=encounters)
    with rows_moved(spark) as row_metrics:
        cost_job = CostPerWrvu(spark, source)
    # Expect the encounters and their IDs, plus one row each for the lookup, totals and cost.
    assert row_metrics["written"] == 2 * len(encounters) + 3
    assert collect_rows(cost_job.result(), "completed_encounters", "total_wrvu") == [
        (100, 100)
    ]


def test_initial_aggregation_reruns_if_interrupted_before_totals_commit(
    spark, tmp_path
):
    employees = [employee("E1", npi="1000000001")]
    encounters = [make_encounter("X1"), make_encounter("X2")]
    source = write_sources(
        tmp_path / "source", raw_employees=employees, raw_encounters=encounters
    )
    with stop_before_commit("provider_output"):
        CostPerWrvu(spark, source, str(tmp_path / "warehouse"))
    cost_job = CostPerWrvu(spark, source, str(tmp_path / "warehouse"))
    assert collect_rows(cost_job.result(), "completed_encounters", "total_wrvu") == [
        (2, 2)
    ]
