"""Tests for published outputs: catalog relations, sorted report files and quality check history."""

import statistics
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from caretally.catalog import queries
from caretally.models.layers import Layers
from caretally.models.queries import provider_dimension
from caretally.plans import queries as jobs
from caretally.plans.publishing import RELATIONS
from caretally.plans.view_statements import _section_source_sql
from caretally.quality.queries import quality_check_history, record_quality_checks
from caretally.quality.suites import SUITE_NAMES, SuiteSection
from caretally.reports.ordering import SORT_ORDERS
from caretally.reports.queries import export_ordered_reports
from caretally.sources.warehouse import Warehouse
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    employee,
    make_encounter,
    make_dataframe,
    append_source_rows,
    make_load_row,
    get_physical_plan,
    collect_rows,
    settings,
    write_sources,
)


@pytest.fixture
def source(tmp_path):
    """A valid clinician and visit, plus a load that updates the visit and adds an invalid one."""
    invalid_visit = make_encounter("X2", visit_type="?", encounter_date="2025-02-01")
    loads = [make_encounter("X1", wrvu="5"), invalid_visit]
    return write_sources(
        tmp_path / "source",
        raw_employees=[employee("E1", npi="1000000001")],
        raw_encounters=[make_encounter("X1")],
        encounter_loads=[
            make_load_row(n, "2025-02-02", row) for n, row in enumerate(loads)
        ],
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_new_session_reads_every_relation_by_name(spark, request, tables):
    source = request.getfixturevalue(tables)
    catalog_rows = collect_rows(jobs.publish_catalog(spark, source, schema=tables))
    new_session, expected = spark.newSession(), []
    for name in RELATIONS:
        relation = new_session.sql(f"SELECT * FROM {tables}.{name}")
        rows = assert_matches_sql(relation, name, source)
        kind = "view" if name.startswith(("stg_", "quality_")) else "table"
        values = dict(zip(relation.drop("expected").columns, zip(*rows)))
        expected += [
            (
                name,
                column,
                kind,
                position,
                data_type,
                len(rows),
                values.get(column, ()).count(None),
            )
            for position, (column, data_type) in enumerate(relation.dtypes, 1)
        ]
    assert_same_rows(catalog_rows, expected)


@pytest.mark.parametrize(
    "cents",
    [
        [7],
        [1, 2],
        [-500, 10**15],
        [-3, -3, 0, 0, 0, 9],
        [*range(10**7, 10**7 + 50_000, 97), -1],
    ],
)
def test_view_computes_exact_median_without_percentile_aggregate(spark, cents):
    amounts = [Decimal(value) / 100 for value in cents]
    df = make_dataframe(
        spark, "amount decimal(20,2)", [(amount,) for amount in [*amounts, None]]
    )
    statement = _section_source_sql(
        SuiteSection("amounts", [], median_of="amount"), "{rows}"
    )
    result = spark.sql(f"SELECT * FROM {statement}", rows=df)
    assert collect_rows(result) == [
        (min(amounts), max(amounts), statistics.median(amounts))
    ]
    assert "percentile" not in get_physical_plan(result)


def test_published_relations_reflect_merges_and_rebuilds(spark, source, tmp_path):
    job_args = spark, source, str(tmp_path / "a warehouse")

    def query_catalog():
        statement = """SELECT
            (SELECT sum(wrvu) FROM clinic.stg_encounters),
            (SELECT sum(total_wrvu) FROM clinic.mart_cost_per_wrvu),
            (SELECT max(issue_count) FROM clinic.quality_checks_encounters),
            (SELECT max(note) FROM clinic.their_own)"""
        return collect_rows(spark.newSession().sql(statement))[0]

    spark.sql("CREATE SCHEMA clinic")
    spark.sql("CREATE VIEW clinic.their_own AS SELECT 'kept' AS note")
    jobs.publish_catalog(*job_args, schema="clinic")
    assert query_catalog() == (1, 1, 1, "kept")
    jobs.incremental_marts_refresh(*job_args)
    assert query_catalog() == (6, 6, 2, "kept")
    line = "X3,P,A,1000000001.0,12/05/2024,Clinic,Follow-up,Completed,7,100"
    append_source_rows(source, "encounter_exports", [(1, "a.csv", 2, line)])
    jobs.backfill_and_repair_build(*job_args)
    jobs.daily_full_refresh(*job_args)
    assert query_catalog() == (9, 9, 3, "kept")


def test_publish_does_not_replace_managed_table_with_same_name(spark, source):
    spark.sql("CREATE SCHEMA taken")
    spark.range(3).write.saveAsTable("taken.int_encounter_volume")
    with pytest.raises(ValueError, match="not an external table"):
        jobs.publish_catalog(spark, source, schema="taken")
    assert spark.table("taken.int_encounter_volume").count() == 3


def test_report_files_are_sorted_and_replaced_on_rerun(spark, source, tmp_path):
    export_ordered_reports(spark, source, tmp_path / "warehouse")
    employees = [
        employee("A", department=None),
        employee("B", hire_date="2019-01-01"),
        employee("C", hire_date=None),
        employee("a"),
        employee("Z"),
        employee("D", department=""),
    ]
    append_source_rows(source, "raw_employees", employees)
    with settings(
        spark,
        LARGE_DATA_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        export_ordered_reports(spark, source, tmp_path / "warehouse")

    reports = Warehouse(spark, tmp_path / "warehouse").area("reports")
    (folder,) = reports.table("unmatched_employees").paths()
    files = [pq.read_table(path) for path in sorted(Path(folder).glob("*.parquet"))]
    assert len(files) > 1 and "likely_reason" in files[0].column_names
    actual = [
        (row["list_position"], row["employee_key"])
        for f in files
        for row in f.to_pylist()
    ]
    assert actual == list(enumerate("DCZaBA", 1))


def test_check_history_flags_regressions_and_persists_across_rebuilds(
    spark, source, tmp_path
):
    job_args = spark, source, str(tmp_path / "warehouse")
    history = quality_check_history(*job_args)
    assert history.count() == 160

    first_run = history.filter("run_date = '2024-12-31'")
    assert set(collect_rows(first_run, "previous_issue_count", "regressed")) == {
        (None, False)
    }
    for suite in SUITE_NAMES:
        results = first_run.filter(first_run.suite == suite)[
            "check_name", "issue_count", "statistics"
        ]
        assert_matches_sql(results, suite, source)

    def collect_encounter_checks(run_df):
        checks_df = run_df.filter("suite = 'quality_checks_encounters'")
        columns = ["issue_count", "status", "previous_issue_count", "regressed"]
        return collect_by_key(checks_df, "check_name", *columns)

    second_run = collect_encounter_checks(history.filter("run_date = '2025-03-01'"))
    assert second_run["unexpected_visit_type"] == (1, "ISSUE", 0, True)
    assert second_run["encounter_date_out_of_range"] == (0, "PASS", 0, False)
    assert second_run["total_records"] == (2, "INFO", 1, False)
    assert second_run["wrvu_statistics"] == (0, "INFO", 0, False)

    assert collect_encounter_checks(
        record_quality_checks(*job_args, as_of=date(2025, 4, 1))
    )["unexpected_visit_type"] == (1, "ISSUE", 1, False)
    jobs.run_all_models(*job_args)
    rerun = collect_encounter_checks(
        record_quality_checks(*job_args, as_of=date(2025, 4, 1))
    )
    assert rerun["unexpected_visit_type"] == (0, "PASS", 1, False)
    assert (
        Warehouse(spark, job_args[2]).table("quality_check_history").read().count()
        == 240
    )


def test_every_visit_has_exactly_one_provider(spark, tmp_path):
    visits = [
        make_encounter(
            "X1", provider_name="b", wrvu="2.5", encounter_date="2023-01-02"
        ),
        make_encounter("X2", provider_name="B", encounter_status="Cancelled"),
        *[make_encounter(f"Y{n}", provider_name=" ", wrvu="0") for n in range(2)],
        make_encounter("X3", provider_name=None, provider_npi="7"),
    ]
    employees = [
        employee("E2", npi="1000000001", department="Later"),
        employee("E10", npi="1000000001", department=None),
        employee("E3", npi="UNKNOWN"),
    ]
    source = write_sources(
        tmp_path / "source", raw_employees=employees, raw_encounters=visits
    )
    day = date(2024, 12, 5)
    assert sorted(collect_rows(provider_dimension(spark, source, tmp_path))) == [
        ("1000000001", "B", 2, "E10", None, 4, date(2023, 1, 2), day, 2.5),
        ("7", None, 0, None, None, 1, day, day, 1.0),
        ("UNKNOWN", "Unknown Provider", 0, None, None, 0, None, None, 0.0),
    ]
    provider_visits = Warehouse(spark, tmp_path).table("provider_visits").read()
    staged = Layers(spark, source)["stg_encounters"]
    assert_same_rows(
        collect_rows(provider_visits.drop("provider_key")), collect_rows(staged)
    )


def test_sort_orders_reference_only_existing_queries():
    assert SORT_ORDERS.keys() <= queries().keys()


def test_stored_tables_are_compressed_with_zstd(spark, tmp_path):
    Warehouse(spark, tmp_path).table("numbers").replace(spark.range(3, numPartitions=1))
    (file,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
