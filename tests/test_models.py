"""Test the models on datasets small enough to verify by hand."""

from datetime import date

import pytest

from caretally.domain import LOADED_AT
from caretally.investigations import missing_npi, workforce
from caretally.models.employees import build_employment_periods, stage_employees
from caretally.models.encounters import stage_encounters
from caretally.models.layers import Layers
from tests.support import (
    assert_same_rows,
    collect_by_key,
    employee,
    make_encounter,
    make_dataframe,
    collect_rows,
    write_sources,
)

DECEMBER = date(2024, 12, 1)
JANUARY = date(2025, 1, 1)


def make_visit(encounter_id, provider_name, npi, encounter_date, wrvu, **overrides):
    return make_encounter(
        encounter_id,
        provider_name=provider_name,
        provider_npi=npi,
        encounter_date=encounter_date,
        wrvu=wrvu,
        **overrides,
    )


@pytest.fixture(scope="module")
def clinic(spark, tmp_path_factory):
    employees = [
        employee("E1", npi="1000000001", annual_salary="$300,000"),
        employee("E1", npi="1000000001", fte="0.8", last_updated="2024-03-31"),
        employee("E2", npi="1000000002", fte="0.5", annual_salary="$199,999.50"),
        employee("E3", npi="1000000003"),
        employee("E4", npi="1000000004", fte=None),
        employee("E4", npi="1000000004", last_updated="2024-03-31"),
        employee("E5", job_title="Admin Manager"),
        employee("E6", npi="1000000006"),
    ]
    encounters = [
        make_visit("X1", "A", "1000000001", "2024-12-05", "2"),
        make_visit("X1", "A", "1000000001", "2024-12-05", "2"),
        make_visit("X2", "A ", None, "2024-12-20", "4", visit_type="Procedure"),
        make_visit(
            "X3", "B", " 1000000002", "2024-12-21", "2", encounter_status=" completed"
        ),
        make_visit("X4", "B", "1000000002.0", "2025-01-03", "1"),
        make_visit("X5", "C", "1000000003", "2025-01-04", "-1"),
        make_visit(
            "X6",
            "D",
            None,
            JANUARY,
            None,
            visit_type="Telehealth",
            encounter_status="No-Show",
        ),
        make_visit(
            "X7", "F", "1000000006", "2024-12-06", "1", encounter_status="Cancelled"
        ),
        make_visit("X8", "A", "1000000001", "2024-12-07", "9", patient_mrn=None),
    ]
    source_dir = tmp_path_factory.mktemp("clinic")
    return Layers(
        spark,
        write_sources(source_dir, raw_employees=employees, raw_encounters=encounters),
    )


def test_staging_keeps_latest_version_without_falling_back_to_older(clinic):
    salaries = {
        "E1": 300_000,
        "E2": 200_000,
        "E3": 100_000,
        "E5": 100_000,
        "E6": 100_000,
    }
    assert (
        collect_by_key(clinic["stg_employees"], "employee_key", "annual_salary")
        == salaries
    )


def test_staging_fills_clamps_and_deduplicates_encounters(clinic):
    assert collect_by_key(
        clinic["stg_encounters"], "encounter_key", "provider_npi", "wrvu"
    ) == {
        "X1": ("1000000001", 2),
        "X2": ("1000000001", 4),
        "X3": ("1000000002", 2),
        "X4": ("10000000020", 1),
        "X5": ("1000000003", 0),
        "X6": (None, 0),
        "X7": ("1000000006", 1),
    }


def test_running_count_is_shared_across_statuses_and_spans_years(clinic):
    expected = [
        (DECEMBER, "FOLLOW-UP", "CANCELLED", 1, 1.0, 1.0, 2),
        (DECEMBER, "FOLLOW-UP", "COMPLETED", 2, 4.0, 2.0, 2),
        (DECEMBER, "PROCEDURE", "COMPLETED", 1, 4.0, 4.0, 1),
        (JANUARY, "FOLLOW-UP", "COMPLETED", 2, 1.0, 0.5, 4),
        (JANUARY, "TELEHEALTH", "NO-SHOW", 1, 0.0, 0.0, 0),
    ]
    assert_same_rows(collect_rows(clinic["int_encounter_volume"]), expected)


def test_volume_mart_shares_and_ranks_use_only_completed_encounters(clinic):
    expected = [
        (DECEMBER, "FOLLOW-UP", 2, 4.0, 2.0, 66.67, 2, 1),
        (DECEMBER, "PROCEDURE", 1, 4.0, 4.0, 33.33, 1, 2),
        (JANUARY, "FOLLOW-UP", 2, 1.0, 0.5, 100.0, 4, 1),
    ]
    assert_same_rows(collect_rows(clinic["mart_encounter_volume_trend"]), expected)


def test_cost_mart(clinic):
    service_line_stats = (75_000.0, 75_000.0, 3.33, 3)
    expected = [
        (
            "E1",
            2,
            6.0,
            6.0,
            50_000.0,
            *service_line_stats,
            0.67,
            "Above Average",
            1,
            1,
            1,
            1,
            -33.33,
        ),
        (
            "E2",
            1,
            2.0,
            4.0,
            100_000.0,
            *service_line_stats,
            1.33,
            "Below Average",
            2,
            2,
            2,
            2,
            33.33,
        ),
        (
            "E3",
            1,
            0.0,
            0.0,
            None,
            *service_line_stats,
            None,
            "At Average",
            3,
            3,
            3,
            3,
            None,
        ),
    ]
    mart = clinic["mart_cost_per_wrvu"].drop(
        "full_name", "service_line", "annual_salary", "fte"
    )
    assert_same_rows(collect_rows(mart), expected)


def test_investigations_explain_unmatched_records(clinic):
    employees = clinic["stg_employees"]
    encounters = clinic["stg_encounters"]
    reasons = workforce.with_reasons(
        workforce.find_unmatched_employees(employees, encounters), date(2025, 1, 31)
    )
    expected = {"E5": "ADMINISTRATIVE", "E6": "PHYSICIAN"}
    assert collect_by_key(reasons, "employee_key", "likely_reason") == expected
    assert collect_rows(workforce.summarize_coverage(employees, encounters)) == [
        (5, 3, 2, 40.0)
    ]
    never_completed = workforce.find_never_completed(employees, encounters)
    assert collect_rows(never_completed) == [("E6", "Person E6", "Cardiology", 1, 0, 1)]
    assert collect_rows(missing_npi.summary(encounters).drop("recommendation")) == [
        (7, 1, 6, 14.29)
    ]


def test_cost_edge_cases(spark, tmp_path, either_size):
    employees = [
        employee("shares", npi="1", annual_salary="100"),
        employee("shares too", npi="1", annual_salary="101", fte="0"),
        employee("no line", npi="1", annual_salary="500", department=None),
    ]
    duplicate_id_encounters = [
        make_visit("X", "A", "1", day, "50") for day in (DECEMBER, JANUARY)
    ]
    source = write_sources(
        tmp_path, raw_employees=employees, raw_encounters=duplicate_id_encounters
    )
    metric_columns = [
        "completed_encounters",
        "wrvu_per_fte",
        "cost_per_wrvu",
        "productivity_rank",
    ]
    benchmark_columns = ["service_line_median_cost_per_wrvu", "efficiency_category"]
    mart = Layers(spark, source)["mart_cost_per_wrvu"]
    assert collect_by_key(
        mart, "employee_key", *metric_columns, *benchmark_columns
    ) == {
        "shares": (1, 100.0, 1.0, 2, 1.01, "Above Average"),
        "shares too": (1, None, 1.01, 1, 1.01, "At Average"),
        "no line": (1, 100.0, 5.0, 1, None, "At Average"),
    }


def test_staging_prefers_undated_version_and_breaks_ties_by_lowest_cleaned_values(
    spark,
):
    versions = [
        employee("undated", full_name="dated"),
        employee("undated", full_name="winner", last_updated=None),
        *[employee("tied", full_name=name) for name in (None, " z", "winner")],
    ]
    staged = stage_employees(
        make_dataframe(spark, "raw_employees", versions), LOADED_AT
    )
    assert collect_by_key(staged, "employee_id", "full_name") == {
        "undated": "winner",
        "tied": "winner",
    }


def test_encounters_are_deduplicated_after_filling_npis(spark):
    raw = [
        make_encounter("X", provider_npi="5", wrvu="1"),
        make_encounter("X", provider_npi="junk", wrvu="2"),
        *[make_encounter(None, provider_npi="4")] * 2,
    ]
    staged = stage_encounters(make_dataframe(spark, "raw_encounters", raw), LOADED_AT)
    assert collect_rows(staged, "provider_npi", "wrvu") == [("4", 2)]


def test_staging_is_unaffected_by_row_order_and_duplicates(spark, awkward_dir):
    layers = Layers(spark, awkward_dir)
    for name, stage in (
        ("employees", stage_employees),
        ("encounters", stage_encounters),
    ):
        duplicated_df = (
            layers[f"raw_{name}"].union(layers[f"raw_{name}"]).repartition(5)
        )
        assert_same_rows(
            collect_rows(stage(duplicated_df, LOADED_AT)),
            collect_rows(layers[f"stg_{name}"]),
        )


def test_history_opens_a_period_only_for_tracked_changes(spark):
    versions = [
        employee("E", last_updated="2021-01-01"),
        employee("E", last_updated="2022-01-01", location="Annex"),
        employee("E", last_updated="2023-01-01", department=None),
        employee("E", last_updated="2024-01-01"),
        employee("E", last_updated=None, department="Undated"),
    ]
    periods = build_employment_periods(make_dataframe(spark, "raw_employees", versions))
    assert collect_by_key(
        periods, "period_no", "valid_from", "valid_to", "department"
    ) == {
        1: (date(2021, 1, 1), date(2023, 1, 1), "Cardiology"),
        2: (date(2023, 1, 1), date(2024, 1, 1), None),
        3: (date(2024, 1, 1), None, "Cardiology"),
    }
