"""Boundary-condition tests for reports, using datasets small enough to verify by hand."""

from datetime import date

from caretally.domain import LOADED_AT
from caretally.investigations import missing_npi
from caretally.models.encounters import stage_encounters
from caretally.reports import clinicians, completed_work, queries, service_lines, volume
from tests.support import (
    assert_same_rows,
    collect_by_key,
    employee,
    make_encounter,
    make_dataframe,
    collect_rows,
    write_sources,
)


def make_trend_df(spark, **visits_by_type):
    rows = [
        (f"{month}-01", visit_type, visit_count)
        for visit_type, monthly_counts in visits_by_type.items()
        for month, visit_count in monthly_counts.items()
    ]
    return make_dataframe(
        spark, "encounter_month date, visit_type string, completed_visits long", rows
    )


def staged(spark, raw_rows):
    return stage_encounters(
        make_dataframe(spark, "raw_encounters", raw_rows), LOADED_AT
    )


def test_growth_compares_with_previous_available_month(spark):
    trend = make_trend_df(spark, A={"2024-01": 16, "2024-04": 17})
    assert collect_by_key(volume.growth(trend), "completed_visits", "pct_growth") == {
        16: None,
        17: 6.3,
    }


def test_prior_ytd_includes_months_missing_from_current_year(spark):
    trend = make_trend_df(
        spark, A={"2023-01": 5, "2023-03": 4, "2024-02": 7, "2024-03": 6}
    )
    yoy_df = volume.year_over_year(trend).filter("year(encounter_month) = 2024")
    assert_same_rows(
        collect_rows(yoy_df.drop("encounter_month", "visit_type")),
        [(7, 7, 0, 5, None), (6, 13, 4, 9, 50.0)],
    )


def test_anomalies_include_missing_visit_type_but_not_change_at_threshold(spark):
    baseline = {"2024-01": 20, "2024-02": 20, "2024-03": 20}
    trend = make_trend_df(
        spark,
        GONE=baseline,
        AT_LIMIT=baseline | {"2024-04": 25},
        BEYOND=baseline | {"2024-04": 26},
    )
    april = date(2024, 4, 1)
    assert_same_rows(
        collect_rows(
            volume.detect_trend_anomalies(trend, window=3, min_baseline=20, change=0.25)
        ),
        [
            (april, "GONE", 0, 20.0, -100.0, "DOWN"),
            (april, "BEYOND", 26, 20.0, 30.0, "UP"),
        ],
    )


def test_tied_providers_have_same_cumulative_percentage(spark):
    raw = [
        make_encounter(f"X{n}", provider_name=c, provider_npi=None)
        for n, c in enumerate("AABC")
    ]
    shares = collect_by_key(
        missing_npi.pareto_by_provider(staged(spark, raw)),
        "provider_name",
        "cumulative_pct",
    )
    assert shares == {"A": 50.0, "B": 100.0, "C": 100.0}


def test_cost_equal_to_iqr_bound_is_not_an_outlier(spark):
    rows = [
        (f"{service_line}{cost}", None, service_line, cost)
        for service_line, max_cost in (("on", 0.7), ("past", 0.71))
        for cost in (0.1, 0.2, 0.3, 0.4, max_cost, None)
    ]
    schema = "employee_key string, full_name string, service_line string, cost_per_wrvu double"
    outliers = clinicians.cost_outliers(make_dataframe(spark, schema, rows), factor=1.5)
    assert collect_rows(outliers) == [
        ("past0.71", None, "past", 0.71, -0.1, 0.7, "HIGH")
    ]


def test_productivity_rounds_half_up_and_requires_two_values_for_stddev(spark):
    rows = [("A", 0.1), ("A", 0.6), ("A", 1.1), (None, 2.5), ("B", None)]
    costs = make_dataframe(spark, "service_line string, wrvu_per_fte double", rows)
    expected = [
        ("A", 3, 1, 1, 0, 1, 1),
        (None, 1, 3, 3, 3, 3, None),
        ("B", 1, *[None] * 5),
    ]
    assert_same_rows(
        collect_rows(service_lines.productivity_distribution(costs)), expected
    )


def test_wrvu_is_attributed_to_new_service_line_from_transfer_date(spark, tmp_path):
    versions = [
        employee("E", npi="1000000001", department="Old", last_updated="2024-12-05"),
        employee("E", npi="1000000001", department="New", last_updated="2024-12-20"),
    ]
    visits = [
        make_encounter(f"X{day}", encounter_date=date(2024, 12, day))
        for day in (1, 19, 20)
    ]
    source = write_sources(tmp_path, raw_employees=versions, raw_encounters=visits)
    result = queries.service_line_output_as_of(spark, source)
    expected = {"Old": (2.0, 2.0), "New": (1.0, 0.0)}
    assert (
        collect_by_key(result, "service_line", "total_wrvu", "reassigned_wrvu")
        == expected
    )


def test_return_visit_requires_later_date_within_window(spark):
    second_visits = {
        "same day": "2023-01-01",
        "last day": "2024-01-01",
        "too late": "2024-01-02",
    }
    raw = [
        make_encounter(f"X{number}", patient_mrn=patient, encounter_date=day)
        for patient, second_date in second_visits.items()
        for number, day in enumerate(["2023-01-01", second_date])
    ]
    cohorts = completed_work.patient_cohorts(
        staged(spark, raw), make_dataframe(spark, "patients", []), 365
    )
    assert collect_rows(cohorts) == [
        (2023, "UNKNOWN", "UNKNOWN", "UNKNOWN", 3, 6, 6.0, 1)
    ]
