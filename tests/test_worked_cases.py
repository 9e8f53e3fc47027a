"""End-to-end query tests on a small clinic dataset with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from caretally.catalog import queries
from caretally.investigations.missing_npi import RECOMMENDATION
from caretally.models.layers import Build
from tests.support import (
    assert_same_rows,
    employee,
    make_encounter,
    make_load_row,
    collect_rows,
    write_sources,
)

QUERIES = queries()
DECEMBER = date(2024, 12, 1)


def npi(provider_number):
    return f"100000000{provider_number}"


def make_visit(encounter_id, provider_number, wrvu, **overrides):
    provider = {
        "provider_name": f"P{provider_number}",
        "provider_npi": npi(provider_number),
    }
    return make_encounter(encounter_id, wrvu=wrvu, **provider | overrides)


# In Heart, A to D cost 10, 20, 30 and 40 per wRVU. E shares D's NPI but works in Lung.
STAFF = [
    employee("A", npi=npi(1), department="Heart", annual_salary="400"),
    employee("B", npi=npi(2), department="Heart", annual_salary="600"),
    employee("C", npi=npi(3), department="Heart", annual_salary="600"),
    employee("D", npi=npi(4), department="Heart", annual_salary="400"),
    employee("E", npi=npi(4), department="Lung", annual_salary="$1,002.50"),
    employee("CLERK", department="Heart", annual_salary="505", hire_date="2024-09-30"),
    employee("NEW", department="Heart", annual_salary="0", hire_date="2024-10-01"),
    employee(
        "GONE", department="Heart", annual_salary="n/a", termination_date="2024-01-01"
    ),
    employee("NOWHERE", department=None, annual_salary=None),
]
VISITS = [
    make_visit("V1", 1, "40", patient_mrn="SAME"),
    make_visit("V1", 1, "41", patient_mrn="SAME"),
    make_visit("V2", 2, "29", patient_mrn="SAME"),
    make_visit("V3", 2, "1", provider_npi="junk"),
    make_visit("V4", 3, "20"),
    make_visit("V5", 4, "10"),
    make_visit("V6", 5, "0.25"),
    make_visit("V7", 6, "0.25", provider_npi=None),
    make_visit("V8", 7, "10", provider_npi=f"{npi(1)}.0"),
    make_visit("V9", 1, "99", encounter_status="Cancelled"),
    make_visit("W1", 1, "0", encounter_date="2023-12-31"),
    *[make_visit(f"W{n}", 1, "0", encounter_date="2023-02-01") for n in (2, 3)],
]
# The build's run time is 02:00; only rows that arrive after it count toward waiting_rows.
LOADS = [
    make_load_row(1, "2025-01-01 02:00:00", make_encounter("L1")),
    *[make_load_row(2, "2025-01-01 02:00:01", make_encounter(None))] * 2,
]
BUILT_AT = datetime(2025, 1, 1, 2)

# Each case is (query name, options, filter condition, select expressions, expected rows).
CASES = [
    ("executive_summary", {}, "true", "*", [(3, 11, 111, 10.09, 5, 601, 40.06)]),
    ("over_compensated", {"rank_limit": 3}, "true", "employee_key", [("D",)]),
    ("over_compensated", {"rank_limit": 1}, "true", "employee_key", [("C",), ("D",)]),
    ("under_compensated", {"rank_limit": 1}, "true", "employee_key", [("A",)]),
    ("under_compensated", {"rank_limit": 3}, "true", "employee_key", [("A",), ("B",)]),
    (
        "drilldown_rollup",
        {},
        "drill_level IN (0, 2)",
        "service_line completed_visits distinct_patients total_wrvu",
        [(None, 11, 10, 110.5), ("Heart", 8, 7, 100), (None, 3, 3, 10.5)],
    ),
    (
        "wrvu_attribution_gaps",
        {},
        f"encounter_month = '{DECEMBER}'",
        "outcome encounter_count total_wrvu credited_wrvu",
        [
            ("one_employee", 4, 90, 90),
            ("shared_npi", 1, 10, 20),
            ("no_employee", 1, 0.25, 0),
            ("no_npi", 1, 0.25, 0),
            ("malformed_npi", 1, 10, 0),
        ],
    ),
    (
        "seasonal_volume_index",
        {},
        "month_of_year IN (1, 2, 12)",
        "month_of_year completed_visits years_with_visits seasonal_index",
        [(1, 0, 0, 0), (2, 2, 1, 2.18), (12, 9, 2, 9.82)],
    ),
    (
        "salary_output_fit",
        {},
        "employee_key IN ('A', 'E')",
        "employee_key round(slope,6) round(expected_salary,6)",
        [("A", 0, 500), ("E", None, None)],
    ),
    (
        "service_line_overhead",
        {},
        "true",
        "*",
        [
            ("Heart", 7, 4, 1, 57.1, 2000, 505, 100, 20, 25.05),
            ("Lung", 1, 1, 0, 100, 1003, 0, 10, 100.3, 100.3),
            (None, 1, 0, 1, 0, 0, 0, 0, None, None),
        ],
    ),
    (
        "service_line_quartiles",
        {},
        "measure_name = 'cost_per_wrvu'",
        "service_line min_value q1 median q3 max_value",
        [("Heart", 10, 17.5, 25, 32.5, 40), ("Lung", *[100.3] * 5)],
    ),
    (
        "data_freshness",
        {},
        "true",
        "relation row_count last_loaded_at waiting_rows stale",
        [
            ("stg_employees", 9, BUILT_AT, 0, False),
            ("stg_encounters", 12, BUILT_AT, 1, True),
        ],
    ),
    (
        "null_npi_recommendation",
        {},
        "true",
        "recommendation affected_encounters total_encounters",
        [(RECOMMENDATION, 1, 12)],
    ),
    (
        "npi_fill_audit",
        {},
        "true",
        "*",
        [("P2", 2, 0, 1, npi(2), 1), ("P6", 1, 1, 0, None, None)],
    ),
    ("npi_repair_impact", {}, "true", "*", [("A", 40, 10, 50, 8, 10)]),
    (
        "conflicting_visits",
        {},
        "true",
        "encounter_id row_count conflicting_columns min_wrvu max_wrvu",
        [("V1", 2, "wrvu", 40, 41)],
    ),
    (
        "salary_parsing_audit",
        {},
        "true",
        "raw_salary problem",
        [(None, "missing"), ("n/a", "unreadable"), ("0", "not_positive")],
    ),
]


@pytest.fixture(scope="module")
def clinic(spark, tmp_path_factory):
    tables = {
        "raw_employees": STAFF,
        "raw_encounters": VISITS,
        "encounter_loads": LOADS,
    }
    source = write_sources(tmp_path_factory.mktemp("clinic"), **tables)
    return (
        source,
        Build(spark, source, store_staging=True).publish_all().warehouse.location,
    )


@pytest.mark.parametrize("case", CASES, ids=lambda case: case[0])
def test_query_returns_expected_rows(spark, clinic, case):
    name, options, condition, columns, expected = case
    source, warehouse = clinic
    reads_models = "warehouse_dir" in QUERIES[name].__annotations__
    result_df = QUERIES[name](
        spark, source, *([warehouse] if reads_models else []), **options
    )
    assert_same_rows(
        collect_rows(result_df.filter(condition).selectExpr(*columns.split())), expected
    )
