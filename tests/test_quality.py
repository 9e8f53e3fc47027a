"""Test each quality check type on deliberately invalid rows, since staged data passes most checks."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from caretally.functions.npi import NPI_PATTERN
from caretally.models.layers import Layers
from caretally.quality import checks, queries, suites
from caretally.quality.column_tests import ColumnTestSpec, find_failing_rows, run_tests
from caretally.quality.monitoring import compute_null_rates
from caretally.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    collect_by_key,
    employee,
    make_encounter,
    make_dataframe,
    collect_rows,
    write_sources,
)


@pytest.fixture(scope="module")
def dirty(spark):
    rows = [
        ("1000000001", 1.0, 0.5, "2024-12-31", "2024-12-31"),
        ("1000000001", -1.0, -0.5, "2025-01-01", "2024-01-01"),
        (" x", 0.0, 9.0, "2021-12-30", None),
        (" x", 3.0, 1.49, "2021-12-31", None),
        ("", 2.01, 1.01, None, "2020-01-01"),
        (None, None, None, None, None),
    ]
    schema = "code string, amount double, half double, start date, end date"
    return make_dataframe(spark, schema, rows).withColumn("two", lit(2))


def test_each_check_type_counts_violations(dirty):
    expected = [
        (checks.not_null("amount"), 1),
        (checks.not_blank("code"), 2),
        (checks.trimmed("code"), 2),
        (checks.matches("code", NPI_PATTERN, "an NPI"), 3),
        (checks.one_of("code", ["", "1000000001"]), 2),
        (checks.no_duplicates("code"), 3),
        (checks.between("amount", 0, 2), 3),
        (checks.not_negative("amount"), 1),
        (checks.positive("amount", "amount_zero"), 2),
        (checks.within_date_range("start", date(2024, 12, 31), years_back=3), 2),
        (checks.within_date_range("end", date(2024, 1, 1)), 1),
        (checks.in_order("start", "end", "backwards"), 1),
        (checks.quotient_matches("half", "amount", "two", "halves"), 2),
        (checks.numeric_type("code", dirty.schema), 1),
        (checks.numeric_type("half", dirty.schema), 0),
        (checks.numeric_type("amount", dirty.schema, fixed_point=True), 1),
        (checks.row_total(), 6),
    ]
    result = checks.run_checks(dirty, [check for check, _ in expected])
    assert collect_by_key(result, "check_name", "issue_count") == {
        c.name: n for c, n in expected
    }


def test_statistics_use_two_decimal_places_and_are_null_for_empty_input(spark):
    amounts = make_dataframe(
        spark, "x decimal(12,2)", [("12345678",), ("0.01",), (None,)]
    )
    text = "min=0.01 max=12345678.00 avg=6172839.01"
    for df, expected in ((amounts, text), (amounts.limit(0), None)):
        result = checks.run_checks(df, [checks.range_and_mean("x")])
        assert collect_rows(result, "issue_count", "statistics") == [(0, expected)]


def test_mart_suite_detects_corrupted_marts(spark, tmp_path):
    employees = [employee("E", npi="1000000001")]
    visits = [make_encounter("X")]
    layers = Layers(
        spark, write_sources(tmp_path, raw_employees=employees, raw_encounters=visits)
    )
    trend = layers["mart_encounter_volume_trend"].withColumn(
        "pct_of_month_visits", lit(99.94)
    )
    rankings = layers["mart_cost_per_wrvu"].withColumn("wrvu_per_fte_quartile", lit(5))
    findings = suites.list_findings(
        {"marts": suites.audit_marts(trend, rankings)}, include_totals=False
    )
    expected = {"percentages_dont_sum_to_100": 1, "wrvu_per_fte_quartile_invalid": 1}
    assert collect_by_key(findings, "check_name", "issue_count") == expected


def test_column_tests_count_values_rather_than_rows(dirty):
    spec = ColumnTestSpec(
        ["end"], ["code", "amount"], {"code": ["1000000001"]}, ["two", "amount"]
    )
    expected = [
        ("end", "not_null", 3, False),
        ("code", "unique", 2, False),
        ("amount", "unique", 0, True),
        ("code", "accepted_values", 2, False),
        ("two", "not_constant", 1, False),
        ("amount", "not_constant", 0, True),
    ]
    assert_same_rows(collect_rows(run_tests(dirty, spec)), expected)


def test_row_is_returned_once_per_failed_test(dirty):
    failing = find_failing_rows(dirty, ColumnTestSpec(not_null=["code", "start"]))
    expected = [("start", ""), ("start", None), ("code", None)]
    assert_same_rows(collect_rows(failing, "column_name", "code"), expected)


def test_column_tests_can_be_run_for_one_layer(spark, empty_dir):
    report = queries.schema_test_report(spark, empty_dir, layer="staging")
    expected = [("stg_employees",)] * 5 + [("stg_encounters",)] * 4
    assert_same_rows(collect_rows(report, "relation"), expected)
    with pytest.raises(ValueError, match="Unknown layer"):
        queries.schema_test_report(spark, empty_dir, layer="attic")


def test_null_rate_alerts_only_above_the_threshold(dirty):
    rates = compute_null_rates(dirty, ["start", "end"], threshold=1 / 3)
    expected = {"start": (2, False), "end": (3, True)}
    assert collect_by_key(rates, "column_name", "null_count", "alert") == expected


def test_quarantine_stores_rejected_rows_unchanged_and_is_idempotent(spark, tmp_path):
    valid_row = make_encounter("X", provider_npi=None, wrvu="1")
    rejected = [
        (valid_row, "duplicate"),
        (make_encounter("X", provider_name=" A", wrvu="2"), "duplicate"),
        (make_encounter(None, patient_mrn=None), "null_id"),
        (make_encounter("Y", patient_mrn=None, encounter_date=None), "null_patient"),
        (make_encounter("Z", encounter_date=None, wrvu="-1"), "null_date"),
    ]
    raw = [row for row, _ in rejected]
    source = write_sources(tmp_path / "in", raw_encounters=[valid_row, *raw])
    target = tmp_path / "out"
    for _ in range(2):
        queries.staging_row_reconciliation(spark, source, target)
    originals = collect_rows(make_dataframe(spark, "raw_encounters", raw))
    assert_same_rows(
        collect_rows(
            Warehouse(spark, target).table("quarantine_raw_encounters").read()
        ),
        [(*row, reason) for row, (_, reason) in zip(originals, rejected)],
    )
