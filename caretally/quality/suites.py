"""Data quality check suites: one per staging table and one per downstream layer."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull
from pyspark.sql.types import StructType

from caretally.domain import (
    EFFICIENCY_CATEGORIES,
    QUARTILES,
    STATUSES,
    VISIT_TYPES,
    WORKER_TYPES,
)
from caretally.functions.npi import NPI_PATTERN
from caretally.functions.numbers import to_decimal, parse_currency, sum_if
from caretally.models.layers import Layers
from caretally.operators.frames import with_label_columns, union_all
from caretally.operators.quantiles import quantiles
from caretally.quality import checks
from caretally.quality.checks import Check, run_checks

# Accepted values for the analysts' draft suites, which differ from the canonical ones.
DRAFT_WORKER_TYPES = ("EMPLOYEE", "CONTINGENT_WORKER")
DRAFT_STATUSES = ("COMPLETED", "CANCELLED", "NO-SHOW", "PENDING")
DRAFT_VISIT_TYPES = ("OFFICE", "TELEHEALTH", "ED", "INPATIENT", "PROCEDURE")

VISIT_LOOK_BACK_YEARS = 3

SUITE_NAMES = (
    "quality_checks_employees",
    "quality_checks_encounters",
    "quality_checks_intermediate",
    "quality_checks_mart",
)

_RANGE_AND_MEDIAN = {"lowest": 0, "highest": 1, "median": 0.5}


@dataclass(frozen=True)
class SuiteSection:
    """Checks on a model's rows, on a column's range and median, or on a column's monthly totals."""

    relation: str
    checks: Sequence[Check]
    median_of: str | None = None
    monthly_sum_of: str | None = None

    def audited(self, df: DataFrame) -> DataFrame:
        """Return the input for this section's checks, aggregating the model if configured."""
        if self.median_of:
            return quantiles(df, [], self.median_of, _RANGE_AND_MEDIAN)
        if self.monthly_sum_of:
            total = F.sum(to_decimal(self.monthly_sum_of)).alias("total")
            return df.groupBy("encounter_month").agg(total)
        return df


def run_suite(
    sections: Sequence[SuiteSection], models: Layers | Mapping[str, DataFrame]
) -> DataFrame:
    """Run every section of a suite and union the results."""
    return union_all(
        run_checks(
            section.audited(models[section.relation]),
            section.checks,
            _get_candidate_rows(models),
        )
        for section in sections
    )


def employee_checks(
    as_of: date, worker_types: Sequence[str] = WORKER_TYPES
) -> list[Check]:
    """Return the count-based checks for employees."""
    return [
        *map(checks.not_null, ["employee_id", "full_name", "job_title", "hire_date"]),
        *map(
            checks.trimmed,
            ["full_name", "job_title", "department", "cost_center", "location"],
        ),
        checks.not_blank("department"),
        checks.no_duplicates("employee_id"),
        checks.matches("npi", NPI_PATTERN, "exactly ten digits"),
        checks.one_of("worker_type", worker_types),
        checks.between("fte", 0, 2),
        checks.not_negative("annual_salary"),
        checks.within_date_range("hire_date", as_of),
        checks.in_order("hire_date", "termination_date", "termination_before_hire"),
        checks.row_total(),
    ]


def encounter_checks(
    as_of: date,
    statuses: Sequence[str] = STATUSES,
    visit_types: Sequence[str] = VISIT_TYPES,
) -> list[Check]:
    """Return the count-based checks for encounters."""
    amount_cols = ["wrvu", "charge_amount"]
    return [
        *map(checks.not_null, ["encounter_id", "patient_id", "provider_npi"]),
        *map(checks.trimmed, ["provider_name", "department", "encounter_status"]),
        *[
            checks.not_null(column, f"{column}_null_after_transformation")
            for column in amount_cols
        ],
        *[
            checks.not_negative(column, f"{column}_negative_values")
            for column in amount_cols
        ],
        checks.not_null("encounter_date", "encounter_date_null_count"),
        checks.within_date_range("encounter_date", as_of, VISIT_LOOK_BACK_YEARS),
        checks.no_duplicates("encounter_id"),
        checks.one_of("encounter_status", statuses),
        checks.one_of("visit_type", visit_types),
        checks.row_total(),
    ]


def employee_suite(as_of: date, draft: StructType | None = None) -> list[SuiteSection]:
    """Return the staged employee suite; a ``draft`` schema selects the type-checking draft."""
    rules = employee_checks(as_of, DRAFT_WORKER_TYPES if draft else WORKER_TYPES)
    if draft:
        rules.append(checks.not_null("fte", "fte_null_values"))
        rules += [checks.numeric_type(c, draft) for c in ("annual_salary", "fte")]
    head_counts = {
        "Active": count_if(isnull("termination_date")),
        "Terminated": count("termination_date"),
    }
    rules += [
        checks.range_and_mean("fte"),
        checks.statistics(
            "active_vs_terminated_count", "who stays and who left", head_counts
        ),
    ]
    salary_stats = _range_and_median_section(
        "stg_employees", "annual_salary", "annual_salary_statistics"
    )
    return [SuiteSection("stg_employees", rules), salary_stats]


def encounter_suite(as_of: date, draft: StructType | None = None) -> list[SuiteSection]:
    """Return the staged encounter suite; a ``draft`` schema selects the type-checking draft."""
    amount_cols = ["wrvu", "charge_amount"]
    if draft:
        rules = encounter_checks(as_of, DRAFT_STATUSES, DRAFT_VISIT_TYPES)
        rules += [checks.numeric_type(c, draft, fixed_point=True) for c in amount_cols]
    else:
        rules = encounter_checks(as_of)
    return [
        SuiteSection(
            "stg_encounters", [*rules, *map(checks.range_and_mean, amount_cols)]
        )
    ]


def intermediate_suite() -> list[SuiteSection]:
    """Return the suite for both intermediate tables, including ratio consistency checks."""
    volume_rules = [
        *_monthly_checks("encounter_count", "Earliest month", "Latest month"),
        checks.one_of("encounter_status", STATUSES),
        checks.not_negative("total_wrvu"),
        checks.quotient_matches(
            "avg_wrvu_per_encounter",
            "total_wrvu",
            "encounter_count",
            "avg_wrvu_consistency",
        ),
        _sums(
            "total_encounter_count_by_status",
            "encounter_count",
            "encounter_status",
            STATUSES,
        ),
        _sums(
            "total_encounter_count_by_visit_type",
            "encounter_count",
            "visit_type",
            VISIT_TYPES,
        ),
        checks.row_total("int_encounter_volume_"),
    ]
    cost_rules = [
        *_clinician_checks("Total employees with encounter data"),
        checks.positive("efficiency_ratio", "efficiency_ratio_out_of_range"),
        checks.quotient_matches(
            "wrvu_per_fte", "total_wrvu", "fte", "wrvu_per_fte_consistency"
        ),
        checks.quotient_matches(
            "cost_per_wrvu",
            "annual_salary",
            "total_wrvu",
            "cost_per_wrvu_calculation_consistency",
        ),
        checks.row_total("int_cost_per_wrvu_"),
    ]
    return [
        SuiteSection("int_encounter_volume", volume_rules),
        SuiteSection("int_cost_per_wrvu", cost_rules),
        _range_and_median_section(
            "int_cost_per_wrvu", "cost_per_wrvu", "cost_per_wrvu_statistics"
        ),
    ]


def mart_suite() -> list[SuiteSection]:
    """Return the suite for both marts, including a check that monthly percentages sum to 100."""
    trend = "mart_encounter_volume_trend"
    rankings = "mart_cost_per_wrvu"
    trend_rules = [
        *_monthly_checks("completed_visits", "Earliest", "Latest"),
        checks.between("pct_of_month_visits", 0, 100),
        checks.between("rank_in_month", 1, len(VISIT_TYPES)),
        _sums(
            "total_completed_visits_by_type",
            "completed_visits",
            "visit_type",
            VISIT_TYPES,
        ),
        checks.row_total(),
    ]
    pct_sum_check = checks.never(
        "percentages_dont_sum_to_100",
        "The shares of every month add up to 100.0",
        F.round("total", 1) != 100,
    )
    quartile_cols = ["cost_per_wrvu_quartile", "wrvu_per_fte_quartile"]
    ranking_rules = [
        *_clinician_checks("Total employees in cost analysis"),
        *[
            checks.one_of(column, QUARTILES, f"{column}_invalid")
            for column in quartile_cols
        ],
        checks.positive("efficiency_ratio", "efficiency_ratio_non_positive"),
        checks.row_total("mart_cost_per_wrvu_"),
    ]
    cost_stats = _range_and_median_section(
        rankings,
        "cost_per_wrvu",
        "cost_per_wrvu_service_line_stats",
        ("Min", "Max", "Median"),
    )
    return [
        SuiteSection(trend, trend_rules),
        SuiteSection(trend, [pct_sum_check], monthly_sum_of="pct_of_month_visits"),
        SuiteSection(rankings, ranking_rules),
        cost_stats,
    ]


def all_suites(as_of: date) -> dict[str, list[SuiteSection]]:
    """Return all four suites, keyed by view name."""
    suites = [
        employee_suite(as_of),
        encounter_suite(as_of),
        intermediate_suite(),
        mart_suite(),
    ]
    return dict(zip(SUITE_NAMES, suites))


def audit_employees(
    employees: DataFrame, as_of: date, draft: bool = False
) -> DataFrame:
    """Audit the staged employees. The ``draft`` variant also checks column types."""
    suite = employee_suite(as_of, employees.schema if draft else None)
    return run_suite(suite, {"stg_employees": employees})


def audit_encounters(
    encounters: DataFrame, as_of: date, draft: bool = False
) -> DataFrame:
    """Audit the staged encounters. The ``draft`` variant also checks column types."""
    suite = encounter_suite(as_of, encounters.schema if draft else None)
    return run_suite(suite, {"stg_encounters": encounters})


def audit_intermediate(volume: DataFrame, costs: DataFrame) -> DataFrame:
    """Audit both intermediate tables."""
    models = {"int_encounter_volume": volume, "int_cost_per_wrvu": costs}
    return run_suite(intermediate_suite(), models)


def audit_marts(trend: DataFrame, rankings: DataFrame) -> DataFrame:
    """Audit both marts."""
    models = {"mart_encounter_volume_trend": trend, "mart_cost_per_wrvu": rankings}
    return run_suite(mart_suite(), models)


def audit_all(layers: Layers, as_of: date) -> dict[str, DataFrame]:
    """Return the results of all four suites, keyed by view name."""
    return {
        name: run_suite(sections, layers)
        for name, sections in all_suites(as_of).items()
    }


def list_findings(
    results: Mapping[str, DataFrame], include_totals: bool = True
) -> DataFrame:
    """List the checks with a positive issue count. Row totals are marked as ``informational``."""
    findings = (
        union_all(with_label_columns(df, suite=suite) for suite, df in results.items())
        .filter(col("issue_count") > 0)
        .select("suite", "check_name", "issue_count")
        .withColumn("informational", col("check_name").endswith(checks.ROW_TOTAL))
    )
    return findings if include_totals else findings.filter(~col("informational"))


def compare_raw_and_staged(layers: Layers, as_of: date) -> DataFrame:
    """Compare raw and staged issue counts for the count-based checks of both staging suites."""
    employees = layers["raw_employees"].withColumn(
        "annual_salary", parse_currency("annual_salary")
    )
    encounters = layers["raw_encounters"].withColumnRenamed("patient_mrn", "patient_id")
    audits = [
        (
            "quality_checks_employees",
            employee_checks(as_of),
            employees,
            "stg_employees",
        ),
        (
            "quality_checks_encounters",
            encounter_checks(as_of),
            encounters,
            "stg_encounters",
        ),
    ]
    counts = union_all(
        with_label_columns(run_checks(df, rules), suite=suite, stage=stage)
        for suite, rules, raw, model in audits
        for stage, df in (("raw", raw), ("staged", layers[model]))
    )

    def sum_issues(stage: str) -> Column:
        return sum_if(col("stage") == stage, "issue_count")

    return counts.groupBy("suite", "check_name").agg(
        sum_issues("raw").alias("raw_issues"),
        sum_issues("staged").alias("staged_issues"),
        (sum_issues("raw") - sum_issues("staged")).alias("resolved_issues"),
    )


def _get_candidate_rows(
    models: Layers | Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    if isinstance(models, Layers) and models.may_share_ids is not None:
        return {checks.no_duplicates("encounter_id").name: models.may_share_ids}
    return {}


def _monthly_checks(count_col: str, min_label: str, max_label: str) -> list[Check]:
    month_range = {
        min_label: F.min("encounter_month"),
        max_label: F.max("encounter_month"),
    }
    return [
        checks.not_null("encounter_month"),
        checks.not_null(count_col),
        checks.positive(count_col, f"{count_col}_zero"),
        checks.one_of("visit_type", VISIT_TYPES),
        checks.statistics(
            "date_range_coverage", "the months covered", month_range, link=": "
        ),
    ]


def _clinician_checks(head_count_label: str) -> list[Check]:
    head_count = {head_count_label: count_distinct("employee_key")}
    return [
        checks.not_null("employee_key", "cost_per_wrvu_employee_key_null"),
        checks.not_null("cost_per_wrvu"),
        checks.not_negative("cost_per_wrvu"),
        checks.one_of("efficiency_category", EFFICIENCY_CATEGORIES),
        checks.statistics(
            "employees_by_service_line", "the head count", head_count, link=": "
        ),
    ]


def _sums(name: str, measure: str, dimension: str, values: Sequence[str]) -> Check:
    metrics = {value: sum_if(col(dimension) == value, measure) for value in values}
    return checks.statistics(name, f"{measure} by {dimension}", metrics)


def _range_and_median_section(
    relation: str,
    column: str,
    name: str,
    labels: Sequence[str] = ("min", "max", "median"),
) -> SuiteSection:
    metrics = dict(zip(labels, map(F.max, _RANGE_AND_MEDIAN)))
    check = checks.amount_statistics(name, f"range and median of {column}", metrics)
    return SuiteSection(relation, [check], median_of=column)
