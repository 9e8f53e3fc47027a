"""Analyze employees excluded from the cost analysis because no completed visit has their NPI."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from caretally.functions.dates import days_between
from caretally.functions.numbers import mean, percent
from caretally.functions.text import change_case
from caretally.models.encounters import is_completed
from caretally.operators.frames import grand_total
from caretally.operators.joins import salted_join

NEW_HIRE_MONTHS = 3

TERMINATED = "TERMINATED"
NEW_HIRE = f"NEW HIRE (<{NEW_HIRE_MONTHS} months)"

# Job title keywords mapped to reason labels. The first matching entry takes precedence.
TITLE_REASONS = {
    "ADMIN": "ADMINISTRATIVE",
    "MANAGER": "MANAGER",
    "DIRECTOR": "DIRECTOR",
    "PHYSICIAN": "PHYSICIAN",
}


def _with_match_flag(employees: DataFrame, encounters: DataFrame) -> DataFrame:
    completed_visit_npis = encounters.filter(is_completed()).select(
        col("provider_npi").alias("npi")
    )
    match_flags = completed_visit_npis.distinct().withColumn("matched", lit(True))
    return salted_join(employees, match_flags, ["npi"], "left").fillna(
        {"matched": False}
    )


def find_unmatched_employees(employees: DataFrame, encounters: DataFrame) -> DataFrame:
    """Return the staged employees whose NPI is null or matches no completed visit."""
    return (
        _with_match_flag(employees, encounters)
        .filter("not matched")
        .select(*employees.columns)
    )


def likely_reason(as_of: date) -> Column:
    """Infer why an employee has no completed visits from termination, hire date and job title."""
    is_new_hire = col("hire_date") > add_months(lit(as_of), -NEW_HIRE_MONTHS)
    reason = when(isnotnull("termination_date"), TERMINATED).when(is_new_hire, NEW_HIRE)
    for keyword, label in TITLE_REASONS.items():
        reason = reason.when(_title_contains(keyword), label)
    return reason.otherwise("OTHER")


def with_reasons(employees: DataFrame, as_of: date) -> DataFrame:
    """List unmatched employees with their :func:`likely_reason`."""
    return employees.select(
        "employee_key",
        "full_name",
        "job_title",
        "worker_type",
        "department",
        "fte",
        "annual_salary",
        "hire_date",
        "termination_date",
        likely_reason(as_of).alias("likely_reason"),
    )


def summarize_by_reason(employees: DataFrame, as_of: date) -> DataFrame:
    """Aggregate headcount, payroll and mean FTE of unmatched employees by reason."""
    return employees.groupBy(likely_reason(as_of).alias("category")).agg(
        count("*").alias("employee_count"),
        F.sum("annual_salary").cast("long").alias("total_salary"),
        mean("fte").alias("avg_fte"),
    )


def compute_tenure(employees: DataFrame, as_of: date) -> DataFrame:
    """Compute the days from each employee's hire date to ``as_of`` and to any termination date."""
    return employees.select(
        "employee_key",
        "full_name",
        "hire_date",
        "termination_date",
        days_between("hire_date", lit(as_of)).alias("days_employed"),
        days_between("hire_date", "termination_date").alias("employment_duration_days"),
        "department",
        "job_title",
        "annual_salary",
        "fte",
    )


def find_never_completed(employees: DataFrame, encounters: DataFrame) -> DataFrame:
    """Return the employees who have encounters but no completed ones.

    The distinct count skips completed visits (the majority), so their ids are never shuffled.
    """
    incomplete_id = when(is_completed(), None).otherwise(col("encounter_id"))
    never_completed = (
        encounters.groupBy(col("provider_npi").alias("npi"))
        .agg(
            count_if(is_completed()).alias("completed"),
            count_distinct(incomplete_id).alias("total_encounters"),
            count_if(isnull("provider_npi")).alias("null_npi_count"),
            count("provider_npi").alias("npi_filled_count"),
        )
        .filter(col("completed") == 0)
    )
    employee_details = employees.select(
        "npi", "employee_key", "full_name", "department"
    )
    return salted_join(employee_details, never_completed, ["npi"], "inner").drop(
        "npi", "completed"
    )


def summarize_coverage(employees: DataFrame, encounters: DataFrame) -> DataFrame:
    """Return one row counting the employees included in and excluded from the cost analysis."""
    unmatched_count = count_if(~col("matched"))
    return _with_match_flag(employees.select("employee_key", "npi"), encounters).agg(
        count("*").alias("total_employees"),
        count_if("matched").alias("encounter_employees"),
        unmatched_count.alias("no_encounter_gap"),
        percent(unmatched_count, count("*"), 1).alias("pct_no_encounter"),
    )


def physician_fte_levels(employees: DataFrame) -> DataFrame:
    """Count the physicians at each FTE level, with their share of all physicians."""
    fte_counts = (
        employees.filter(_title_contains("PHYSICIAN"))
        .groupBy("fte")
        .agg(count("*").alias("physician_count"))
    )
    return fte_counts.withColumn(
        "physicians", grand_total(fte_counts, "physician_count")
    ).select(
        *fte_counts.columns,
        percent("physician_count", "physicians").alias("pct_of_physicians"),
    )


def _title_contains(keyword: str) -> Column:
    return change_case("job_title", "upper").contains(keyword)
