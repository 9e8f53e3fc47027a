"""Staging for the HR source: derive current records and history from employee versions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from caretally.functions import all_not_null
from caretally.functions.numbers import parse_currency
from caretally.functions.text import standardize_text
from caretally.operators.dedup import deduplicate
from caretally.operators.frames import ascending
from caretally.sources.schemas import RAW_EMPLOYEES

EMPLOYEE_COLUMNS = RAW_EMPLOYEES.fieldNames()

# A change in any of these starts a new period of an employee's history.
TRACKED_COLUMNS = ["job_title", "department", "fte", "annual_salary"]


def employee_cleaning_exprs() -> dict[str, Column]:
    """Return cleaning expressions keyed by column name. Ids and NPIs need no cleaning."""
    text_columns = ["full_name", "job_title", "department", "cost_center", "location"]
    return {
        **{column: standardize_text(column) for column in text_columns},
        "worker_type": standardize_text("worker_type", "upper"),
        "annual_salary": parse_currency("annual_salary"),
    }


def clean_employees(raw: DataFrame) -> DataFrame:
    """Standardize the text columns and parse the salary. Other columns pass through."""
    return raw.withColumns(employee_cleaning_exprs())


def get_valid_versions(raw: DataFrame) -> DataFrame:
    """Return the cleaned versions that have an employee id."""
    return clean_employees(
        raw.select(*EMPLOYEE_COLUMNS).filter(all_not_null("employee_id"))
    )


def version_order() -> list[Column]:
    """Order an employee's versions by ``last_updated`` descending, nulls first.

    The remaining columns break ties, so deduplication does not depend on input order.
    """
    tiebreakers = [
        c for c in EMPLOYEE_COLUMNS if c not in ("employee_id", "last_updated")
    ]
    return [desc_nulls_first("last_updated"), *ascending(*tiebreakers)]


def get_latest_versions(raw: DataFrame) -> DataFrame:
    """Return each employee's latest version, even if its FTE is null."""
    return deduplicate(get_valid_versions(raw), ["employee_id"], version_order())


def stage_employees(raw: DataFrame, loaded_at: datetime) -> DataFrame:
    """Return one cleaned, current row per employee."""
    return to_staged_employees(
        get_latest_versions(raw).withColumn("loaded_at", lit(loaded_at))
    )


def to_staged_employees(latest_versions: DataFrame) -> DataFrame:
    """Project the latest versions, which must include ``loaded_at``, to the staging schema.

    Productivity cannot be normalized without an FTE, so employees whose latest version has a null
    FTE are dropped. There is no fallback to an older version.
    """
    return latest_versions.filter(all_not_null("fte")).select(
        col("employee_id").alias("employee_key"), *EMPLOYEE_COLUMNS, "loaded_at"
    )


def build_employment_periods(raw: DataFrame) -> DataFrame:
    """Build contiguous SCD Type 2 periods from dated versions. ``valid_to`` is exclusive.

    Versions are first deduplicated to one per day, which bounds each employee's window partition.
    """
    dated = get_valid_versions(raw).filter(all_not_null("last_updated"))
    daily = deduplicate(dated, ["employee_id", "last_updated"], version_order())
    window = Window.partitionBy("employee_id").orderBy("last_updated")
    tracked_values = struct(*TRACKED_COLUMNS)
    return (
        daily.withColumn(
            "changed", ~tracked_values.eqNullSafe(lag(tracked_values).over(window))
        )
        .filter("changed")
        .select(
            "employee_id",
            row_number().over(window).cast("long").alias("period_no"),
            col("last_updated").alias("valid_from"),
            lead("last_updated").over(window).alias("valid_to"),
            *TRACKED_COLUMNS,
        )
    )
