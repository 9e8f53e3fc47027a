"""Data quality check definitions and a runner that batches them into shared scans.

A check counts failing rows, so zero means that it passes. Nulls fail only the checks that count
them explicitly. Some checks are informational: they report a row count or summary statistics.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    trim,
)
from pyspark.sql.types import DecimalType, NumericType, StructType

from caretally.functions.numbers import to_decimal, ratio
from caretally.operators.frames import aggregate_to_rows, union_all


@dataclass(frozen=True)
class Check:
    """One result row of a check suite, defined as aggregates over the audited table."""

    name: str
    expected: str
    issue_count: Column
    statistics: Column | None = None
    needs_shuffle: bool = False

    @property
    def informs(self) -> bool:
        """Whether the check is informational rather than pass/fail."""
        return self.statistics is not None or self.name.endswith(ROW_TOTAL)


def run_checks(
    df: DataFrame,
    checks: Sequence[Check],
    candidates: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return ``check_name``, ``issue_count``, ``expected`` and ``statistics`` for each check.

    A check named in ``candidates`` scans only that subset, which must contain all its failing rows.
    """
    candidates = candidates or {}
    scans = [
        (df, group)
        for group in group_checks_by_scan(
            [c for c in checks if c.name not in candidates]
        )
    ]
    scans += [
        (candidates[check.name], [check])
        for check in checks
        if check.name in candidates
    ]
    return union_all(
        aggregate_to_rows(scan_df, map(result_columns, group))
        for scan_df, group in scans
    )


def group_checks_by_scan(checks: Sequence[Check]) -> list[list[Check]]:
    """Group checks by the scan that they share.

    Most share a scan that shuffles only partial aggregates. Distinct-count checks share a second
    scan, which keeps the other aggregates out of their shuffle.
    """
    groups = [
        [c for c in checks if c.needs_shuffle == shuffles] for shuffles in (False, True)
    ]
    return [group for group in groups if group]


def result_columns(check: Check) -> dict[str, Column]:
    """Return the aggregate expressions for a check's result row."""
    return {
        "check_name": lit(check.name),
        "issue_count": check.issue_count.cast("long"),
        "expected": lit(check.expected),
        "statistics": lit(check.statistics).cast("string"),
    }


def never(name: str, expected: str, violation: Column) -> Check:
    """Count the rows for which ``violation`` is true."""
    return Check(name, expected, count_if(violation))


def not_null(column: str, name: str | None = None) -> Check:
    """Count nulls."""
    return never(name or f"{column}_null", f"{column} is never null", isnull(column))


def not_blank(column: str) -> Check:
    """Count nulls and empty strings."""
    is_blank = isnull(column) | (col(column) == "")
    return never(f"{column}_null", f"{column} is never null or empty", is_blank)


def trimmed(column: str) -> Check:
    """Count strings with leading or trailing spaces."""
    is_padded = col(column) != trim(column)
    return never(f"{column}_trim_check", f"{column} has no outer spaces", is_padded)


def matches(column: str, pattern: str, description: str) -> Check:
    """Count strings that contain no match for the regular expression."""
    return never(
        f"{column}_format_check",
        f"{column} is {description}",
        ~col(column).rlike(pattern),
    )


def one_of(column: str, values: Sequence, name: str | None = None) -> Check:
    """Count rows whose value is not one of the accepted ``values``."""
    expected = f"{column} is one of {', '.join(map(str, values))}"
    return never(name or f"unexpected_{column}", expected, ~col(column).isin(*values))


def between(column: str, low: int, high: int) -> Check:
    """Count numbers outside inclusive bounds."""
    out_of_range = ~col(column).between(low, high)
    return never(
        f"{column}_out_of_range", f"{column} is from {low} to {high}", out_of_range
    )


def not_negative(column: str, name: str | None = None) -> Check:
    """Count negative values."""
    return never(
        name or f"{column}_negative", f"{column} is 0 or more", col(column) < 0
    )


def positive(column: str, name: str) -> Check:
    """Count zero or negative values."""
    return never(name, f"{column} is above 0", col(column) <= 0)


def within_date_range(column: str, as_of: date, years_back: int | None = None) -> Check:
    """Count dates after ``as_of``, and those more than ``years_back`` years before it."""
    expected = f"{column} is not after {as_of}"
    out_of_range = col(column) > as_of
    if years_back is not None:
        expected += f", nor over {years_back} years before it"
        out_of_range |= col(column) < add_months(lit(as_of), -12 * years_back)
    return never(f"{column}_out_of_range", expected, out_of_range)


def in_order(first: str, second: str, name: str) -> Check:
    """Count rows in which ``second`` precedes ``first``."""
    return never(name, f"{second} is not before {first}", col(second) < col(first))


def quotient_matches(column: str, numerator: str, denominator: str, name: str) -> Check:
    """Count stored ratios that differ from the recomputed ones, ignoring zero denominators."""
    expected = f"{column} is {numerator} / {denominator}, to two places"
    return never(name, expected, col(column) != ratio(numerator, denominator))


def no_duplicates(column: str) -> Check:
    """Count duplicates as total rows minus distinct values. Every null counts as a duplicate."""
    duplicates = count("*") - count_distinct(column)
    return Check(
        f"duplicate_{column}s",
        f"{column} never repeats",
        duplicates,
        needs_shuffle=True,
    )


def numeric_type(column: str, schema: StructType, fixed_point: bool = False) -> Check:
    """Report one issue if the column is not numeric, or not decimal when ``fixed_point`` is set."""
    expected_type, kind = (
        (DecimalType, "fixed-point") if fixed_point else (NumericType, "numeric")
    )
    mismatch = not isinstance(schema[column].dataType, expected_type)
    return Check(
        f"{column}_data_type_check", f"{column} has a {kind} type", lit(int(mismatch))
    )


ROW_TOTAL = "total_records"


def row_total(prefix: str = "") -> Check:
    """Report the row count in place of an issue count."""
    return Check(prefix + ROW_TOTAL, "For information: the number of rows", count("*"))


def statistics(
    name: str, subject: str, metrics: Mapping[str, Column], link: str = "="
) -> Check:
    """Report aggregates as a string such as ``min=1 max=9``, or null if any aggregate is null."""
    parts = []
    for label, metric in metrics.items():
        parts += [lit(f"{' ' if parts else ''}{label}{link}"), metric.cast("string")]
    return Check(name, f"For information: {subject}", lit(0), concat(*parts))


def amount_statistics(name: str, subject: str, metrics: Mapping[str, Column]) -> Check:
    """Like :func:`statistics`, with every metric formatted to two decimal places."""
    return statistics(
        name, subject, {label: to_decimal(value) for label, value in metrics.items()}
    )


def range_and_mean(column: str) -> Check:
    """Report the minimum, maximum and mean of a decimal column."""
    metrics = {
        "min": F.min(column),
        "max": F.max(column),
        "avg": ratio(F.sum(column), count(column)),
    }
    return amount_statistics(
        f"{column}_statistics", f"range and mean of {column}", metrics
    )
