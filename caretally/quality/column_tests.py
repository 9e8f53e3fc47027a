"""Declarative column tests for sources and models, which can be used to gate builds.

Unlike the check suites, which count failing rows, the unique and accepted-values tests count
distinct failing values.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from caretally.domain import EFFICIENCY_CATEGORIES, QUARTILES, STATUSES, VISIT_TYPES
from caretally.functions import all_not_null
from caretally.operators.frames import aggregate_to_rows, with_label_columns, union_all

EVERY_COLUMN = ("*",)


@dataclass(frozen=True)
class ColumnTestSpec:
    """Column tests for one relation, grouped by test type."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence] = field(default_factory=dict)
    not_constant: Sequence[str] = ()

    @property
    def value_tests(self) -> list[tuple[str, str]]:
        """The ``(column, test_name)`` pairs for the unique and accepted-values tests."""
        return [
            *[(column, "unique") for column in self.unique],
            *[(column, "accepted_values") for column in self.accepted_values],
        ]


DECLARED_TESTS = {
    "raw_employees": ColumnTestSpec(not_null=["employee_id"]),
    "raw_encounters": ColumnTestSpec(
        not_null=["encounter_id", "patient_mrn", "encounter_date"]
    ),
    "stg_employees": ColumnTestSpec(
        not_null=["employee_key", "employee_id", "full_name", "hire_date"],
        unique=["employee_key"],
    ),
    "stg_encounters": ColumnTestSpec(
        not_null=["encounter_key", "encounter_id", "patient_id", "encounter_date"]
    ),
    "int_encounter_volume": ColumnTestSpec(
        not_null=EVERY_COLUMN,
        accepted_values={"visit_type": VISIT_TYPES, "encounter_status": STATUSES},
        not_constant=["encounter_count"],
    ),
    "int_cost_per_wrvu": ColumnTestSpec(
        not_null=EVERY_COLUMN,
        unique=["employee_key"],
        accepted_values={"efficiency_category": EFFICIENCY_CATEGORIES},
    ),
    "mart_encounter_volume_trend": ColumnTestSpec(
        not_null=EVERY_COLUMN,
        accepted_values={"visit_type": VISIT_TYPES, "rank_in_month": (1, 2, 3, 4)},
    ),
    "mart_cost_per_wrvu": ColumnTestSpec(
        not_null=EVERY_COLUMN,
        unique=["employee_key"],
        accepted_values={
            "efficiency_category": EFFICIENCY_CATEGORIES,
            "cost_per_wrvu_quartile": QUARTILES,
            "wrvu_per_fte_quartile": QUARTILES,
        },
    ),
}

# Non-blocking tests for keys whose uniqueness the models assume but the sources do not enforce.
ADVISORY_TESTS = {
    "stg_employees": ColumnTestSpec(unique=["npi"]),
    "stg_encounters": ColumnTestSpec(unique=["encounter_key"]),
}

# Identifying columns that let a source owner locate a failing row.
_RECORD_COLUMNS = {
    "raw_employees": {
        "record_id": "employee_id",
        "patient_mrn": None,
        "staff_name": "full_name",
        "record_date": "last_updated",
    },
    "raw_encounters": {
        "record_id": "encounter_id",
        "patient_mrn": "patient_mrn",
        "staff_name": "provider_name",
        "record_date": "encounter_date",
    },
}


def run_tests(df: DataFrame, spec: ColumnTestSpec) -> DataFrame:
    """Return ``column_name``, ``test_name``, ``failures`` and ``passed`` for each test."""

    def build_result(column: str, test: str, failures: Column) -> dict[str, Column]:
        return {
            "column_name": lit(column),
            "test_name": lit(test),
            "failures": failures,
        }

    def is_constant(column: str) -> Column:
        return zeroifnull((F.min(column) == F.max(column)).cast("long"))

    def count_failures(column: str, test: str) -> Column:
        return count_if((col("column_name") == column) & (col("test_name") == test))

    row_aggs = [
        *[
            build_result(c, "not_null", count_if(isnull(c)))
            for c in _required_columns(df, spec)
        ],
        *[build_result(c, "not_constant", is_constant(c)) for c in spec.not_constant],
    ]
    value_aggs = [
        build_result(c, test, count_failures(c, test)) for c, test in spec.value_tests
    ]
    reports = [aggregate_to_rows(df, row_aggs)] if row_aggs else []
    if value_aggs:
        reports.append(aggregate_to_rows(find_failing_values(df, spec), value_aggs))
    return union_all(reports).withColumn("passed", col("failures") == 0)


def find_failing_values(df: DataFrame, spec: ColumnTestSpec) -> DataFrame:
    """Return each duplicate or unaccepted value with its ``row_count``, in a single pass.

    Uniqueness tests count every value, so values carry only a test index to keep the shuffle small.
    """

    def candidate_value(column: str, test: str) -> Column:
        value = col(column)
        if test == "accepted_values":
            value = when(~value.isin(*spec.accepted_values[column]), value)
        return value.cast("string")

    candidates = array(*[candidate_value(*test) for test in spec.value_tests])
    column_names, test_names = (
        array(*map(lit, labels)) for labels in zip(*spec.value_tests)
    )
    return (
        df.select(posexplode(candidates).alias("test_no", "failing_value"))
        .filter(all_not_null("failing_value"))
        .groupBy("test_no", "failing_value")
        .agg(count("*").alias("row_count"))
        .select(
            column_names[col("test_no")].alias("column_name"),
            test_names[col("test_no")].alias("test_name"),
            "failing_value",
            "row_count",
        )
        .filter((col("test_name") != "unique") | (col("row_count") > 1))
    )


def find_failing_rows(df: DataFrame, spec: ColumnTestSpec) -> DataFrame:
    """Return each row once per failed not-null test, naming the null column in ``column_name``."""
    required = _required_columns(df, spec)
    null_cols = array_compact(array(*[when(isnull(c), lit(c)) for c in required]))
    return df.filter(~all_not_null(*required)).select(
        explode(null_cols).alias("column_name"), "*"
    )


def find_failing_source_rows(relation: str, raw: DataFrame) -> DataFrame:
    """Return a source's failing rows, projected to a schema common to both sources."""
    record_cols = [
        (col(column) if column else lit(None).cast("string")).alias(name)
        for name, column in _RECORD_COLUMNS[relation].items()
    ]
    failures = find_failing_rows(raw, DECLARED_TESTS[relation]).select(
        "column_name", *record_cols
    )
    return with_label_columns(failures, relation=relation)


def _required_columns(df: DataFrame, spec: ColumnTestSpec) -> Sequence[str]:
    return df.columns if spec.not_null == EVERY_COLUMN else spec.not_null
