"""Audits of the cleaning heuristics used in staging and their impact on the metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from caretally.cluster import checkpoint
from caretally.functions import all_not_null
from caretally.functions.npi import normalize_npi
from caretally.functions.numbers import to_decimal, parse_currency
from caretally.functions.text import standardize_text
from caretally.models.cost import compute_clinician_costs, provider_output
from caretally.models.encounters import (
    RAW_VISIT_KEY,
    VISIT_KEY,
    VISIT_VALUE_COLUMNS,
    EncounterCleaner,
    clean_and_deduplicate_visits,
    build_npi_lookup,
)
from caretally.operators.dedup import find_rows_with_duplicate_keys


def find_npi_gaps(raw_df: DataFrame) -> DataFrame:
    """Count the raw rows with a null or unparseable NPI for each affected provider name.

    ``filled_npi`` is the NPI that staging imputes, and ``supporting_rows`` is its frequency.
    """
    is_unparseable = isnull(normalize_npi("provider_npi"))
    provider_counts = raw_df.groupBy(
        standardize_text("provider_name").alias("provider_name")
    ).agg(
        count("*").alias("row_count"),
        count_if(~all_not_null("provider_npi")).alias("null_rows"),
        count_if(all_not_null("provider_npi") & is_unparseable).alias("junk_rows"),
    )
    npi_lookup = build_npi_lookup(raw_df).filter(all_not_null("known_npi"))
    return (
        provider_counts.filter(col("null_rows") + col("junk_rows") > 0)
        .join(npi_lookup, "provider_name", "left")
        .withColumnsRenamed(
            {"known_npi": "filled_npi", "npi_frequency": "supporting_rows"}
        )
    )


def suffix_repair_impact(raw_df: DataFrame, employees: DataFrame) -> DataFrame:
    """Compare each employee's metrics with and without stripping ``.0`` from NPIs in staging.

    Only employees whose total wRVUs differ are returned. No completed visits counts as zero wRVUs.
    """

    def compute_costs(prefix: str, strip_float_suffix: bool) -> DataFrame:
        visits = clean_and_deduplicate_visits(raw_df, strip_float_suffix)
        metrics = [
            col(name).alias(prefix + name) for name in ("total_wrvu", "cost_per_wrvu")
        ]
        return compute_clinician_costs(employees, provider_output(visits)).select(
            "employee_key", *metrics
        )

    recovered_wrvu = to_decimal("repaired_total_wrvu") - to_decimal("total_wrvu")
    return (
        compute_costs("", False)
        .join(compute_costs("repaired_", True), "employee_key", "full")
        .fillna(0, ["total_wrvu", "repaired_total_wrvu"])
        .filter(recovered_wrvu != 0)
        .withColumn("recovered_wrvu", recovered_wrvu.cast("double"))
    )


def find_visit_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return the visits whose duplicates still conflict after cleaning, with their wRVU range."""

    def flag_conflict(column: str) -> Column:
        is_partly_null = count(column).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(column) != F.max(column)), lit(column))

    duplicates = checkpoint(
        find_rows_with_duplicate_keys(raw_df, RAW_VISIT_KEY, "row_count")
    )
    cleaned_df = EncounterCleaner.for_extract(raw_df).clean(duplicates)
    return (
        cleaned_df.groupBy(*VISIT_KEY, "row_count")
        .agg(
            concat_ws(", ", *map(flag_conflict, VISIT_VALUE_COLUMNS)).alias(
                "conflicting_columns"
            ),
            F.min("wrvu").alias("min_wrvu"),
            F.max("wrvu").alias("max_wrvu"),
        )
        .filter(col("conflicting_columns") != "")
    )


def find_invalid_salaries(raw_df: DataFrame) -> DataFrame:
    """Return the missing, unparseable or non-positive raw salaries across all record versions."""
    salary = parse_currency("raw_salary")
    problem = (
        when(isnull("raw_salary"), "missing")
        .when(salary.isNull(), "unreadable")
        .when(salary <= 0, "not_positive")
    )
    return (
        raw_df.withColumnRenamed("annual_salary", "raw_salary")
        .filter(problem.isNotNull())
        .groupBy("raw_salary", problem.alias("problem"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("employee_id").alias("employee_count"),
        )
    )
