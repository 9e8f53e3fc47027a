"""Reconciliation of raw rows dropped in staging and of wRVU attribution in the cost mart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when, zeroifnull

from caretally.cluster import checkpoint
from caretally.functions import all_not_null
from caretally.functions.dates import month_start
from caretally.functions.npi import is_well_formed_npi
from caretally.functions.numbers import percent
from caretally.models.employees import clean_employees, version_order
from caretally.models.encounters import (
    RAW_VISIT_KEY,
    VISIT_KEY,
    EncounterCleaner,
    dedup_order,
    is_completed,
    is_missing_key,
)
from caretally.operators.dedup import (
    deduplicate,
    find_rows_with_duplicate_keys,
    find_dropped_duplicates,
)
from caretally.operators.frames import aggregate_to_rows, union_all


def dropped_employees(raw: DataFrame) -> DataFrame:
    """Return the unmodified raw rows that staging drops, with the reason in ``outcome``."""
    key = ["employee_id"]
    versions = clean_employees(_with_original(raw.filter(all_not_null(*key))))
    missing_fte = deduplicate(versions, key, version_order()).filter(isnull("fte"))
    return union_all(
        [
            raw.filter(isnull("employee_id")).withColumn("outcome", lit("null_id")),
            _restore_original_rows(
                find_dropped_duplicates(versions, key, version_order()), "superseded"
            ),
            _restore_original_rows(missing_fte, "null_fte"),
        ]
    )


def find_encounters_missing_key(raw: DataFrame) -> DataFrame:
    """Return raw rows with an incomplete visit key; ``outcome`` indicates the first null column."""
    drop_reason = (
        when(isnull("encounter_id"), "null_id")
        .when(isnull("patient_mrn"), "null_patient")
        .otherwise("null_date")
    )
    return raw.filter(is_missing_key()).withColumn("outcome", drop_reason)


def dropped_encounters(raw: DataFrame) -> DataFrame:
    """Return the unmodified raw rows that staging drops, with the reason in ``outcome``.

    Only the few rows with duplicate keys are cleaned, to determine which survive deduplication.
    """
    duplicates = checkpoint(
        find_rows_with_duplicate_keys(raw, RAW_VISIT_KEY, "copies").drop("copies")
    )
    cleaned = EncounterCleaner.for_extract(raw).clean(_with_original(duplicates))
    dropped = _restore_original_rows(
        find_dropped_duplicates(cleaned, VISIT_KEY, dedup_order()), "duplicate"
    )
    return find_encounters_missing_key(raw).unionByName(dropped)


# Maps each source to the function that finds its dropped rows and the possible drop reasons.
DROP_RULES = {
    "raw_employees": (dropped_employees, ("null_id", "superseded", "null_fte")),
    "raw_encounters": (
        dropped_encounters,
        ("null_id", "null_patient", "null_date", "duplicate"),
    ),
}


def count_row_outcomes(
    dropped: DataFrame, reasons: Sequence[str], source_count: int
) -> DataFrame:
    """Count dropped rows by reason and report the remaining source rows as ``kept``."""

    def build_row(name: str, count: Column) -> dict[str, Column]:
        pct_of_rows = percent(count, lit(source_count))
        return {"outcome": lit(name), "row_count": count, "pct_of_rows": pct_of_rows}

    outcomes = [
        build_row(reason, count_if(col("outcome") == reason)) for reason in reasons
    ]
    return aggregate_to_rows(
        dropped, [*outcomes, build_row("kept", source_count - F.count("*"))]
    )


def compute_wrvu_attribution(employees: DataFrame, encounters: DataFrame) -> DataFrame:
    """Break down monthly completed wRVUs by attribution to one, multiple or no employees.

    Both sides of the join are pre-aggregated: employees by NPI, encounters by NPI and month.
    """
    employee_counts = employees.groupBy(col("npi").alias("provider_npi")).agg(
        F.count("*").alias("holders")
    )
    monthly_totals = (
        encounters.filter(is_completed())
        .groupBy(month_start("encounter_date").alias("encounter_month"), "provider_npi")
        .agg(F.count("*").alias("visits"), F.sum("wrvu").alias("wrvu"))
    )
    outcome = (
        when(isnull("provider_npi"), "no_npi")
        .when(col("holders") == 1, "one_employee")
        .when(col("holders") > 1, "shared_npi")
        .when(~is_well_formed_npi("provider_npi"), "malformed_npi")
        .otherwise("no_employee")
    )
    return (
        monthly_totals.join(employee_counts, "provider_npi", "left")
        .groupBy("encounter_month", outcome.alias("outcome"))
        .agg(
            F.sum("visits").alias("encounter_count"),
            F.sum("wrvu").cast("double").alias("total_wrvu"),
            F.sum(col("wrvu") * zeroifnull("holders"))
            .cast("double")
            .alias("credited_wrvu"),
        )
    )


def _with_original(raw: DataFrame) -> DataFrame:
    return raw.withColumn("original", struct(*raw.columns))


def _restore_original_rows(df: DataFrame, outcome: str) -> DataFrame:
    return df.select("original.*", lit(outcome).alias("outcome"))
