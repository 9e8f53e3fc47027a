"""Profile the raw sources before any cleaning. Counts include duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
)

from caretally.cluster import checkpoint
from caretally.functions.npi import is_well_formed_npi, normalize_npi
from caretally.functions.numbers import percent
from caretally.functions.text import standardize_text
from caretally.models.employees import clean_employees
from caretally.operators.dedup import find_rows_with_duplicate_keys
from caretally.operators.frames import ascending
from caretally.operators.joins import LookupTable


def null_npi_rate(raw: DataFrame) -> DataFrame:
    """Return one row with the null NPI count and rate. Invalid values do not count as null."""
    null_count = count_if(isnull("provider_npi"))
    return raw.agg(
        count("*").alias("total_encounters"),
        null_count.alias("null_npi_count"),
        percent(null_count, count("*")).alias("pct_null"),
    )


def value_counts(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each distinct raw value in each of the given text columns."""
    return (
        raw.groupBy(*columns)
        .count()
        .unpivot("count", list(columns), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(F.sum("count").alias("row_count"))
    )


def top_duplicate_ids(raw: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` most duplicated encounter ids, with their distinct patient counts.

    Patients are counted only for those ids, and ``size`` keeps the set small enough to broadcast.
    """
    top_ids = (
        raw.groupBy(col("encounter_id").alias("top_id"))
        .count()
        .filter(col("count") > 1)
        .orderBy(desc("count"), *ascending("top_id"))
        .limit(size)
    )
    return (
        raw.join(
            broadcast(top_ids),
            col("encounter_id").eqNullSafe(col("top_id")),
            "left_semi",
        )
        .groupBy("encounter_id")
        .agg(
            count("*").alias("encounter_count"),
            count_distinct("patient_mrn").alias("distinct_patients"),
        )
    )


def find_duplicate_employees(raw: DataFrame) -> DataFrame:
    """Return all record versions of employees with duplicate ids, with a version count."""
    versions = clean_employees(raw).select(
        "employee_id", "full_name", "fte", "annual_salary", "last_updated"
    )
    return find_rows_with_duplicate_keys(versions, ["employee_id"], "version_count")


def preview_text_standardization(raw: DataFrame, column: str) -> DataFrame:
    """Apply every text standardization mode to each distinct value of ``column``."""
    modes = {"trimmed": None, "upper": "upper", "lower": "lower", "title": "title"}
    return _count_by_value(raw, column, "raw_value").withColumns(
        {
            f"{name}_text": standardize_text("raw_value", case)
            for name, case in modes.items()
        }
    )


def find_malformed_npis(raw: DataFrame, employees: DataFrame) -> DataFrame:
    """List the NPIs that are not ten digits, with normalized values and employee match flags.

    The ``repaired`` variant first strips a trailing ``.0``, which staging does not do by default.
    """
    malformed = _count_by_value(raw, "provider_npi", "raw_npi").filter(
        ~is_well_formed_npi("raw_npi")
    )
    variants = malformed.withColumns(
        {
            "normalized_npi": normalize_npi("raw_npi"),
            "repaired_npi": normalize_npi("raw_npi", strip_float_suffix=True),
        }
    )
    candidates = variants.withColumn(
        "npi", explode(array("normalized_npi", "repaired_npi"))
    )
    employee_npis = LookupTable(
        employees.select("npi", col("npi").alias("found")).distinct(), ["npi"]
    )
    match_flags = [
        (count_if(col("found") == col(f"{variant}_npi")) > 0).alias(
            f"{variant}_matches"
        )
        for variant in ("normalized", "repaired")
    ]
    return (
        employee_npis.join(checkpoint(candidates))
        .groupBy(*variants.columns)
        .agg(*match_flags)
    )


def _count_by_value(raw: DataFrame, column: str, alias: str) -> DataFrame:
    return raw.groupBy(col(column).alias(alias)).agg(count("*").alias("row_count"))
