"""The provider dimension. Every visit maps to exactly one dimension member."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, zeroifnull

from caretally.domain import UNKNOWN
from caretally.functions.numbers import sum_if
from caretally.models.encounters import is_completed

UNKNOWN_NAME = "Unknown Provider"


def with_provider_key(encounters: DataFrame) -> DataFrame:
    """Add ``provider_key``: the staged visit's NPI, even if malformed, or ``UNKNOWN`` if null."""
    return encounters.withColumn("provider_key", coalesce("provider_npi", lit(UNKNOWN)))


def build_provider_dimension(visits: DataFrame, employees: DataFrame) -> DataFrame:
    """Return one row per ``provider_key`` in ``visits``, always including the unknown member.

    Each provider gets its most frequent name and the lowest employee key with its NPI. Both sides
    are aggregated to one row per key before the join, so shared NPIs do not double-count visits.
    """
    name_stats = visits.groupBy("provider_key", "provider_name").agg(
        count("*").alias("visits"),
        F.min("encounter_date").alias("first_visit"),
        F.max("encounter_date").alias("last_visit"),
        sum_if(is_completed(), "wrvu").alias("work"),
    )
    one_row = visits.sparkSession.range(1, numPartitions=1)
    unknown_member = one_row.select(lit(UNKNOWN).alias("provider_key"))
    sort_key = when(col("provider_name") != "", struct(-col("visits"), "provider_name"))
    providers = (
        name_stats.unionByName(unknown_member, allowMissingColumns=True)
        .groupBy("provider_key")
        .agg(
            F.min(sort_key)["provider_name"].alias("usual_name"),
            zeroifnull(F.sum("visits")).alias("encounter_count"),
            F.min("first_visit").alias("first_visit"),
            F.max("last_visit").alias("last_visit"),
            zeroifnull(F.sum("work")).cast("double").alias("completed_wrvu"),
        )
    )
    employees_by_npi = (
        employees.filter(col("npi") != UNKNOWN)
        .groupBy(col("npi").alias("provider_key"))
        .agg(
            count("*").alias("holders"),
            F.min(struct("employee_key", "department")).alias("first"),
        )
    )
    name = when(col("provider_key") == UNKNOWN, UNKNOWN_NAME).otherwise(
        col("usual_name")
    )
    return providers.join(employees_by_npi, "provider_key", "left").select(
        "provider_key",
        name.alias("provider_name"),
        zeroifnull("holders").alias("employee_count"),
        "first.employee_key",
        col("first.department").alias("service_line"),
        "encounter_count",
        "first_visit",
        "last_visit",
        "completed_wrvu",
    )
