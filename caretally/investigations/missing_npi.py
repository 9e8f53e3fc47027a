"""Analyze staged encounters that still have no NPI after imputation and so match no employee."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from caretally.cluster import checkpoint
from caretally.functions import all_not_null
from caretally.functions.numbers import percent, sum_if, total
from caretally.models.encounters import VISIT_COLUMNS
from caretally.operators.frames import ascending, grand_total
from caretally.operators.joins import LookupTable, salted_join
from caretally.operators.ranking import with_row_number, with_running_total

RECOMMENDATION = "Encounters without an NPI match no employee. Leave them out of provider-level metrics."
REASON = "No known NPI in source data"


def _is_missing() -> Column:
    return isnull("provider_npi")


def _missing_count() -> Column:
    return count_if(_is_missing())


def _aggregate_by_provider(encounters: DataFrame) -> DataFrame:
    return encounters.groupBy("provider_name").agg(
        count("*").alias("encounter_count"),
        _missing_count().alias("null_npi_count"),
        percent(_missing_count(), count("*")).alias("pct_null"),
    )


def summary(encounters: DataFrame) -> DataFrame:
    """Return a one-row summary of missing NPI counts, with a recommendation."""
    return encounters.agg(
        count("*").alias("total_encounters"),
        _missing_count().alias("remaining_null_npi"),
        count("provider_npi").alias("filled_npi_count"),
        percent(_missing_count(), count("*")).alias("pct_null_remaining"),
        lit(RECOMMENDATION).alias("recommendation"),
    )


def recommendation(encounters: DataFrame) -> DataFrame:
    """Return one row with the finding, the recommendation and the affected encounter count."""
    return summary(encounters).select(
        lit("Provider NPIs that filling could not recover").alias("finding"),
        lit(REASON).alias("issue"),
        "recommendation",
        col("remaining_null_npi").alias("affected_encounters"),
        "total_encounters",
    )


def count_by_provider(encounters: DataFrame) -> DataFrame:
    """Count the encounters without an NPI for each provider name."""
    return _aggregate_by_provider(encounters.filter(_is_missing())).withColumn(
        "reason", lit(REASON)
    )


def list_other_npis(encounters: DataFrame) -> DataFrame:
    """For each provider name with a missing NPI, list the NPIs on its other encounters.

    Unaffected names are filtered out before the lists are collected.
    """
    named_encounters = encounters.filter(all_not_null("provider_name"))
    pair_counts = checkpoint(
        named_encounters.groupBy("provider_name", "provider_npi").count()
    )
    affected_names = pair_counts.filter(_is_missing()).select("provider_name")
    return (
        salted_join(pair_counts, affected_names, ["provider_name"], "left_semi")
        .groupBy("provider_name")
        .agg(
            F.sum("count").alias("total_encounters"),
            sum_if(_is_missing(), "count").alias("all_null_encounters"),
            count("provider_npi").alias("distinct_npi_values"),
            array_join(sort_array(collect_list("provider_npi")), ", ").alias(
                "npi_values"
            ),
        )
    )


def get_example_encounters(encounters: DataFrame, size: int) -> DataFrame:
    """Return the first ``size`` encounters without an NPI, ordered by provider name and date."""
    order = ascending("provider_name", "encounter_date", "encounter_id", "patient_id")
    output_columns = [column for column in VISIT_COLUMNS if column != "department"]
    return (
        encounters.filter(_is_missing())
        .select(*output_columns)
        .orderBy(*order)
        .limit(size)
    )


def missing_rate_by_type_and_status(encounters: DataFrame) -> DataFrame:
    """Compute the missing NPI rate for each visit type and for each status."""
    dimensions = {"By Visit Type": "visit_type", "By Status": "encounter_status"}
    return (
        encounters.groupBy(
            *[col(column).alias(name) for name, column in dimensions.items()]
        )
        .agg(count("*").alias("encounters"), _missing_count().alias("missing"))
        .unpivot(
            ["encounters", "missing"], list(dimensions), "dimension", "dimension_value"
        )
        .groupBy("dimension", "dimension_value")
        .agg(
            F.sum("encounters").alias("total_encounters"),
            F.sum("missing").alias("null_npi_count"),
            percent(F.sum("missing"), F.sum("encounters")).alias("pct_null"),
        )
    )


def pareto_by_provider(encounters: DataFrame) -> DataFrame:
    """Compute each provider name's share of missing NPIs and cumulative share by descending count.

    Tied names share a cumulative value, so the running total is taken over the distinct counts.
    """
    count_col = "null_npi_count"
    provider_counts = checkpoint(
        count_by_provider(encounters).select("provider_name", count_col)
    )
    tiers = provider_counts.groupBy(count_col).agg(F.sum(count_col).alias("in_tier"))
    tiers = with_running_total(
        tiers, [], [desc(count_col)], col("in_tier"), "so_far", "total_null_npi"
    )
    with_totals = LookupTable(tiers, [count_col]).join(provider_counts, "inner")
    return with_totals.select(
        "provider_name",
        count_col,
        "total_null_npi",
        percent(count_col, "total_null_npi").alias("pct_of_total_null"),
        percent("so_far", "total_null_npi").alias("cumulative_pct"),
    )


def count_affected(encounters: DataFrame) -> DataFrame:
    """Return one row with the number of providers and encounters affected by missing NPIs."""
    is_affected = col("null_npi_count") > 0
    missing_count = F.sum(when(is_affected, col("null_npi_count")))
    return _aggregate_by_provider(encounters).agg(
        count_if(is_affected & isnotnull("provider_name")).alias(
            "num_providers_with_null"
        ),
        zeroifnull(missing_count).alias("total_null_npi"),
        total(when(is_affected, col("pct_null"))).alias("sum_of_pct_null"),
        percent(missing_count, F.sum("encounter_count")).alias("pct_of_all_encounters"),
    )


def top_providers(encounters: DataFrame, size: int) -> DataFrame:
    """Rank the ``size`` provider names with the most missing NPIs."""
    affected = checkpoint(
        _aggregate_by_provider(encounters).filter(col("null_npi_count") > 0)
    )
    order = [desc("null_npi_count"), *ascending("provider_name")]
    ranked = with_row_number(affected.orderBy(*order).limit(size), [], order, "rank")
    return ranked.withColumn(
        "all_missing", grand_total(affected, "null_npi_count")
    ).select(
        "rank",
        "provider_name",
        "encounter_count",
        "null_npi_count",
        col("pct_null").alias("pct_null_for_provider"),
        percent("null_npi_count", "all_missing").alias("pct_of_total_null_npi"),
    )
