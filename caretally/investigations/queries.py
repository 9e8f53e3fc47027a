"""Investigations of missing NPIs, unmatched employees and the raw sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caretally.domain import AS_OF
from caretally.investigations import (
    cleaning_audits,
    missing_npi,
    provider_identity,
    raw_profiles,
    workforce,
)
from caretally.models.encounters import build_npi_lookup
from caretally.models.layers import Layers
from caretally.models.staging import read_npi_lookup
from caretally.sources.landing import Sources


def null_npi_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the visits still missing an NPI after imputation and recommend how to handle them."""
    return missing_npi.summary(
        Layers(spark, source_dir, warehouse_dir)["stg_encounters"]
    )


def null_npi_recommendation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report missing NPIs as one data quality finding: issue, recommendation and impact."""
    return missing_npi.recommendation(
        Layers(spark, source_dir, warehouse_dir)["stg_encounters"]
    )


def null_npi_providers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the provider names on visits without an NPI."""
    return missing_npi.count_by_provider(
        Layers(spark, source_dir, warehouse_dir)["stg_encounters"]
    )


def null_npi_verification(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """For each provider name with a missing NPI, list any NPIs on its other visits."""
    return missing_npi.list_other_npis(
        Layers(spark, source_dir, warehouse_dir)["stg_encounters"]
    )


def null_npi_sample(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    size: int = 50,
) -> DataFrame:
    """Return the first visits without an NPI, by provider name and date, for manual review."""
    encounters = Layers(spark, source_dir, warehouse_dir)["stg_encounters"]
    return missing_npi.get_example_encounters(encounters, size)


def null_npi_impact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the missing NPI rate for each visit type and for each status."""
    return missing_npi.missing_rate_by_type_and_status(
        Layers(spark, source_dir, warehouse_dir)["stg_encounters"]
    )


def null_npi_pareto(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each name's individual and cumulative share of missing NPIs to prioritize fixes."""
    return missing_npi.pareto_by_provider(
        Layers(spark, source_dir, warehouse_dir)["stg_encounters"]
    )


def null_npi_aggregate(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one row with the number of providers and visits affected by missing NPIs."""
    return missing_npi.count_affected(
        Layers(spark, source_dir, warehouse_dir)["stg_encounters"]
    )


def null_npi_top_providers(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    size: int = 10,
) -> DataFrame:
    """Rank the provider names with the most missing NPIs."""
    encounters = Layers(spark, source_dir, warehouse_dir)["stg_encounters"]
    return missing_npi.top_providers(encounters, size)


def provider_name_matches(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    max_distance: int = 2,
) -> DataFrame:
    """Suggest missing NPIs by fuzzy matching provider names within ``max_distance`` edits."""
    layers = Layers(spark, source_dir, warehouse_dir)
    if layers.is_stored("stg_encounters"):
        npi_lookup = read_npi_lookup(layers.warehouse)
    else:
        npi_lookup = build_npi_lookup(
            layers["raw_encounters"], layers.recipe("stg_encounters").repair_npis
        )
    return provider_identity.suggest_npis(
        layers["stg_encounters"], npi_lookup, max_distance
    )


def provider_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the names and NPIs linked by visits to reveal name changes and name collisions."""
    return provider_identity.build_identity_groups(
        Sources(spark, source_dir).read("raw_encounters")
    )


def unmatched_employees(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """List the employees who have no completed visit, each with the likely reason."""
    return workforce.with_reasons(
        _get_unmatched_employees(Layers(spark, source_dir, warehouse_dir)), as_of
    )


def unmatched_by_category(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Summarize headcount, payroll and FTE of employees without a completed visit, by reason."""
    return workforce.summarize_by_reason(
        _get_unmatched_employees(Layers(spark, source_dir, warehouse_dir)), as_of
    )


def unmatched_tenure(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute the tenure of current and former employees without a completed visit."""
    return workforce.compute_tenure(
        _get_unmatched_employees(Layers(spark, source_dir, warehouse_dir)), as_of
    )


def unmatched_with_encounters(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find the employees who have visits on record but never completed one."""
    layers = Layers(spark, source_dir, warehouse_dir)
    return workforce.find_never_completed(
        layers["stg_employees"], layers["stg_encounters"]
    )


def coverage_gap(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure the share of employees that the cost analysis does not cover."""
    layers = Layers(spark, source_dir, warehouse_dir)
    return workforce.summarize_coverage(
        layers["stg_employees"], layers["stg_encounters"]
    )


def fte_distribution(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the physicians at each FTE level."""
    return workforce.physician_fte_levels(
        Layers(spark, source_dir, warehouse_dir)["stg_employees"]
    )


def employee_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """List all record versions of employees with duplicate ids in the HR source."""
    return raw_profiles.find_duplicate_employees(
        Sources(spark, source_dir).read("raw_employees")
    )


def raw_null_npi_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the null NPI rate of raw visits, before imputation in staging."""
    return raw_profiles.null_npi_rate(Sources(spark, source_dir).read("raw_encounters"))


def raw_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows for each raw status and visit type value in the billing source."""
    raw = Sources(spark, source_dir).read("raw_encounters")
    return raw_profiles.value_counts(raw, ["encounter_status", "visit_type"])


def raw_duplicate_ids(
    spark: SparkSession, source_dir: str, *, size: int = 20
) -> DataFrame:
    """Find the most duplicated encounter ids in the billing source, with their patient counts."""
    return raw_profiles.top_duplicate_ids(
        Sources(spark, source_dir).read("raw_encounters"), size
    )


def standardize_text(
    spark: SparkSession,
    source_dir: str,
    *,
    table: str = "raw_encounters",
    column: str = "provider_name",
) -> DataFrame:
    """Preview each distinct value of a text column trimmed and in upper, lower and title case."""
    return raw_profiles.preview_text_standardization(
        Sources(spark, source_dir).read(table), column
    )


def npi_formatting_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Show how each malformed NPI is normalized and whether it matches an employee without ".0"."""
    layers = Layers(spark, source_dir, warehouse_dir)
    return raw_profiles.find_malformed_npis(
        layers["raw_encounters"], layers["stg_employees"]
    )


def npi_fill_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report null and invalid raw NPI counts per provider name, with the imputed NPI."""
    return cleaning_audits.find_npi_gaps(
        Sources(spark, source_dir).read("raw_encounters")
    )


def npi_repair_impact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List clinicians whose output and cost would change if staging stripped ".0" from NPIs."""
    layers = Layers(spark, source_dir, warehouse_dir)
    return cleaning_audits.suffix_repair_impact(
        layers["raw_encounters"], layers["stg_employees"]
    )


def conflicting_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """List visits with conflicting raw rows that staging must resolve, and how the rows differ."""
    return cleaning_audits.find_visit_conflicts(
        Sources(spark, source_dir).read("raw_encounters")
    )


def salary_parsing_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the salary strings that do not parse to a valid amount, with their employee counts."""
    return cleaning_audits.find_invalid_salaries(
        Sources(spark, source_dir).read("raw_employees")
    )


def _get_unmatched_employees(layers: Layers) -> DataFrame:
    return workforce.find_unmatched_employees(
        layers["stg_employees"], layers["stg_encounters"]
    )
