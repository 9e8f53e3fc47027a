"""Report queries for visit volume, cost and completed work."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from caretally.cluster import write_scratch_table
from caretally.domain import AS_OF
from caretally.investigations import missing_npi, workforce
from caretally.models.cost import compute_clinician_costs, provider_output
from caretally.models.employees import build_employment_periods
from caretally.models.encounters import COUNTED_COLUMNS
from caretally.models.layers import Layers
from caretally.operators.frames import union_all
from caretally.reports import (
    clinicians,
    completed_work,
    ordering,
    service_lines,
    volume,
)
from caretally.sources.warehouse import Warehouse

# Default top-N size per service line, and rank cutoffs for high cost and high productivity.
TOP_SIZE, COSTLY_RANK, PRODUCTIVE_RANK = 10, 30, 5

_VOLUME = "int_encounter_volume"
_TREND = "mart_encounter_volume_trend"
_COSTS = "int_cost_per_wrvu"
_RANKINGS = "mart_cost_per_wrvu"


def volume_by_visit_type(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return completed visit totals and average wRVU per visit by visit type."""
    return volume.by_visit_type(Layers(spark, source_dir, warehouse_dir)[_TREND])


def volume_by_type_and_status(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return visit totals and average wRVU per visit by visit type and status."""
    return volume.by_type_and_status(Layers(spark, source_dir, warehouse_dir)[_VOLUME])


def volume_since(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_month: date = date(2024, 6, 1),
) -> DataFrame:
    """Return monthly visit counts and wRVUs from ``first_month`` onward."""
    layers = Layers(spark, source_dir, warehouse_dir)
    if not layers.is_stored(_VOLUME):
        # The date is part of the deduplication key, so this filter is pushed down to the scan.
        is_recent = col("encounter_date") >= first_month
        layers["stg_encounters"] = layers["stg_encounters"].filter(is_recent)
    return volume.since(layers[_VOLUME], first_month)


def cancellation_rates(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return cancellation and no-show rates by visit type."""
    return volume.cancellation_summary(
        Layers(spark, source_dir, warehouse_dir)[_VOLUME]
    )


def visit_mix(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each visit type's monthly share, with rows numbered in stacked chart order."""
    return volume.visit_type_share_by_month(
        Layers(spark, source_dir, warehouse_dir).keep(_TREND)[_TREND]
    )


def monthly_growth(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each visit type's growth in completed visits since its previous month with visits."""
    return volume.growth(Layers(spark, source_dir, warehouse_dir)[_TREND])


def volume_year_over_year(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare monthly and year-to-date completed visits with the prior year."""
    return volume.year_over_year(Layers(spark, source_dir, warehouse_dir)[_TREND])


def seasonal_volume_index(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the seasonal index by visit type and calendar month, for capacity planning."""
    return volume.seasonality_index(Layers(spark, source_dir, warehouse_dir)[_TREND])


def volume_trend_alerts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    window: int = 3,
    min_baseline: int = 20,
    change: float = 0.25,
) -> DataFrame:
    """Flag monthly spikes and drops, including to zero, against a visit type's trailing mean."""
    trend = Layers(spark, source_dir, warehouse_dir).keep(_TREND)[_TREND]
    return volume.detect_trend_anomalies(trend, window, min_baseline, change)


def most_cost_efficient(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    size: int = TOP_SIZE,
) -> DataFrame:
    """List the clinicians with the lowest cost per wRVU in each service line."""
    return clinicians.lowest_cost_per_service_line(
        Layers(spark, source_dir, warehouse_dir)[_RANKINGS], size
    )


def variance_from_median(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare clinician costs with the service line median, numbering rows by line and cost."""
    return clinicians.distance_from_median(
        Layers(spark, source_dir, warehouse_dir)[_RANKINGS]
    )


def above_average_employees(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the clinicians whose cost per wRVU is below their service line's median."""
    return clinicians.below_median_cost(
        Layers(spark, source_dir, warehouse_dir)[_COSTS]
    )


def over_compensated(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    rank_limit: int = COSTLY_RANK,
) -> DataFrame:
    """List the clinicians with high compensation relative to their output."""
    rankings = Layers(spark, source_dir, warehouse_dir)[_RANKINGS]
    return clinicians.high_cost_clinicians(rankings, rank_limit)


def under_compensated(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    rank_limit: int = PRODUCTIVE_RANK,
) -> DataFrame:
    """List each service line's top producers with low compensation relative to their output."""
    rankings = Layers(spark, source_dir, warehouse_dir)[_RANKINGS]
    return clinicians.low_cost_top_producers(rankings, rank_limit)


def compensation_vs_output(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each clinician's salary, output and compensation level, for a scatter plot."""
    return clinicians.compensation_levels(
        Layers(spark, source_dir, warehouse_dir)[_COSTS]
    )


def cost_outlier_alerts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    factor: float = 1.5,
) -> DataFrame:
    """Flag the clinicians whose cost per wRVU is far outside their service line's quartiles."""
    return clinicians.cost_outliers(
        Layers(spark, source_dir, warehouse_dir)[_COSTS], factor
    )


def service_line_efficiency(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each service line's median cost and the clinician counts above and below it."""
    return service_lines.efficiency_summary(
        Layers(spark, source_dir, warehouse_dir)[_COSTS]
    )


def service_line_productivity(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return summary statistics for wRVU per FTE by service line."""
    return service_lines.productivity_distribution(
        Layers(spark, source_dir, warehouse_dir)[_COSTS]
    )


def service_line_quartiles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return cost and productivity quartiles by service line, for box plots."""
    return service_lines.box_plot_statistics(
        Layers(spark, source_dir, warehouse_dir)[_COSTS]
    )


def compensation_matrix(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return mean salary, wRVUs and cost by service line and efficiency category."""
    return service_lines.pay_by_category(
        Layers(spark, source_dir, warehouse_dir)[_COSTS]
    )


def quartile_distribution(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count clinicians by service line and cost quartile, for a heat map."""
    return service_lines.quartile_counts(
        Layers(spark, source_dir, warehouse_dir)[_RANKINGS]
    )


def executive_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return key visit, wRVU, staffing and cost metrics in a single row."""
    layers = Layers(spark, source_dir, warehouse_dir)
    layers.keep("stg_encounters", columns=COUNTED_COLUMNS)
    if layers.is_stored(_COSTS):
        costs = layers[_COSTS]
    else:
        costs = compute_clinician_costs(
            layers["stg_employees"], provider_output(layers["stg_encounters"])
        )
    return service_lines.summary_metrics(layers[_TREND], costs)


def service_line_overhead(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return salary cost per wRVU by service line, with and without non-clinical staff."""
    layers = Layers(spark, source_dir, warehouse_dir)
    return service_lines.overhead_costs(
        layers["stg_employees"], layers["stg_encounters"], as_of
    )


def export_ordered_reports(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the ten sorted compensation review reports and return each row's position and key.

    Overwrites the tables under ``reports`` in the warehouse. All reports use the same snapshot of
    the staging models, so they are consistent with each other even if the stored marts are stale.
    """
    layers = Layers(spark, source_dir, warehouse_dir).keep("stg_employees")
    layers.keep("stg_encounters", columns=[*COUNTED_COLUMNS, "provider_name"])
    employees = layers["stg_employees"]
    encounters = layers["stg_encounters"]
    layers[_COSTS] = write_scratch_table(layers.compute(_COSTS))
    rankings = write_scratch_table(layers.compute(_RANKINGS))
    unmatched_df = write_scratch_table(
        workforce.find_unmatched_employees(employees, encounters)
    )
    reports = {
        _RANKINGS: rankings,
        "under_compensated": clinicians.low_cost_top_producers(
            rankings, PRODUCTIVE_RANK
        ),
        "over_compensated": clinicians.high_cost_clinicians(rankings, COSTLY_RANK),
        "most_cost_efficient": clinicians.lowest_cost_per_service_line(
            rankings, TOP_SIZE
        ),
        "service_line_efficiency": service_lines.efficiency_summary(rankings),
        "service_line_productivity": service_lines.productivity_distribution(rankings),
        "unmatched_employees": workforce.with_reasons(unmatched_df, as_of),
        "unmatched_by_category": workforce.summarize_by_reason(unmatched_df, as_of),
        "unmatched_with_encounters": workforce.find_never_completed(
            employees, encounters
        ),
        "null_npi_pareto": missing_npi.pareto_by_provider(encounters),
    }
    reports_area = Warehouse(spark, warehouse_dir).area("reports")
    return union_all(
        ordering.write_sorted_report(reports_area, name, df).select(
            lit(name).alias("report"),
            ordering.POSITION,
            col(ordering.get_sort_order(name)[-1]).alias("row_key"),
        )
        for name, df in reports.items()
    )


def drilldown_rollup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up completed work by department, service line and provider, with a grand total."""
    layers = Layers(spark, source_dir, warehouse_dir)
    return completed_work.drilldown(layers["stg_employees"], layers["stg_encounters"])


def service_line_output_as_of(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly output by the clinician's service line at the time of the visit."""
    layers = Layers(spark, source_dir, warehouse_dir)
    periods = build_employment_periods(layers.sources.read_with_loads("raw_employees"))
    return completed_work.output_by_historical_service_line(
        layers["stg_employees"], periods, layers["stg_encounters"]
    )


def patient_cohort_utilization(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    return_days: int = 365,
) -> DataFrame:
    """Compare patient cohorts by visits, wRVUs and returning patients."""
    layers = Layers(spark, source_dir, warehouse_dir)
    return completed_work.patient_cohorts(
        layers["stg_encounters"], layers["patients"], return_days
    )
