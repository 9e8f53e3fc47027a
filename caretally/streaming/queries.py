"""Entry points for the streaming jobs over the nightly loads.

Each processes the loads that have landed since its last run and returns its output. Given a
trigger ``interval`` such as "5 minutes", it polls for new loads until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from caretally.streaming.deliveries import CleanEncounters, LoadQuality
from caretally.streaming.metrics import CostPerWrvu, CurrentEmployees, MonthlyVolume


def stream_clean_encounters(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    interval: str = ""
) -> DataFrame:
    """Clean, deduplicate and append billing load rows, quarantining those missing a visit key."""
    return CleanEncounters(spark, source_dir, warehouse_dir).run(interval)


def stream_load_quality(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    interval: str = ""
) -> DataFrame:
    """Count data quality issues per nightly billing load and flag high null rates for NPI."""
    return LoadQuality(spark, source_dir, warehouse_dir).run(interval)


def stream_monthly_volume(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    interval: str = ""
) -> DataFrame:
    """Maintain the monthly volume of loaded visits, handling late data and corrections."""
    return MonthlyVolume(spark, source_dir, warehouse_dir).run(interval)


def stream_current_employees(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    interval: str = ""
) -> DataFrame:
    """Maintain the employee dimension from HR records that may arrive out of order."""
    return CurrentEmployees(spark, source_dir, warehouse_dir).run(interval)


def stream_cost_per_wrvu(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    interval: str = ""
) -> DataFrame:
    """Update each clinician's productivity and cost per wRVU from new visits and corrections."""
    return CostPerWrvu(spark, source_dir, warehouse_dir).run(interval)
