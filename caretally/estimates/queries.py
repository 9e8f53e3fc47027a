"""Queries for approximate aggregates, regression models and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caretally.estimates import forecast, no_shows, salary_fit, sketches
from caretally.models.layers import Layers


def approx_salary_median(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the approximate median salary and the exact salary range in one pass."""
    return sketches.salary_median(
        Layers(spark, source_dir, warehouse_dir)["stg_employees"]
    )


def approx_amount_percentiles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate wRVU and charge percentiles per visit type, as a summary robust to outliers."""
    return sketches.amount_percentiles(
        Layers(spark, source_dir, warehouse_dir)["stg_encounters"]
    )


def approx_distinct_patients(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct patients seen by department and month, with subtotals and a grand total."""
    return sketches.distinct_patients(
        Layers(spark, source_dir, warehouse_dir)["stg_encounters"]
    )


def salary_output_fit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict each clinician's salary from their total wRVUs within their service line."""
    costs = Layers(spark, source_dir, warehouse_dir)["int_cost_per_wrvu"]
    return salary_fit.predict_salaries(costs)


def volume_forecast(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    train_from: date = date(2022, 1, 1),
    train_to: date = date(2024, 9, 30),
    horizon: int = 3,
) -> DataFrame:
    """Forecast completed visits per department and type, with actuals and a naive baseline."""
    encounters = Layers(spark, source_dir, warehouse_dir)["stg_encounters"]
    return forecast.forecast_visits(encounters, train_from, train_to, horizon)


def no_show_risk(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    cutoff: date = date(2024, 7, 1),
) -> DataFrame:
    """Predict no-show probability for visits on or after a cutoff, training on earlier visits."""
    layers = Layers(spark, source_dir, warehouse_dir)
    return no_shows.score_visits(layers["stg_encounters"], layers["patients"], cutoff)
