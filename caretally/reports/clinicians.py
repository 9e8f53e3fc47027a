"""Clinician reports for compensation reviews.

``costs`` is the intermediate cost table or its mart; ``rankings`` must be the mart.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from caretally.domain import ABOVE_AVERAGE, BELOW_AVERAGE
from caretally.functions import all_not_null
from caretally.functions.numbers import to_decimal
from caretally.models.cost import cost_sort_order
from caretally.operators.frames import ascending
from caretally.operators.joins import LookupTable
from caretally.operators.quantiles import quantiles
from caretally.operators.ranking import with_row_number

_PAY_AND_OUTPUT_COLUMNS = [
    "employee_key",
    "full_name",
    "service_line",
    "annual_salary",
    "total_wrvu",
]
_COST_COLUMNS = [*_PAY_AND_OUTPUT_COLUMNS, "cost_per_wrvu"]
_COST_AND_MEDIAN_COLUMNS = [*_COST_COLUMNS, "service_line_median_cost_per_wrvu"]


def lowest_cost_per_service_line(rankings: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` clinicians with the lowest cost per wRVU in each service line."""
    return rankings.filter(col("cost_efficiency_rank") <= top_n).select(
        *_COST_COLUMNS, "efficiency_ratio", "cost_efficiency_rank"
    )


def distance_from_median(rankings: DataFrame) -> DataFrame:
    """Return each clinician's variance from the median, numbered by service line and cost."""
    report = rankings.select(
        *_COST_AND_MEDIAN_COLUMNS, "pct_variance_from_median", "efficiency_category"
    )
    return with_row_number(
        report, [], [*ascending("service_line"), *cost_sort_order()], "list_position"
    )


def below_median_cost(costs: DataFrame) -> DataFrame:
    """Return clinicians whose cost per wRVU is below their service line's median."""
    return costs.filter(col("efficiency_category") == ABOVE_AVERAGE).select(
        *_COST_AND_MEDIAN_COLUMNS, "efficiency_ratio", "efficiency_category"
    )


def high_cost_clinicians(rankings: DataFrame, rank_limit: int) -> DataFrame:
    """Return clinicians with above-median cost and a cost rank greater than ``rank_limit``."""
    is_high_cost = col("efficiency_category") == BELOW_AVERAGE
    return rankings.filter(
        is_high_cost & (col("cost_efficiency_rank") > rank_limit)
    ).select(*_COST_COLUMNS, "efficiency_category", "cost_efficiency_rank")


def low_cost_top_producers(rankings: DataFrame, rank_limit: int) -> DataFrame:
    """Return clinicians with below-median cost who are among a service line's most productive."""
    is_low_cost = col("efficiency_category") == ABOVE_AVERAGE
    return rankings.filter(
        is_low_cost & (col("productivity_rank") <= rank_limit)
    ).select(*_COST_COLUMNS, "efficiency_category", "productivity_rank")


def compensation_levels(costs: DataFrame) -> DataFrame:
    """Classify each clinician's pay relative to productivity; a null cost yields a null level."""
    category = col("efficiency_category")
    level = (
        when(isnull("cost_per_wrvu"), None)
        .when(category == BELOW_AVERAGE, "Over-Compensated")
        .when(category == ABOVE_AVERAGE, "Under-Compensated")
        .otherwise("Appropriately Compensated")
    )
    return costs.select(
        *_PAY_AND_OUTPUT_COLUMNS,
        "completed_encounters",
        level.alias("compensation_level"),
    )


def cost_outliers(costs: DataFrame, factor: float) -> DataFrame:
    """Return clinicians with a cost over ``factor`` IQRs outside their service line's Q1 to Q3."""
    valid_costs = costs.filter(all_not_null("service_line", "cost_per_wrvu")).select(
        "employee_key", "full_name", "service_line", "cost_per_wrvu"
    )
    quartiles = quantiles(
        valid_costs, ["service_line"], "cost_per_wrvu", {"q1": 0.25, "q3": 0.75}
    )
    margin = (col("q3") - col("q1")) * Decimal(str(factor))
    fences = quartiles.select(
        "service_line",
        (col("q1") - margin).alias("lower"),
        (col("q3") + margin).alias("upper"),
    )
    cost = to_decimal("cost_per_wrvu")
    direction = when(cost < col("lower"), "LOW").when(cost > col("upper"), "HIGH")
    costs_with_fences = LookupTable(fences, ["service_line"]).join(valid_costs, "inner")
    return costs_with_fences.filter(direction.isNotNull()).select(
        *valid_costs.columns,
        col("lower").cast("double").alias("lower_fence"),
        col("upper").cast("double").alias("upper_fence"),
        direction.alias("direction"),
    )
