"""Summaries per service line and for the whole organization.

``costs`` is the intermediate cost table or its mart; ``rankings`` must be the mart. Clinicians
without a department are grouped as a separate service line.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, stddev_samp

from caretally.domain import ABOVE_AVERAGE, BELOW_AVERAGE, QUARTILES
from caretally.functions.numbers import (
    to_decimal,
    mean,
    percent,
    ratio,
    round_to_double,
    sum_if,
)
from caretally.investigations.workforce import NEW_HIRE, TERMINATED, likely_reason
from caretally.models.encounters import is_completed
from caretally.operators.joins import join_aggregates, salted_join
from caretally.operators.quantiles import quantiles

_SERVICE_LINE_KEY = ["service_line"]


def efficiency_summary(costs: DataFrame) -> DataFrame:
    """Return each service line's median cost, mean productivity and headcount by efficiency."""
    category = col("efficiency_category")
    summary_df = costs.groupBy(*_SERVICE_LINE_KEY).agg(
        count("*").alias("employee_count"),
        mean("wrvu_per_fte").alias("avg_wrvu_per_fte"),
        count_if(category == ABOVE_AVERAGE).alias("above_avg_count"),
        count_if(category == BELOW_AVERAGE).alias("below_avg_count"),
    )
    medians_df = quantiles(costs, _SERVICE_LINE_KEY, "cost_per_wrvu", {"median": 0.5})
    return join_aggregates(summary_df, medians_df, _SERVICE_LINE_KEY).select(
        *_SERVICE_LINE_KEY,
        "employee_count",
        round_to_double("median").alias("median_cost_per_wrvu"),
        "avg_wrvu_per_fte",
        "above_avg_count",
        "below_avg_count",
    )


def productivity_distribution(costs: DataFrame) -> DataFrame:
    """Return summary statistics for wRVU per FTE by service line, rounded to whole numbers."""
    summary_df = costs.groupBy(*_SERVICE_LINE_KEY).agg(
        count("*").alias("employee_count"),
        mean("wrvu_per_fte", 0).alias("mean"),
        # Cast to decimal so floating-point error cannot change how an exact .5 is rounded.
        stddev_samp("wrvu_per_fte").cast("decimal(38,8)").alias("stddev"),
    )
    quantiles_df = quantiles(
        costs, _SERVICE_LINE_KEY, "wrvu_per_fte", {"median": 0.5, "min": 0, "max": 1}
    )
    stat_names = ["median", "mean", "min", "max", "stddev"]
    return join_aggregates(summary_df, quantiles_df, _SERVICE_LINE_KEY).select(
        *_SERVICE_LINE_KEY,
        "employee_count",
        *[
            round_to_double(stat, 0).alias(f"{stat}_wrvu_per_fte")
            for stat in stat_names
        ],
    )


def box_plot_statistics(costs: DataFrame) -> DataFrame:
    """Return the min, max and exact quartiles of cost and productivity by service line."""
    probabilities = {
        "min_value": 0,
        "q1": 0.25,
        "median": 0.5,
        "q3": 0.75,
        "max_value": 1,
    }
    unpivoted_df = costs.unpivot(
        _SERVICE_LINE_KEY, ["cost_per_wrvu", "wrvu_per_fte"], "measure_name", "value"
    )
    quantiles_df = quantiles(
        unpivoted_df, [*_SERVICE_LINE_KEY, "measure_name"], "value", probabilities
    )
    return quantiles_df.withColumns(
        {name: round_to_double(name) for name in probabilities}
    )


def pay_by_category(costs: DataFrame) -> DataFrame:
    """Return mean salary, wRVUs and cost by service line and efficiency category."""
    return costs.groupBy(*_SERVICE_LINE_KEY, "efficiency_category").agg(
        count("*").alias("employee_count"),
        mean("annual_salary", 0).alias("avg_salary"),
        mean("total_wrvu", 0).alias("avg_wrvu"),
        mean("cost_per_wrvu").alias("avg_cost_per_wrvu"),
    )


def quartile_counts(rankings: DataFrame) -> DataFrame:
    """Count clinicians by service line and cost quartile."""
    quartile = col("cost_per_wrvu_quartile")
    return rankings.groupBy(*_SERVICE_LINE_KEY).agg(
        *[
            count_if(quartile == number).alias(f"quartile_{number}")
            for number in QUARTILES
        ]
    )


def overhead_costs(
    employees: DataFrame, encounters: DataFrame, as_of: date
) -> DataFrame:
    """Return each service line's direct (clinician-only) and fully loaded salary cost per wRVU.

    Employees with no completed visits count as overhead, unless they are terminated or new hires.
    """
    visits_by_npi = encounters.filter(is_completed()).groupBy(
        col("provider_npi").alias("npi")
    )
    staff_df = employees.select(
        "npi",
        "annual_salary",
        col("department").alias("service_line"),
        (~likely_reason(as_of).isin(TERMINATED, NEW_HIRE)).alias("established"),
    )
    joined_df = salted_join(
        staff_df, visits_by_npi.agg(F.sum("wrvu").alias("work")), ["npi"], "left"
    )
    is_clinician = isnotnull("work")
    is_overhead = isnull("work") & col("established")
    direct_cost = sum_if(is_clinician, "annual_salary")
    overhead_cost = sum_if(is_overhead, "annual_salary")
    return joined_df.groupBy(*_SERVICE_LINE_KEY).agg(
        count("*").alias("employee_count"),
        count_if(is_clinician).alias("clinician_count"),
        count_if(is_overhead).alias("overhead_count"),
        percent(count_if(is_clinician), count("*"), 1).alias("pct_analyzed"),
        direct_cost.cast("long").alias("clinician_salary"),
        overhead_cost.cast("long").alias("overhead_salary"),
        sum_if(is_clinician, "work").cast("double").alias("total_wrvu"),
        ratio(direct_cost, F.sum("work")).alias("direct_cost_per_wrvu"),
        ratio(direct_cost + overhead_cost, F.sum("work")).alias("loaded_cost_per_wrvu"),
    )


def summary_metrics(trend: DataFrame, costs: DataFrame) -> DataFrame:
    """Aggregate both marts into one row. ``total_encounters`` is the volume mart's row count.

    The marts are unioned, with nulls for missing columns, so a single aggregation covers both.
    """
    combined_df = trend.select("completed_visits", "total_wrvu").unionByName(
        costs.select("employee_key", "annual_salary", "cost_per_wrvu"),
        allowMissingColumns=True,
    )
    total_visits = F.sum("completed_visits")
    total_wrvu = round_to_double(F.sum(to_decimal("total_wrvu")), 0)
    return combined_df.agg(
        count("completed_visits").alias("total_encounters"),
        total_visits.alias("completed_visits"),
        total_wrvu.alias("total_wrvu"),
        ratio(total_wrvu, total_visits).alias("avg_wrvu_per_encounter"),
        count("employee_key").alias("total_employees"),
        mean("annual_salary", 0).alias("avg_employee_salary"),
        mean("cost_per_wrvu").alias("avg_cost_per_wrvu"),
    )
