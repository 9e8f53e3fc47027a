"""Salary cost per unit of clinical work (wRVU): the intermediate table and its mart.

Visits are aggregated by NPI before the join to employees, so high-volume providers cause no skew.
Medians and ranks use operators that distribute a large service line across tasks.

``period`` lists encounter columns, such as a year, that are added to every grouping key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc_nulls_first,
    isnotnull,
    when,
)

from caretally.cluster import is_small_input, write_scratch_table
from caretally.domain import ABOVE_AVERAGE, AT_AVERAGE, BELOW_AVERAGE
from caretally.functions import all_not_null
from caretally.functions.numbers import mean, percent_change, ratio, round_to_double
from caretally.models.encounters import is_completed
from caretally.operators.frames import ascending
from caretally.operators.joins import LookupTable, salted_join
from caretally.operators.key_filter import flag_possible_duplicates
from caretally.operators.quantiles import quantiles
from caretally.operators.ranking import with_ranks, ntile_from_rank


def provider_output(
    encounters: DataFrame,
    period: Sequence[str] = (),
    stored: bool = False,
    may_share_ids: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct id count and total wRVU of completed encounters for each NPI.

    If the encounters are ``stored``, a second scan is cheap, so a first pass flags possible
    duplicate ids and the rest are counted without shuffling them. If given, ``may_share_ids``
    limits that pass to the encounters that may have duplicate ids.
    """
    is_eligible = is_completed() & isnotnull("provider_npi")
    completed = encounters.filter(is_eligible)
    encounter_id = col("encounter_id")
    distinct_count = count_distinct(encounter_id)
    if stored and not is_small_input(completed):
        keys = [*period, "provider_npi", "encounter_id"]
        candidates = (
            None if may_share_ids is None else may_share_ids.filter(is_eligible)
        )
        completed = flag_possible_duplicates(completed, keys, "_doubtful", candidates)
        maybe_duplicate = col("_doubtful")
        distinct_count = count(when(~maybe_duplicate, encounter_id)) + count_distinct(
            when(maybe_duplicate, encounter_id)
        )
    return completed.groupBy(*period, col("provider_npi").alias("npi")).agg(
        distinct_count.alias("completed_encounters"), F.sum("wrvu").alias("total_wrvu")
    )


def compute_clinician_costs(
    employees: DataFrame, provider_totals: DataFrame, period: Sequence[str] = ()
) -> DataFrame:
    """Compute cost and productivity per employee. Employees sharing an NPI each get its totals."""
    payroll = employees.filter(all_not_null("npi")).select(
        "npi", "employee_key", "full_name", "department", "annual_salary", "fte"
    )
    return salted_join(payroll, provider_totals, ["npi"], "inner").select(
        *period,
        "employee_key",
        "full_name",
        col("department").alias("service_line"),
        "annual_salary",
        "fte",
        "completed_encounters",
        col("total_wrvu").cast("double"),
        ratio("total_wrvu", "fte").alias("wrvu_per_fte"),
        ratio("annual_salary", "total_wrvu").alias("cost_per_wrvu"),
    )


def compute_service_line_benchmarks(
    clinicians: DataFrame, period: Sequence[str] = ()
) -> DataFrame:
    """Return mean and median cost, mean productivity and headcount per non-null service line."""
    group_keys = [*period, "service_line"]
    eligible = clinicians.filter(all_not_null("service_line"))
    medians = quantiles(eligible, group_keys, "cost_per_wrvu", {"median": 0.5})
    return (
        eligible.groupBy(*group_keys)
        .agg(
            mean("cost_per_wrvu").alias("service_line_avg_cost_per_wrvu"),
            mean("wrvu_per_fte").alias("service_line_avg_wrvu_per_fte"),
            count("*").alias("service_line_employee_count"),
        )
        .join(medians, group_keys, "left")
        .select(
            *group_keys,
            "service_line_avg_cost_per_wrvu",
            round_to_double("median").alias("service_line_median_cost_per_wrvu"),
            "service_line_avg_wrvu_per_fte",
            "service_line_employee_count",
        )
    )


def efficiency_category(cost: Column, median: Column) -> Column:
    """Classify a cost against the peer median. A null cost or median counts as average."""
    category = when(cost < median, ABOVE_AVERAGE).when(cost > median, BELOW_AVERAGE)
    return category.otherwise(AT_AVERAGE)


def cost_per_wrvu(
    employees: DataFrame,
    encounters: DataFrame,
    period: Sequence[str] = (),
    stored: bool = False,
    may_share_ids: DataFrame | None = None,
) -> DataFrame:
    """Return productivity, cost and peer benchmarks for each employee with completed visits."""
    provider_totals = provider_output(encounters, period, stored, may_share_ids)
    return compute_benchmarked_costs(employees, provider_totals, period)


def compute_benchmarked_costs(
    employees: DataFrame, provider_totals: DataFrame, period: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`cost_per_wrvu` from the pre-aggregated result of :func:`provider_output`."""
    clinicians = write_scratch_table(
        compute_clinician_costs(employees, provider_totals, period)
    )
    benchmarks = LookupTable(
        compute_service_line_benchmarks(clinicians, period), [*period, "service_line"]
    )
    cost = col("cost_per_wrvu")
    median = col("service_line_median_cost_per_wrvu")
    return benchmarks.join(clinicians).select(
        *clinicians.columns,
        *[
            column
            for column in benchmarks.table.columns
            if column not in benchmarks.keys
        ],
        ratio(cost, "service_line_avg_cost_per_wrvu").alias("efficiency_ratio"),
        efficiency_category(cost, median).alias("efficiency_category"),
    )


def cost_sort_order() -> list[Column]:
    """Order clinicians by cost per wRVU, nulls last, breaking ties by employee key."""
    return ascending("cost_per_wrvu", "employee_key")


def cost_rankings(costs: DataFrame) -> DataFrame:
    """Add ranks, quartiles and percent variance from the median cost within each service line.

    Rank and quartile 1 mean the lowest cost or the highest productivity. Null sorts as the largest
    value in both orderings.
    """
    sort_orders = {
        "cost_efficiency_rank": cost_sort_order(),
        "productivity_rank": [
            desc_nulls_first("wrvu_per_fte"),
            *ascending("employee_key"),
        ],
    }
    measures = ["cost_per_wrvu", "wrvu_per_fte"]
    ranked = with_ranks(
        costs, "employee_key", ["service_line"], sort_orders, measures, "line_size"
    )
    variance = percent_change("cost_per_wrvu", "service_line_median_cost_per_wrvu")
    return ranked.select(
        *costs.columns,
        ntile_from_rank("cost_efficiency_rank", "line_size", 4).alias(
            "cost_per_wrvu_quartile"
        ),
        ntile_from_rank("productivity_rank", "line_size", 4).alias(
            "wrvu_per_fte_quartile"
        ),
        "cost_efficiency_rank",
        "productivity_rank",
        variance.alias("pct_variance_from_median"),
    )
