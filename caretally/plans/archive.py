"""Yearly snapshots of the cost mart, comparing annual salary with that year's wRVUs only."""

from collections.abc import Collection
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from caretally.functions.numbers import percent_change
from caretally.models.cost import cost_sort_order, cost_per_wrvu
from caretally.operators.ranking import with_row_number
from caretally.sources.warehouse import Warehouse

_YEAR = "snapshot_year"


def yearly_costs(employees: DataFrame, encounters: DataFrame) -> DataFrame:
    """Compute costs, medians and ranks per calendar year, for all years in a single pass."""
    with_year = encounters.withColumn(_YEAR, year("encounter_date").cast("long"))
    costs = cost_per_wrvu(employees, with_year, period=[_YEAR]).select(
        _YEAR,
        "employee_key",
        "service_line",
        "total_wrvu",
        "cost_per_wrvu",
        "service_line_median_cost_per_wrvu",
        "efficiency_category",
    )
    return with_row_number(
        costs, [_YEAR, "service_line"], cost_sort_order(), "cost_efficiency_rank"
    )


def archive_years(
    warehouse: Warehouse,
    employees: DataFrame,
    encounters: DataFrame,
    years: Collection[int] = (),
) -> DataFrame:
    """Overwrite snapshots for ``years`` (default: all years with wRVUs) and return the archive."""
    archive = warehouse.table("cost_snapshots", col(_YEAR))
    if years:
        # Date range predicates are pushed down to the scan, unlike a filter on the derived year.
        year_filters = [
            col("encounter_date").between(date(y, 1, 1), date(y, 12, 31)) for y in years
        ]
        encounters = encounters.filter(reduce(or_, year_filters))
    archive.replace_partitions(
        yearly_costs(employees, encounters), emptied=[*map(str, years)]
    )
    return archive.read()


def with_prior_year(snapshots: DataFrame) -> DataFrame:
    """Add each employee's cost per wRVU for the previous calendar year and the percent change."""
    prior_year_window = (
        Window.partitionBy("employee_key").orderBy(_YEAR).rangeBetween(-1, -1)
    )
    prior_col = "prior_year_cost_per_wrvu"
    with_prior = snapshots.withColumn(
        prior_col, F.max("cost_per_wrvu").over(prior_year_window)
    )
    return with_prior.withColumn(
        "pct_cost_change", percent_change("cost_per_wrvu", prior_col, 1)
    )
