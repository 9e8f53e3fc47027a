"""Report sort orders and helpers for writing sorted reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first

from caretally.cluster import write_scratch_table
from caretally.operators.ranking import with_row_number
from caretally.sources.warehouse import Warehouse

POSITION = "list_position"

_BY_LINE_AND_COST = "service_line cost_per_wrvu employee_key"
_MOST_MISSING_FIRST = "null_npi_count:desc provider_name"

# Sort columns for each ordered query. Trailing columns are tiebreakers.
SORT_ORDERS = {
    "int_encounter_volume": "encounter_month visit_type encounter_status",
    "int_cost_per_wrvu": _BY_LINE_AND_COST,
    "mart_encounter_volume_trend": "encounter_month rank_in_month",
    "mart_cost_per_wrvu": _BY_LINE_AND_COST,
    "quality_checks_employees": "check_name",
    "quality_checks_encounters": "check_name",
    "quality_checks_intermediate": "check_name",
    "quality_checks_mart": "check_name",
    "quality_checks_employees_draft": "check_name",
    "quality_checks_encounters_draft": "check_name",
    "failing_checks": "suite check_name",
    "quality_check_history": "run_date:desc suite check_name",
    "record_quality_checks": "regressed:desc suite check_name",
    "null_npi_providers": _MOST_MISSING_FIRST,
    "null_npi_verification": "provider_name",
    "null_npi_sample": "provider_name encounter_date encounter_id patient_id",
    "null_npi_impact": "pct_null:desc dimension dimension_value",
    "null_npi_pareto": _MOST_MISSING_FIRST,
    "null_npi_top_providers": "rank",
    "unmatched_employees": "department hire_date:desc employee_key",
    "unmatched_by_category": "employee_count:desc category",
    "unmatched_with_encounters": "total_encounters:desc employee_key",
    "unmatched_tenure": "hire_date:desc employee_key",
    "raw_value_counts": "column_name row_count:desc raw_value",
    "raw_duplicate_ids": "encounter_count:desc encounter_id",
    "volume_by_visit_type": "annual_visits:desc visit_type",
    "volume_since": "encounter_month visit_type encounter_count:desc",
    "visit_mix": POSITION,
    "monthly_growth": "encounter_month visit_type",
    "most_cost_efficient": "cost_efficiency_rank employee_key",
    "variance_from_median": POSITION,
    "above_average_employees": _BY_LINE_AND_COST,
    "over_compensated": "service_line cost_efficiency_rank employee_key",
    "under_compensated": _BY_LINE_AND_COST,
    "service_line_efficiency": "median_cost_per_wrvu service_line",
    "service_line_productivity": "median_wrvu_per_fte:desc service_line",
    "compensation_matrix": "service_line efficiency_category",
}


def get_sort_order(query: str) -> list[str]:
    """Return a query's sort columns, or an empty list if it is unordered."""
    return SORT_ORDERS.get(query, "").split()


def sort_key(text: str) -> Column:
    """Parse ``column`` or ``column:desc`` as a sort key. Nulls sort highest, as in the models."""
    column = text.removesuffix(":desc")
    return asc_nulls_last(column) if column == text else desc_nulls_first(column)


def write_sorted_report(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a report table with ``df``, sorted and row-numbered, and return the written rows.

    Reading the output files in filename order also yields the rows in sort order.
    """
    numbered_df = with_row_number(
        write_scratch_table(df), [], [*map(sort_key, get_sort_order(name))], POSITION
    )
    table = warehouse.table(name)
    table.replace(numbered_df.select(POSITION, *df.columns).orderBy(POSITION))
    return table.read()
