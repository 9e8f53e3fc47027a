"""Percentiles and distinct counts from mergeable summaries, in one pass and bounded memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from caretally.functions.dates import month_start
from caretally.models.encounters import is_completed
from caretally.operators.quantiles import order_statistics

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 400

# 2^14 registers give a standard error of 0.8%, so a count is off by 5% about once in a billion.
HLL_PRECISION = 14

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def salary_median(employees: DataFrame) -> DataFrame:
    """Return one row with the exact count, min, max and approximate median of non-null salaries."""
    median = percentile_approx("annual_salary", 0.5, PERCENTILE_ACCURACY)
    return employees.agg(
        count("annual_salary").alias("salary_count"),
        F.min("annual_salary").alias("min_salary"),
        F.max("annual_salary").alias("max_salary"),
        median.cast("double").alias("approx_median"),
    )


def amount_percentiles(encounters: DataFrame) -> DataFrame:
    """Compute the range and percentiles of wRVUs and charges for completed visits, by visit type.

    The data is skewed towards one visit type, whose sketches would all be merged by a single task.
    Amounts have low cardinality, so value counts are also a compact summary and can be merged in
    parallel.
    """
    measures = ["wrvu", "charge_amount"]
    completed_df = encounters.filter(is_completed())
    amounts = completed_df.unpivot("visit_type", measures, "measure_name", "amount")
    quantiles = {"min_value": 0, "max_value": 1, **PERCENTILES}
    group_cols = ["visit_type", "measure_name"]
    stats = order_statistics(amounts, group_cols, "amount", quantiles, "value_count")
    return stats.withColumns({name: col(name).cast("double") for name in quantiles})


def distinct_patients(encounters: DataFrame) -> DataFrame:
    """Estimate distinct patients seen per department-month, per department, per month and overall.

    HLL sketches are built only at the finest grain; the totals are unions of those sketches.
    """
    # HLL sketches ignore empty strings, so hash the ID first.
    sketch = hll_sketch_agg(xxhash64("patient_id"), HLL_PRECISION)
    monthly_sketches = (
        encounters.filter(is_completed())
        .groupBy("department", month_start("encounter_date").alias("encounter_month"))
        .agg(count("*").alias("visits"), sketch.alias("patients"))
    )
    grain = lit(["department_month", "department", "month", "all"])[grouping_id()]
    return (
        monthly_sketches.cube("department", "encounter_month")
        .agg(
            grain.alias("grain"),
            F.sum("visits").alias("completed_visits"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
        )
        .select(
            "grain",
            "department",
            "encounter_month",
            "completed_visits",
            "approx_patients",
        )
    )
