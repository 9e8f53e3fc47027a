"""Completed visits at grains the marts lack: department, historical service line and cohort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    isnull,
    lag,
    sort_array,
    struct,
    when,
    year,
)

from caretally.cluster import (
    checkpoint,
    is_small_input,
    write_scratch_table,
    get_shuffle_partitions,
    compute_num_partitions,
)
from caretally.functions import all_not_null
from caretally.functions.dates import days_between, month_start
from caretally.functions.numbers import sum_if
from caretally.models.encounters import is_completed
from caretally.models.patients import age_band, code_or_unknown
from caretally.operators.dedup import deduplicate
from caretally.operators.frames import ascending
from caretally.operators.joins import LookupTable, salted_join

DRILL_PATH = ["department", "service_line", "provider_npi"]


def drilldown(employees: DataFrame, encounters: DataFrame) -> DataFrame:
    """Roll up completed visits along :data:`DRILL_PATH`, with the grand total at level 0.

    To avoid double counting, a shared NPI maps to the service line of the lowest ``employee_key``.
    """
    providers = deduplicate(
        employees.filter(all_not_null("npi")), ["npi"], ascending("employee_key")
    )
    service_lines = providers.select(
        col("npi").alias("provider_npi"), col("department").alias("service_line")
    )
    visits = _aggregate_patient_visits(encounters.filter(is_completed()))
    enriched = LookupTable(service_lines, ["provider_npi"]).join(visits)
    if not is_small_input(visits):
        enriched = enriched.repartition(compute_num_partitions(visits), "patient_id")
    first_row_flags = {
        f"first_{depth}": _is_first_patient_row(depth)
        for depth in range(len(DRILL_PATH) + 1)
    }
    level = len(DRILL_PATH) - bit_count(grouping_id())
    metrics = {
        "drill_level": level.cast("long"),
        "completed_visits": F.sum("visits"),
        "distinct_patients": array(*map(count_if, first_row_flags))[level],
        "total_wrvu": F.sum("wrvu").cast("double"),
        "total_charges": F.sum("charge_amount").cast("double"),
    }
    return (
        enriched.withColumns(first_row_flags)
        .rollup(*DRILL_PATH)
        .agg(*[expr.alias(name) for name, expr in metrics.items()])
        .select("drill_level", *DRILL_PATH, *list(metrics)[1:])
    )


def _aggregate_patient_visits(visits: DataFrame) -> DataFrame:
    """Aggregate visits by department, provider and patient to limit the rows per patient."""
    grain = ["department", "provider_npi", "patient_id"]
    totals = count("*").alias("visits"), *[
        F.sum(c).alias(c) for c in ("wrvu", "charge_amount")
    ]
    if is_small_input(visits):
        return visits.groupBy(*grain).agg(*totals)
    # Repartition first: few visits in an input split share a grouping key, so map-side aggregation
    # would hold nearly the whole split in memory.
    repartitioned = visits.repartition(
        get_shuffle_partitions(visits.sparkSession), *grain
    )
    return write_scratch_table(repartitioned.groupBy(*grain).agg(*totals))


def _is_first_patient_row(depth: int) -> Column:
    """Flag each patient's first row in each rollup group at the given depth.

    Counting the flags gives distinct patient counts without building a set per group and level.
    """
    group_key = struct("patient_id", *DRILL_PATH[:depth])
    patient_window = Window.partitionBy("patient_id").orderBy(*DRILL_PATH)
    return ~lag(group_key).over(patient_window).eqNullSafe(group_key)


def output_by_historical_service_line(
    employees: DataFrame, periods: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Attribute monthly visits and wRVUs to the clinician's service line as of the visit date.

    Visits before an employee's first period are assigned to that period. ``reassigned_wrvu`` totals
    the wRVUs that the cost mart reports under another service line. Visits are pre-aggregated by
    NPI and day, so each period joins to at most one row per day regardless of provider volume.
    """
    current_lines = employees.filter(all_not_null("npi")).select(
        "employee_id", "npi", col("department").alias("current_line")
    )
    assignments = periods.join(current_lines, "employee_id").select(
        "npi",
        "employee_id",
        when(col("period_no") > 1, col("valid_from")).alias("start"),
        col("valid_to").alias("end"),
        col("department").alias("service_line"),
        (~col("department").eqNullSafe(col("current_line"))).alias("moved"),
    )
    daily_totals = (
        encounters.filter(is_completed())
        .groupBy(col("provider_npi").alias("npi"), "encounter_date")
        .agg(count("*").alias("visits"), F.sum("wrvu").alias("wrvu"))
    )
    encounter_date = col("encounter_date")
    wrvu = col("wrvu")
    return (
        salted_join(checkpoint(assignments), daily_totals, ["npi"], "inner")
        .filter(isnull("start") | (encounter_date >= col("start")))
        .filter(isnull("end") | (encounter_date < col("end")))
        .groupBy(month_start(encounter_date).alias("encounter_month"), "service_line")
        .agg(
            F.sum("visits").alias("completed_visits"),
            count_distinct("employee_id").alias("clinician_count"),
            F.sum(wrvu).cast("double").alias("total_wrvu"),
            sum_if(col("moved"), wrvu).cast("double").alias("reassigned_wrvu"),
        )
    )


def patient_cohorts(
    encounters: DataFrame, patients: DataFrame, return_days: int
) -> DataFrame:
    """Aggregate completed visits by cohort: first-visit year, age band at that visit, sex, payer.

    A patient has returned if seen again on a later day within ``return_days`` of the first visit.
    The per-patient ``collect_set`` of visit dates is bounded by the number of calendar days.
    """
    patient_summaries = (
        encounters.filter(is_completed())
        .groupBy(col("patient_id").alias("patient_mrn"))
        .agg(
            count("*").alias("visits"),
            F.sum("wrvu").alias("wrvu"),
            F.slice(sort_array(collect_set("encounter_date")), 1, 2).alias(
                "first_days"
            ),
        )
    )
    first_visit_date = get("first_days", 0)
    second_visit_date = get("first_days", 1)
    has_returned = days_between(first_visit_date, second_visit_date) <= return_days
    return (
        patient_summaries.join(patients, "patient_mrn", "left")
        .groupBy(
            year(first_visit_date).cast("long").alias("cohort_year"),
            age_band("birth_date", first_visit_date).alias("age_band"),
            code_or_unknown("sex").alias("sex"),
            code_or_unknown("payer_class").alias("payer_class"),
        )
        .agg(
            count("*").alias("patient_count"),
            F.sum("visits").alias("completed_visits"),
            F.sum("wrvu").cast("double").alias("total_wrvu"),
            count_if(has_returned).alias("returned_patients"),
        )
    )
