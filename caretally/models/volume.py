"""Monthly visit volume: the intermediate table and its mart.

Visits are aggregated map-side to one row per month, type and status. All window functions here
run over those aggregates, so their input does not grow with the number of visits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, when

from caretally.functions import all_not_null
from caretally.functions.dates import month_start
from caretally.functions.numbers import to_decimal, percent, ratio
from caretally.models.encounters import is_completed

_GRAIN = ["encounter_month", "visit_type", "encounter_status"]


def monthly_counts(encounters: DataFrame) -> DataFrame:
    """Aggregate visit counts and wRVUs by month, type and status, excluding null visit types."""
    return _aggregate_deltas(_to_count_deltas(encounters, lit(1)))


def apply_count_deltas(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Update :func:`monthly_counts` with inserted and deleted visits, as indicated by ``sign``."""
    existing = counts.select(*_GRAIN, "encounter_count", to_decimal("total_wrvu"))
    updated = _aggregate_deltas(_to_count_deltas(changes, col("sign")).union(existing))
    return updated.filter(col("encounter_count") > 0)


def _to_count_deltas(encounters: DataFrame, sign: Column) -> DataFrame:
    with_month = encounters.withColumn("encounter_month", month_start("encounter_date"))
    measures = sign.alias("visits"), (sign * col("wrvu")).alias("work")
    return with_month.filter(all_not_null("visit_type")).select(*_GRAIN, *measures)


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*_GRAIN).agg(
        F.sum("visits").alias("encounter_count"),
        F.sum("work").cast("double").alias("total_wrvu"),
        ratio(F.sum("work"), F.sum("visits")).alias("avg_wrvu_per_encounter"),
    )


def with_cumulative_count(counts: DataFrame) -> DataFrame:
    """Add a running total of completed visits per type, shared by all status rows of a month."""
    cumulative_window = (
        Window.partitionBy("visit_type")
        .orderBy("encounter_month")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    completed = when(is_completed(), col("encounter_count")).otherwise(0)
    return counts.withColumn(
        "cumulative_completed_count", F.sum(completed).over(cumulative_window)
    )


def encounter_volume(encounters: DataFrame) -> DataFrame:
    """Return volume and wRVUs per month, visit type and status. Empty months are omitted."""
    return with_cumulative_count(monthly_counts(encounters))


def volume_trend(volume: DataFrame) -> DataFrame:
    """Return completed visits per month and type, with each type's monthly share and rank."""
    month_window = Window.partitionBy("encounter_month")
    rank_window = month_window.orderBy(desc("encounter_count"), "visit_type")
    month_visits = F.sum("encounter_count").over(month_window)
    return volume.filter(is_completed()).select(
        "encounter_month",
        "visit_type",
        col("encounter_count").alias("completed_visits"),
        "total_wrvu",
        "avg_wrvu_per_encounter",
        percent("encounter_count", month_visits).alias("pct_of_month_visits"),
        col("cumulative_completed_count").alias("cumulative_visits_by_type"),
        row_number().over(rank_window).cast("long").alias("rank_in_month"),
    )
