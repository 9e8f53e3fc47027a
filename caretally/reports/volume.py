"""Reports on visit volume.

``volume`` is the intermediate table, with all statuses; ``trend`` is the mart of completed visits.
Windows partitioned by visit type hold one row per month of the mart in each partition.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    when,
    year,
)

from caretally.domain import CANCELLED, COMPLETED, NO_SHOW
from caretally.functions.numbers import (
    exceeds_share,
    mean,
    percent,
    percent_change,
    ratio,
    sum_if,
    total,
)
from caretally.operators.frames import ascending
from caretally.operators.ranking import with_row_number


def by_visit_type(trend: DataFrame) -> DataFrame:
    """Return total completed visits and the mean of monthly average wRVU by visit type."""
    return trend.groupBy("visit_type").agg(
        F.sum("completed_visits").alias("annual_visits"),
        mean("avg_wrvu_per_encounter").alias("avg_wrvu"),
        count("encounter_month").alias("months_of_data"),
    )


def by_type_and_status(volume: DataFrame) -> DataFrame:
    """Return visit totals and the unrounded mean of monthly average wRVU by type and status."""
    monthly_avg_col = "avg_wrvu_per_encounter"
    return volume.groupBy("visit_type", "encounter_status").agg(
        F.sum("encounter_count").alias("visits"),
        try_divide(total(monthly_avg_col), count(monthly_avg_col)).alias("avg_wrvu"),
    )


def since(volume: DataFrame, first_month: date) -> DataFrame:
    """Return visits and wRVUs from ``first_month`` onward, one row per month, type and status."""
    return volume.filter(col("encounter_month") >= first_month).select(
        "encounter_month", "visit_type", "encounter_count", "total_wrvu"
    )


def cancellation_summary(volume: DataFrame) -> DataFrame:
    """Return each visit type's cancellations and no-shows as percentages of all its visits."""

    def count_visits(status: str) -> Column:
        return sum_if(col("encounter_status") == status, "encounter_count")

    return (
        volume.groupBy("visit_type")
        .agg(
            count_visits(COMPLETED).alias("completed"),
            count_visits(CANCELLED).alias("cancelled"),
            count_visits(NO_SHOW).alias("no_show"),
            F.sum("encounter_count").alias("total"),
        )
        .withColumn("pct_cancelled", percent("cancelled", "total", 1))
        .withColumn("pct_no_show", percent("no_show", "total", 1))
    )


def visit_type_share_by_month(trend: DataFrame) -> DataFrame:
    """Number the mart's rows in stacked chart order: by month, then by descending volume."""
    numbered_df = with_row_number(
        trend, [], ascending("encounter_month", "rank_in_month"), "list_position"
    )
    return numbered_df.select(
        "encounter_month",
        "visit_type",
        "completed_visits",
        "pct_of_month_visits",
        "list_position",
    )


def growth(trend: DataFrame) -> DataFrame:
    """Compare each month with the visit type's previous month with visits, skipping any gaps."""
    previous_visits = lag("completed_visits").over(
        Window.partitionBy("visit_type").orderBy("encounter_month")
    )
    return trend.select(
        "encounter_month",
        "visit_type",
        "completed_visits",
        previous_visits.alias("prev_month"),
    ).withColumn("pct_growth", percent_change("completed_visits", "prev_month", 1))


def year_over_year(trend: DataFrame) -> DataFrame:
    """Compare monthly and year-to-date visits with the same period in the prior year."""
    ytd_window = Window.partitionBy("visit_type", year("encounter_month")).orderBy(
        "encounter_month"
    )
    return (
        _with_lagged_visits(trend, [12])
        .select(
            "encounter_month",
            "visit_type",
            "completed_visits",
            F.sum("completed_visits").over(ytd_window).alias("ytd_visits"),
            col("earlier_visits").alias("prior_year_visits"),
            F.sum("earlier_visits").over(ytd_window).alias("prior_year_ytd_visits"),
            percent_change("completed_visits", "earlier_visits", 1).alias("pct_change"),
        )
        .filter(col("completed_visits") > 0)
    )


def detect_trend_anomalies(
    trend: DataFrame, window: int, min_baseline: int, change: float
) -> DataFrame:
    """Flag months whose relative deviation from the prior ``window``-month mean exceeds ``change``.

    Months without visits count as zero, up to the mart's latest month. Baselines below
    ``min_baseline`` are skipped as too noisy.
    """
    last_month = trend.agg(F.max("encounter_month")).scalar()
    # Both values are scaled by the window size to keep the comparisons in integers.
    scaled_visits = col("completed_visits") * window
    baseline_total = col("earlier_visits")
    return (
        _with_lagged_visits(trend, list(range(1, window + 1)))
        .filter(col("encounter_month") <= last_month)
        .filter(baseline_total >= min_baseline * window)
        .filter(
            exceeds_share(F.abs(scaled_visits - baseline_total), baseline_total, change)
        )
        .select(
            "encounter_month",
            "visit_type",
            "completed_visits",
            ratio(baseline_total, lit(window)).alias("baseline_visits"),
            percent_change(scaled_visits, baseline_total, 1).alias("pct_change"),
            when(scaled_visits > baseline_total, "UP")
            .otherwise("DOWN")
            .alias("direction"),
        )
    )


def seasonality_index(trend: DataFrame) -> DataFrame:
    """Return a seasonal index by visit type and calendar month, where 1 is the type's average."""
    visits = col("completed_visits")

    def aggregate_month(month: int) -> Column:
        in_month = F.month("encounter_month") == month
        return struct(
            lit(month).cast("long").alias("month_of_year"),
            sum_if(in_month, visits).alias("completed_visits"),
            count_if(in_month).alias("years_with_visits"),
        )

    return (
        trend.groupBy("visit_type")
        .agg(
            array(*map(aggregate_month, range(1, 13))).alias("seasons"),
            F.sum(visits).alias("all_year"),
        )
        .select("visit_type", "all_year", inline("seasons"))
        .withColumn("seasonal_index", ratio(visits * 12, "all_year"))
        .drop("all_year")
    )


def _with_lagged_visits(trend: DataFrame, month_lags: list[int]) -> DataFrame:
    """Return monthly visits and the sum of visits at ``month_lags``, treating missing months as 0.

    Each row is exploded and shifted forward by every lag, which fills gaps without a date spine.
    """
    shift = col("shift")
    return (
        trend.withColumn("shift", explode(lit([0, *month_lags])))
        .groupBy(
            add_months("encounter_month", shift).alias("encounter_month"), "visit_type"
        )
        .agg(
            sum_if(shift == 0, "completed_visits").alias("completed_visits"),
            sum_if(shift > 0, "completed_visits").alias("earlier_visits"),
        )
    )
