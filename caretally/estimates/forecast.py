"""Top-down forecast of completed visits per department and visit type.

Most series are too sparse to estimate their own seasonality, so trend, seasonality and day-of-week
effects are fitted once, on the daily total of all series. The total forecast is then allocated to
each series by its recent share. Spark aggregates both the totals and the shares; only the daily
totals, one value per training day, are collected to the driver for the fit.
"""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from caretally.cluster import checkpoint
from caretally.functions.dates import days_between, month_start
from caretally.functions.numbers import sum_if
from caretally.models.encounters import is_completed

SERIES_KEYS = ["department", "visit_type"]

# Number of trailing training months averaged for the naive baseline forecast.
BASELINE_MONTHS = 3

# Half-life of a visit's weight in its series' share, measured back from the last training day.
HALF_LIFE_DAYS = 180

# Pseudo-count of visits that shrinks the growth and seasonal factors towards 1 (no effect).
PRIOR_VISITS = 20


def forecast_visits(
    encounters: DataFrame, train_from: date, train_to: date, horizon: int
) -> DataFrame:
    """Forecast the ``horizon`` months after the month of ``train_to``, alongside the actuals.

    Every series with a training visit gets one row per month. Only training dates affect the fit.
    """
    months = pd.period_range(pd.Period(train_to, "M") + 1, periods=horizon)
    day = col("encounter_date")
    is_train = day <= train_to
    daily_df = checkpoint(
        encounters.where(is_completed() & isnotnull("visit_type"))
        .where(day.between(train_from, months[-1].end_time.date()))
        .groupBy(*SERIES_KEYS, day)
        .agg(count("*").alias("visits"))
    )

    visits_by_date = dict(
        daily_df.where(is_train).groupBy(day).agg(F.sum("visits")).collect()
    )
    calendar = pd.date_range(train_from, train_to)
    totals = pd.Series(
        [visits_by_date.get(d, 0) for d in calendar.date], calendar, dtype=float
    )
    age_days = np.arange(len(totals))[::-1]
    weighted_total = float((totals * 0.5 ** (age_days / HALF_LIFE_DAYS)).sum())

    # Decimal sums are order-independent, so reruns give identical results.
    weight = F.pow(0.5, days_between(day, lit(train_to)) / HALF_LIFE_DAYS).cast(
        "decimal(13,12)"
    )
    weighted_visits = sum_if(is_train, col("visits") * weight).cast("double")
    share = try_divide(weighted_visits, lit(weighted_total))
    is_baseline = is_train & (day >= (months[0] - BASELINE_MONTHS).start_time.date())

    def build_forecast(month: pd.Period, total: float) -> Column:
        first_day = month.start_time.date()
        return struct(
            lit(first_day).alias("forecast_month"),
            sum_if(month_start(day) == first_day, "visits").alias("actual_visits"),
            (sum_if(is_baseline, "visits") / BASELINE_MONTHS).alias("baseline_visits"),
            (share * total).alias("forecast_visits"),
        )

    forecasts = [
        build_forecast(*item) for item in forecast_totals(totals, months).items()
    ]
    return (
        daily_df.groupBy(*SERIES_KEYS)
        .agg(bool_or(is_train).alias("trained"), array(*forecasts).alias("outlooks"))
        .where("trained")
        .select(*SERIES_KEYS, inline("outlooks"))
    )


def forecast_totals(
    totals: pd.Series, months: pd.PeriodIndex
) -> dict[pd.Period, float]:
    """Forecast monthly totals from a series of consecutive daily totals.

    Expected daily visits are the product of a yearly trend, a weekday level and a seasonal factor.
    """
    train_dates = totals.index
    # A 52-week lag preserves the weekday and very nearly the time of year.
    prior_year = totals.shift(364).dropna()
    comparable = prior_year[prior_year.cumsum() > 0]
    growth = (totals[comparable.index].sum() + PRIOR_VISITS) / (
        comparable.sum() + PRIOR_VISITS
    )

    def compute_trend(dates: pd.DatetimeIndex) -> np.ndarray:
        return growth ** ((dates - train_dates[-1]).days.to_numpy() / 364)

    # Drop leading zeros: days before the first visit predate the data.
    observed = totals[totals.cumsum() > 0]
    obs_dates = observed.index
    weekday_level = (
        (observed / compute_trend(obs_dates)).groupby(obs_dates.dayofweek).mean()
    )

    def predict_nonseasonal(dates: pd.DatetimeIndex) -> pd.Series:
        levels = weekday_level.reindex(dates.dayofweek, fill_value=0).to_numpy()
        return pd.Series(levels * compute_trend(dates), dates)

    seasonal_factors = (observed.groupby(obs_dates.month).sum() + PRIOR_VISITS) / (
        predict_nonseasonal(obs_dates).groupby(obs_dates.month).sum() + PRIOR_VISITS
    )

    def predict_month(month: pd.Period) -> float:
        dates = pd.date_range(month.start_time, periods=month.days_in_month)
        return float(
            predict_nonseasonal(dates).sum() * seasonal_factors.get(month.month, 1)
        )

    return {month: predict_month(month) for month in months}
