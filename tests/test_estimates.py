"""Tests comparing sketch estimates with exact results and predictions with holdout data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from caretally.estimates import forecast, no_shows, queries, sketches
from caretally.models.encounters import is_completed
from caretally.models.layers import Layers
from tests.support import assert_same_rows, collect_rows

TRAIN_FROM = date(2022, 1, 1)
TRAIN_TO = date(2024, 9, 30)
CUTOFF = date(2024, 7, 1)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def layers(spark, source):
    return Layers(spark, source).keep("stg_encounters")


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return Layers(spark, sample_dir).keep("stg_encounters")


def completed(layers, *columns):
    return collect_rows(layers["stg_encounters"].where(is_completed()), *columns)


def assert_rank_near(estimate, sorted_values, quantile, rank_error):
    assert bisect_left(sorted_values, estimate) <= (quantile + rank_error) * len(
        sorted_values
    )
    assert bisect_right(sorted_values, estimate) >= (quantile - rank_error) * len(
        sorted_values
    )


def test_salary_median_is_within_rank_error(spark, source, layers):
    non_null_df = layers["stg_employees"].where("annual_salary is not null")
    salaries = sorted(
        salary for (salary,) in collect_rows(non_null_df, "annual_salary")
    )
    ((count, min_salary, max_salary, median),) = collect_rows(
        queries.approx_salary_median(spark, source)
    )
    assert count == len(salaries)
    assert (min_salary, max_salary) == (
        min(salaries, default=None),
        max(salaries, default=None),
    )
    assert (median is None) == (not salaries)
    assert_rank_near(median, salaries, 0.5, 0.001)


def test_amount_percentiles_are_within_rank_error(spark, source, layers):
    values = defaultdict(list)
    for visit_type, wrvu, charge in completed(
        layers, "visit_type", "wrvu", "charge_amount"
    ):
        values[visit_type, "wrvu"].append(float(wrvu))
        values[visit_type, "charge_amount"].append(float(charge))
    profiles = collect_rows(queries.approx_amount_percentiles(spark, source))
    expected = [(*group, len(v), min(v), max(v)) for group, v in values.items()]
    assert_same_rows([profile[:5] for profile in profiles], expected)
    for profile in profiles:
        for estimate, quantile in zip(
            profile[5:], sketches.PERCENTILES.values(), strict=True
        ):
            assert_rank_near(estimate, sorted(values[profile[:2]]), quantile, 0.001)


def test_approx_distinct_patients_is_within_tolerance_at_every_grain(
    spark, source, layers
):
    patients_by_group = defaultdict(list)
    for dept, day, patient_id in completed(
        layers, "department", "encounter_date", "patient_id"
    ):
        month = day.replace(day=1)
        patients_by_group["department_month", dept, month].append(patient_id)
        patients_by_group["department", dept, None].append(patient_id)
        patients_by_group["month", None, month].append(patient_id)
        patients_by_group["all", None, None].append(patient_id)
    result = collect_rows(queries.approx_distinct_patients(spark, source))
    assert_same_rows(
        [row[:4] for row in result],
        [(*g, len(v)) for g, v in patients_by_group.items()],
    )
    for row in result:
        assert (
            1
            <= row[4]
            == pytest.approx(len(set(patients_by_group[row[:3]])), rel=0.03, abs=1)
        )


def test_forecast_covers_every_training_series(spark, source, layers):
    visits = completed(layers, "department", "visit_type", "encounter_date")
    monthly_counts = Counter(
        (dept, visit_type, day.replace(day=1)) for dept, visit_type, day in visits
    )
    train_series = {
        row[:2]
        for row in visits
        if row[1] is not None and TRAIN_FROM <= row[2] <= TRAIN_TO
    }
    expected = [
        (*series, month, monthly_counts[*series, month], trailing_total / 3)
        for series in train_series
        for trailing_total in [
            sum(
                monthly_counts[*series, date(2024, month_num, 1)]
                for month_num in (7, 8, 9)
            )
        ]
        for month in [date(2024, month_num, 1) for month_num in (10, 11, 12)]
    ]
    result = collect_rows(queries.volume_forecast(spark, source))
    assert_same_rows([row[:5] for row in result], expected)
    assert all(0 <= row[5] < math.inf for row in result)


def test_forecast_beats_baseline_without_data_leakage(sample):
    encounters_df = sample["stg_encounters"]
    forecast_df = forecast.forecast_visits(encounters_df, TRAIN_FROM, TRAIN_TO, 3)
    rows = collect_rows(
        forecast_df, "actual_visits", "baseline_visits", "forecast_visits"
    )
    baseline_error = sum(abs(actual - baseline) for actual, baseline, _ in rows)
    assert (
        sum(abs(actual - predicted) for actual, _, predicted in rows)
        < 0.7 * baseline_error
    )

    train_df = encounters_df.where(col("encounter_date") <= TRAIN_TO).repartition(3)
    train_only_forecast_df = forecast.forecast_visits(train_df, TRAIN_FROM, TRAIN_TO, 3)
    assert_same_rows(
        *[
            collect_rows(df.drop("actual_visits"))
            for df in (train_only_forecast_df, forecast_df)
        ]
    )


def test_forecast_recovers_trend_seasonality_and_weekday_effects():
    days = pd.date_range(TRAIN_FROM, "2024-12-31")
    actuals = pd.Series(
        [
            1000
            * 1.1 ** (day_index / 365)
            * (1.3 if day.month == 11 else 1)
            * (day.dayofweek < 5)
            for day_index, day in enumerate(days)
        ],
        days,
    )
    months = pd.period_range("2024-10", periods=3, freq="M")
    for month, total in forecast.forecast_totals(
        actuals[: str(TRAIN_TO)], months
    ).items():
        assert total == pytest.approx(actuals[str(month)].sum(), rel=0.01)


def test_every_holdout_visit_has_valid_probability(spark, source, layers):
    holdout_df = layers["stg_encounters"].where(col("encounter_date") >= CUTOFF)
    visits = collect_rows(
        holdout_df, "encounter_id", "patient_id", "encounter_date", "encounter_status"
    )
    expected = [
        (*v[:3], v[3] == "NO-SHOW") for v in visits if v[3] in ("COMPLETED", "NO-SHOW")
    ]
    result = collect_rows(queries.no_show_risk(spark, source))
    assert_same_rows([row[:4] for row in result], expected)
    assert all(0 < row[4] < 1 for row in result)


def test_no_show_risk_beats_base_rate_without_label_leakage(sample):
    encounters_df = sample["stg_encounters"]
    is_holdout = col("encounter_date") >= CUTOFF
    scored_df = no_shows.score_visits(encounters_df, sample["patients"], CUTOFF)
    scored_rows = collect_rows(scored_df, "no_show", "no_show_probability")
    train_counts = dict(
        collect_rows(
            encounters_df.where(~is_holdout).groupBy("encounter_status").count()
        )
    )
    base_rate = train_counts["NO-SHOW"] / (
        train_counts["NO-SHOW"] + train_counts["COMPLETED"]
    )

    def log_loss(predictions):
        return -sum(
            math.log(prob if label else 1 - prob) for label, prob in predictions
        )

    assert log_loss(scored_rows) < 0.96 * log_loss(
        (label, base_rate) for label, _ in scored_rows
    )

    relabeled_status = when(is_holdout & is_completed(), "NO-SHOW").otherwise(
        col("encounter_status")
    )
    relabeled_df = encounters_df.withColumn(
        "encounter_status", relabeled_status
    ).repartition(3)
    rescored_df = no_shows.score_visits(relabeled_df, sample["patients"], CUTOFF)
    assert_same_rows(
        *[collect_rows(df.drop("no_show")) for df in (rescored_df, scored_df)]
    )


def test_no_show_risk_is_near_zero_without_positive_labels(sample):
    completed_df = sample["stg_encounters"].where(is_completed())
    scored_df = no_shows.score_visits(completed_df, sample["patients"], CUTOFF)
    probabilities = collect_rows(scored_df, "no_show_probability")
    assert probabilities and all(0 < prob < 0.001 for (prob,) in probabilities)
