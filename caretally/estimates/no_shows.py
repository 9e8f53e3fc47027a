"""No-show probability model for booked visits.

A logistic regression estimates the base odds from visit type, weekday, patient age and payer. The
provider's and the patient's history each scale those odds by the ratio of observed to expected
no-shows, shrunk towards 1 when the history is short.

Each feature has a fixed set of categories, so Spark aggregates the training visits into a bounded
number of weighted rows, and the cost of the fit does not depend on the number of visits.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    weekday,
    when,
)

from caretally.cluster import checkpoint, is_small_input, write_scratch_table
from caretally.domain import COMPLETED, NO_SHOW, PAYER_CLASSES, VISIT_TYPES
from caretally.functions import all_not_null
from caretally.models.encounters import VISIT_KEY
from caretally.models.patients import AGE_BANDS, age_band, code_or_unknown
from caretally.operators.joins import LookupTable, salted_join

# Visit features, each with the categories that get a coefficient.
CATEGORICAL_FEATURES = {
    "visit_type": VISIT_TYPES,
    "weekday": tuple(range(7)),
    "age_band": tuple(AGE_BANDS),
    "payer_class": PAYER_CLASSES,
}

# Keys whose history adjusts the odds, with the expected no-shows at which history gets 50% weight.
HISTORY_PRIORS = {"provider_npi": 320, "patient_id": 1.5}

RIDGE_PENALTY = 0.001
MIN_PROBABILITY = 1e-6


def score_visits(encounters: DataFrame, patients: DataFrame, cutoff: date) -> DataFrame:
    """Train on completed and no-show visits before ``cutoff`` and score those on or after it."""
    is_train = col("encounter_date") < cutoff
    visits = write_scratch_table(
        _describe(encounters, patients, is_train), compression="zstd"
    )
    visits = visits.withColumn("odds", _fit_odds(visits.filter(is_train)))
    scored_df = visits.filter(~is_train).drop(*CATEGORICAL_FEATURES)
    for key, prior in HISTORY_PRIORS.items():
        factors = LookupTable(
            _compute_history_factors(visits, is_train, key, prior), [key], "to_score"
        )
        adjusted = col("odds") * coalesce("factor", lit(1.0))
        scored_df = (
            factors.join(scored_df)
            .withColumn("odds", adjusted)
            .drop("factor", "to_score")
        )
    clipped_probability = greatest(
        least(_probability(), lit(1 - MIN_PROBABILITY)), lit(MIN_PROBABILITY)
    )
    return scored_df.select(
        *VISIT_KEY, "no_show", clipped_probability.alias("no_show_probability")
    )


def _probability() -> Column:
    return col("odds") / (col("odds") + 1)


def _describe(
    encounters: DataFrame, patients: DataFrame, is_train: Column
) -> DataFrame:
    """Build labels and features for completed and no-show visits. Unlisted categories become null.

    Training visits are only aggregated, so their encounter IDs are nulled to reduce shuffle size.
    """
    visits = encounters.filter(col("encounter_status").isin(COMPLETED, NO_SHOW)).select(
        when(~is_train, col("encounter_id")).alias("encounter_id"),
        "patient_id",
        "encounter_date",
        "provider_npi",
        "visit_type",
        (col("encounter_status") == NO_SHOW).alias("no_show"),
    )
    demographics = patients.select(
        col("patient_mrn").alias("patient_id"), "birth_date", "payer_class"
    )
    feature_exprs = {
        "visit_type": col("visit_type"),
        "weekday": weekday("encounter_date"),
        "age_band": age_band("birth_date", "encounter_date"),
        "payer_class": code_or_unknown("payer_class"),
    }
    feature_cols = [
        when(expr.isin(*CATEGORICAL_FEATURES[name]), expr).alias(name)
        for name, expr in feature_exprs.items()
    ]
    # Materialize the visits so that hot key detection does not recompute the staging step.
    visits = (
        visits
        if is_small_input(visits)
        else write_scratch_table(visits, compression="zstd")
    )
    joined_df = salted_join(visits, demographics, ["patient_id"], "left")
    return joined_df.select(*VISIT_KEY, "provider_npi", "no_show", *feature_cols)


def _fit_odds(train_df: DataFrame) -> Column:
    """Fit the logistic regression and return the odds as an expression over the features."""
    # The aggregate is small, and one sorted partition makes the solver's sums deterministic.
    counts = train_df.groupBy("no_show", *CATEGORICAL_FEATURES).count()
    counts = checkpoint(
        counts.repartition(1).sortWithinPartitions("no_show", *CATEGORICAL_FEATURES)
    )
    label_counts = dict(counts.groupBy("no_show").agg(F.sum("count")).collect())
    if len(label_counts) < 2:
        return lit((label_counts.get(True, 0) + 1) / (label_counts.get(False, 0) + 1))

    indicators = [
        col(feature).eqNullSafe(category).cast("double")
        for feature, categories in CATEGORICAL_FEATURES.items()
        for category in categories
    ]
    input_cols = {f"indicator_{i}": column for i, column in enumerate(indicators)}
    assembled_df = VectorAssembler(
        inputCols=list(input_cols), outputCol="features"
    ).transform(
        counts.withColumns({**input_cols, "label": col("no_show").cast("double")})
    )
    model = LogisticRegression(weightCol="count", regParam=RIDGE_PENALTY).fit(
        assembled_df
    )
    terms = [
        column * float(weight) for column, weight in zip(indicators, model.coefficients)
    ]
    return exp(sum(terms, lit(model.intercept)))


def _compute_history_factors(
    visits: DataFrame, is_train: Column, key: str, prior: float
) -> DataFrame:
    """Compute observed over expected training no-shows per key, adding ``prior`` to both.

    Only keys with visits to score are returned. The null key never matches but may be skewed, so
    it is kept.
    """
    # Decimal sums are order-independent, so reruns give identical results.
    expected = F.sum(when(is_train, _probability()).cast("decimal(8,7)")).cast("double")
    factor = (count_if(is_train & col("no_show")) + prior) / (expected + prior)
    agg_exprs = factor.alias("factor"), count_if(~is_train).alias("to_score")
    return visits.groupBy(key).agg(*agg_exprs).filter(col("to_score") > 0)
