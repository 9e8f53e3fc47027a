"""Linear regression of clinician salary on total wRVUs within each service line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regr_intercept, regr_slope, when

from caretally.functions import all_not_null
from caretally.operators.joins import LookupTable


def predict_salaries(costs: DataFrame) -> DataFrame:
    """Predict each clinician's salary from a least-squares fit on total wRVUs per service line.

    The fit aggregates running moments, so a service line of any size is reduced map-side.
    The fit is null for a service line in which everyone has the same total wRVUs.
    """
    clinicians = costs.filter(all_not_null("service_line", "annual_salary")).select(
        "employee_key", "service_line", "annual_salary", "total_wrvu"
    )
    has_variance = F.min("total_wrvu") < F.max("total_wrvu")
    coefficients = clinicians.groupBy("service_line").agg(
        when(has_variance, regr_slope("annual_salary", "total_wrvu")).alias("slope"),
        when(has_variance, regr_intercept("annual_salary", "total_wrvu")).alias(
            "intercept"
        ),
    )
    expected = col("intercept") + col("slope") * col("total_wrvu")
    joined_df = LookupTable(coefficients, ["service_line"]).join(clinicians, "inner")
    return joined_df.select(
        *clinicians.columns, "slope", "intercept", expected.alias("expected_salary")
    )
