"""Patient demographic attributes used as grouping columns in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, when

from caretally.domain import UNKNOWN
from caretally.functions import ColumnOrName
from caretally.functions.dates import age_in_years
from caretally.functions.text import standardize_text

# Inclusive age bounds for each band. Ages above the last band indicate a placeholder birth date.
AGE_BANDS = {"0-17": (0, 17), "18-39": (18, 39), "40-64": (40, 64), "65+": (65, 115)}


def age_band(birth_date: ColumnOrName, as_of_date: ColumnOrName) -> Column:
    """Return the age band on ``as_of_date``, or ``UNKNOWN`` for a null or invalid birth date."""
    age = age_in_years(birth_date, as_of_date)
    band_exprs = [
        when(age.between(*bounds), band) for band, bounds in AGE_BANDS.items()
    ]
    return coalesce(*band_exprs, lit(UNKNOWN))


def code_or_unknown(code: ColumnOrName) -> Column:
    """Trim and uppercase a code such as sex or payer class; map null or empty to ``UNKNOWN``."""
    return coalesce(nullif(standardize_text(code, "upper"), lit("")), lit(UNKNOWN))
