"""Helpers for the NPI, the ten-digit provider ID and only join key between HR and billing data."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from caretally.functions import ColumnOrName, as_column
from caretally.functions.text import delete_characters

NPI_PATTERN = r"\A[0-9]{10}\z"


def is_well_formed_npi(npi: ColumnOrName) -> Column:
    """Check whether the string is exactly ten ASCII digits."""
    return as_column(npi).rlike(NPI_PATTERN)


def normalize_npi(npi: ColumnOrName, strip_float_suffix: bool = False) -> Column:
    """Remove spaces and dots and format the result as an integer string; null if unparseable.

    An NPI exported from a spreadsheet ends in ``.0``, which by default becomes an eleventh digit
    and so matches no provider. ``strip_float_suffix`` removes that suffix first.
    """
    npi = as_column(npi)
    digits = delete_characters(npi, " ")
    if strip_float_suffix:
        digits = regexp_replace(digits, r"\.0\z", "")
    digits = delete_characters(digits, ".")
    # Fast path: nearly all values are already normalized and skip the decimal round trip.
    return when(npi.rlike(r"\A[1-9][0-9]{9}\z"), npi).when(
        digits.rlike(r"\A[+-]?[0-9]+\z"),
        digits.try_cast("decimal(38,0)").cast("string"),
    )
