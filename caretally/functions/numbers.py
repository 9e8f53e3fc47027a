"""Strict number parsing and exact arithmetic on amounts with up to two decimal places.

Rounded metrics feed ranks and categories, so they must not depend on row order or floating-point
error. Sums and quotients are computed as decimals; only the rounded result is cast to double.
"""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    greatest,
    lit,
    trim,
    try_divide,
    try_mod,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from caretally.functions import ColumnOrName, as_column
from caretally.functions.text import delete_characters

_PLAIN_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse_decimal(text: ColumnOrName, data_type: DecimalType) -> Column:
    """Read a signed number without exponent, rounding half away from zero; anything else is null.

    So is a number too large for ``data_type``.
    """
    trimmed = trim(text)
    return when(trimmed.rlike(_PLAIN_NUMBER), trimmed.try_cast(data_type))


def parse_currency(text: ColumnOrName) -> Column:
    """Parse a string such as ``$212,500.50``, rounding to whole dollars; null if unparseable."""
    return parse_decimal(delete_characters(text, "$,"), DecimalType(12, 0))


def clamp_non_negative(amount: ColumnOrName) -> Column:
    """Replace a null or negative amount with zero."""
    return greatest(amount, lit(0))


def to_decimal(amount: ColumnOrName) -> Column:
    """Cast a count, an amount or an already rounded value to a decimal with scale 2."""
    return as_column(amount).cast("decimal(26,2)")


def round_to_double(value: ColumnOrName, scale: int = 2) -> Column:
    """Round a decimal half away from zero and cast it to double."""
    return F.round(value, scale).cast("double")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 2) -> Column:
    """Divide and round once, half away from zero. A zero or null denominator gives null.

    Spark already rounds decimal quotients, so double rounding could round up a value just below
    the midpoint. Subtracting the remainder first truncates the quotient to ``scale + 1`` places.
    """
    numerator = to_decimal(numerator)
    denominator = to_decimal(denominator)
    remainder = try_mod(numerator, denominator * Decimal(1).scaleb(-scale - 1))
    return round_to_double(try_divide(numerator - remainder, denominator), scale)


def percent(part: ColumnOrName, whole: ColumnOrName, scale: int = 2) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded like :func:`ratio`."""
    return ratio(to_decimal(part) * 100, whole, scale)


def percent_change(value: ColumnOrName, base: ColumnOrName, scale: int = 2) -> Column:
    """Return the percentage change from ``base`` to ``value``, rounded like :func:`ratio`."""
    return percent(to_decimal(value) - to_decimal(base), base, scale)


def exceeds_share(part: Column, whole: Column, share: float) -> Column:
    """Check whether ``part`` exceeds ``share`` of ``whole``, without floating-point error."""
    fraction = Fraction(share).limit_denominator()
    return (
        to_decimal(part) * fraction.denominator > to_decimal(whole) * fraction.numerator
    )


def total(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of already rounded values, as a double."""
    return F.sum(to_decimal(amount)).cast("double")


def mean(amount: ColumnOrName, scale: int = 2) -> Column:
    """Aggregate function: return the mean of the non-null values, rounded like :func:`ratio`."""
    return ratio(F.sum(to_decimal(amount)), count(amount), scale)


def sum_if(condition: Column, amount: ColumnOrName) -> Column:
    """Aggregate function: sum ``amount`` over rows matching ``condition``; zero if none match."""
    return zeroifnull(F.sum(when(condition, as_column(amount))))
