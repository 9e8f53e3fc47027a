"""Date parsing and calendar arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    datediff,
    dayofmonth,
    lit,
    month,
    timestamp_seconds,
    trim,
    trunc,
    try_to_date,
    when,
    year,
)

from caretally.functions import ColumnOrName, as_column

# Date formats used in visit exports, each with the regex that the whole string must match.
_DATE_FORMATS = {
    "yyyy-MM-dd": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "MM/dd/yyyy": r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
    "dd-MMM-yyyy": r"\A[0-9]{2}-[A-Za-z]{3}-[0-9]{4}\z",
}


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``2023-04-17``, ``04/17/2023`` or ``17-Apr-2023``; invalid dates become null."""
    trimmed = trim(text)
    candidates = [
        when(trimmed.rlike(regex), try_to_date(trimmed, date_format))
        for date_format, regex in _DATE_FORMATS.items()
    ]
    # Reject year zero, which exists in Spark's calendar but not in the civil calendar.
    return when(~trimmed.contains("0000"), coalesce(*candidates))


def month_start(date: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(date, "month")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the calendar days from ``start`` to ``end``; negative if ``end`` comes first."""
    return datediff(end, start).cast("long")


def age_in_years(birth_date: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return the age on ``as_of``. In non-leap years a 29 February birthday falls on 1 March."""

    def to_month_day(date: ColumnOrName) -> Column:
        return month(date) * 100 + dayofmonth(date)

    is_before_birthday = to_month_day(as_of) < to_month_day(birth_date)
    return year(as_of) - year(birth_date) - is_before_birthday.cast("int")


def as_utc_timestamp(timestamp_ntz: ColumnOrName) -> Column:
    """Interpret a timestamp without time zone as UTC, regardless of the session time zone."""
    since_epoch = as_column(timestamp_ntz) - lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_seconds(since_epoch.cast("decimal(18,6)"))
