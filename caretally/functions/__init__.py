"""Column expressions that use only Spark's built-in functions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return reduce(and_, [col(column).isNotNull() for column in columns])
