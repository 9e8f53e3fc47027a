"""String cleaning and CSV field parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    concat,
    initcap,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    substr,
    trim,
    upper,
    when,
)

from caretally.functions import ColumnOrName, as_column

_CASES = {"upper": upper, "lower": lower, "title": lower}

# A CSV field: either fully quoted with inner quotes doubled, or containing no quotes or commas.
# Possessive quantifiers prevent backtracking and stack overflows on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def change_case(text: ColumnOrName, case: str) -> Column:
    """Convert to ``upper``, ``lower`` or ``title`` case. Title case splits words on spaces only.

    Under the default collation, case conversion of non-ASCII text depends on the JVM locale. The
    Unicode collation gives the same result on every machine.
    """
    converted = collate(_CASES[case](collate(text, "UNICODE")), "UTF8_BINARY")
    return initcap(converted) if case == "title" else converted


def standardize_text(text: ColumnOrName, case: str | None = None) -> Column:
    """Trim spaces (but no other whitespace) and convert to ``case`` if it is a supported case."""
    trimmed = trim(text)
    return change_case(trimmed, case) if case in _CASES else trimmed


def delete_characters(text: ColumnOrName, characters: str) -> Column:
    """Remove all occurrences of each character in ``characters``."""
    result = as_column(text)
    for character in characters:
        result = replace(result, lit(character))
    return result


def split_fields(line: ColumnOrName, num_fields: int) -> Column:
    """Split a CSV line into fields, keeping quotes; null unless it has ``num_fields`` fields.

    Unlike Spark's CSV reader, this rejects stray and unclosed quotes instead of repairing them.
    """
    line = as_column(line)
    is_well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{num_fields - 1}}}\z")
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(is_well_formed, fields)


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_fields`; empty values become null."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))
