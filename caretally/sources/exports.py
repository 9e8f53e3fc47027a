"""Parse and load CSV visit exports into the raw encounter schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, trim, when

from caretally.cluster import write_scratch_table, repartition_if_small
from caretally.functions.dates import parse_date
from caretally.functions.numbers import parse_decimal
from caretally.functions.text import split_fields, unquote_field
from caretally.sources.merging import filter_by_key_ranges
from caretally.sources.schemas import AMOUNT_TYPE, RAW_ENCOUNTERS
from caretally.sources.warehouse import Table, Warehouse

_COLUMNS = RAW_ENCOUNTERS.fieldNames()
_HEADER_LINE = 1


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines and add the ten typed encounter columns and a ``reject_reason``.

    The reason is the first of ``bad_layout``, ``bad_date`` and ``bad_number`` that applies, and
    rejected lines have null encounter columns. Blank dates and amounts are valid and parse as null.
    """
    raw_fields = struct(
        *[
            unquote_field(col("fields")[index]).alias(c)
            for index, c in enumerate(_COLUMNS)
        ]
    )
    column_exprs = {column: col("texts")[column] for column in _COLUMNS}
    column_exprs["encounter_date"] = parse_date(column_exprs["encounter_date"])
    for amount_col in ("wrvu", "charge_amount"):
        column_exprs[amount_col] = parse_decimal(column_exprs[amount_col], AMOUNT_TYPE)

    def has_parse_error(column: str) -> Column:
        return (trim(col("texts")[column]) != "") & isnull(column)

    reject_reason = (
        when(isnull("fields"), "bad_layout")
        .when(has_parse_error("encounter_date"), "bad_date")
        .when(has_parse_error("wrvu") | has_parse_error("charge_amount"), "bad_number")
    )
    encounter_cols = [when(isnull("reject_reason"), col(c)).alias(c) for c in _COLUMNS]
    return (
        lines.filter(col("line_no") != _HEADER_LINE)
        .withColumn("fields", split_fields("line_text", len(_COLUMNS)))
        .withColumn("texts", raw_fields)
        .withColumns(column_exprs)
        .withColumn("reject_reason", reject_reason)
        .select(*lines.columns, *encounter_cols, "reject_reason")
    )


def accepted_lines_table(warehouse: Warehouse) -> Table:
    """Return the table of valid lines loaded so far, which has the raw encounter schema."""
    return warehouse.table("exported_encounters", sorted_by=["_line_id"])


def load_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append new valid lines to ``exported_encounters`` and new invalid ones to a quarantine table.

    The load is idempotent: both tables store ``line_id``, so previously loaded lines are skipped
    before parsing, and nothing is written if no lines are new. Returns every line loaded so far,
    with its parsed values or reject reason.
    """
    accepted_table = accepted_lines_table(warehouse)
    quarantine_table = warehouse.table(
        "quarantine_encounter_exports", sorted_by=["line_id"]
    )
    is_valid = isnull("reject_reason")

    def split_by_target_table(parsed_df: DataFrame) -> dict[Table, DataFrame]:
        return {
            accepted_table: parsed_df.filter(is_valid).select(
                col("line_id").alias("_line_id"), *_COLUMNS
            ),
            quarantine_table: parsed_df.filter(~is_valid).drop(*_COLUMNS),
        }

    def read_loaded_lines() -> DataFrame:
        valid_df = accepted_table.read_stored().withColumnRenamed("_line_id", "line_id")
        rejected_df = quarantine_table.read().select("line_id", "reject_reason")
        return valid_df.unionByName(rejected_df, allowMissingColumns=True)

    for table, df in split_by_target_table(parse_lines(lines)).items():
        table.create(df.schema)
    loaded_ids_df = filter_by_key_ranges(
        read_loaded_lines().select("line_id"), lines, "line_id"
    )
    parsed_df = parse_lines(
        repartition_if_small(lines, "line_id").join(
            loaded_ids_df, "line_id", "left_anti"
        )
    )
    parsed_df = write_scratch_table(
        parsed_df.withColumn("line_text", when(~is_valid, col("line_text")))
    )
    for table, df in split_by_target_table(parsed_df).items():
        if not df.isEmpty():
            table.add(df)
    return read_loaded_lines()
