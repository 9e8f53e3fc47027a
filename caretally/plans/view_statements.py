"""Spark SQL for the staging models and check suites, since a catalog stores views only as SQL.

Only the query templates are written here. Spark generates the SQL for cleaning rules, sort orders
and checks from the same column expressions that the jobs use, so the two cannot drift apart.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, struct
from pyspark.sql.types import StructType

from caretally.models import staging
from caretally.models.employees import (
    EMPLOYEE_COLUMNS,
    employee_cleaning_exprs,
    version_order,
)
from caretally.models.encounters import (
    RAW_VISIT_KEY,
    VISIT_COLUMNS,
    VISIT_KEY,
    encounter_cleaning_exprs,
    dedup_order,
)
from caretally.operators.frames import empty_frame
from caretally.operators.key_filter import bloom_bit_mask, bloom_word_index, key_digest
from caretally.quality.checks import group_checks_by_scan, result_columns
from caretally.quality.suites import SuiteSection
from caretally.sources.exports import accepted_lines_table
from caretally.sources.landing import Sources
from caretally.sources.merging import KeyedTable
from caretally.sources.schemas import FEEDS, RAW_EMPLOYEES, RAW_ENCOUNTERS, SCHEMAS
from caretally.sources.warehouse import Table, Warehouse

# A view cannot detect skewed provider names up front, so it salts each into this many buckets.
_SALTS = 32
# A view cannot profile a column either, so it counts amounts in buckets of this relative width.
_BAND_WIDTH = 0.001


def build_staging_sql(warehouse: Warehouse, model: str) -> str:
    """Return a staging model's query over its table if materialized, otherwise over its sources."""
    recipe = staging.get_published_recipe(warehouse, model)
    is_stored = staging.is_stored(warehouse, model)
    if model == staging.EMPLOYEES:
        table = staging.employee_table(warehouse)
        build_source_sql = _latest_versions_sql
        columns = ["employee_id AS employee_key", *EMPLOYEE_COLUMNS]
        predicate = "fte IS NOT NULL"
    else:
        table = staging.visit_table(warehouse)
        build_source_sql = _visits
        columns = ["encounter_id AS encounter_key", *VISIT_COLUMNS]
        predicate = "true"
    query = (
        _current_rows_sql(table) if is_stored else build_source_sql(warehouse, recipe)
    )
    loaded_at = (
        "loaded_at" if is_stored else f"TIMESTAMP_LTZ '{recipe.loaded_at.astimezone()}'"
    )
    return f"SELECT {', '.join(columns)}, {loaded_at} AS loaded_at FROM ({query}) WHERE {predicate}"


def build_suite_sql(
    sections: Iterable[SuiteSection],
    names: Mapping[str, str],
    models: Mapping[str, DataFrame],
) -> str:
    """Return the query for a check suite, given each model's catalog name and DataFrame."""
    queries = []
    for section in sections:
        model = models[section.relation]
        template_df = section.audited(empty_frame(model.sparkSession, model.schema))
        for group in group_checks_by_scan(section.checks):
            results = [*map(result_columns, group)]
            structs = array(*[struct(*result.values()) for result in results])
            queries.append(
                f"""SELECT inline(results) AS ({", ".join(results[0])}) FROM (
                    SELECT {_select_list_sql(template_df, {"results": structs})}
                    FROM {_section_source_sql(section, names[section.relation])})"""
            )
    return " UNION ALL ".join(queries)


def quote_identifier(name: str) -> str:
    """Quote a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _section_source_sql(section: SuiteSection, relation: str) -> str:
    if section.median_of:
        return _range_and_median_sql(section.median_of, relation)
    if section.monthly_sum_of:
        total = f"sum(CAST({section.monthly_sum_of} AS decimal(26,2)))"
        return f"(SELECT {total} AS total FROM {relation} GROUP BY encounter_month)"
    return relation


def _range_and_median_sql(column: str, relation: str) -> str:
    """Return SQL for min, max and median that ranks only the one or two middle buckets' values."""
    cents = f"CAST({column} AS decimal(26,2)) * 100"
    return f"""(
        WITH banded AS (
            SELECT cents, floor(signum(cents) * log1p(abs(cents)) / {_BAND_WIDTH}) AS band
            FROM (SELECT {cents} AS cents FROM {relation}) WHERE cents IS NOT NULL),
        bands AS (
            SELECT band, n, sum(n) OVER (ORDER BY band) - n AS earlier, sum(n) OVER () AS total,
                min(low) OVER () AS low, max(high) OVER () AS high
            FROM (
                SELECT band, count(*) AS n, min(cents) AS low, max(cents) AS high
                FROM banded GROUP BY band)),
        middle AS (SELECT * FROM bands WHERE total BETWEEN 2 * earlier AND 2 * (earlier + n)),
        ranked AS (
            SELECT *, earlier + sum(n) OVER (PARTITION BY band ORDER BY cents) AS through
            FROM (
                SELECT /*+ BROADCAST(middle) */ band, cents, earlier, total, low, high, count(*) n
                FROM banded JOIN middle USING (band) GROUP BY ALL))
        SELECT min(low) / 100 AS lowest, max(high) / 100 AS highest,
            CAST((min(cents) FILTER (WHERE 2 * through >= total)
                + min(cents) FILTER (WHERE 2 * through > total)) / 2 AS decimal(28,1)
            ) / 100 AS median
        FROM ranked)"""


def _latest_versions_sql(warehouse: Warehouse, recipe: staging.Recipe) -> str:
    template_df = empty_frame(warehouse.spark, RAW_EMPLOYEES)
    exprs = {name: col(name) for name in EMPLOYEE_COLUMNS} | employee_cleaning_exprs()
    raw = _raw_rows_sql(warehouse, recipe, "raw_employees")
    cleaned = f"SELECT {_select_list_sql(template_df, exprs)} FROM ({raw}) WHERE employee_id IS NOT NULL"
    return _deduplicate_sql(
        cleaned, ["employee_id"], _order_by_sql(template_df, version_order())
    )


def _visits(warehouse: Warehouse, recipe: staging.Recipe) -> str:
    """Return SQL that cleans visits, fills missing NPIs and deduplicates by visit key.

    As in the jobs, only rows that lack an NPI or may be duplicates are shuffled.

    A provider name's NPI is replicated only to the salts that have rows to fill. Only its null-NPI
    group has salts, so that group ranks first in the window and the most frequent NPI second.

    Spark reuses this window and the downstream shuffles across all references to the view in one
    query. With a struct aggregate instead, it would recompute them for each reference.
    """
    template_df = empty_frame(warehouse.spark, RAW_ENCOUNTERS)
    digest = col("digest")
    exprs = encounter_cleaning_exprs(recipe.repair_npis) | {
        "digest": key_digest(*RAW_VISIT_KEY)
    }
    bloom_columns = _select_list_sql(
        template_df.withColumns(exprs),
        {"word": bloom_word_index(digest), "mask": bloom_bit_mask(digest)},
    )
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in VISIT_KEY)
    columns = ", ".join(VISIT_COLUMNS)
    dedup_candidates = f"""
        SELECT {columns} FROM marked WHERE may_repeat
        UNION ALL
        SELECT {columns.replace("provider_npi", "known_npi")}
        FROM identified LEFT JOIN known USING (provider_name, salt)
        WHERE provider_npi IS NULL"""
    return f"""
        WITH cleaned AS (
            SELECT encounter_id, patient_mrn AS patient_id, encounter_date,
                provider_npi IS NOT NULL AS votes,
                pmod(hash({", ".join(RAW_VISIT_KEY)}), {_SALTS}) AS salt,
                {_select_list_sql(template_df, exprs)}
            FROM ({_raw_rows_sql(warehouse, recipe, "raw_encounters")})),
        tallies AS (
            SELECT provider_name, provider_npi AS npi, count_if(votes) AS votes,
                bit_or(shiftleft(1L, salt)) FILTER (WHERE provider_npi IS NULL) AS salts
            FROM cleaned GROUP BY provider_name, provider_npi),
        standings AS (
            SELECT provider_name, npi, votes, row_number() OVER ballot AS place,
                first(votes) OVER ballot AS null_votes, first(salts) OVER ballot AS salts
            FROM tallies
            WINDOW ballot AS (
                PARTITION BY provider_name ORDER BY salts NULLS LAST, votes DESC, npi
                ROWS UNBOUNDED PRECEDING)),
        known AS (
            SELECT provider_name, npi AS known_npi,
                explode(filter(sequence(0, {_SALTS - 1}), n -> getbit(salts, n) = 1)) AS salt
            FROM standings WHERE place = 2 AND votes >= null_votes),
        identified AS (SELECT * FROM cleaned WHERE {keys_not_null}),
        repeated AS (
            SELECT word, bit_or(mask) AS bits
            FROM (SELECT {bloom_columns} FROM identified GROUP BY digest HAVING count(*) > 1)
            GROUP BY word),
        marked AS (
            SELECT /*+ BROADCAST(repeated) */ *, (coalesce(bits, 0) & mask) = mask AS may_repeat
            FROM (SELECT *, {bloom_columns} FROM identified WHERE provider_npi IS NOT NULL)
            LEFT JOIN repeated USING (word))
        SELECT {columns} FROM marked WHERE NOT may_repeat
        UNION ALL
        {_deduplicate_sql(dedup_candidates, VISIT_KEY, _order_by_sql(template_df, dedup_order()))}"""


def _current_rows_sql(table: KeyedTable) -> str:
    base, corrections = (
        _stored_rows_sql(table, parts) for parts in table.settled_and_corrections()
    )
    columns = ", ".join(table.read([]).columns)
    return f"""
        SELECT {columns} FROM ({base}) ANTI JOIN ({corrections}) USING ({", ".join(table.keys)})
        UNION ALL
        SELECT {columns} FROM ({_deduplicate_sql(corrections, table.keys, "_since DESC")})"""


def _raw_rows_sql(warehouse: Warehouse, recipe: staging.Recipe, table: str) -> str:
    inputs = [
        (recipe.source, table),
        *[(source, FEEDS[table]) for source in recipe.load_sources],
    ]
    relations = []
    for location, name in inputs:
        sources = Sources(warehouse.spark, location)
        if sources.catalog_name(name) or sources.read(name).inputFiles():
            relations.append(
                sources.catalog_name(name)
                or f"parquet.{quote_identifier(sources.path(name))}"
            )
    if recipe.with_exports and table == "raw_encounters":
        relations.append(f"({_stored_rows_sql(accepted_lines_table(warehouse))})")
    return " UNION ALL ".join(
        f"SELECT {_cast_columns_sql(SCHEMAS[table])} FROM {relation}"
        for relation in relations
    )


def _stored_rows_sql(table: Table, partitions: list[str] | None = None) -> str:
    schema = table.read_stored([]).schema
    root = f"{table.location}/data/"
    folders = ",".join(path.removeprefix(root) for path in table.paths(partitions))
    if not folders:
        return f"SELECT {_cast_columns_sql(schema, 'NULL')} WHERE false"
    return f"SELECT {_cast_columns_sql(schema)} FROM parquet.{quote_identifier(root + '{' + folders + '}')}"


def _cast_columns_sql(schema: StructType, value: str | None = None) -> str:
    casts = [
        f"CAST({value or f.name} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in schema
    ]
    return ", ".join(casts)


def _deduplicate_sql(query: str, keys: list[str], order_by: str) -> str:
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    ranked = f"SELECT *, {row_number} AS place FROM ({query})"
    return f"SELECT * EXCEPT (place) FROM ({ranked}) WHERE place = 1"


def _select_list_sql(template_df: DataFrame, columns: Mapping[str, Column]) -> str:
    """Render ``columns`` as a SQL select list, resolved against the schema of ``template_df``."""
    return _extract_expressions_sql(
        template_df.select(*[expr.alias(name) for name, expr in columns.items()])
    )


def _order_by_sql(template_df: DataFrame, order_by: list[Column]) -> str:
    return _extract_expressions_sql(template_df.orderBy(*order_by))


def _extract_expressions_sql(df: DataFrame) -> str:
    expressions = df._jdf.queryExecution().analyzed().expressions()
    sql = ", ".join(
        expressions.apply(index).sql() for index in range(expressions.size())
    )
    # Spark renders collation names without the quotes that its parser requires.
    return re.sub(r", (UNICODE|UTF8_BINARY)\)", r", '\1')", sql)
