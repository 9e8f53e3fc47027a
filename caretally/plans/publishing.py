"""Publish a warehouse to the Spark catalog so that other sessions can query it by name."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, isnull, lit
from pyspark.sql.types import StructType

from caretally.models.layers import MODELS, STAGING
from caretally.operators.frames import literal_rows, union_all
from caretally.plans.view_statements import (
    quote_identifier,
    build_staging_sql,
    build_suite_sql,
)
from caretally.quality.suites import SUITE_NAMES, all_suites
from caretally.sources.folders import Folder
from caretally.sources.warehouse import Table, Warehouse

RELATIONS = (*MODELS, *SUITE_NAMES)

_PUBLICATIONS = "publications"


def refresh_catalog(
    warehouse: Warehouse, new_schemas: Mapping[str, date] | None = None
) -> None:
    """Sync the warehouse's current state to every catalog schema it has been published to.

    ``new_schemas`` maps additional target schemas to the as-of date of their check suites. They are
    recorded in the warehouse. Previously recorded schemas missing from this catalog are skipped.
    """
    publications = warehouse.table(_PUBLICATIONS)
    catalog = warehouse.spark.catalog
    added = {schema: as_of.isoformat() for schema, as_of in (new_schemas or {}).items()}
    schemas = publications.notes().get("schemas", {}) | added
    for schema, as_of in schemas.items():
        if schema in added or catalog.databaseExists(quote_identifier(schema)):
            _publish(warehouse, schema, date.fromisoformat(as_of))
    if added:
        publications.create(StructType()).annotate(schemas=schemas)


def describe_published(spark: SparkSession, schema: str) -> DataFrame:
    """List every published column with its row and null counts, as seen from a new session."""
    session = spark.newSession()
    names = {
        relation: f"{quote_identifier(schema)}.{relation}" for relation in RELATIONS
    }
    tables = {relation: session.table(name) for relation, name in names.items()}

    def profile_relation(relation: str) -> DataFrame:
        nulls = array(
            *[count_if(isnull(column)) for column in tables[relation].columns]
        )
        stats = tables[relation].agg(lit(relation), count("*"), nulls)
        return stats.toDF("relation", "rows", "nulls")

    columns = []
    for relation, row_count, nulls in union_all(
        map(profile_relation, RELATIONS)
    ).collect():
        kind = (
            "view"
            if session.catalog.getTable(names[relation]).tableType == "VIEW"
            else "table"
        )
        for index, (column, data_type) in enumerate(tables[relation].dtypes):
            columns.append(
                (relation, column, kind, index + 1, data_type, row_count, nulls[index])
            )
    result_schema = StructType.fromDDL(
        "relation string, column_name string, materialization string, column_position long,"
        " data_type string, row_count long, null_count long"
    )
    return literal_rows(spark, result_schema, columns)


def _publish(warehouse: Warehouse, schema: str, as_of: date) -> None:
    """Register the four tables and six views, leaving the schema's other relations untouched.

    The tables are external, so the catalog never deletes their files.
    """
    spark = warehouse.spark
    warehouse = Warehouse(spark, Folder(spark, warehouse.location).qualified())
    names = {
        relation: f"{quote_identifier(schema)}.{relation}" for relation in RELATIONS
    }
    schema_location = _sql_string_literal(
        f"{warehouse.location}/{_PUBLICATIONS}/schemas/{schema}"
    )
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)} LOCATION {schema_location}"
    )
    for name, model in MODELS.items():
        if model.layer == STAGING:
            statement = build_staging_sql(warehouse, name)
            spark.sql(f"CREATE OR REPLACE VIEW {names[name]} AS {statement}")
        else:
            _register_table(names[name], warehouse.table(name))
    models = {name: spark.table(names[name]) for name in MODELS}
    for name, sections in all_suites(as_of).items():
        statement = build_suite_sql(sections, names, models)
        spark.sql(f"CREATE OR REPLACE VIEW {names[name]} AS {statement}")


def _register_table(name: str, table: Table) -> None:
    spark, (path,) = table.spark, table.paths()
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path, "parquet", table.read([]).schema)
    elif spark.catalog.getTable(name).tableType == "EXTERNAL":
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_string_literal(path)}")
    else:
        raise ValueError(f"{name} exists already and is not an external table.")


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
