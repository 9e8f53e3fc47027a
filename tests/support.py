"""Helpers for building test data and comparing results. All people and IDs are fictional."""

import math
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caretally.catalog import sql_statement
from caretally.cluster import ROWS_PER_TASK_SETTING
from caretally.sources.folders import Folder
from caretally.sources.schemas import SCHEMAS

# Lower the size thresholds so that small inputs exercise the query plans for very large datasets.
LARGE_DATA_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1, ROWS_PER_TASK_SETTING: 5}


def employee(employee_id, **values):
    """Return a valid raw HR row, with ``values`` overriding the defaults."""
    return {
        "employee_id": employee_id,
        "full_name": f"Person {employee_id}",
        "npi": None,
        "job_title": "Physician",
        "worker_type": "Employee",
        "department": "Cardiology",
        "cost_center": "CC-1",
        "fte": "1.0",
        "annual_salary": "$100,000",
        "hire_date": "2020-01-01",
        "termination_date": None,
        "location": "Main",
        "last_updated": "2024-12-31",
    } | values


def make_encounter(encounter_id, **values):
    """Return a valid raw billing row, with ``values`` overriding the defaults."""
    return {
        "encounter_id": encounter_id,
        "patient_mrn": f"P-{encounter_id}",
        "provider_name": "A",
        "provider_npi": "1000000001",
        "encounter_date": "2024-12-05",
        "department": "Clinic",
        "visit_type": "Follow-up",
        "encounter_status": "Completed",
        "wrvu": "1",
        "charge_amount": "100",
    } | values


def make_load_row(load_row_id, received_at, row):
    """Add the nightly loader's ingestion metadata to a raw row."""
    return {"load_row_id": load_row_id, "received_at": received_at} | row


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. Dates and decimals may be given as strings."""
    schema = to_arrow_schema(schema)

    def cast_value(value, data_type):
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(value)
        if isinstance(value, str) and pa.types.is_temporal(data_type):
            return (date if pa.types.is_date(data_type) else datetime).fromisoformat(
                value
            )
        return value

    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.table(
        {f.name: [cast_value(row[f.name], f.type) for row in rows] for f in schema},
        schema,
    )


def make_dataframe(spark, schema, rows):
    """Build a DataFrame. ``schema`` is a source table name or a DDL string."""
    schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_source_rows(folder, table_name, rows):
    """Append rows to a source table as a new Parquet file and return its path."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), path)
    return path


def write_sources(folder, **tables):
    """Write all source tables to ``folder``. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        append_source_rows(folder, table_name, tables.get(table_name, []))
    return str(folder)


def connect_duckdb(source_dir):
    """Open an in-memory DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(source_dir) / f"{table_name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_rows(df, *columns):
    """Collect all or selected columns as tuples. Timestamps become naive UTC datetimes."""

    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    table = (df.select(*columns) if columns else df).toArrow()
    return [
        tuple(map(strip_timezone, row))
        for row in zip(*[column.to_pylist() for column in table])
    ]


def collect_by_key(df, key, *columns):
    """Collect ``{key: value}``, where the value is a tuple if multiple columns are given."""
    rows = collect_rows(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key


def assert_same_rows(actual, expected):
    """Assert that rows match exactly, ignoring order but counting duplicates."""
    actual = Counter(actual)
    expected = Counter(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert not extra and not missing, f"surplus: {extra[:5]}\nmissing: {missing[:5]}"


def assert_close_rows(actual, expected):
    """Assert that rows keyed by their first column match within a floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        *(sorted(rows, key=lambda row: row[0]) for rows in (actual, expected))
    ):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            assert math.isclose(a, b, abs_tol=1e-4) if both_floats else a == b, (
                actual_row,
                expected_row,
            )


def assert_matches_sql(df, query_name, source_dir, compare=assert_same_rows):
    """Assert that ``df`` matches the named reference SQL query and return its rows.

    The free-text ``expected`` column is dropped because the SQL omits it.
    """
    cursor = connect_duckdb(source_dir).execute(sql_statement(query_name))
    df = df.drop("expected")
    assert df.columns == [column[0] for column in cursor.description]
    types = [
        str(column[1]).lower().replace("varchar", "string")
        for column in cursor.description
    ]
    assert [data_type for _, data_type in df.dtypes] == types
    rows = collect_rows(df)
    compare(rows, cursor.fetchall())
    return rows


class Interrupted(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_commit(table_name):
    """Interrupt a job after it writes the table's data files but before it commits them."""
    create_text = Folder.create_text

    def fail_on_commit(folder, name, text):
        if folder.location.endswith(f"/{table_name}/versions"):
            raise Interrupted
        create_text(folder, name, text)

    with mock.patch.object(Folder, "create_text", fail_on_commit):
        with pytest.raises((Interrupted, StreamingQueryException)) as exc_info:
            yield
    assert exc_info.type is Interrupted or "Interrupted" in str(exc_info.value)


@contextmanager
def rows_moved(spark):
    """Yield a counter of I/O metrics for the stages run in the block, populated on exit.

    It holds the rows read from and written to files, the bytes shuffled and written, and the row
    count of the largest shuffle.
    """
    context = spark.sparkContext._jsc.sc()

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )

    spark.range(1).collect()
    baseline_stage_id = iter_stages().next().stageId()
    metrics = Counter()
    yield metrics
    stages_newest_first = iter_stages()
    while (stage := stages_newest_first.next()).stageId() > baseline_stage_id:
        metrics.update(read=stage.inputRecords(), written=stage.outputRecords())
        metrics.update(
            bytes_shuffled=stage.shuffleWriteBytes(), bytes_written=stage.outputBytes()
        )
        metrics["largest_shuffle"] = max(
            metrics["largest_shuffle"], stage.shuffleWriteRecords()
        )


def list_files(folder):
    """Recursively list the files in a folder, sorted by path."""
    return sorted(path for path in Path(folder).rglob("*") if path.is_file())


def edit_distance(a, b):
    """Compute the Levenshtein distance over code points using standard dynamic programming."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


def get_physical_plan(df):
    """Return the physical plan as text."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
