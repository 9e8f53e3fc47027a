"""Tests that jobs avoid unnecessary shuffles and I/O."""

import random
from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from caretally.catalog import queries
from caretally.domain import LOADED_AT
from caretally.estimates.no_shows import score_visits
from caretally.models import staging
from caretally.models.cost import provider_output
from caretally.models.encounters import (
    VISIT_COLUMNS,
    profile_extract,
    clean_and_deduplicate_visits,
    build_npi_lookup,
)
from caretally.models.layers import Build, Layers
from caretally.operators.key_filter import split_by_possible_match
from caretally.quality.column_tests import ColumnTestSpec, find_failing_values
from caretally.sources.landing import Sources
from caretally.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    employee,
    make_encounter,
    make_dataframe,
    make_load_row,
    rows_moved,
    collect_rows,
    settings,
    write_sources,
)

VISITS, DEPARTMENT_BYTES = 1500, 2000
ID_BYTES = 2000

# Number of full-row shuffles each job needs in order to write visits partitioned by month.
FULL_SHUFFLES = {
    "quality_check_history": 0,
    "daily_full_refresh": 0,
    "merge_encounter_loads": 1,
    "npi_repair_impact": 0,
    "stream_cost_per_wrvu": 0,
    "incremental_marts_refresh": 1,
    "publish_catalog": 0,
    "provider_name_matches": 0,
    "no_show_risk": 0,
    "build_with_test_gates": 2,
    "incremental_volume_refresh": 1,
    "run_all_models": 0,
    "provider_dimension": 0,
    "failing_checks": 0,
    "record_quality_checks": 0,
    "backfill_and_repair_build": 0,
    "publish_clustered_marts": 0,
    "column_test_failing_values": 0,
    "schema_test_report": 0,
}


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory):
    """Write source tables where random synthetic department names dominate the visit row size."""
    rng = random.Random(3)
    visits = [
        make_encounter(f"X{n}", department=rng.randbytes(DEPARTMENT_BYTES // 2).hex())
        for n in range(VISITS)
    ]
    dirty_visits = [
        visits[0],
        make_encounter("X1", patient_mrn="P-other", provider_npi=None),
        make_encounter("Y1", provider_name="B", provider_npi=None),
        make_encounter("Y2", provider_npi="1000000001.0"),
    ]
    return write_sources(
        tmp_path_factory.mktemp("bulky"),
        raw_employees=[employee("E1", npi="1000000001")],
        raw_encounters=visits + dirty_visits,
        encounter_loads=[
            make_load_row(1, "2025-02-02", make_encounter("X2", wrvu="5"))
        ],
    )


@pytest.mark.parametrize("name", FULL_SHUFFLES)
def test_full_rows_are_shuffled_only_to_partition_by_month(spark, bulky_dir, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        with rows_moved(spark) as metrics:
            assert collect_rows(queries()[name](spark, bulky_dir))
    assert (
        metrics["bytes_shuffled"] / (VISITS * DEPARTMENT_BYTES)
        < FULL_SHUFFLES[name] + 0.5
    )


def test_deduplicates_across_imputed_and_original_npi_rows(spark, either_size):
    raw_rows = [
        *[make_encounter(encounter_id) for encounter_id in ("X1", "X2")],
        make_encounter("X3", provider_npi="2000000002", wrvu="2"),
        make_encounter("X3", provider_npi=None, wrvu="3"),
        make_encounter("X4", provider_npi="junk", wrvu="4"),
        make_encounter(None, provider_npi=None),
    ]
    visits_df = clean_and_deduplicate_visits(
        make_dataframe(spark, "raw_encounters", raw_rows)
    )
    assert collect_by_key(visits_df, "encounter_id", "wrvu") == {
        "X1": 1,
        "X2": 1,
        "X3": 3,
        "X4": 4,
    }
    assert set(collect_rows(visits_df, "provider_name", "provider_npi")) == {
        ("A", "1000000001")
    }


def test_key_filter_split_preserves_rows_without_false_negatives(spark):
    df = spark.range(-5000, 5000)
    keys_df = df.filter("id % 10 = 0").select(col("id").cast("int"))
    candidates, unmatched = (
        collect_rows(split_df)
        for split_df in split_by_possible_match(df, keys_df, ["id"])
    )
    assert sorted(candidates + unmatched) == [(n,) for n in range(-5000, 5000)]
    assert set(collect_rows(keys_df)) <= set(candidates) and len(candidates) < 1010


def test_training_encounter_ids_are_not_written_or_shuffled(spark, as_if_large):
    # Each synthetic ID encodes 64 pseudorandom bytes, so it cannot compress below that size.
    visits_df = spark.range(20_000, numPartitions=2).selectExpr(
        "sha2(CAST(id AS string), 512) AS encounter_id",
        "CAST(id % 7 AS string) AS patient_id",
        "IF(id < 10, DATE '2024-08-01', DATE '2024-01-01') AS encounter_date",
        "'1000000001' AS provider_npi",
        "'FOLLOW-UP' AS visit_type",
        "'COMPLETED' AS encounter_status",
    )
    patients_df = spark.range(7).selectExpr(
        "CAST(id AS string) AS patient_mrn",
        "DATE '1980-01-01' AS birth_date",
        "'' AS payer_class",
    )
    with rows_moved(spark) as metrics:
        scored_ids = collect_rows(
            score_visits(visits_df, patients_df, date(2024, 7, 1)), "encounter_id"
        )
    holdout_df = visits_df.filter("encounter_date > DATE '2024-07-01'")
    assert sorted(scored_ids) == sorted(collect_rows(holdout_df, "encounter_id"))
    assert metrics["bytes_shuffled"] + metrics["bytes_written"] < 20_000 * 32


def test_storing_npi_lookup_requires_no_extra_scan(spark, bulky_dir):
    warehouse = Warehouse(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        with rows_moved(spark) as metrics:
            staging.store(
                warehouse, staging.ENCOUNTERS, staging.Recipe(bulky_dir, LOADED_AT)
            )
    assert collect_rows(staging.read_npi_lookup(warehouse)) == [
        ("A", "1000000001", VISITS + 1)
    ]
    assert metrics["read"] / VISITS < 3.1


def test_npi_lookup_from_precomputed_counts_matches_sql(spark, awkward_dir):
    raw_df = Sources(spark, awkward_dir).read("raw_encounters")
    lookup_df = build_npi_lookup(raw_df, counts=profile_extract(raw_df))
    assert assert_matches_sql(lookup_df, "provider_npi_lookup", awkward_dir)


def test_month_from_single_input_partition_is_sorted_in_parallel(
    spark, tmp_path, as_if_large
):
    visits = [
        make_encounter(f"X{n}", encounter_date=f"2024-12-{n % 31 + 1:02}")
        for n in range(310)
    ]
    recipe = staging.Recipe(write_sources(tmp_path, raw_encounters=visits), LOADED_AT)
    warehouse = Warehouse(spark)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, shuffle_conf):
        staging.store(warehouse, staging.ENCOUNTERS, recipe)
    table = staging.visit_table(warehouse)
    files = [
        pq.ParquetFile(urlparse(file).path).read() for file in table.read().inputFiles()
    ]
    ids_per_file = [file["encounter_id"].to_pylist() for file in files]
    assert table.partitions() == ["2024-12-01"]
    assert all(file.column_names == table.read_stored().columns for file in files)
    assert sorted(sum(ids_per_file, [])) == sorted(
        visit["encounter_id"] for visit in visits
    )
    assert all(
        ids == sorted(ids) and len(ids) < len(visits) / 2 for ids in ids_per_file
    )


@pytest.fixture(scope="module")
def long_ids_dir(tmp_path_factory):
    """Write source tables where random synthetic encounter IDs dominate the visit row size."""
    rng = random.Random(5)
    visits = [
        make_encounter(rng.randbytes(ID_BYTES // 2).hex(), patient_mrn="P")
        for _ in range(VISITS)
    ]
    return write_sources(
        tmp_path_factory.mktemp("long_ids"),
        raw_employees=[employee("E1", npi="1000000001")],
        raw_encounters=[*visits, visits[0] | {"patient_mrn": "P-other"}],
    )


def test_build_counts_distinct_ids_without_shuffling_them(spark, long_ids_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        with rows_moved(spark) as metrics:
            costs_df = Build(spark, long_ids_dir).publish_all()["int_cost_per_wrvu"]
    assert collect_rows(costs_df, "completed_encounters", "total_wrvu") == [
        (VISITS, VISITS + 1)
    ]
    assert metrics["bytes_shuffled"] / (VISITS * ID_BYTES) < 0.1


def test_counts_distinct_non_null_ids_per_npi(spark, as_if_large):
    pairs = [
        ("1", "X"),
        ("1", "X"),
        ("1", "Y"),
        ("1", None),
        ("2", "X"),
        ("3", None),
        ("3", None),
    ]
    visits_df = make_dataframe(
        spark, "provider_npi string, encounter_id string", pairs
    ).withColumns({"encounter_status": lit("COMPLETED"), "wrvu": lit(1)})
    output = collect_rows(provider_output(visits_df, stored=True))
    assert sorted(output) == [("1", 2, 4), ("2", 1, 1), ("3", 0, 2)]


# Number of times each job must shuffle all IDs. Only uniqueness checks require this.
ID_SHUFFLES = {
    "failing_checks": 1,
    "record_quality_checks": 1,
    "backfill_and_repair_build": 0,
    "publish_clustered_marts": 0,
    "column_test_failing_values": 1,
    "schema_test_report": 0,
}


@pytest.mark.parametrize("name", ID_SHUFFLES)
def test_ids_are_written_once_and_shuffled_only_for_uniqueness_checks(
    spark, long_ids_dir, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        with rows_moved(spark) as metrics:
            assert collect_rows(queries()[name](spark, long_ids_dir))
    assert metrics["bytes_shuffled"] / (VISITS * ID_BYTES) < ID_SHUFFLES[name] + 0.5
    # Hex strings compress to about half their size.
    assert metrics["bytes_written"] / (VISITS * ID_BYTES) < 0.75


def test_visits_missing_only_npi_are_shuffled_once(spark, tmp_path):
    # Random synthetic department names dominate the visit row size.
    rng = random.Random(7)
    visits = [
        make_encounter(
            f"X{n}",
            provider_npi=None,
            department=rng.randbytes(DEPARTMENT_BYTES // 2).hex(),
        )
        for n in range(VISITS)
    ]
    source_dir = write_sources(tmp_path, raw_encounters=[*visits, make_encounter("Y1")])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with rows_moved(spark) as metrics:
            checks_df = queries()["record_quality_checks"](spark, source_dir)
    encounter_checks_df = checks_df.filter("suite = 'quality_checks_encounters'")
    issue_counts = collect_by_key(encounter_checks_df, "check_name", "issue_count")
    assert (issue_counts["total_records"], issue_counts["provider_npi_null"]) == (
        VISITS + 1,
        0,
    )
    assert metrics["bytes_shuffled"] / (VISITS * DEPARTMENT_BYTES) < 1.5


def test_materialized_visits_match_sql(spark, awkward_dir, as_if_large):
    materialized_df = Layers(spark, awkward_dir).keep("stg_encounters")[
        "stg_encounters"
    ]
    assert assert_matches_sql(materialized_df, "stg_encounters", awkward_dir)


BUILDS_WITHOUT_AUDIT = [
    "backfill_and_repair_build",
    "publish_clustered_marts",
    "publish_catalog",
]


@pytest.mark.parametrize("name", BUILDS_WITHOUT_AUDIT)
def test_build_prunes_unused_visit_columns_before_writing(spark, bulky_dir, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        with rows_moved(spark) as metrics:
            assert collect_rows(queries()[name](spark, bulky_dir))
    assert metrics["bytes_written"] / (VISITS * DEPARTMENT_BYTES) < 0.1
    view_df = spark.table("stg_encounters")
    assert view_df.columns == ["encounter_key", *VISIT_COLUMNS, "loaded_at"]
    first_visit_df = view_df.filter("encounter_id = 'X0'")
    assert collect_rows(first_visit_df, length("department")) == [(DEPARTMENT_BYTES,)]


def test_value_counts_do_not_shuffle_test_metadata(spark):
    # The synthetic column name is a random string much longer than the column's values.
    column = random.Random(9).randbytes(1000).hex()
    df = spark.range(-1, VISITS, numPartitions=2).select(F.abs("id").alias(column))
    with rows_moved(spark) as metrics:
        failures = collect_rows(
            find_failing_values(df, ColumnTestSpec(unique=[column]))
        )
    assert failures == [(column, "unique", "1", 2)]
    assert metrics["bytes_shuffled"] < VISITS * 32


@pytest.mark.parametrize("name", ["schema_test_report", "record_quality_checks"])
def test_audit_stages_employees_once(spark, tmp_path, name):
    # Random synthetic job titles dominate the employee row size.
    rng = random.Random(11)
    num_employees = 1500
    title_bytes = 2000
    employees = [
        employee(
            f"E{n}",
            npi=str(1000000001 + n),
            job_title=rng.randbytes(title_bytes // 2).hex(),
        )
        for n in range(num_employees)
    ]
    source_dir = write_sources(
        tmp_path, raw_employees=employees, raw_encounters=[make_encounter("X1")]
    )
    with rows_moved(spark) as metrics:
        assert collect_rows(queries()[name](spark, source_dir))
    assert metrics["bytes_shuffled"] / (num_employees * title_bytes) < 1.5
