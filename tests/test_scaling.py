"""Tests for query plan properties that determine scalability on a large cluster."""

import re
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import asc, col, lit, monotonically_increasing_id, repeat

from caretally import cluster
from caretally.domain import AS_OF
from caretally.estimates.sketches import amount_percentiles
from caretally.models.layers import Layers
from caretally.operators.joins import LookupTable, salted_join
from caretally.operators.ranking import with_row_number
from caretally.plans import archive
from caretally.plans.queries import annual_cost_snapshots
from caretally.quality.suites import audit_encounters
from caretally.reports.completed_work import drilldown
from caretally.reports.queries import volume_since
from tests.support import (
    make_dataframe,
    get_physical_plan,
    rows_moved,
    collect_rows,
    settings,
)

ROW_COUNT = 60_000


@pytest.fixture
def hot_rows(spark, as_if_large):
    """Skewed data: half the rows are duplicates of one key, with 32 uncoalesced shuffle partitions."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, shuffle_conf):
        yield spark.range(ROW_COUNT, numPartitions=64).selectExpr(
            "if(id % 2 = 0, 0, id) as key"
        )


def largest_task_share(df):
    partition_sizes = df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == ROW_COUNT
    return max(partition_sizes) / ROW_COUNT


def test_salted_join_reduces_skew_from_exact_duplicates(spark, hot_rows):
    right_df = spark.range(ROW_COUNT).select(col("id").alias("key"), "id")
    assert largest_task_share(hot_rows.join(right_df, "key", "left")) >= 0.5
    assert largest_task_share(salted_join(hot_rows, right_df, ["key"], "left")) < 0.1


def test_lookup_join_with_row_counts_reduces_skew(hot_rows):
    lookup = LookupTable(hot_rows.groupBy("key").count(), ["key"], row_count="count")
    assert largest_task_share(lookup.join(hot_rows)) < 0.1


def test_ranking_distributes_skewed_group_across_partitions(spark, hot_rows):
    df = cluster.checkpoint(hot_rows.withColumn("id", monotonically_increasing_id()))
    assert largest_task_share(with_row_number(df, ["key"], [asc("id")], "rank")) < 0.2


def test_lookup_is_broadcast_only_within_threshold(spark):
    df = spark.range(1_000_000)
    narrow = df.filter("id < 10").withColumn("text", lit("x"))
    wide = narrow.withColumn("text", repeat("text", 1000))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert [LookupTable(table, ["id"]).is_small for table in (narrow, wide)] == [
            True,
            False,
        ]


def test_staging_pushes_down_filters_and_deduplicates_before_shuffle(
    spark, sample_dir, as_if_large
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(Layers(spark, sample_dir)["stg_encounters"])
    assert (
        "IsNotNull(encounter_id), IsNotNull(patient_mrn), IsNotNull(encounter_date)"
        in plan
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_staging_scans_a_large_source_three_times(spark, sample_dir, as_if_large):
    layers = Layers(spark, sample_dir)
    with rows_moved(spark) as metrics:
        layers["stg_encounters"].write.format("noop").mode("append").save()
    assert 3 <= metrics["read"] / layers["raw_encounters"].count() < 3.1


def test_date_filters_are_pushed_down_to_scan(spark, awkward_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        volume_plan = get_physical_plan(volume_since(spark, awkward_dir))
        with mock.patch.object(
            archive, "yearly_costs", wraps=archive.yearly_costs
        ) as costs_spy:
            annual_cost_snapshots(spark, awkward_dir, years=(2023,))
        snapshot_plan = get_physical_plan(costs_spy.call_args.args[1])
    assert "GreaterThanOrEqual(encounter_date,2024-06-01)" in volume_plan
    assert "LessThanOrEqual(encounter_date,2023-12-31)" in snapshot_plan


def test_percentiles_of_skewed_visit_type_avoid_merging_sketches(spark, hot_rows):
    visits = hot_rows.selectExpr(
        "'FOLLOW-UP' AS visit_type",
        "'COMPLETED' AS encounter_status",
        "CAST(key AS decimal(12,2)) AS wrvu",
        "CAST(7 AS decimal(12,2)) AS charge_amount",
    )
    percentiles = amount_percentiles(visits)
    assert "percentile" not in get_physical_plan(percentiles)
    assert sorted(collect_rows(percentiles)) == [
        ("FOLLOW-UP", "charge_amount", ROW_COUNT, 7, 7, 7, 7, 7),
        ("FOLLOW-UP", "wrvu", ROW_COUNT, 0, 59_999, 0, 47_999, 58_799),
    ]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_file():
        (file,) = cluster.write_scratch_table(
            spark.range(1, numPartitions=1)
        ).inputFiles()
        return Path(urlparse(file).path)

    unscoped_path = write_scratch_file()
    with cluster.scratch_scope(spark):
        scoped_path = write_scratch_file()
    assert unscoped_path.exists() and not scoped_path.parent.exists()


def test_suite_scans_table_twice_regardless_of_check_count(spark, awkward_dir):
    encounters = Layers(spark, awkward_dir).keep("stg_encounters")["stg_encounters"]
    plan = get_physical_plan(audit_encounters(encounters, AS_OF))
    assert plan.count("FileScan") == 2
    assert "ReadSchema: struct<encounter_id:string>" in plan


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (path,) = cluster.write_scratch_table(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://somewhere", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_drilldown_does_not_duplicate_patient_rows_per_level(spark):
    employees = make_dataframe(
        spark, "employee_key string, npi string, department string", [("E1", "1", "A")]
    )
    visits = spark.range(1000, numPartitions=2).selectExpr(
        "'Clinic' AS department",
        "CAST(id % 2 AS string) AS provider_npi",
        "CAST(id DIV 2 AS string) AS patient_id",
        "'COMPLETED' AS encounter_status",
        "1 AS wrvu",
        "2 AS charge_amount",
    )
    with rows_moved(spark) as metrics:
        levels = collect_rows(
            drilldown(employees, visits), "drill_level", "distinct_patients"
        )
    assert sorted(levels) == [(level, 500) for level in (0, 1, 2, 2, 3, 3)]
    assert metrics["largest_shuffle"] <= 1000
