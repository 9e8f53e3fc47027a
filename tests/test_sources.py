from pathlib import Path

import pytest
from pyspark.sql.functions import col, desc, floor, lit

from caretally.sources.folders import Folder
from caretally.sources.landing import SourceSchemaError, Sources
from caretally.sources.merging import (
    KeyedTable,
    append_new,
    filter_by_key_ranges,
    refresh_summary,
)
from caretally.sources.schemas import SCHEMAS
from caretally.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    list_files,
    make_dataframe,
    rows_moved,
    collect_rows,
    stop_before_commit,
)


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(spark, "key long, revision int", values)


@pytest.fixture
def table(spark, tmp_path, rows):
    """A table with keys 1, 2 and 11, partitioned by floor(key / 10)."""
    table = Warehouse(spark, tmp_path).table("numbers", floor(col("key") / 10))
    table.replace(rows((1, 5), (2, 5), (11, 5)), origin="first")
    return table


def test_missing_column_raises_schema_error(spark, tmp_path):
    make_dataframe(spark, "patients", []).drop("sex").write.parquet(
        str(tmp_path / "patients.parquet")
    )
    with pytest.raises(SourceSchemaError, match="patients lacks .* sex"):
        Sources(spark, tmp_path).read("patients")


def test_catalog_tables_are_read_with_declared_schema(spark):
    schema = (
        "extra int, SEX string, payer_class string, birth_date string, patient_mrn long"
    )
    spark.sql("CREATE DATABASE landing")
    patients = make_dataframe(spark, schema, [(0, "F", None, "2000-01-31", 7)])
    patients.write.saveAsTable("landing.patients", "orc")
    result = Sources(spark, "catalog:landing").read("patients")
    assert result.schema == SCHEMAS["patients"]
    assert collect_rows(result) == collect_rows(
        make_dataframe(spark, "patients", [("7", "2000-01-31", "F", None)])
    )


def test_uncommitted_write_leaves_table_unchanged(table, rows):
    with stop_before_commit("numbers"):
        table.replace(rows((3, 6)), origin="second")
    assert (table.read().count(), table.notes()) == (3, {"origin": "first"})
    table.replace(rows((4, 7)))
    assert (collect_rows(table.read()), table.notes()) == (
        [(4, 7)],
        {"origin": "first"},
    )


def test_reads_have_snapshot_isolation(table, rows):
    snapshot = table.read()
    table.replace(rows())
    assert (snapshot.count(), table.read(version=1).count(), table.read().count()) == (
        3,
        3,
        0,
    )


def test_replace_partitions_preserves_other_partitions(table, rows):
    table.replace_partitions(rows((3, 6), (21, 6)))
    assert_same_rows(collect_rows(table.read()), [(3, 6), (11, 5), (21, 6)])
    table.replace_partitions(rows(), emptied=["1"])
    assert_same_rows(collect_rows(table.read()), [(3, 6), (21, 6)])


def test_unused_folders_are_listed_but_never_deleted(table, rows):
    table.replace_partitions(rows((3, 6)))
    assert table.unused_folders(keep_versions=2) == []
    (unused,) = map(Path, table.unused_folders(keep_versions=1))
    assert unused.name == "part=0" and unused.exists()
    assert not any(str(unused) in path for path in table.read().inputFiles())


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, tmp_path).table("absent").read()


def test_version_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "é")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "other")
    assert folder.read_text("1.json") == "é"


@pytest.fixture
def keyed(spark, tmp_path, rows):
    """A keyed table with keys 1, 2 and 11, partitioned by floor(key / 10)."""
    table = KeyedTable(
        Warehouse(spark, tmp_path), "numbers", ["key"], floor(col("key") / 10)
    )
    table.replace(rows((1, 5), (2, 5), (11, 5)))
    return table


def test_upsert_keeps_latest_revision_without_rewriting_files(keyed, rows, either_size):
    original_files = set(keyed.read().inputFiles())
    updates = rows((1, 6), (1, 7), (1, 7), (11, 4), (12, 1))
    keyed.upsert(updates, [desc("revision")])
    assert keyed.changed_since(1) == ["0", "1"]
    assert_same_rows(collect_rows(keyed.read()), [(1, 7), (2, 5), (11, 5), (12, 1)])
    assert original_files < set(keyed.read().inputFiles())

    keyed.upsert(updates, [desc("revision")])
    assert keyed.version() == 2


def test_repeated_updates_are_tracked_across_versions(keyed, rows):
    for revision in (6, 7):
        keyed.upsert(rows((1, revision), (revision, 0)), [desc("revision")])
    for version, revision in enumerate((5, 6, 7), 1):
        assert collect_rows(keyed.matching(rows((1, 0)), version)) == [(1, revision)]
    assert_same_rows(collect_rows(keyed.written_between(1)), [(1, 7), (6, 0), (7, 0)])
    assert_same_rows(collect_rows(keyed.written_between(1, 2)), [(1, 6), (6, 0)])
    assert_same_rows(collect_rows(keyed.unchanged_since(2)), [(2, 5), (6, 0), (11, 5)])


def test_partition_with_many_updates_is_compacted(keyed, rows, monkeypatch):
    monkeypatch.setattr("caretally.sources.merging.LEAST_CORRECTED_BYTES", 0)
    other_files = keyed.read(["1"]).inputFiles()
    keyed.upsert(rows((1, 6)), [desc("revision")])
    assert (
        keyed.partitions() == ["0", "1"]
        and keyed.read(["1"]).inputFiles() == other_files
    )
    assert_same_rows(collect_rows(keyed.read()), [(1, 6), (2, 5), (11, 5)])
    assert collect_rows(keyed.written_between(1)) == [(1, 6)]


@pytest.mark.parametrize(
    "key", ["id * id * (1 - id % 2 * 2)", "concat(id % 7, 'é😀', id)"]
)
@pytest.mark.parametrize("step", [3, 500, 5000])
def test_key_range_filter_retains_all_requested_keys(spark, as_if_large, key, step):
    df = spark.range(1, 2000).selectExpr("id", f"{key} AS key")
    actual_ids = {
        row[0]
        for row in collect_rows(
            filter_by_key_ranges(df, df.filter(f"id % {step} = 0"), "key")
        )
    }
    requested_ids = set(range(step, 2000, step))
    assert actual_ids >= requested_ids if step == 3 else actual_ids == requested_ids


def test_append_new_skips_existing_keys_and_is_noop_without_new_keys(table, rows):
    append_new(table, rows((2, 9), (3, 9), (31, 9)), "key")
    files = list_files(table.location)
    append_new(table, rows((2, 9), (3, 9), (31, 9)), "key")
    assert list_files(table.location) == files
    assert_same_rows(
        collect_rows(table.read()), [(1, 5), (2, 5), (3, 9), (11, 5), (31, 9)]
    )


def test_partition_with_many_appends_is_compacted(table, rows, monkeypatch):
    monkeypatch.setattr("caretally.sources.warehouse.MOST_FOLDERS", 3)
    for key in range(12, 17):
        table.add(rows((key, 5)))
        assert len(table.read(["1"]).inputFiles()) <= 3
    assert_same_rows(
        collect_rows(table.read()), [(key, 5) for key in (1, 2, *range(11, 17))]
    )


def test_summary_refresh_applies_all_writes_since_last_refresh(
    spark, tmp_path, table, rows
):
    summary = Warehouse(spark, tmp_path).table("summary")

    def refresh():
        partition_col = floor(col("key") / 10).alias("tens")
        refresh_summary(
            summary, table, "tens", lambda df: df.groupBy(partition_col).count()
        )
        return dict(collect_rows(summary.read()))

    assert refresh() == {0: 2, 1: 1}
    table.add(rows((21, 5)))
    table.replace_partitions(rows(), emptied=["1"])
    assert refresh() == refresh() == {0: 2, 2: 1}
    assert summary.version() == 2


def test_upsert_too_large_to_broadcast_does_not_shuffle_unchanged_rows(
    spark, keyed, as_if_large
):
    def make_revision_df(step, revision):
        keys = spark.range(0, 30, step)
        return keys.select(
            col("id").cast("int").alias("key"), lit(revision).alias("revision")
        )

    keyed.replace(make_revision_df(1, 5))
    with rows_moved(spark) as metrics:
        keyed.upsert(make_revision_df(10, 6), [desc("revision")])
        actual = collect_rows(keyed.read())
    assert_same_rows(actual, [(key, 5 if key % 10 else 6) for key in range(30)])
    assert metrics["largest_shuffle"] < 15
