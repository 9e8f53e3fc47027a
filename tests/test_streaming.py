"""Streaming jobs must reach the same final state regardless of batching or mid-batch failures."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from caretally.sources.landing import SourceSchemaError
from caretally.streaming.deliveries import CleanEncounters, LoadQuality
from caretally.streaming.metrics import CostPerWrvu, CurrentEmployees, MonthlyVolume
from tests.awkward_sources import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    employee,
    make_encounter,
    list_files,
    append_source_rows,
    make_load_row,
    stop_before_commit,
    write_sources,
)

# Tables at which to inject a failure for each job, in write order within a micro-batch.
FAILURE_POINTS = {
    CleanEncounters: ["quarantine"],
    LoadQuality: ["ledger", "quality"],
    MonthlyVolume: ["volume"],
    CurrentEmployees: ["stg_employees"],
    CostPerWrvu: ["provider_output", "provider_encounter_ids", "costs"],
}


@pytest.mark.parametrize("job", FAILURE_POINTS, ids=lambda job: job.name)
def test_matches_sql_after_out_of_order_batches_and_failures(spark, tmp_path, job):
    tables = make_edge_case_tables(seed=5)
    load_rows = tables.pop(job.feed)
    source = write_sources(tmp_path / "source", **tables)
    warehouse = tmp_path / "warehouse"

    append_source_rows(source, job.feed, load_rows[0::3])
    assert_matches_sql(job(spark, source, warehouse).run(), job.name, source)

    append_source_rows(source, job.feed, load_rows[1::3])
    for table in FAILURE_POINTS[job]:
        with stop_before_commit(table):
            job(spark, source, warehouse).run()

    append_source_rows(source, job.feed, load_rows[2::3] + load_rows[:20])
    assert_matches_sql(job(spark, source, warehouse).run(), job.name, source)


@pytest.mark.parametrize("job", FAILURE_POINTS, ids=lambda job: job.name)
def test_rejects_missing_or_invalid_feed_but_accepts_empty_feed(spark, tmp_path, job):
    source = tmp_path / "source with spaces"
    warehouse = tmp_path / "warehouse"
    append_source_rows(source, "raw_employees", [employee("E1")])
    append_source_rows(source, "raw_encounters", [make_encounter("X1")])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(spark, source, warehouse)
    assert not warehouse.exists()

    (source / f"{job.feed}.parquet").mkdir()
    job_instance = job(spark, source, warehouse)
    job_instance.run()

    def list_table_files():
        return [path for path in list_files(warehouse) if "progress" not in path.parts]

    committed_files = list_table_files()
    row = employee("E2") if job.feed == "employee_loads" else make_encounter("X2")
    path = append_source_rows(source, job.feed, [make_load_row(1, "2025-01-02", row)])
    pq.write_table(pq.read_table(path).drop_columns("department"), path)
    with pytest.raises(
        StreamingQueryException, match="lacks the declared columns: department"
    ):
        job_instance.run()
    with pytest.raises(SourceSchemaError, match="department"):
        job(spark, source, warehouse)
    assert list_table_files() == committed_files


def test_invalid_row_is_quarantined_once_across_batches(spark, tmp_path):
    source = write_sources(tmp_path)
    rows = [
        make_load_row(1, "2025-01-02", make_encounter(None)),
        make_load_row(2, "2025-01-02", make_encounter("X")),
    ]
    for _ in range(2):
        append_source_rows(source, "encounter_loads", rows)
    job = CleanEncounters(spark, source)
    query = job.start(max_batch_bytes=1)
    query.awaitTermination()

    assert query.lastProgress["batchId"] == 2
    assert collect_by_key(job.quarantine.read(), "load_row_id", "outcome") == {
        1: "null_id"
    }
    assert collect_by_key(job.result(), "load_row_id", "days_late") == {2: 28}


def test_running_stream_retracts_superseded_encounters(spark, tmp_path):
    employees = [employee("E1", npi="1000000001"), employee("E2", npi="1000000002")]
    source = write_sources(
        tmp_path, raw_employees=employees, raw_encounters=[make_encounter("X")]
    )
    job = CostPerWrvu(spark, source)
    query = job.start(interval="100 milliseconds")

    def ingest_and_collect(row_id, **overrides):
        row = make_load_row(row_id, "2025-01-02", make_encounter("X", **overrides))
        staged_path = append_source_rows(tmp_path / "upload", "encounter_loads", [row])
        (tmp_path / "encounter_loads.parquet" / staged_path.name).hardlink_to(
            staged_path
        )
        query.processAllAvailable()
        return collect_by_key(
            job.result(), "employee_key", "completed_encounters", "total_wrvu"
        )

    try:
        assert ingest_and_collect(1, provider_npi="1000000002", wrvu="3") == {
            "E2": (1, 3.0)
        }
        same_id_another_month = {
            "provider_npi": "1000000002",
            "encounter_date": "2025-01-01",
        }
        assert ingest_and_collect(2, **same_id_another_month) == {"E2": (1, 4.0)}
    finally:
        query.stop()
