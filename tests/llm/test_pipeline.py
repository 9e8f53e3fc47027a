"""Per-stage and end-to-end tests for the corpus pipeline on synthetic data."""

import pytest

import corpus_pipeline
from caretally.cluster import write_scratch_table
from caretally.llm.corpus import read_table
from tests.llm.support import EDGE_CASE_ROWS, documents, apply_random_edits, make_text
from tests.support import assert_same_rows, make_dataframe, collect_rows

BENCHMARK_ITEM = make_text("item", 30, "dd")


def write_tables(spark, folder, rows, labels, items):
    tables = {
        "documents": documents(spark, rows),
        "labels": make_dataframe(spark, "doc_id long, toxic int", labels),
        "benchmark": make_dataframe(spark, "item_id long, text string", items),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    # The insults are synthetic test data.
    toxic_rows = [
        (n, f"{make_text(n)} You idiot, you stupid idiot.") for n in range(200, 230)
    ]
    clean_rows = [(n, make_text(n, 100)) for n in range(100)]
    duplicates = [(300, clean_rows[0][1]), (301, clean_rows[1][1].replace(" ", "\n"))]
    near_duplicates = [
        (400, apply_random_edits(clean_rows[0][1], 0, 2)),
        (401, clean_rows[2][1].upper()),
    ]
    leaks = [(500, f"{make_text(500)} {apply_random_edits(BENCHMARK_ITEM, 0, 3)}")]
    rows = (
        toxic_rows + clean_rows + duplicates + near_duplicates + leaks + EDGE_CASE_ROWS
    )
    labels = [(n, 1) for n in range(200, 220)] + [(n, 0) for n in range(60)]
    source_dir = write_tables(spark, tmp_path, rows, labels, [(1, BENCHMARK_ITEM)])

    edge_case_duplicates = [
        (9001, None),
        (9002, ""),
        (None, None),
        (9005, make_text("repeated")),
    ]
    docs_df = read_table(spark, source_dir, "documents")
    expected_dtypes = docs_df.dtypes
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_rows in zip(
        filters, [toxic_rows, duplicates + edge_case_duplicates, near_duplicates, leaks]
    ):
        docs_df = write_scratch_table(stage(spark, docs_df, source_dir))
        for row in dropped_rows:
            rows.remove(row)
        assert docs_df.dtypes == expected_dtypes
        assert_same_rows(collect_rows(docs_df, "doc_id", "text"), rows)
    packed_df = pack(spark, docs_df, source_dir).filter("start = 0")
    assert_same_rows(collect_rows(packed_df, "doc_id"), [row[:1] for row in rows])


@pytest.mark.parametrize(
    "rows", [[], [(1, BENCHMARK_ITEM), (2, "kept"), (3, "kept"), (4, "Kept!")]]
)
def test_pipeline_end_to_end(spark, tmp_path, rows):
    source_dir = write_tables(spark, tmp_path, rows, [], [(1, BENCHMARK_ITEM)])
    assert collect_rows(corpus_pipeline.run(spark, source_dir), "doc_id") == [
        row[:1] for row in rows[1:2]
    ]
