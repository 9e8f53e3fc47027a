"""Tests that run the queries on the sample tables with production settings."""

import base64
import hashlib
import html
import re
import zlib
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from caretally.llm import queries
from tests.llm.test_tokens import ids_of
from tests.support import assert_same_rows, collect_by_key, collect_rows


@pytest.fixture(scope="module")
def column(sample_dir):
    """Return a function that reads a sample table column into a dict keyed by the first column."""

    def read_column(table_name, column_name):
        table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))

    return read_column


def run_reference_sql(query_name, sample_dir):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
        )
    return connection.execute(
        files("caretally.llm").joinpath(f"sql/{query_name}.sql").read_text()
    )


def expected_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_exact_duplicates_match_reference_sql(spark, sample_dir):
    expected = run_reference_sql("exact_duplicates", sample_dir).fetchall()
    assert_same_rows(
        collect_rows(queries.exact_duplicates(spark, sample_dir)), expected
    )


def test_archived_page_digests_match_source_html(spark, sample_dir, column):
    payloads = {
        page_id: source.encode() for page_id, source in column("pages", "html").items()
    }
    archived_df = queries.archived_pages(spark, sample_dir)
    records = collect_by_key(archived_df, "page_id", "payload_bytes", "payload_digest")
    assert records == {
        page_id: (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        for page_id, payload in payloads.items()
    }


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir, column):
    labels = column("documents", "lang")
    rows = collect_rows(
        queries.document_languages(spark, sample_dir), "doc_id", "held_out", "lang_pred"
    )
    assert {n: held_out for n, held_out, _ in rows} == {
        n: expected_fold(n, 3) == 1 for n in labels
    }
    assert (
        np.mean([labels[n] == language for n, held_out, language in rows if held_out])
        >= 0.98
    )


def test_quality_recall_per_class_on_held_out_documents(spark, sample_dir, column):
    labels = column("labels", "quality")
    rows = collect_rows(queries.quality_scores(spark, sample_dir))
    for n, held_out, score, is_high_quality in rows:
        assert (held_out, is_high_quality) == (expected_fold(n, 5) == 0, score >= 0.3)
    for label in (0, 1):
        predictions = [
            is_high_quality
            for n, held_out, _, is_high_quality in rows
            if held_out and labels.get(n) == label
        ]
        assert np.mean(np.equal(predictions, label)) >= 0.9


def test_toxicity_predictions_match_labels(spark, sample_dir, column):
    predictions = collect_by_key(
        queries.toxicity_scores(spark, sample_dir), "doc_id", "toxic"
    )
    assert predictions.keys() == column("documents", "text").keys()
    assert (
        np.mean(
            [predictions[n] == label for n, label in column("labels", "toxic").items()]
        )
        >= 0.97
    )


def test_token_counts_and_packed_piece_checksums(spark, sample_dir, column):
    token_ids = {n: ids_of(text) for n, text in column("documents", "text").items()}
    counts = collect_by_key(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert counts == {
        n: (len(tokens), len(tokens) > 512) for n, tokens in token_ids.items()
    }
    pieces = collect_rows(queries.packed_pieces(spark, sample_dir))
    assert sum(piece[2] for piece in pieces) == sum(map(len, token_ids.values())) + len(
        token_ids
    )
    for n, start, length, checksum, *_ in pieces:
        assert checksum == zlib.crc32(
            np.array([*token_ids[n], 1], "<u4")[start : start + length]
        )


def test_page_texts_match_article_content(spark, sample_dir, column):
    def extract_article_text(source):
        blocks = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", source, re.S)[1]
        )
        texts = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        return "\n\n".join(filter(None, texts))

    expected = {
        n: extract_article_text(source) for n, source in column("pages", "html").items()
    }
    extracted = collect_by_key(
        queries.page_texts(spark, sample_dir), "page_id", "text", "n_chars"
    )
    assert extracted == {n: (text, len(text)) for n, text in expected.items()}


def test_identical_texts_share_a_near_duplicate_cluster(spark, sample_dir, column):
    texts = column("documents", "text")
    cluster_ids = collect_by_key(
        queries.near_duplicates(spark, sample_dir), "doc_id", "class_id"
    )
    distinct_count = len(set(texts.values()))
    assert (
        len({(texts[n], cluster_ids[n]) for n in texts})
        == distinct_count
        > len(set(cluster_ids.values()))
    )


def test_contamination_flags_all_verbatim_matches_and_few_others(
    spark, sample_dir, column
):
    items = [" ".join(item.split()) for item in column("benchmark", "text").values()]
    texts = {
        n: " ".join(text.split()) for n, text in column("documents", "text").items()
    }
    verbatim_ids = {
        n for n, text in texts.items() if any(item in text for item in items)
    }
    contaminated_df = queries.benchmark_contamination(spark, sample_dir).filter(
        "contaminated"
    )
    flagged_ids = {n for (n,) in collect_rows(contaminated_df, "doc_id")}
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
