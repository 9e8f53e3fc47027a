import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from caretally.llm import bloom
from caretally.llm.alignment import (
    GAP_SCORE,
    MATCH_SCORE,
    MISMATCH_SCORE,
    banded_distance,
    smith_waterman,
)
from caretally.llm.sampling import sample_per_class
from caretally.llm.tasks import slice_by_bytes, to_python_strings
from caretally.llm.text import Words, ngrams
from tests.support import edit_distance, collect_rows

SEQUENCES = st.lists(st.integers(0, 3), max_size=25)


def hash_words(*texts):
    return [sequence.tolist() for sequence in Words(list(texts)).hashes().each()]


@given(st.lists(st.text("abÉé1 ,\n", max_size=20), max_size=5))
def test_words_and_hashes_map_one_to_one(texts):
    expected = [re.findall(r"\w+", text.lower()) for text in texts]
    pairs = {
        pair
        for sequences in zip(expected, hash_words(*texts))
        for pair in zip(*sequences, strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_unspaced_scripts_are_tokenized_by_character():
    assert hash_words("abc日本語のx") == hash_words("abc 日 本 語 の x")


def test_ngrams_do_not_cross_document_boundaries():
    first, short, last = ngrams(Words(["a b c", "d", "b c"]).hashes(), 2).each()
    assert (len(first), len(short), first[1]) == (2, 0, last[0])


def test_slices_cover_all_rows_and_invalid_utf8_is_replaced():
    texts = pa.array(["x" * 500, None, "", "y" * 90, "z"])
    assert slice_by_bytes(texts, 200) == [
        slice(0, 1),
        slice(1, 2),
        slice(2, 4),
        slice(4, 5),
    ]
    # The input is intentionally invalid UTF-8.
    assert to_python_strings(pa.array([b"a\xffb", None])) == ["a�b", ""]


@given(SEQUENCES, SEQUENCES, st.integers(0, 30))
def test_banded_distance_matches_full_edit_distance(first, second, max_distance):
    distance = edit_distance(first, second)
    expected = distance if distance <= max_distance else None
    assert banded_distance(np.array(first), np.array(second), max_distance) == expected


def test_banded_distance_handles_long_matching_runs():
    sequence = np.arange(200_000)
    assert (
        banded_distance(sequence, np.delete(sequence, [64, 65, 130_000]), 40_000) == 3
    )


@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_reference_implementation(item, passage):
    def compute_reference_score(passage):
        scores = np.zeros((len(item) + 1, len(passage) + 1), int)
        for i, a in enumerate(item, 1):
            for j, b in enumerate(passage, 1):
                diagonal = scores[i - 1, j - 1] + (
                    MATCH_SCORE if a == b else MISMATCH_SCORE
                )
                scores[i, j] = max(
                    0,
                    diagonal,
                    scores[i - 1, j] + GAP_SCORE,
                    scores[i, j - 1] + GAP_SCORE,
                )
        return scores.max()

    empty_alignment = SimpleNamespace(score=0, start=0, end=0)
    result = smith_waterman(np.array(item), np.array(passage)) or empty_alignment
    assert (
        result.score
        == compute_reference_score(passage)
        == compute_reference_score(passage[result.start : result.end])
    )


def test_bloom_filter_has_no_false_negatives_even_when_undersized(spark, monkeypatch):
    keys_df = spark.range(20_000, numPartitions=2).select(
        xxhash64("id").alias("key"), "id"
    )

    def get_matching_ids():
        bloom_filter = bloom.BloomFilter(keys_df.filter("id < 1000").select("key"))
        return {
            row[0]
            for row in collect_rows(
                keys_df.filter(bloom_filter.admits(col("key"))), "id"
            )
        }

    matching_ids = get_matching_ids()
    assert matching_ids >= set(range(1000)) and len(matching_ids) < 1100
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 256)
    assert get_matching_ids() >= set(range(1000))


def test_sample_is_bounded_per_class_and_independent_of_partitioning(spark):
    def collect_sample(num_partitions):
        df = spark.range(3000, numPartitions=num_partitions).selectExpr(
            "if(id < 1000, 0, id) AS key",
            "CASE WHEN id > 2990 THEN 'few' WHEN id > 5 THEN 'many' END AS label",
        )
        return sorted(collect_rows(sample_per_class(df, "label", "key", 200)))

    sample = collect_sample(1)
    labels = [label for _, label in set(sample)]
    assert (labels.count("few"), labels.count("many"), len(sample)) == (9, 100, 109)
    assert collect_sample(5) == sample
