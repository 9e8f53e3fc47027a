"""Tests for exact and near-duplicate detection against brute-force reference implementations."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from caretally.llm import near_duplicates
from caretally.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    misra_gries,
)
from caretally.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from caretally.llm.order_minhash import OrderMinHash
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    make_text,
)
from tests.support import assert_same_rows, edit_distance, make_dataframe, collect_rows

DUPLICATE_ROWS = EDGE_CASE_ROWS + [
    *[(n, "a hot text" + " " * (n % 7)) for n in range(100, 160)],
    (104, "a hot text      "),
    (104, "ahottext"),
    (1, "ab c"),
    (2, "a\tb\r\nc"),
    (None, "a \x0bb\x0cc"),
    (3, "ab\xa0c"),
    (4, "AB C"),
]


def group_exact_duplicates(rows):
    """Group rows by digest, with the row to keep first in each group."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups[
            hashlib.sha256(re.sub("[ \t-\r]", "", row[1] or "").encode()).digest()
        ].append(row)
    return groups


@given(st.lists(st.lists(st.sampled_from([b"a", b"a", b"a", b"b", b"c", b"d", b"e"]))))
def test_misra_gries_stays_within_error_bound(batches):
    stream = [
        pa.record_batch({"digest": pa.array(batch, pa.binary())}) for batch in batches
    ]
    ((digests, counts),) = misra_gries(iter(stream), counters=2)
    summary = Counter(dict(zip(digests.to_pylist(), counts.to_pylist())))
    exact_counts = Counter(digest for batch in batches for digest in batch)
    assert len(summary) <= 2
    assert all(
        0 <= count - summary[digest] <= exact_counts.total() / 3
        for digest, count in exact_counts.items()
    )


def test_heavy_hitters_match_digests_above_frequency_threshold(spark):
    digest_expr = "binary(CASE WHEN id % 3 = 0 THEN 'a' WHEN id < 200 THEN 'b' ELSE string(id % 50) END)"
    df = spark.range(900, numPartitions=6)
    digests_df = df.selectExpr(
        "id AS row", "id AS doc_id", "1 AS length", f"{digest_expr} AS digest"
    )
    heavy_hitters = collect_rows(
        find_heavy_hitters(digests_df, 8), "digest", "group_size", "winner.doc_id"
    )
    assert sorted(heavy_hitters) == [(b"a", 300, 0), (b"b", 133, 1)]


@pytest.mark.parametrize("counters", [2, None])
def test_exact_duplicates_match_reference_grouping(spark, counters):
    corpus_df = documents(spark, DUPLICATE_ROWS, 4)
    groups = group_exact_duplicates(DUPLICATE_ROWS)
    expected = [
        (row[0], rows[0][0], len(rows), rank == 0, digest)
        for digest, rows in groups.items()
        for rank, row in enumerate(rows)
    ]
    assert_same_rows(collect_rows(find_exact_duplicates(corpus_df, counters)), expected)
    deduplicated_df = drop_exact_duplicates(corpus_df, counters)
    assert deduplicated_df.columns == corpus_df.columns
    canonical_rows = [rows[0] for rows in groups.values()]
    assert_same_rows(
        collect_rows(deduplicated_df), collect_rows(documents(spark, canonical_rows))
    )


@pytest.mark.parametrize(
    "operator",
    [
        find_exact_duplicates,
        drop_exact_duplicates,
        find_near_duplicates,
        drop_near_duplicates,
    ],
)
def test_empty_input_returns_no_rows(spark, operator):
    assert collect_rows(operator(documents(spark, []))) == []


def shingles(text):
    tokens = re.findall(r"\w+", text.lower())
    return [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]


@pytest.fixture(scope="module")
def families():
    """Return texts with many pairs near the similarity threshold, and their brute-force cluster IDs."""
    texts = [
        apply_random_edits(make_text("family", 100), n, 1 + n % 5) for n in range(60)
    ]
    texts += [
        f"{make_text(n, 30)} {make_text('common passage', 80)}" for n in range(40)
    ]
    texts += [apply_random_edits(text, 0, 2) for text in texts[-10:]]
    texts += [
        apply_random_edits(make_text(f"small {n // 4}", 80), n, 1 + n % 3)
        for n in range(60)
    ]
    for n in range(8):
        texts.append(apply_random_edits(texts[-1], f"chain {n}", 2))

    sequences, cluster_ids = [shingles(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        first, second = sequences[a], sequences[b]
        max_distance = max(len(first), len(second)) // 5
        if (
            cluster_ids[a] != cluster_ids[b]
            and len(set(first) - set(second)) <= max_distance
        ):
            if edit_distance(first, second) <= max_distance:
                min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
                cluster_ids = [
                    min_id if cluster_id == max_id else cluster_id
                    for cluster_id in cluster_ids
                ]
    return texts, cluster_ids


@pytest.mark.parametrize("first_links", ["to central texts", "none"])
def test_clusters_match_brute_force_alignment(spark, families, first_links, request):
    texts, cluster_ids = families
    if first_links == "none":
        # The second pass over the buckets must find every edge on its own, using the large-input plans.
        request.getfixturevalue("as_if_large")
        original_stars = near_duplicates._stars
        monkeypatch = request.getfixturevalue("monkeypatch")
        monkeypatch.setattr(
            near_duplicates, "_stars", lambda df: original_stars(df.filter("size = 2"))
        )
        monkeypatch.setattr(near_duplicates, "_TILE_NODES", 7)
    result_df = find_near_duplicates(documents(spark, list(enumerate(texts))))
    expected = [
        (n, min_id, cluster_ids.count(min_id), n == min_id)
        for n, min_id in enumerate(cluster_ids)
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_connected_components_runs_only_on_centres_of_overlapping_stars(
    spark, monkeypatch
):
    # Star graphs 10 and 20 share a leaf, centre 30 is a leaf of 20, star 0 is disjoint, node 40 is isolated.
    leaves = {
        0: range(1, 10),
        10: range(11, 20),
        20: [19, *range(21, 31)],
        30: range(31, 40),
    }
    edges = [
        (centre, leaf, 100 - centre) for centre in leaves for leaf in leaves[centre]
    ]
    components_spy = mock.Mock(wraps=near_duplicates.connected_components)
    monkeypatch.setattr(near_duplicates, "connected_components", components_spy)
    clusters_df = near_duplicates._assign_star_clusters(
        spark.range(41).toDF("node"),
        make_dataframe(spark, "left long, right long, centrality long", edges),
    )
    assert sorted(collect_rows(clusters_df, "node", "class")) == [
        *enumerate([0] * 10 + [10] * 30 + [40])
    ]
    assert {
        (a, b) for a, b in collect_rows(components_spy.call_args.args[0]) if a != b
    } == {(10, 20), (20, 30)}


def test_sketches_and_similarity_are_sensitive_to_order():
    minhash = OrderMinHash()
    parts = [make_text(n, 200) for n in range(6)]
    texts = [
        " ".join(parts),
        apply_random_edits(" ".join(parts), 0, 5),
        " ".join(reversed(parts)),
    ]
    original, edited, reordered = minhash.shingles(texts)
    assert np.mean(minhash.sketch(original) == minhash.sketch(edited)) > 0.6
    assert np.mean(minhash.sketch(original) == minhash.sketch(reordered)) < 0.1
    assert minhash.similar(original, edited) and not minhash.similar(
        original, reordered
    )


def test_similarity_uses_inclusive_threshold_and_counts_repeated_shingles():
    minhash = OrderMinHash()
    original, at_threshold, below_threshold = minhash.shingles(
        ["word " * (count + 4) for count in (100, 80, 79)]
    )
    assert minhash.similar(original, at_threshold) and not minhash.similar(
        original, below_threshold
    )


def test_near_duplicate_detection_handles_edge_cases(spark):
    duplicates = [
        (9008, apply_random_edits(LONG_TEXT, 0, 300)),
        (7, make_text("unnamed").upper()),
        (8, "語, É"),
    ]
    corpus_df = documents(spark, EDGE_CASE_ROWS + duplicates)
    min_id = -(2**63)
    clusters = [
        [9001, 9002, 9003, None],
        [9004],
        [7, None],
        [9005, 9005],
        [9006],
        [9006],
    ]
    expected = [
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in [*clusters, [min_id, 8], [9007, 9008]]
        for rank, doc_id in enumerate(ids)
    ]
    assert_same_rows(collect_rows(find_near_duplicates(corpus_df)), expected)

    canonical_rows = {
        row
        for row in EDGE_CASE_ROWS + duplicates
        if row[0] not in (None, 8, 9002, 9003, 9008)
    }
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert_same_rows(
        collect_rows(deduplicated_df),
        collect_rows(documents(spark, list(canonical_rows))),
    )
