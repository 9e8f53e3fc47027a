"""Tests for token counting and sequence packing, using the tokenizers library as the reference."""

import json
import os
import random
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caretally.llm.packing import (
    AttentionCost,
    assemble_sequences,
    pack_balanced,
    pack_documents,
)
from caretally.llm.token_counts import count_tokens
from caretally.llm.tokenizer import DEFAULT_FILE, ByteLevelBpe, load_tokenizer
from tests.llm.support import EDGE_CASE_ROWS, documents, make_text
from tests.support import assert_same_rows, collect_rows

FRAGMENTS = [
    *" \n\t'slaé1²!語😀\x00\x1c\x85\xa0 ́",
    "  ",
    "'re",
    "'ll",
    "<|endoftext|>",
]
ROWS = EDGE_CASE_ROWS + [
    (1, "It's <|endoftext|> over,  isn't it?\n\n" + "-" * 500),
    *[(n, make_text(n, 5 * n, "cc")) for n in range(2, 60)],
]


@cache
def definition():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE).read_text(encoding="utf-8")


@cache
def library():
    return Tokenizer.from_str(definition())


@cache
def ids_of(text):
    return library().encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text()).map("".join), min_size=1)
)
def test_pre_token_encoding_matches_reference_tokenizer(texts):
    encoded = load_tokenizer(definition()).encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == [ids_of(text) for text in texts]


def test_bpe_applies_merges_by_rank_not_token_id():
    reordered = json.loads(definition())
    reordered["model"]["merges"].reverse()
    text = make_text(1, 50, "ff")
    reordered = json.dumps(reordered)
    (ids,) = ByteLevelBpe(reordered).encode(pa.array([text]))
    assert (
        ids_of(text) != ids.tolist() == Tokenizer.from_str(reordered).encode(text).ids
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        count_tokens(
            documents(spark, []), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        )


@pytest.mark.parametrize("broadcast", [0, 100, 250_000])
def test_token_counts_match_reference_for_any_broadcast_size(
    spark, as_if_large, broadcast
):
    counts_df = count_tokens(documents(spark, ROWS), broadcast_pre_tokens=broadcast)
    expected = [
        (doc_id, len((text or "").encode()), len(ids_of(text))) for doc_id, text in ROWS
    ]
    assert_same_rows(collect_rows(counts_df), expected)


def test_counting_and_packing_handle_empty_input(spark):
    assert collect_rows(count_tokens(documents(spark, []))) == []
    assert collect_rows(pack_documents(documents(spark, []))) == []


@given(st.lists(st.integers(1, 16), max_size=40))
def test_balanced_packing_matches_naive_implementation(lengths):
    cost = AttentionCost(1, 0.5)
    sequences = [[0, n, 0] for n in range(-(-sum(lengths) // 16))]
    pending = [(-length, item, 0) for item, length in enumerate(lengths)]
    expected = []
    while pending:
        pending.sort()
        neg_length, item, item_offset = pending.pop(0)
        candidates = [seq for seq in sequences if seq[2] - neg_length <= 16]
        target = (
            min(candidates)
            if candidates
            else min(sequences, key=lambda seq: (seq[2], seq))
        )
        length = min(-neg_length, 16 - target[2])
        if length < -neg_length:
            pending.append((neg_length + length, item, item_offset + length))
        expected.append((target[1], target[2], item, item_offset, length))
        target[0], target[2] = target[0] + cost(length), target[2] + length
    assert pack_balanced(lengths, 16, cost) == expected


def test_balanced_packing_has_lower_cost_variance_than_sequential_packing():
    rng, cost = random.Random(0), AttentionCost()
    lengths = [min(int(rng.lognormvariate(5, 0.8)) + 1, 900) for _ in range(3000)]
    balanced, sequential, offset = Counter(), Counter(), 0
    for placement in pack_balanced(lengths, 2048, cost):
        balanced[placement.sequence] += cost(placement.length)
    for length in lengths:
        head_len = min(length, 2048 - offset % 2048)
        sequential.update(
            {
                offset // 2048: cost(head_len),
                offset // 2048 + 1: cost(length - head_len),
            }
        )
        offset += length
    full_sequence_costs = [sequential[sequence] for sequence in range(offset // 2048)]
    assert np.std(list(balanced.values())) < 0.6 * np.std(full_sequence_costs)


def test_packing_places_each_token_exactly_once_without_gaps(spark):
    pieces = pack_documents(
        documents(spark, ROWS), capacity=512, pool_bytes=200_000
    ).collect()
    tokens, sequences = [], defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert len(ids) == piece.length > 0
        tokens += [
            (piece.doc_id, piece.doc_tokens, *pair)
            for pair in enumerate(ids, piece.start)
        ]
        sequences[piece.sequence_id] += range(piece.offset, piece.offset + piece.length)

    encoded_docs = [(doc_id, [*ids_of(text), 1]) for doc_id, text in ROWS]
    assert_same_rows(
        tokens,
        [
            (doc_id, len(ids), *pair)
            for doc_id, ids in encoded_docs
            for pair in enumerate(ids)
        ],
    )
    assert all(
        sorted(offsets) == list(range(min(len(offsets), 512)))
        for offsets in sequences.values()
    )
    assert len(tokens) > 0.99 * 512 * len(sequences)


def test_packing_ignores_row_order_and_distributes_duplicates_across_pools(spark):
    def pack_rows(rows, num_partitions):
        return pack_documents(
            documents(spark, rows, num_partitions), capacity=128, pool_bytes=8000
        )

    distinct_rows = ROWS[len(EDGE_CASE_ROWS) :]
    assert_same_rows(
        collect_rows(pack_rows(distinct_rows, 1)),
        collect_rows(pack_rows(distinct_rows[::-1], 3)),
    )
    duplicates_df = pack_rows([(1, make_text(1, 20))] * 600, 2)
    pool_sizes = Counter(
        seq_id >> 32 for (seq_id,) in collect_rows(duplicates_df, "sequence_id")
    )
    assert max(pool_sizes.values()) < 0.2 * pool_sizes.total()


@pytest.mark.parametrize(("words", "padding"), [(6, []), (7, [9] * 7), (14, [])])
def test_pads_sequence_length_to_power_of_two(spark, words, padding):
    pieces_df = pack_documents(
        documents(spark, [(1, " a" * words), (2, None)]), capacity=16
    )
    (sequence,) = assemble_sequences(pieces_df, capacity=16, pad_id=9).collect()
    assert sequence.piece_lengths == [words + 1, 1]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *ids_of(" a" * words),
        1,
        1,
        *padding,
    ]
