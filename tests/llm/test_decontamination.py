import pytest

from caretally.llm.alignment import MATCH_SCORE, smith_waterman
from caretally.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
    find_leaks,
)
from caretally.llm.text import Words
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    make_text,
)
from tests.support import assert_same_rows, make_dataframe, collect_rows

STOCK_PHRASE = "Which of the following is true"
BENCHMARK_ITEMS = [
    (n, f"{STOCK_PHRASE}? {make_text(f'item {n}', 20 + 10 * n, 'dd')}")
    for n in range(5)
]
EDGE_CASE_ITEMS = [
    (None, None),
    (10, ""),
    (11, "ka ki"),
    (12, BENCHMARK_ITEMS[0][1].upper()),
    BENCHMARK_ITEMS[1],
]


def benchmark(spark, items):
    return make_dataframe(spark, "item_id long, text string", items)


def embed_passage(seed, passage):
    return f"{make_text(seed, 50)} {passage} {make_text(f'{seed} end', 30)}"


def test_seeded_search_matches_brute_force_alignment(spark, either_size):
    rows = [
        (n, embed_passage(n, apply_random_edits(BENCHMARK_ITEMS[n % 5][1], n, n // 5)))
        for n in range(60)
    ]
    rows += [(n, embed_passage(n, STOCK_PHRASE)) for n in range(100, 160)]
    # A frequently copied excerpt of a benchmark item must not be mistaken for boilerplate.
    rows += [
        (n, embed_passage(n, " ".join(BENCHMARK_ITEMS[4][1].split()[20:36])))
        for n in range(200, 260)
    ]

    expected = []
    for (doc_id, _), doc_hashes in zip(
        rows, Words([text for _, text in rows]).hashes().each()
    ):
        for item_id, item_hashes in enumerate(
            Words([text for _, text in BENCHMARK_ITEMS]).hashes().each()
        ):
            if alignment := smith_waterman(
                item_hashes,
                doc_hashes,
                ContaminationConfig().least_score(len(item_hashes)),
            ):
                expected.append(
                    (
                        doc_id,
                        item_id,
                        alignment.score / (MATCH_SCORE * len(item_hashes)),
                        *alignment[1:],
                    )
                )
    contaminated_ids = {row[0] for row in expected}
    assert contaminated_ids >= {
        *range(40),
        *range(200, 260),
    } and contaminated_ids.isdisjoint(range(100, 160))
    assert_same_rows(
        collect_rows(
            find_leaks(documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS))
        ),
        expected,
    )


def test_shared_passage_is_reported_for_every_matching_item(spark):
    passage = make_text("passage", 40, "bb")
    prefix = make_text("head", 25)
    suffix = make_text("tail", 24)
    items = [
        (n, f"{make_text(n, n % 7, 'cc')} {passage} {make_text(n, 10, 'dd')}")
        for n in range(40)
    ]
    items += [(n, f"{prefix} variant{n} {suffix}") for n in range(100, 133)]
    snippets = [
        passage,
        apply_random_edits(passage, 1, 4),
        items[7][1],
        f"{prefix} other {suffix}",
        "nothing",
    ]
    rows = [(n, embed_passage(n, snippet)) for n, snippet in enumerate(snippets)]

    expected = []
    for (doc_id, _), doc_hashes in zip(
        rows, Words([text for _, text in rows]).hashes().each()
    ):
        for (item_id, _), item_hashes in zip(
            items, Words([text for _, text in items]).hashes().each()
        ):
            if alignment := smith_waterman(
                item_hashes,
                doc_hashes,
                ContaminationConfig().least_score(len(item_hashes)),
            ):
                expected.append(
                    (
                        doc_id,
                        item_id,
                        alignment.score / (MATCH_SCORE * len(item_hashes)),
                        *alignment[1:],
                    )
                )
    assert len(expected) == 3 * 40 + 33
    corpus_df = documents(spark, rows)
    benchmark_df = benchmark(spark, items)
    assert_same_rows(collect_rows(find_leaks(corpus_df, benchmark_df)), expected)
    assert collect_rows(drop_contaminated(corpus_df, benchmark_df), "doc_id") == [(4,)]


def test_configured_prompt_is_not_reported_as_a_leak(spark):
    prompt = make_text("prompt", 40, "bb")
    items = [
        (n, f"{prompt} {make_text(f'question {n}', 10, 'dd')}") for n in range(100)
    ]
    corpus_df = documents(
        spark, [(1, embed_passage(1, prompt)), (2, embed_passage(2, items[7][1]))]
    )
    leaks_df = find_leaks(
        corpus_df, benchmark(spark, items), ContaminationConfig(prompts=(prompt,))
    )
    leaks = collect_rows(leaks_df, "doc_id", "item_id", "score")
    assert (2, 7, 1) in leaks and {row[0] for row in leaks} == {2} and len(leaks) < 10


def test_handles_edge_case_documents_and_benchmark_items(spark):
    null_id_text = make_text("unnamed item", 20, "dd")
    contaminated_rows = [
        (1, f"{LONG_TEXT} {BENCHMARK_ITEMS[2][1]}"),
        (
            9006,
            f"{BENCHMARK_ITEMS[1][1]} {BENCHMARK_ITEMS[0][1]} {BENCHMARK_ITEMS[0][1]}".lower(),
        ),
        *[(None, null_id_text)] * 2,
    ]
    corpus_df = documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    benchmark_df = benchmark(
        spark, [*BENCHMARK_ITEMS, *EDGE_CASE_ITEMS, (None, null_id_text)]
    )
    expected = [
        (doc_id, False, 0, 0, None, None, None) for doc_id, _ in EDGE_CASE_ROWS
    ] + [
        (1, True, 1, 1, 2, 120_000, 120_046),
        (9006, True, 1, 2, 0, 36, 62),
        *[(None, True, 1, 1, None, 0, 20)] * 2,
    ]
    assert_same_rows(
        collect_rows(find_contamination(corpus_df, benchmark_df)), expected
    )
    filtered_df = drop_contaminated(corpus_df, benchmark_df)
    assert filtered_df.columns == corpus_df.columns
    assert_same_rows(
        collect_rows(filtered_df), collect_rows(documents(spark, EDGE_CASE_ROWS))
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), (BENCHMARK_ITEMS, [])]
)
def test_no_contamination_when_corpus_or_benchmark_is_empty(spark, rows, items):
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert collect_rows(result_df, "contaminated") == [(False,)] * len(rows)
