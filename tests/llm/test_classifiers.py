"""Tests for the language, toxicity and quality classifiers on held-out data."""

import random
from unittest import mock

import numpy as np
import pytest

from caretally.llm import toxicity
from caretally.llm.language_id import (
    design_codewords,
    identify_languages,
    train_language_model,
)
from caretally.llm.linear import SparseRows
from caretally.llm.quality import (
    TEXT_METRICS,
    score_quality,
    extract_raw_features,
    train_quality_model,
)
from caretally.llm.sampling import sample_per_class
from caretally.llm.toxicity import drop_toxic, score_toxicity, train_seeded_chain
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    make_text,
    words,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_dataframe,
    get_physical_plan,
    collect_rows,
)

LABELLED_TEXT_SCHEMA = "text string, lang string"
TOXICITY_LABEL_SCHEMA = "doc_id long, toxic int"
EDGE_CASE_IDS = [(doc_id,) for doc_id, _ in EDGE_CASE_ROWS]
NO_WORDS_FILTER = "doc_id BETWEEN 9001 AND 9004"


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (make_text(n, 40, language), language)
        for language in SYLLABLES
        for n in range(20)
    ]
    invalid_rows = [(None, "aa"), ("123", "zz"), (make_text(0), None)]
    return train_language_model(
        make_dataframe(spark, LABELLED_TEXT_SCHEMA, rows + invalid_rows)
    )


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (5, 8), (7, 12), (60, 15)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codewords = design_codewords(languages)
    assert (
        min((a != b).sum() for n, a in enumerate(codewords) for b in codewords[:n])
        >= distance
    )


def test_identifies_language_of_unseen_texts_without_shuffle(spark, language_model):
    expected = dict(enumerate([*SYLLABLES] * 20))
    test_df = documents(
        spark, [(n, make_text(f"unseen {n}", 8, lang)) for n, lang in expected.items()]
    )
    predictions_df = identify_languages(test_df, language_model)
    assert "Exchange" not in get_physical_plan(predictions_df)
    assert collect_by_key(predictions_df, "doc_id", "lang_pred") == expected
    assert (
        predictions_df.filter("ambiguous OR score NOT BETWEEN 0.5 AND 1").count() <= 3
    )


def test_decoding_corrects_bit_errors(language_model):
    margins = 5.0 * language_model.codewords
    margins[:, :4] *= -1
    assert language_model.decode(margins).argmax(axis=1).tolist() == list(
        range(len(SYLLABLES))
    )


def test_language_id_uses_full_text_and_flags_even_mixtures_as_ambiguous(
    spark, language_model
):
    mixed_rows = [
        (n, f"{make_text(1, 200 - n, 'bb')} {make_text(1, n, 'ee')}")
        for n in range(10, 200, 5)
    ]
    mixed_rows.append((0, f"{make_text(1, 50_000, 'cc')} {LONG_TEXT}"))
    predictions_df = identify_languages(documents(spark, mixed_rows), language_model)
    predictions = collect_by_key(
        predictions_df, "doc_id", "lang_pred", "runner_up", "ambiguous"
    )
    assert predictions.pop(0)[:2] == ("aa", "cc")
    assert predictions[10][::2] == ("bb", False) and predictions[190][::2] == (
        "ee",
        False,
    )
    assert {
        tuple(sorted(pair)) for *pair, ambiguous in predictions.values() if ambiguous
    } == {("bb", "ee")}


def test_language_id_handles_edge_cases(spark, language_model):
    predictions_df = identify_languages(
        documents(spark, EDGE_CASE_ROWS), language_model
    )
    assert_same_rows(collect_rows(predictions_df, "doc_id"), EDGE_CASE_IDS)
    assert set(collect_rows(predictions_df.filter(NO_WORDS_FILTER).drop("doc_id"))) == {
        ("und", 0.0, None, True)
    }
    assert set(collect_rows(predictions_df.filter("doc_id > 9004"), "lang_pred")) == {
        ("aa",)
    }
    assert identify_languages(documents(spark, []), language_model).count() == 0


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0)), ([("ka", "aa")], ("aa", 1))]
)
def test_language_model_handles_zero_or_one_language(spark, rows, answer):
    model = train_language_model(make_dataframe(spark, LABELLED_TEXT_SCHEMA, rows))
    predictions_df = identify_languages(documents(spark, [(1, "any")]), model)
    assert collect_rows(predictions_df, "lang_pred", "score") == [answer]


# Synthetic toxic terms. The last group matches no seed word and only occurs in inflected forms.
TOXIC_TERMS = [
    ["idiot", "moron"],
    ["scum", "trash"],
    [f"grumb{suffix}" for suffix in words(0, 500)],
]


def make_toxic_text(seed):
    tokens, rng = words(seed, 80), random.Random(seed)
    for term in rng.choices(TOXIC_TERMS[seed % 3], k=4):
        tokens.insert(rng.randrange(len(tokens)), term)
    return " ".join(tokens)


def make_toxicity_rows(ids):
    return [(n, make_toxic_text(n) if n % 4 == 0 else make_text(n, 80)) for n in ids]


@pytest.fixture(scope="module")
def chain(spark):
    labels = [(n, int(n % 4 == 0)) for n in range(300)]
    edge_case_labels = [(None, 1), (9001, 1), (9005, None), (9006, 0), (0, 0), (777, 1)]
    corpus_df = documents(spark, make_toxicity_rows(range(300)) + EDGE_CASE_ROWS)
    return train_seeded_chain(
        corpus_df,
        make_dataframe(spark, TOXICITY_LABEL_SCHEMA, labels + edge_case_labels),
    )


def test_detects_and_categorizes_unseen_toxic_texts(spark, chain):
    scored_df = score_toxicity(
        documents(spark, make_toxicity_rows(range(1000, 1200))), chain
    )
    for n, toxic, _, insult, degradation, threat in collect_rows(scored_df):
        assert toxic == (n % 4 == 0)
        assert (insult > 0.5, degradation > 0.5, threat) == (
            n % 12 == 0,
            n % 12 == 4,
            0,
        )


def test_classifier_chain_trains_on_out_of_fold_probabilities():
    # The first category's labels are random, so they can only be memorized from each row's unique term.
    num_rows = 60
    features = SparseRows(
        np.arange(num_rows), np.full(num_rows, 50.0), np.arange(num_rows + 1)
    )
    labels = np.random.default_rng(0).random(num_rows) < 0.5
    folds = np.arange(num_rows) % 3
    with mock.patch.object(toxicity, "_fit_link", wraps=toxicity._fit_link) as fit_spy:
        term_mask = np.ones((num_rows, 4), bool)
        first_model, _ = toxicity.fit_classifier_chain(
            features, np.c_[labels, labels], folds, term_mask
        )
    in_sample = first_model.probabilities(features, np.zeros((num_rows, 0)))
    out_of_fold = fit_spy.call_args.args[1]
    assert ((in_sample > 0.5) == labels).all() and (out_of_fold < 0.5).all()


def test_toxicity_scoring_handles_edge_cases(spark, chain):
    toxic_suffix_row = (1, LONG_TEXT + " idiot moron" * 150)
    corpus_df = documents(
        spark, [*EDGE_CASE_ROWS, toxic_suffix_row, (9006, make_toxic_text(0))]
    )
    scored_df = score_toxicity(corpus_df, chain)
    assert_same_rows(
        collect_rows(scored_df.filter("NOT toxic"), "doc_id"), EDGE_CASE_IDS
    )
    assert set(collect_rows(scored_df.filter(NO_WORDS_FILTER), "score")) == {(0,)}
    filtered_df = drop_toxic(corpus_df, chain)
    assert filtered_df.columns == corpus_df.columns
    assert_same_rows(
        collect_rows(filtered_df), collect_rows(documents(spark, EDGE_CASE_ROWS))
    )
    assert score_toxicity(documents(spark, []), chain).count() == 0


def test_toxicity_score_is_zero_without_labels(spark):
    corpus_df = documents(spark, make_toxicity_rows(range(4)))
    model = train_seeded_chain(
        corpus_df, make_dataframe(spark, TOXICITY_LABEL_SCHEMA, [])
    )
    assert set(collect_rows(score_toxicity(corpus_df, model), "toxic", "score")) == {
        (False, 0)
    }


def make_quality_rows(ids):
    """Generate text rows, corrupting three in every ten with a different method each."""
    corruptions = [
        " | ".join,
        lambda tokens: "!! ".join(tokens).upper(),
        lambda tokens: " ".join(tokens[:1] * 70),
    ]
    return [
        (
            n,
            (
                corruptions[n % 10](words(n, 80))
                if n % 10 < 3
                else make_text(n, 40 + n % 97)
            ),
        )
        for n in ids
    ]


@pytest.fixture(scope="module")
def quality_model(spark):
    trusted_ids = [(n,) for n in range(300) if n % 10 >= 3] + [
        (None,),
        (9001,),
        (9005,),
        (9005,),
    ]
    corpus_df = documents(spark, make_quality_rows(range(800)) + EDGE_CASE_ROWS)
    return train_quality_model(
        corpus_df, make_dataframe(spark, "doc_id long", trusted_ids)
    )


def test_detects_low_quality_texts_without_negative_labels(spark, quality_model):
    assert quality_model.prior == pytest.approx(0.7, abs=0.05)
    test_df = documents(spark, make_quality_rows(range(1000, 1300)))
    scored_rows = collect_rows(score_quality(test_df, quality_model))
    assert (
        np.mean([(score >= 0.3) == (n % 10 >= 3) for n, score in scored_rows]) >= 0.98
    )


def test_training_includes_low_quality_texts_that_sampling_would_miss(spark):
    ids_df = make_dataframe(
        spark, "doc_id long, kind int", [(n, 0) for n in range(1000)]
    )
    sampled_ids = collect_rows(
        sample_per_class(ids_df, "kind", "doc_id", 200), "doc_id"
    )
    texts = dict(make_quality_rows(range(1000))) | {
        n: make_text(n, 40 + n % 97) for (n,) in sampled_ids
    }
    high_quality_ids = {n for n in texts if n % 10 >= 3 or (n,) in sampled_ids}
    corpus_df = documents(spark, list(texts.items()))
    model = train_quality_model(
        corpus_df, make_dataframe(spark, "doc_id long", sampled_ids), max_rows=200
    )

    metrics = extract_raw_features(list(texts.values()))[:, -len(TEXT_METRICS) :]
    quartiles = np.quantile(metrics, (0.25, 0.75), axis=0, method="inverted_cdf")
    assert model.prior == pytest.approx(len(high_quality_ids) / len(texts), abs=0.05)
    assert model.usual[1] == pytest.approx(quartiles)
    scored_rows = collect_rows(score_quality(corpus_df, model))
    assert (
        np.mean([(score >= 0.3) == (n in high_quality_ids) for n, score in scored_rows])
        >= 0.98
    )


def test_quality_model_learns_vocabulary_of_trusted_texts(spark):
    def make_corpus(ids):
        token_lists = [random.Random(n).choices(words(n % 2, 40), k=60) for n in ids]
        return documents(spark, list(zip(ids, map(" ".join, token_lists))))

    trusted_df = make_dataframe(spark, "doc_id long", [(n,) for n in range(1, 200, 2)])
    model = train_quality_model(make_corpus(range(500)), trusted_df)
    scored_df = score_quality(make_corpus(range(1000, 1100)), model)
    assert all((score >= 0.5) == n % 2 for n, score in collect_rows(scored_df))


def test_quality_scoring_handles_edge_cases(spark, quality_model):
    scored_df = score_quality(documents(spark, EDGE_CASE_ROWS), quality_model)
    assert_same_rows(
        collect_rows(scored_df.filter("score BETWEEN 0 AND 1"), "doc_id"), EDGE_CASE_IDS
    )
    assert set(collect_rows(scored_df.filter(NO_WORDS_FILTER), "score")) == {(0,)}
    assert score_quality(documents(spark, []), quality_model).count() == 0


def test_quality_score_is_one_half_without_trusted_texts(spark):
    corpus_df = documents(spark, make_quality_rows(range(5)))
    model = train_quality_model(corpus_df, make_dataframe(spark, "doc_id long", []))
    assert set(collect_rows(score_quality(corpus_df, model), "score")) == {(0.5,)}
