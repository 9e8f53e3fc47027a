"""Text quality classifier trained with positive-unlabelled (PU) learning.

Trusted texts are the positives, and the unlabelled texts are a mixture of good and bad. Given an
estimate of the class prior (Garg et al., 2021), the negative risk is the risk on the mixture minus
the contribution of the positives. That difference is constrained to be non-negative, because a
negative value indicates overfitting (Kiryo et al., 2017).

The model is linear in two groups of features: the deviation of a text's layout and repetition
metrics from their typical ranges, and its hashed term frequencies.
"""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, lit, posexplode, xxhash64

from caretally.cluster import write_scratch_table
from caretally.llm.corpus import id_and_text
from caretally.llm.linear import logistic_loss, minimize, sigmoid
from caretally.llm.sampling import sample_per_class, with_texts
from caretally.llm.tasks import Columns, to_list_array, map_slices, to_python_strings
from caretally.llm.text import (
    CharacterTable,
    RaggedArray,
    Words,
    to_code_points,
    ngrams,
)
from caretally.llm.unlabelled import RiskApproximation, UnlabelledDataset, margins
from caretally.operators.quantiles import order_statistics

TEXT_METRICS = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "line_breaks",
    "word_length",
    "short_words",
    "stutters",
    "repeated_phrases",
    "log_words",
)

_KINDS = _SMALL, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _BREAK, _BLANK = range(7)
_PROSE_PUNCTUATION = ".,;:?'\"()-–—‘’“”«»¿、。，"
_SHORT_WORD_LENGTH = 3
_PHRASE_WORDS = 3
_WORD_BUCKETS = 256
# Quantiles that bound a metric's typical range over the trusted texts and over all texts.
_TRUSTED_QUANTILES = (0.05, 0.95)
_OVERALL_QUANTILES = (0.25, 0.75)
_NUM_RAW_FEATURES = _WORD_BUCKETS + len(TEXT_METRICS)
_MIN_SPREAD = 0.02
_STEPS = 400
_LEARNING_RATE = 0.2
# Training has converged once a pass over the corpus changes the loss by about this much or less.
_CONVERGENCE_TOLERANCE = 1e-5
# Deviation weights are lightly regularized, since little evidence is needed to penalize deviation
# from the trusted texts. The other weights can have either sign and need much more evidence.
_DEVIATION_REGULARIZATION = 0.1
_OTHER_REGULARIZATION = 5.0
_CONFIDENCE = 0.9


def _kind(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _SMALL
    if character.isspace():
        return _BREAK if character == "\n" else _BLANK
    if category[0] == "N":
        return _DIGIT
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL


_kinds = CharacterTable(_kind, np.int8)


@dataclass(frozen=True)
class QualityModel:
    """Two typical ranges per metric (``usual``), the weights, and the estimated class prior."""

    usual: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, raw_features: np.ndarray) -> np.ndarray:
        """Return the probability that each row is high quality."""
        return sigmoid(_build_model_features(raw_features, self.usual) @ self.weights)


def train_quality_model(
    documents: DataFrame, trusted_ids: DataFrame, max_rows: int = 5000
) -> QualityModel:
    """Train with the documents in ``trusted_ids`` as positives and all documents as unlabelled.

    ``max_rows`` limits only the trusted sample. Texts are never truncated, and those without words
    are skipped. If either set has fewer than two texts, training is skipped and the model scores
    every text that contains a word 0.5.
    """
    ids = trusted_ids.select(col("doc_id").cast("long"), lit(True).alias("trusted"))
    trusted = with_texts(
        sample_per_class(ids, "trusted", "doc_id", max_rows), documents
    )
    positive = _unpack_features(
        _featurize_documents(trusted).toArrow().sort_by("doc_id")["traits"]
    )
    corpus = write_scratch_table(_featurize_documents(documents))
    corpus_size = corpus.count()
    if min(len(positive), corpus_size) < 2:
        typical_ranges = np.zeros((2, 2, len(TEXT_METRICS)))
        return QualityModel(
            typical_ranges,
            np.zeros(_build_model_features(positive, typical_ranges).shape[1]),
            0.5,
        )

    metrics = corpus.select(posexplode("measured").alias("trait", "value"))
    quantiles = dict(zip(("low", "high"), _OVERALL_QUANTILES))
    overall_ranges = (
        order_statistics(metrics, ["trait"], "value", quantiles, "texts")
        .toArrow()
        .sort_by("trait")
    )
    trusted_ranges = np.quantile(
        positive[:, _WORD_BUCKETS:], _TRUSTED_QUANTILES, axis=0
    )
    typical_ranges = np.array(
        [trusted_ranges, [overall_ranges[bound].to_numpy() for bound in quantiles]]
    )
    features = corpus.select("traits", xxhash64("doc_id", "traits").alias("lot"))
    unlabelled = UnlabelledDataset(
        features,
        corpus_size,
        lambda packed: _build_model_features(_unpack_features(packed), typical_ranges),
    )
    # Extra unlabelled texts don't reduce the trusted sample's error, so don't relax regularization.
    fitted = fit_positive_unlabelled(
        _build_model_features(positive, typical_ranges),
        unlabelled,
        min(corpus_size, max_rows),
    )
    return QualityModel(typical_ranges, *fitted)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id, score`` for every row, from 0 (low quality) to 1 (high), without a shuffle.

    The score depends only on the text. Null texts and texts without words score 0.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        raw_features = extract_raw_features(to_python_strings(batch["text"]))
        return batch["doc_id"], model.scores(raw_features).round(9) * (
            raw_features[:, -1] > 0
        )

    return map_slices(
        documents.select(*id_and_text()), score_batch, "doc_id long, score double"
    )


def extract_raw_features(texts: list[str]) -> np.ndarray:
    """Return the square roots of each full text's hashed term frequencies, then ``TEXT_METRICS``."""
    code_points = to_code_points(texts)
    kind_bins = code_points.owners() * len(_KINDS) + _kinds(code_points.values)
    kind_counts = np.bincount(kind_bins, minlength=len(texts) * len(_KINDS)).reshape(
        -1, len(_KINDS)
    )
    kind_ratios = kind_counts / np.maximum(code_points.sizes(), 1)[:, None]

    words = Words(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    text_indices = hashes.owners()
    word_counts = hashes.sizes()

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / np.maximum(
            word_counts, 1
        )

    ngram_hashes = ngrams(hashes, _PHRASE_WORDS)
    for text_ngrams in ngram_hashes.each():
        text_ngrams.sort()
    repeat_counts = np.bincount(
        ngram_hashes.owners(), _same_as_previous(ngram_hashes), len(texts)
    )
    buckets = text_indices * _WORD_BUCKETS + (hashes.values % _WORD_BUCKETS).view(
        np.int64
    )
    term_counts = np.bincount(buckets, minlength=len(texts) * _WORD_BUCKETS).reshape(
        len(texts), -1
    )
    return np.column_stack(
        [
            np.sqrt(term_counts / np.maximum(word_counts, 1)[:, None]),
            kind_ratios[:, [_CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _BREAK]],
            average_over_words(lengths),
            average_over_words(lengths <= _SHORT_WORD_LENGTH),
            average_over_words(_same_as_previous(hashes)),
            repeat_counts / np.maximum(word_counts, 1),
            np.log1p(word_counts),
        ]
    ).astype(np.float32)


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: UnlabelledDataset, sample_size: int
) -> tuple[np.ndarray, float]:
    """Estimate the class prior of the unlabelled rows, then minimize the non-negative PU risk.

    Return the weights and the prior. Regularization is scaled for ``sample_size`` rows.
    """
    prior = estimate_prior(positive, unlabelled, sample_size)

    def gradient(risk: RiskApproximation, weights: np.ndarray) -> np.ndarray:
        positive_margins, (unlabelled_loss, unlabelled_grad) = (
            positive @ weights,
            risk.at(weights),
        )
        negative_risk = (
            unlabelled_loss - prior * logistic_loss(-positive_margins).mean()
        )
        negative_grad = unlabelled_grad - prior * _logistic_gradient(
            positive, positive_margins, 0
        )
        if negative_risk < 0:
            return -negative_grad
        return prior * _logistic_gradient(positive, positive_margins, 1) + negative_grad

    return _fit([gradient], unlabelled, sample_size, positive.shape[1])[0], prior


def estimate_prior(
    positive: np.ndarray, unlabelled: UnlabelledDataset, sample_size: int
) -> float:
    """Estimate the fraction of positives among the unlabelled rows using best bin estimation.

    A classifier is trained to separate the two sets on each of two random folds and scores the
    other fold. Nearly all top-scoring rows are positive, so the ratio of the unlabelled to the
    positive fraction above a high threshold estimates the prior. The threshold is chosen to
    minimize the estimate's upper confidence bound.
    """

    def gradient(
        fold: np.ndarray, risk: RiskApproximation, weights: np.ndarray
    ) -> np.ndarray:
        return _logistic_gradient(fold, fold @ weights, 1) + risk.at(weights)[1]

    positive = np.random.default_rng(0).permutation(positive)
    folds = positive[::2], positive[1::2]
    gradients = [partial(gradient, fold) for fold in folds]
    out_of_fold_weights = _fit(
        gradients, unlabelled, sample_size // 2, positive.shape[1]
    )[::-1].copy()
    out_of_fold_weights[:, -1] = 0
    positive_margins = np.sort(np.hstack([*map(margins, folds, out_of_fold_weights)]))
    thresholds = np.unique(positive_margins)
    positive_above = 1 - np.searchsorted(positive_margins, thresholds) / len(positive)
    unlabelled_above = unlabelled.shares_reaching(out_of_fold_weights, thresholds)
    sizes = np.array([len(positive), unlabelled.size])
    error_bound = np.sqrt(np.log(4 / (1 - _CONFIDENCE)) / (2 * sizes)).sum()
    best = np.argmin((unlabelled_above + error_bound) / positive_above)
    return float(min(unlabelled_above[best] / positive_above[best], 1))


def _featurize_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, packed raw features (``traits``) and text metrics (``measured``).

    Texts without words are dropped.
    """

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        raw_features = extract_raw_features(to_python_strings(batch["text"]))
        offsets = np.arange(len(batch) + 1) * len(TEXT_METRICS)
        metrics = to_list_array(raw_features[:, _WORD_BUCKETS:].ravel(), offsets)
        return batch["doc_id"], [row.tobytes() for row in raw_features], metrics

    schema = "doc_id long, traits binary, measured array<float>"
    features = map_slices(documents.select(*id_and_text()), featurize_batch, schema)
    return features.filter(element_at("measured", -1) > 0)


def _unpack_features(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.float32).reshape(
        -1, _NUM_RAW_FEATURES
    )


def _fit(
    gradients: list[Callable[[RiskApproximation, np.ndarray], np.ndarray]],
    unlabelled: UnlabelledDataset,
    sample_size: int,
    width: int,
) -> np.ndarray:
    """Fit one model per gradient by Newton's method, each on its own fold of the unlabelled rows.

    Each pass aggregates an approximation of the risk around the current weights, so gradient
    descent needs only those aggregates. The step size is halved whenever a step reverses direction.
    """
    weights, previous_steps = np.zeros((2, len(gradients), width))
    step_sizes = np.ones((len(gradients), 1))
    while True:
        risks = unlabelled.risks(weights)
        target_weights = [
            _minimize_regularized_loss(
                partial(gradient, risk), sample_size, risk.weights
            )
            for gradient, risk in zip(gradients, risks)
        ]
        steps = np.array(target_weights) - weights
        hessian_products = np.array(
            [risk.curvature @ step for risk, step in zip(risks, steps)]
        )
        step_sizes[(hessian_products * previous_steps).sum(axis=1) < 0] /= 2
        weights = weights + step_sizes * steps
        previous_steps = steps
        if (
            not (step_sizes**2 * hessian_products * steps).sum(axis=1).max() / 2
            > _CONVERGENCE_TOLERANCE
        ):
            return weights


def _minimize_regularized_loss(
    gradient: Callable[[np.ndarray], np.ndarray],
    sample_size: int,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Minimize an L2-regularized mean loss, keeping the deviation weights non-negative.

    The constraint ensures that a deviation can never raise the score.
    """
    is_deviation = np.arange(len(initial_weights)) < 2 * len(TEXT_METRICS)
    regularization = (
        np.where(is_deviation, _DEVIATION_REGULARIZATION, _OTHER_REGULARIZATION)
        / sample_size
    )
    regularization[-1] = 0
    return minimize(
        lambda weights, _: gradient(weights) + regularization * weights,
        initial_weights.astype(np.float32),
        _STEPS,
        _LEARNING_RATE,
        np.where(is_deviation, 0, -np.inf),
    )


def _logistic_gradient(
    features: np.ndarray, margins: np.ndarray, label: int
) -> np.ndarray:
    """Return the gradient of the mean logistic loss, treating every row as having ``label``."""
    return (sigmoid(margins) - label) @ features / len(features)


def _build_model_features(
    raw_features: np.ndarray, typical_ranges: np.ndarray
) -> np.ndarray:
    """Stack negated log-scaled deviations from each range, term frequencies and an intercept."""
    term_frequencies, metrics = np.hsplit(raw_features, [_WORD_BUCKETS])
    deviations = [
        np.maximum(distance, 0) / np.maximum(high - low, _MIN_SPREAD)
        for low, high in typical_ranges
        for distance in (low - metrics, metrics - high)
    ]
    columns = [
        -np.log1p(np.hstack(deviations)),
        term_frequencies,
        np.ones(len(raw_features)),
    ]
    return np.column_stack(columns).astype(np.float32)


def _same_as_previous(sequences: RaggedArray) -> np.ndarray:
    is_repeat = sequences.values == np.roll(sequences.values, 1)
    is_repeat[sequences.offsets[:-1][sequences.sizes() > 0]] = False
    return is_repeat
