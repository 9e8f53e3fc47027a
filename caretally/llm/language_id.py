"""Language identification with error-correcting output codes.

Each language is assigned a binary codeword, and each bit has a logistic classifier on character
n-grams. The predicted language has the nearest codeword under loss-weighted decoding (Escalera,
Pujol and Radeva, 2010), which weights each bit's loss by its reliability for that language.
Codewords differ in many bits, so a few classifier errors do not change the prediction.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, xxhash64

from caretally.llm.corpus import id_and_text
from caretally.llm.linear import SparseRows, logistic_loss, minimize, sigmoid
from caretally.llm.sampling import sample_per_class
from caretally.llm.tasks import Columns, map_slices, to_python_strings
from caretally.llm.text import CharacterTable, RaggedArray, to_code_points

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 15
_CHARS_PER_BATCH = 1 << 18
_MAX_LANGUAGES_FOR_EXHAUSTIVE_CODE = 5
_RANDOM_CODE_TRIALS = 50
_BATCH_SIZE = 32
_MIN_STEPS = 150
_EPOCHS = 2
_LEARNING_RATE = 0.1

_letters = CharacterTable(lambda c: ord(c.lower()[0]) if c.isalpha() else 0, np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``codewords`` and ``reliability`` have one row per language. All arrays have one column per bit.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert classifier margins to language probabilities; nearer codewords score higher."""
        distances = sum(
            logistic_loss(bit * margins)
            @ (self.reliability * (self.codewords == bit)).T
            for bit in (-1, 1)
        )
        # Two codewords differ in about half their bits, so twice the distance is on the scale of
        # one classifier's log odds.
        odds = np.exp(-2 * (distances - distances.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)


def train_language_model(documents: DataFrame, max_rows: int = 4000) -> LanguageModel:
    """Train on the ``text`` and non-null ``lang`` of at most ``max_rows`` distinct full texts.

    The row limit is split evenly across languages. Texts with no letters are ignored.
    """
    labelled = documents.select(col("lang").cast("string").alias("lang"), "text")
    sample = sample_per_class(labelled, "lang", "text", max_rows)

    def featurize(batch: pa.RecordBatch) -> Columns:
        return (
            batch["lang"],
            batch["lot"],
            *ngram_features(to_python_strings(batch["text"])).to_arrow(),
        )

    schema = f"lang string, lot long, {SparseRows.SCHEMA}"
    features = map_slices(
        sample.withColumn("lot", xxhash64("lang", "text")), featurize, schema
    )
    table = features.filter(size("columns") > 0).toArrow()
    order = pc.sort_indices(table["lot"]).to_numpy()
    languages, labels = np.unique(table["lang"].to_numpy(), return_inverse=True)
    return _fit(SparseRows.from_arrow(table), labels, order, languages.tolist())


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Return ``doc_id, lang_pred, score, runner_up, ambiguous`` for every row, without a shuffle.

    ``score`` is the top language's probability, from 0 to 1. A row is ``ambiguous`` if its score
    exceeds the runner-up's by less than ``min_score_gap``. Texts that are null or have no letters
    get ``und`` with score 0 and are ambiguous, as are all texts if the model has no languages.
    Ties go to the language that sorts first. Predictions depend only on the text, so identical
    texts get identical results.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], *_predict(
            to_python_strings(batch["text"]), broadcast_model.value, min_score_gap
        )

    schema = "doc_id long, lang_pred string, score double, runner_up string, ambiguous boolean"
    return map_slices(documents.select(*id_and_text()), predict_batch, schema)


def ngram_features(texts: list[str]) -> SparseRows:
    """Return the square roots of each text's hashed character n-gram relative frequencies.

    Case is ignored, and consecutive non-letters are collapsed into one space. Very long texts are
    counted in chunks.
    """
    starts = range(0, max(map(len, texts)) or 1, _CHARS_PER_BATCH)
    chunks = (
        [text[start : start + _CHARS_PER_BATCH] for text in texts] for start in starts
    )
    counts = reduce(SparseRows.plus, map(_count_ngrams, chunks))
    totals = np.repeat(counts.row_sums(counts.values), np.diff(counts.offsets))
    return counts._replace(values=np.sqrt(counts.values / totals))


def design_codewords(num_languages: int) -> np.ndarray:
    """Return one codeword of -1 and 1 per language, chosen for a large minimum Hamming distance.

    For a few languages, use an exhaustive code with one bit per binary split. Otherwise, use the
    best of several random balanced codes of ``ceil(10 * log2(num_languages))`` bits.
    """
    if num_languages <= _MAX_LANGUAGES_FOR_EXHAUSTIVE_CODE:
        splits = np.arange(1, max(2, (1 << num_languages) // 2))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2 - 1
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_code = np.tile(np.arange(num_languages)[:, None] % 2 * 2.0 - 1, num_bits)
    rng = np.random.default_rng(0)
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(_RANDOM_CODE_TRIALS))
    return min(
        codes,
        key=lambda code: (code @ code.T - 2 * num_bits * np.eye(num_languages)).max(),
    )


def _count_ngrams(texts: list[str]) -> SparseRows:
    code_points, offsets = to_code_points([f" {text} " for text in texts])
    letters = _letters(code_points).view(np.uint32)
    mask = (letters != 0) | np.roll(letters != 0, 1)
    mask[offsets[:-1]] = True
    letters = letters[mask]
    row_ids = RaggedArray(code_points, offsets).owners().astype(np.uint32)[mask]

    rows = []
    columns = []
    hashes = np.zeros(len(letters) + 1, np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + letters[shift:] + np.uint32(1)) * np.uint32(0x9E3779B1)
        valid = row_ids[: len(hashes)] == row_ids[shift:] if shift else letters != 0
        rows.append(row_ids[shift:][valid])
        columns.append(hashes[valid] >> np.uint32(32 - _HASH_BITS))
    return SparseRows.count(
        np.hstack(rows), np.hstack(columns), len(texts), 1 << _HASH_BITS
    )


def _fit(
    features: SparseRows, labels: np.ndarray, order: np.ndarray, languages: list[str]
) -> LanguageModel:
    """Train all per-bit classifiers together, on mini-batches of rows taken in ``order``."""
    codewords = design_codewords(len(languages))
    weights = np.zeros((1 << _HASH_BITS, codewords.shape[1]), np.float32)
    if not languages:
        return LanguageModel([], codewords, weights, codewords)
    targets = (codewords[labels] > 0).astype(np.float32)

    def to_dense(rows: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(rows), len(weights)), np.float32)
        for dense_row, start, end in zip(
            matrix, features.offsets[rows], features.offsets[1:][rows]
        ):
            dense_row[features.columns[start:end]] = features.values[start:end]
        return matrix

    def gradient(current_weights: np.ndarray, step: int) -> np.ndarray:
        rows = order.take(step * _BATCH_SIZE + np.arange(_BATCH_SIZE), mode="wrap")
        matrix = to_dense(rows)
        return matrix.T @ (sigmoid(matrix @ current_weights) - targets[rows])

    num_steps = max(_MIN_STEPS, _EPOCHS * len(order) // _BATCH_SIZE)
    weights = minimize(gradient, weights, num_steps, _LEARNING_RATE)

    correct = np.ones(codewords.shape)
    for rows in np.array_split(order, math.ceil(len(order) / _BATCH_SIZE)):
        np.add.at(
            correct, labels[rows], (to_dense(rows) @ weights > 0) == targets[rows]
        )
    return LanguageModel(
        languages, codewords, weights, correct / correct.sum(axis=1, keepdims=True)
    )


def _predict(texts: list[str], model: LanguageModel, min_score_gap: float) -> Columns:
    features = ngram_features(texts)
    scorable = (np.diff(features.offsets) > 0) & bool(model.languages)
    # Pad with two placeholder languages so that there is always a top two.
    languages = np.array([*model.languages, None, None], object)
    probs = np.zeros((len(texts), len(languages)))
    if scorable.any():
        probs[scorable, :-2] = model.decode(
            features.times(model.weights)[scorable].astype(float)
        )
    top_indices = np.argsort(-probs, axis=1, kind="stable")[:, :2]
    top_score, runner_up_score = (
        np.take_along_axis(probs, top_indices, axis=1).round(9).T
    )
    return (
        np.where(scorable, languages[top_indices[:, 0]], UNDETERMINED).tolist(),
        top_score,
        np.where(scorable, languages[top_indices[:, 1]], None).tolist(),
        ~scorable | (top_score - runner_up_score < min_score_gap),
    )
