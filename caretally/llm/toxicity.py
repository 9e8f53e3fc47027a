"""Multi-label toxicity classification with a linear classifier chain (Read et al., 2011).

Each classifier is a logistic regression on the text's terms and the probabilities from earlier
classifiers. Later classifiers are trained on out-of-fold probabilities, so their weights reflect
how well the earlier ones perform on unseen texts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    element_at,
    isnotnull,
    lit,
    log,
    lower,
    pmod,
    split,
    when,
    xxhash64,
)

from caretally.cluster import write_scratch_table
from caretally.llm.corpus import nest_documents, id_and_text
from caretally.llm.linear import SparseRows, minimize, sigmoid
from caretally.llm.sampling import sample_per_class, with_texts
from caretally.llm.tasks import Columns, map_slices, to_python_strings, make_text_udf
from caretally.llm.text import Words

# Seed words that assign toxicity categories to texts already labelled toxic by an annotator.
CATEGORY_SEEDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "degradation": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "worthless",
    ),
    "threat": ("beat", "burn", "destroy", "hurt", "kill", "murder", "shoot", "stab"),
}

MAX_ROWS = 8000

_STEM_LENGTHS = range(3, 8)
_FOLDS = 3
# Critical value of the likelihood ratio statistic at p = 0.001.
_CHI_SQUARE_THRESHOLD = 10.83
_MIN_RATE_RATIO = 4
# Length normalization treats shorter texts as having this many words.
_SHORT_TEXT_WORDS = 100
_LOOKUP_BITS = 20
_STEPS = 300
_LEARNING_RATE = 0.2
_PENALTY = 1.0


@dataclass(frozen=True)
class CategoryClassifier:
    """One category's model: a weight per term, a weight per earlier category, and a bias."""

    term_weights: np.ndarray
    chain_weights: np.ndarray
    bias: float

    def probabilities(self, features: SparseRows, earlier: np.ndarray) -> np.ndarray:
        """Predict a probability per row, given a probability column for each earlier classifier."""
        return sigmoid(
            features.times(self.term_weights) + earlier @ self.chain_weights + self.bias
        )


@dataclass(frozen=True)
class ToxicityChain:
    """Sorted hashes of the selected ``terms``, and one classifier per category in chain order."""

    categories: list[str]
    terms: np.ndarray
    links: list[CategoryClassifier]

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Return a text-by-category probability matrix. Texts without words score 0."""
        words = Words(texts)
        features = term_features(words, self.terms)
        scores = np.zeros((len(texts), len(self.links)))
        for i, classifier in enumerate(self.links):
            scores[:, i] = classifier.probabilities(features, scores[:, :i])
        return scores.round(9) * (np.diff(words.offsets) > 0)[:, None]


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_ROWS,
) -> DataFrame:
    """Return the full text and binary labels of at most ``max_rows`` labelled documents.

    Up to half are positive for the last category. Rows with a null id or no label for that
    category are dropped; other null labels count as 0. Conflicting document labels resolve to 1.
    """
    label_aggs = [
        F.max(col(name).cast("int").cast("boolean")).alias(name) for name in categories
    ]
    valid_labels = labels.filter(isnotnull("doc_id"))
    doc_labels = valid_labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        *label_aggs
    )
    return with_texts(
        sample_per_class(doc_labels, categories[-1], "doc_id", max_rows), documents
    )


def with_seeded_categories(
    sample: DataFrame,
    label_col: str = "toxic",
    seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS,
) -> DataFrame:
    """Add a label column per category, true for toxic texts that contain one of its seed words."""
    words = split(lower("text"), r"[^\p{L}\p{M}\p{N}]+")
    all_seeds = lit([word for seed_words in seeds.values() for word in seed_words])
    matched_seeds = when(
        col(label_col).cast("boolean"), array_intersect(words, all_seeds)
    )
    category_cols = {
        name: arrays_overlap("seeds", lit(list(seed_words)))
        for name, seed_words in seeds.items()
    }
    return (
        sample.withColumn("seeds", matched_seeds)
        .withColumns(category_cols)
        .drop("seeds")
    )


def train_toxicity_chain(
    sample: DataFrame, categories: Sequence[str], max_terms: int = 5000
) -> ToxicityChain:
    """Fit a classifier per category, in order, on the output of :func:`sample_labelled_documents`.

    The last category is the overall label. Spark selects at most ``max_terms`` words and stems
    that are predictive of it, and the classifiers are fitted on counts of those terms only. A
    category with no positive examples always gets probability 0.
    """
    labels = [coalesce(col(name).cast("boolean"), lit(False)) for name in categories]
    rows = sample.select(
        "text", array(*labels).alias("labels"), xxhash64("text").alias("lot")
    )
    rows = write_scratch_table(rows.dropDuplicates(["lot", "labels"]))
    rows = rows.withColumn("fold", pmod("lot", lit(_FOLDS)))
    terms, term_mask = _select_toxic_terms(rows, max_terms)

    def extract_features(batch: pa.RecordBatch) -> Columns:
        features = term_features(Words(to_python_strings(batch["text"])), terms)
        return batch["lot"], batch["fold"], batch["labels"], *features.to_arrow()

    schema = f"lot long, fold long, labels array<boolean>, {SparseRows.SCHEMA}"
    table = map_slices(rows, extract_features, schema).toArrow().sort_by("lot")
    targets = np.array(table["labels"].to_pylist(), bool).reshape(
        len(table), len(categories)
    )
    classifiers = fit_classifier_chain(
        SparseRows.from_arrow(table), targets, table["fold"].to_numpy(), term_mask
    )
    return ToxicityChain(list(categories), terms, classifiers)


def train_seeded_chain(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS
) -> ToxicityChain:
    """Train the chain (insult, degradation, threat, toxic) from binary ``toxic`` labels alone."""
    sample = with_seeded_categories(
        sample_labelled_documents(documents, labels, ["toxic"], max_rows)
    )
    return train_toxicity_chain(sample, [*CATEGORY_SEEDS, "toxic"])


def score_toxicity(
    documents: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id, toxic, score`` for every row, plus ``p_<category>`` for earlier classifiers.

    ``score`` is the last classifier's probability for the full text, and ``toxic`` is true if it is
    at least ``threshold``. Null texts and texts without words score 0. Requires no shuffle.
    """
    scored = documents.select(*id_and_text())
    scored = scored.select(
        "doc_id", _predict_probabilities(documents, chain, "text").alias("p")
    )
    *category_probs, score = [col("p")[f"p{i}"] for i in range(len(chain.links))]
    category_cols = [
        column.alias(f"p_{name}")
        for column, name in zip(category_probs, chain.categories)
    ]
    return scored.select(
        "doc_id",
        (score >= threshold).alias("toxic"),
        score.alias("score"),
        *category_cols,
    )


def drop_toxic(
    documents: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` classifies as toxic."""
    score = _predict_probabilities(documents, chain, "document.text")[
        f"p{len(chain.links) - 1}"
    ]
    return nest_documents(documents).filter(score < threshold).select("document.*")


def term_features(words: Words, terms: np.ndarray) -> SparseRows:
    """Return log-scaled term counts, length-normalized so a match weighs less in a long text."""
    text_indices, hashes = _extract_terms(words)
    shift = np.uint64(64 - _LOOKUP_BITS)
    prefix_bitmap = np.zeros(1 << _LOOKUP_BITS, bool)
    prefix_bitmap[terms >> shift] = True
    candidates = np.flatnonzero(prefix_bitmap.take((hashes >> shift).view(np.int64)))
    term_indices = np.searchsorted(terms, hashes[candidates]).clip(max=len(terms) - 1)
    is_match = terms[term_indices] == hashes[candidates]

    lengths = np.maximum(np.diff(words.offsets) / _SHORT_TEXT_WORDS, 1)
    counts = SparseRows.count(
        text_indices[candidates[is_match]],
        term_indices[is_match],
        len(lengths),
        len(terms) or 1,
    )
    return counts._replace(
        values=np.log1p(counts.values / np.sqrt(lengths)[counts.rows()])
    )


def fit_classifier_chain(
    features: SparseRows, targets: np.ndarray, folds: np.ndarray, usable: np.ndarray
) -> list[CategoryClassifier]:
    """Fit the chain. Column ``f`` of ``usable`` marks the terms selected with fold ``f`` held out.

    Its last column marks the terms selected on all rows, which the final classifiers use.
    """
    is_toxic = targets[:, -1]
    balanced_weights = (
        len(is_toxic)
        / 2
        / np.maximum(np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum()), 1)
    )
    oof_probs = np.zeros(targets.shape)
    classifiers = []
    for i, target in enumerate(targets.T):
        earlier_probs = oof_probs[:, :i]
        classifiers.append(
            _fit_link(features, earlier_probs, target, balanced_weights, usable[:, -1])
        )
        for fold in range(_FOLDS if i + 1 < targets.shape[1] else 0):
            held_out = folds == fold
            classifier = _fit_link(
                features,
                earlier_probs,
                target,
                balanced_weights * ~held_out,
                usable[:, fold],
            )
            oof_probs[held_out, i] = classifier.probabilities(features, earlier_probs)[
                held_out
            ]
    return classifiers


def _fit_link(
    features: SparseRows,
    earlier: np.ndarray,
    target: np.ndarray,
    row_weights: np.ndarray,
    usable: np.ndarray,
) -> CategoryClassifier:
    """Fit one classifier by minimizing the logistic loss with an L1 penalty.

    Weights are constrained to be non-negative, so benign words cannot cancel out toxic ones.
    """
    num_terms = len(usable)
    row_indices = features.rows()

    def build_classifier(weights: np.ndarray) -> CategoryClassifier:
        return CategoryClassifier(
            weights[:num_terms], weights[num_terms:-1], weights[-1]
        )

    def gradient(weights: np.ndarray, _: int) -> np.ndarray:
        errors = (
            build_classifier(weights).probabilities(features, earlier) - target
        ) * row_weights
        term_gradient = (
            np.bincount(
                features.columns, features.values * errors[row_indices], num_terms
            )
            * usable
        )
        return np.hstack(
            [term_gradient + _PENALTY, errors @ earlier + _PENALTY, errors.sum()]
        )

    lower_bounds = np.append(np.zeros(num_terms + earlier.shape[1]), -np.inf)
    if not (target * row_weights).any():
        return build_classifier(lower_bounds)
    return build_classifier(
        minimize(
            gradient, np.zeros(len(lower_bounds)), _STEPS, _LEARNING_RATE, lower_bounds
        )
    )


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and of its stems, which match inflections."""
    word_hashes = words.hashes()
    word_text_indices = word_hashes.owners()
    word_lengths = words.ends - words.starts
    text_indices = [word_text_indices]
    hashes = [~word_hashes.values]
    for stem_length in _STEM_LENGTHS:
        long_enough = np.flatnonzero(word_lengths >= stem_length)
        starts = words.starts[long_enough]
        text_indices.append(word_text_indices[long_enough])
        hashes.append(words.hash_stretches(starts, starts + stem_length))
    return np.hstack(text_indices), np.hstack(hashes)


def _select_toxic_terms(rows: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Select terms overrepresented in toxic texts, with each fold held out and on all rows."""

    def extract_distinct_terms(batch: pa.RecordBatch) -> Columns:
        text_indices, hashes = _extract_terms(Words(to_python_strings(batch["text"])))
        terms, term_indices = np.unique(hashes, return_inverse=True)
        doc_terms = SparseRows.count(
            text_indices, term_indices, len(batch), len(terms) or 1
        )
        return terms[doc_terms.columns].view(np.int64), batch["cell"].take(
            doc_terms.rows()
        )

    cell = col("fold") * 2 + element_at("labels", -1).cast("int")
    cells = rows.select("text", cell.cast("byte").alias("cell"))
    count_aggs = [
        count_if(col("cell") == n).alias(f"cell{n}") for n in range(2 * _FOLDS)
    ]
    doc_counts = cells.agg(*count_aggs).first()
    doc_freqs = (
        map_slices(cells, extract_distinct_terms, "term long, cell byte")
        .groupBy("term")
        .agg(*count_aggs)
    )

    def score_terms(held_out_fold: int) -> Column:
        folds = [fold for fold in range(_FOLDS) if fold != held_out_fold]
        cols_by_class = [
            [f"cell{2 * fold + label}" for fold in folds] for label in (1, 0)
        ]
        return _likelihood_ratio(
            *[sum(map(col, cols)) for cols in cols_by_class],
            *[sum(doc_counts[name] for name in cols) or 1 for cols in cols_by_class],
        )

    scored = doc_freqs.select(
        "term", array(*map(score_terms, range(_FOLDS + 1))).alias("evidence")
    )
    max_score = array_max("evidence")
    table = (
        scored.filter(max_score >= _CHI_SQUARE_THRESHOLD)
        .orderBy(max_score.desc(), "term")
        .limit(most)
        .toArrow()
    )
    terms = table["term"].to_numpy().view(np.uint64)
    term_mask = (
        np.array(table["evidence"].to_pylist()).reshape(len(terms), _FOLDS + 1)
        >= _CHI_SQUARE_THRESHOLD
    )
    return np.sort(terms), term_mask[np.argsort(terms)]


def _likelihood_ratio(
    toxic_count: Column, clean_count: Column, toxic_total: int, clean_total: int
) -> Column:
    """Return a term's likelihood ratio statistic, or 0 unless overrepresented in toxic texts."""
    pooled_rate = (toxic_count + clean_count) / (toxic_total + clean_total)
    contributions = [
        when(observed > 0, observed * log(observed / (pooled_rate * total))).otherwise(
            0
        )
        for observed, total in ((toxic_count, toxic_total), (clean_count, clean_total))
    ]
    is_overrepresented = (
        toxic_count * clean_total >= _MIN_RATE_RATIO * clean_count * toxic_total
    )
    return when(is_overrepresented, 2 * sum(contributions)).otherwise(0.0)


def _predict_probabilities(
    documents: DataFrame, chain: ToxicityChain, text_col: str
) -> Column:
    spark = documents.sparkSession
    broadcast_chain = spark.sparkContext.broadcast(chain)
    schema = ", ".join(f"p{i} double" for i in range(len(chain.links)))
    score_udf = make_text_udf(
        spark, lambda texts: broadcast_chain.value.probabilities(texts).T, schema
    )
    return score_udf(col(text_col).cast("string"))
