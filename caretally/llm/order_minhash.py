"""Order MinHash (Marçais et al., 2019): locality-sensitive hashing for edit distance."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import floor

from caretally.llm.alignment import banded_distance
from caretally.llm.text import Words, ngrams, mix64, window_hashes

_EPSILON = 1e-9
_MAX_CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    A text is represented as a sequence of shingles (n-grams of ``shingle_words`` words). Two texts
    are similar if ``1 - edit_distance / max_length`` is at least ``similarity``. They are compared
    if any of their ``sketches`` match, where each sketch samples ``sampled`` shingles. With the
    defaults, the false negative rate is below 1e-3 at the threshold, and 1e-8 at a similarity
    of 0.9.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sketches: int = 32
    sampled: int = 4

    def __post_init__(self):
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.sketches, self.sampled) < 1
        ):
            raise ValueError("similarity must be in (0, 1], and the counts at least 1.")

    def shingles(self, texts: list[str]) -> list[np.ndarray]:
        """Return the hashes of each text's shingles, in order.

        A text shorter than ``shingle_words`` yields a single shingle of all its words. A text with
        no words yields a single shingle of its non-whitespace characters.
        """
        words = Words(texts).hashes()
        sequences = list(ngrams(words, self.shingle_words).each())
        for i in np.flatnonzero(words.sizes() < self.shingle_words):
            hashes = words.values[words.offsets[i] : words.offsets[i + 1]]
            if not len(hashes):
                non_whitespace = "".join(texts[i].split()).encode()
                hashes = np.array([xxhash.xxh3_64_intdigest(non_whitespace)], np.uint64)
            sequences[i] = window_hashes(hashes, len(hashes))
        return sequences

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """For each permutation, hash the lowest-ranked labelled shingles in text order."""
        permutations, multipliers = _odd_constants(self.sketches, self.sampled)
        if len(shingles) <= self.sampled:
            samples = np.tile(shingles, (self.sketches, 1))
        else:
            labelled = label_occurrences(shingles)
            batch_size = max(_MAX_CELLS_PER_BATCH // len(shingles), 1)
            indices = np.empty((self.sketches, self.sampled), np.int64)
            for start in range(0, self.sketches, batch_size):
                ranks = permutations[start : start + batch_size, None] * labelled
                min_indices = ranks.argpartition(self.sampled)[:, : self.sampled]
                indices[start : start + batch_size] = min_indices
            indices.sort()
            samples = shingles[indices]
        return mix64(samples @ multipliers[: samples.shape[1]] + permutations)

    def similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sequences are similar, using exact edit distance."""
        max_length = max(len(left), len(right))
        max_edits = int((1 - self.similarity) * max_length + _EPSILON)
        # Check overlap first: it is cheaper and bounds how many shingles an alignment can match.
        overlap = np.intersect1d(
            label_occurrences(left), label_occurrences(right), True
        )
        return (
            len(overlap) >= max_length - max_edits
            and banded_distance(left, right, max_edits) is not None
        )

    def least_overlap(self, length: Column) -> Column:
        """Return the minimum number of labelled shingles a text must share with a similar text."""
        return length - floor((1 - self.similarity) * length + _EPSILON)


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by mixing the occurrence index into each hash."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return shingles
    occurrence_index = np.empty(len(shingles), np.uint64)
    order = shingles.argsort(kind="stable")
    occurrence_index[order] = np.arange(
        len(sorted_shingles)
    ) - sorted_shingles.searchsorted(sorted_shingles)
    return np.where(occurrence_index > 0, mix64(shingles + occurrence_index), shingles)


@cache
def _odd_constants(sketches: int, sampled: int) -> tuple[np.ndarray, np.ndarray]:
    """Return odd hash multipliers, since multiplying by an odd number permutes 64-bit values."""
    constants = mix64(
        np.arange(1, sketches + sampled + 1, dtype=np.uint64)
    ) | np.uint64(1)
    return constants[:sketches], constants[sketches:]
