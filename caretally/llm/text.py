"""Vectorized character lookup, word hashing and n-gram hashing for batches of texts."""

import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_CACHED_POWERS = 1 << 19
_UNKNOWN = -1

# Kana and Han characters. They are written without spaces, so each counts as a word.
_CJK_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF))


class RaggedArray(NamedTuple):
    """One sequence per text: the values of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the length of each sequence."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def each(self) -> Iterator[np.ndarray]:
        """Iterate over the sequences."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )


class CharacterTable:
    """Lazily populated lookup table that maps code points to integers."""

    def __init__(self, compute_value: Callable[[str], int], dtype: type):
        self._describe = compute_value
        self._known = np.full(sys.maxunicode + 1, _UNKNOWN, dtype)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        cached = self._known.take(code_points)
        if cached.min(initial=0) != _UNKNOWN:
            return cached
        for code_point in np.unique(code_points[cached == _UNKNOWN]).tolist():
            self._known[code_point] = self._describe(chr(code_point))
        return self._known.take(code_points)


def to_code_points(texts: list[str], ending: str = "") -> RaggedArray:
    """Return the code points of each text with ``ending`` appended."""
    code_points = np.frombuffer(
        ending.join([*texts, ""]).encode("utf-32-le"), np.uint32
    )
    return RaggedArray(
        code_points, sizes_to_offsets([len(text) + len(ending) for text in texts])
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _fold_character(character: str) -> int:
    is_word_char = unicodedata.category(character)[0] in "LMN"
    return ord(character.lower()[0]) if is_word_char else 0


_case_fold_table = CharacterTable(_fold_character, np.int32)


class Words:
    """The words in a batch of texts: case-insensitive runs of letters, marks and digits."""

    def __init__(self, texts: list[str]):
        code_points, text_offsets = to_code_points(texts, ending=" ")
        case_folded = _case_fold_table(code_points)
        self.starts, self.ends = _word_bounds(case_folded)
        self.offsets = np.searchsorted(self.starts, text_offsets)
        # Prefix sums of a polynomial rolling hash. Their differences give any substring's hash.
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.multiply(
            case_folded.view(np.uint32),
            _powers(_HASH_BASE, len(code_points)),
            out=self._sums[1:],
        )
        np.cumsum(self._sums, out=self._sums)

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word."""
        return RaggedArray(self.hash_stretches(self.starts, self.ends), self.offsets)

    def hash_stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash substrings of words, indexed the same way as ``self.starts`` and ``self.ends``."""
        inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), len(self._sums))
        return mix64((self._sums[ends] - self._sums[starts]) * inverse_powers[starts])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, width):
        combined *= np.uint64(_HASH_BASE)
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)


def ngrams(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every n-gram of ``width`` words within each text. Shorter texts have no n-grams."""
    hashes = window_hashes(words.values, width)
    text_indices = words.owners()
    in_same_text = text_indices[: len(hashes)] == text_indices[width - 1 :]
    return RaggedArray(
        hashes[in_same_text], sizes_to_offsets(np.maximum(words.sizes() - width + 1, 0))
    )


def _word_bounds(case_folded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_word_char = case_folded != 0
    if case_folded.max(initial=0) < _CJK_RANGES[0][0]:
        boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
        return boundaries[::2], boundaries[1::2]
    is_cjk = np.any(
        [(case_folded >= low) & (case_folded <= high) for low, high in _CJK_RANGES],
        axis=0,
    )
    is_joinable = is_word_char & ~is_cjk
    continues_word = is_joinable & np.roll(is_joinable, 1)
    return (
        np.flatnonzero(is_word_char & ~continues_word),
        np.flatnonzero(is_word_char & ~np.roll(continues_word, -1)) + 1,
    )


def _powers(base: int, count: int) -> np.ndarray:
    if count <= _CACHED_POWERS:
        return _precomputed_powers(base)[:count]
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


@cache
def _precomputed_powers(base: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), _CACHED_POWERS))
