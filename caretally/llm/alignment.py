"""Edit distance and local alignment of hash sequences in linear memory."""

from typing import NamedTuple

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1

_INITIAL_STRIDE = 64
_MAX_CELLS_PER_BATCH = 1 << 18


class LocalAlignment(NamedTuple):
    """A local alignment's score and its ``start:end`` span in the passage."""

    score: int
    start: int
    end: int


def banded_distance(
    source: np.ndarray, target: np.ndarray, max_edits: int
) -> int | None:
    """Return the edit distance of two sequences, or None if it exceeds ``max_edits``.

    After e edits an alignment is at most e diagonals from the main diagonal. The band widens one
    edit at a time, storing only the furthest-reaching point on each diagonal (Ukkonen, 1985).
    """
    length_diff = len(target) - len(source)
    if abs(length_diff) > max_edits:
        return None
    if not len(source) or not len(target):
        return abs(length_diff)
    center = max_edits + 1
    offsets = np.arange(-center, center + 1)
    ends = np.minimum(len(source), len(target) - offsets)
    furthest = np.full(len(offsets), -2)
    furthest[center] = -1
    for edits in range(max_edits + 1):
        # Prune diagonals that cannot reach the final diagonal within the remaining edits.
        low = center + max(-edits, length_diff - (max_edits - edits), -len(source))
        high = center + min(edits, length_diff + (max_edits - edits), len(target)) + 1
        band = np.maximum(furthest[low:high], furthest[low + 1 : high + 1]) + 1
        band = np.minimum(
            np.maximum(band, furthest[low - 1 : high - 1]), ends[low:high]
        )
        _extend_matches(source, target, band, offsets[low:high], ends[low:high])
        furthest[low:high] = band
        if furthest[center + length_diff] == len(source):
            return edits
    return None


def smith_waterman(
    query: np.ndarray, passage: np.ndarray, min_score: int = 1
) -> LocalAlignment | None:
    """Return the best local alignment (earliest on ties), or None if it is below ``min_score``."""
    score, query_end, end = _find_best_cell(query, passage)
    if score < max(min_score, 1):
        return None
    _, _, length = _find_best_cell(query[:query_end][::-1], passage[:end][::-1])
    return LocalAlignment(score, end - length, end)


def _extend_matches(
    source: np.ndarray,
    target: np.ndarray,
    furthest: np.ndarray,
    offsets: np.ndarray,
    ends: np.ndarray,
) -> None:
    """Advance ``furthest`` in place past the run of matching values on each diagonal."""
    next_equal = source.take(furthest, mode="clip") == target.take(
        furthest + offsets, mode="clip"
    )
    (active,) = next_equal.nonzero()
    stride = _INITIAL_STRIDE
    while len(active):
        stride = max(min(stride, _MAX_CELLS_PER_BATCH // len(active)), 1)
        source_idx = furthest[active, None] + np.arange(stride + 1)
        target_idx = source_idx + offsets[active, None]
        is_match = source.take(source_idx, mode="clip") == target.take(
            target_idx, mode="clip"
        )
        is_match[:, -1] = False
        steps = np.minimum(is_match.argmin(axis=1), ends[active] - furthest[active])
        furthest[active] += steps
        active = active[steps == stride]
        stride *= 4


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Fill the score matrix row by row; return the best score and its end in each sequence."""
    gap_scores = GAP_SCORE * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for query_end, token in enumerate(query, 1):
        diagonal = row[:-1] + np.where(passage == token, MATCH_SCORE, MISMATCH_SCORE)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP_SCORE), 0)
        # A cumulative maximum scores all horizontal gaps in one vectorized pass.
        row = np.maximum.accumulate(row - gap_scores) + gap_scores
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (int(row[end]), query_end, end)
    return best
