"""Shared utilities for linear classifiers: sparse features, logistic functions and an optimizer."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from caretally.llm.tasks import Columns, to_list_array


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    SCHEMA = "columns array<int>, values array<float>"

    @classmethod
    def count(
        cls, rows: np.ndarray, columns: np.ndarray, height: int, width: int
    ) -> "SparseRows":
        """Build a sparse matrix of occurrence counts for each (row, column) pair."""
        dtype = np.uint32 if height * width < 1 << 32 else np.int64
        keys = rows.astype(dtype) * width + columns.astype(dtype)
        keys, counts = np.unique(keys, return_counts=True)
        offsets = np.searchsorted(keys, np.arange(height + 1, dtype=dtype) * width)
        return cls((keys % width).astype(np.int32), counts.astype(np.float32), offsets)

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "SparseRows":
        """Rebuild the matrix from the columns produced by :meth:`to_arrow`."""
        columns = table["columns"].combine_chunks()
        values = table["values"].combine_chunks()
        return cls(
            *[
                array.to_numpy()
                for array in (columns.values, values.values, columns.offsets)
            ]
        )

    def to_arrow(self) -> Columns:
        """Convert the matrix to the two Arrow columns in ``SCHEMA``."""
        values = self.values.astype(np.float32)
        return to_list_array(self.columns, self.offsets), to_list_array(
            values, self.offsets
        )

    def rows(self) -> np.ndarray:
        """Return the row index of each stored value."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row, given one scalar or vector per stored value."""
        non_empty = np.diff(self.offsets) > 0
        sums = np.zeros((len(non_empty), *terms.shape[1:]), terms.dtype)
        sums[non_empty] = np.add.reduceat(terms, self.offsets[:-1][non_empty])
        return sums

    def plus(self, other: "SparseRows") -> "SparseRows":
        """Return the element-wise sum with a matrix of the same shape."""
        all_keys = np.hstack(
            [matrix.rows() << 32 | matrix.columns for matrix in (self, other)]
        )
        keys, inverse = np.unique(all_keys, return_inverse=True)
        values = np.bincount(inverse, np.hstack([self.values, other.values])).astype(
            np.float32
        )
        offsets = np.searchsorted(keys, np.arange(len(self.offsets)) << 32)
        return SparseRows(keys.astype(np.int32), values, offsets)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense vector or matrix with one row per feature column."""
        return self.row_sums((weights.take(self.columns, axis=0).T * self.values).T)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def logistic_loss(margins: np.ndarray) -> np.ndarray:
    """Return the logistic loss of signed margins, where positive means a correct prediction."""
    return np.logaddexp(0, -margins)


def minimize(
    gradient: Callable[[np.ndarray, int], np.ndarray],
    init_weights: np.ndarray,
    num_steps: int,
    learning_rate: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam using ``gradient(weights, step)``, clipping the weights at ``lower_bound``.

    The learning rate decays linearly to zero. The optimizer is deterministic, so fits are exactly
    reproducible.
    """
    weights = init_weights.copy()
    mean = np.zeros_like(init_weights)
    mean_sq = np.zeros_like(init_weights)
    for step in range(num_steps):
        grad = gradient(weights, step)
        mean += 0.1 * (grad - mean)
        mean_sq += 0.01 * (grad * grad - mean_sq)
        bias_correction = (1 - 0.99 ** (step + 1)) ** 0.5 / (1 - 0.9 ** (step + 1))
        weights -= (
            learning_rate
            * (1 - step / num_steps)
            * bias_correction
            * mean
            / (np.sqrt(mean_sq) + 1e-10)
        )
        np.maximum(weights, lower_bound, out=weights)
    return weights
