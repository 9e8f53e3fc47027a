"""Distributed aggregates for fitting a linear model on unlabelled texts without collecting them."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caretally.llm.linear import logistic_loss, sigmoid
from caretally.llm.tasks import Columns, map_partitions, slice_by_bytes

# Values are quantized to binary fixed point so that their sum does not depend on row order.
_QUANTIZATION_SCALE = 2.0**12
_SLICE_BYTES = 1024**2


class RiskApproximation(NamedTuple):
    """Second-order approximation around ``weights`` of the mean logistic loss on negative labels."""

    weights: np.ndarray
    loss: float
    slope: np.ndarray
    curvature: np.ndarray

    def at(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the approximate loss and gradient for weights near the expansion point."""
        step = weights - self.weights
        gradient_delta = self.curvature @ step
        return (
            self.loss + step @ (self.slope + gradient_delta / 2),
            self.slope + gradient_delta,
        )


class UnlabelledDataset(NamedTuple):
    """Materialized ``rows`` with a random key ``lot`` and binary ``traits`` read by ``features``."""

    rows: DataFrame
    size: int
    features: Callable[[pa.Array], np.ndarray]

    def risks(self, weights: np.ndarray) -> list[RiskApproximation]:
        """Split the data by ``lot`` into a fold per row of ``weights``; return each fold's risk."""
        num_folds, dim = weights.shape

        def compute_risk_sums(rows: np.ndarray, fold_keys: np.ndarray) -> np.ndarray:
            sums = []
            for fold in range(num_folds):
                fold_rows = rows[fold_keys % num_folds == fold].astype(float)
                scores = margins(fold_rows, weights[fold])
                probs = sigmoid(scores)[:, None]
                loss = _quantize(logistic_loss(-scores), _QUANTIZATION_SCALE**2).sum()
                gradient = _quantize(probs * fold_rows, _QUANTIZATION_SCALE**2).sum(
                    axis=0
                )
                scaled = _quantize(
                    np.sqrt(probs * (1 - probs)) * fold_rows, _QUANTIZATION_SCALE
                )
                sums += [len(fold_rows), loss, gradient, (scaled.T @ scaled).ravel()]
            return np.hstack(sums)

        totals = self._sum(compute_risk_sums).reshape(num_folds, -1)
        return [
            RiskApproximation(
                fold_weights,
                mean[0],
                mean[1 : dim + 1],
                mean[dim + 1 :].reshape(dim, dim),
            )
            for fold_weights, mean in zip(
                weights, totals[:, 1:] / np.maximum(totals[:, :1], 1)
            )
        ]

    def shares_reaching(
        self, weights: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return the fraction of rows scoring at or above each of the ascending ``thresholds``.

        Each row is scored with the weights of its fold.
        """

        def compute_histogram(rows: np.ndarray, fold_keys: np.ndarray) -> np.ndarray:
            scores = margins(rows, weights.T)[
                np.arange(len(rows)), fold_keys % len(weights)
            ]
            return np.bincount(
                np.searchsorted(thresholds, scores, "right"),
                minlength=len(thresholds) + 1,
            )

        return 1 - np.cumsum(self._sum(compute_histogram))[:-1] / self.size

    def _sum(
        self, compute_stats: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum ``compute_stats(features, fold_keys)`` in two stages, to collect few partial sums."""
        decode_features = self.features
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism

        def compute_batch_stats(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for chunk in slice_by_bytes(batch["traits"], _SLICE_BYTES):
                yield compute_stats(
                    decode_features(batch["traits"][chunk]),
                    batch["lot"][chunk].to_numpy(),
                )

        def decode_sums(batch: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
            return map(np.frombuffer, batch["total"].to_pylist())

        sums = _sum_per_partition(
            self.rows.coalesce(parallelism), compute_batch_stats
        ).repartition(math.isqrt(parallelism))
        return sum(decode_sums(_sum_per_partition(sums, decode_sums).toArrow()))


def margins(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return log odds, quantized so that identical rows get identical scores in any batch."""
    return _quantize(rows @ weights.astype(float), _QUANTIZATION_SCALE**2)


def _sum_per_partition(
    rows: DataFrame, compute_stats: Callable[[pa.RecordBatch], Iterator[np.ndarray]]
) -> DataFrame:
    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = sum(stats for batch in batches for stats in compute_stats(batch))
        if np.ndim(total):
            yield [[total.astype(float).tobytes()]]

    return map_partitions(rows, sum_batches, "total binary")


def _quantize(values: np.ndarray, scale: float) -> np.ndarray:
    return np.rint(values * scale) / scale
