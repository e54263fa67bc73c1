"""Shared classifier utilities: logistic loss, an L-BFGS optimiser and probability calibration."""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import sigmoid
from quayside.llm.batches import Columns, from_list_array, map_batches, to_list_array

_BLOCK_NUMBERS = 2**13


def log_loss(margins: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed logistic loss and its gradient with respect to the margins."""
    return (
        float(np.sum(np.logaddexp(0, margins) - labels * margins)),
        sigmoid(margins) - labels,
    )


def sum_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch], np.ndarray], np.ndarray],
    parameters: np.ndarray,
) -> np.ndarray:
    """Apply `partition_fn` to each partition's batches and `parameters`, and sum the vectors.

    The vectors are summed in blocks on the executors, so the driver receives only one vector.
    """
    broadcast_params = df.sparkSession.sparkContext.broadcast(parameters)

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        vector = partition_fn(batches, broadcast_params.value)
        block_starts = np.arange(0, len(vector), _BLOCK_NUMBERS)
        yield {
            "first": block_starts,
            "part": to_list_array(np.append(block_starts, len(vector)), vector),
        }

    partials_df = map_batches(df, compute_blocks, "first long, part array<double>")
    sum_expr = vector_to_array(Summarizer.sum(array_to_vector("part"))).alias("total")
    try:
        totals = partials_df.groupBy("first").agg(sum_expr).toArrow().sort_by("first")
    finally:
        broadcast_params.destroy()
    return from_list_array(totals["total"].combine_chunks()).values


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_iter: int = 60,
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS. `objective` returns its value and gradient."""
    params = np.zeros(num_params)
    history = deque(maxlen=6)
    value, gradient = objective(params)
    tolerance = 1e-3 * np.linalg.norm(gradient)
    for _ in range(max_iter):
        if np.linalg.norm(gradient) <= tolerance:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= np.linalg.norm(gradient)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while (trial := objective(params + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if direction @ (trial[1] - gradient) <= 0:
            break
        history.append((direction, trial[1] - gradient))
        params, (value, gradient) = params + direction, trial
    return params


def _platt_targets(
    labels: np.ndarray | Column, num_positives: float, num_negatives: float
) -> np.ndarray | Column:
    """Return Platt's smoothed targets. Smaller classes are smoothed further from 0 and 1."""
    return labels * (num_positives + 1) / (num_positives + 2) + (1 - labels) / (
        num_negatives + 2
    )


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a sigmoid that maps raw scores to probabilities."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit on out-of-sample scores. With few examples, scores are treated as log-odds."""
        targets = _platt_targets(labels, labels.sum(), (1 - labels).sum())

        def loss_and_gradient(slope: float, intercept: float) -> list[float]:
            loss, errors = log_loss(slope * scores + intercept, targets)
            return [loss, errors @ scores, errors.sum()]

        return cls._minimising(loss_and_gradient)

    @classmethod
    def fit_table(cls, scored_df: DataFrame) -> "Calibration":
        """Like `fit`, for a materialized DataFrame of `score` and `label` that is not collected."""

        def sum_columns(*columns: Column) -> list[float]:
            return [
                total or 0.0 for total in scored_df.agg(*map(F.sum, columns)).first()
            ]

        score, label = F.col("score"), F.col("label")
        target = _platt_targets(label, *sum_columns(label, 1 - label))

        def loss_and_gradient(slope: float, intercept: float) -> list[float]:
            margin = slope * score + intercept
            loss = (
                F.greatest(margin, F.lit(0.0))
                + F.log1p(F.exp(-F.abs(margin)))
                - target * margin
            )
            error = 0.5 + 0.5 * F.tanh(0.5 * margin) - target
            return sum_columns(loss, error * score, error)

        return cls._minimising(loss_and_gradient)

    @classmethod
    def _minimising(
        cls, loss_and_gradient: Callable[[float, float], list[float]]
    ) -> "Calibration":
        """Fit the slope and intercept, given a function returning the loss and both derivatives."""

        def objective(delta: np.ndarray) -> tuple[float, np.ndarray]:
            loss, *derivatives = loss_and_gradient(1 + float(delta[0]), float(delta[1]))
            return loss + delta @ delta / 2, np.array(derivatives) + delta

        slope_delta, intercept = minimise(objective, 2)
        return cls(1 + float(slope_delta), float(intercept))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)
