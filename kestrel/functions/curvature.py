"""Loss, slope and curvature of logistic regressions on the rows of a Spark task.

Shipped with the task by value, so executors need NumPy and pyarrow but not
this package.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

HELD_NUMBERS = 8_000_000  # sums that a task adds up before it passes them on


@dataclass
class Problem:
    """One logistic regression in the course of its fit.

    It learns from all rows of ``dataset`` outside the fold ``held_out``, with
    features shifted by ``centre`` and divided by ``scale``.  ``labels`` are in
    class-index order.  ``weights`` has a row ``intercept, coefficients`` for each
    class; two classes share one, which speaks for the second.
    """

    dataset: str
    held_out: int
    penalty: float
    labels: list[float]
    n_rows: int
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def scaled(self, features: np.ndarray) -> np.ndarray:
        moves = self.scale > 0
        z = np.zeros((len(features), features.shape[1] + 1))
        z[:, 0] = 1
        z[:, 1:][:, moves] = (features[:, moves] - self.centre[moves]) / self.scale[moves]
        return z


def row_sums(z: np.ndarray, classes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Loss, gradient and second derivatives, summed over rows and laid end to end."""
    free, width = weights.shape
    margins = z @ weights.T
    if free == 1:
        margins = np.column_stack([np.zeros(len(z)), margins])
    top = margins.max(axis=1, keepdims=True)
    odds = np.exp(margins - top)
    total = odds.sum(axis=1, keepdims=True)
    own = np.arange(len(z)), classes
    loss = np.log(total).sum() + top.sum() - margins[own].sum()
    chances = odds / total
    surplus = chances.copy()
    surplus[own] -= 1
    chances, surplus = chances[:, -free:], surplus[:, -free:]
    second = np.empty((free, width, free, width))
    for k in range(free):
        for j in range(k + 1):
            spread = chances[:, k] * ((k == j) - chances[:, j])
            second[k, :, j] = second[j, :, k] = z.T @ (spread[:, None] * z)
    return np.concatenate([[loss], (surplus.T @ z).ravel(), second.ravel()])


def partial_sums(problems: Sequence[Problem], names: Sequence[str]) -> Callable:
    """Sums of every problem over a task's rows ``dataset, fold, features, label``."""

    def told(held: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(held), pa.int32()), pa.array(list(held.values()), pa.list_(pa.float64()))], list(names))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), dtype=object)
            folds, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 3))
            for dataset in set(names):
                places = np.flatnonzero(names == dataset)
                x = batch.column(2).take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).reshape(len(places), -1)
                for i, problem in enumerate(problems):
                    if problem.dataset == dataset and (learnt := folds[places] != problem.held_out).any():
                        order = np.argsort(problem.labels)
                        classes = order[np.searchsorted(problem.labels, labels[places][learnt], sorter=order)]
                        held[i] = held.get(i, 0) + row_sums(problem.scaled(x[learnt]), classes, problem.weights)
            if sum(s.size for s in held.values()) > HELD_NUMBERS:
                yield told(held)
                held = {}
        if held:
            yield told(held)

    return summed


def newton_step(sums: np.ndarray, problem: Problem) -> tuple[float, float, np.ndarray]:
    """Penalised loss at the problem's weights, the gain that a Newton step promises, and the step."""
    free, width = problem.weights.shape
    size = free * width
    sums = np.asarray(sums) / problem.n_rows
    slopes = problem.weights.copy()
    slopes[:, 0] = 0
    loss = sums[0] + problem.penalty / 2 * (slopes ** 2).sum()
    gradient = sums[1:1 + size] + problem.penalty * slopes.ravel()
    second = sums[1 + size:].reshape(size, size).copy()
    intercepts = np.arange(0, size, width)
    penalised = np.setdiff1d(np.arange(size), intercepts)
    second[penalised, penalised] += problem.penalty
    if free > 1:  # equal shifts of all intercepts change nothing; this holds their sum at 0
        second[np.ix_(intercepts, intercepts)] += 1
    step = -np.linalg.solve(second, gradient)
    return float(loss), float(-gradient @ step), step


def steps_of(problems: Sequence[Problem]) -> Callable:
    """Newton steps for rows of a problem's number and its sums over all tasks."""

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            steps = [newton_step(s, problems[i]) for i, s in zip(frame.problem, frame.sums)]
            yield pd.DataFrame({"problem": frame.problem, "loss": [s[0] for s in steps],
                                "gain": [s[1] for s in steps], "step": [s[2].tolist() for s in steps]})

    return solve


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["Problem"]))
