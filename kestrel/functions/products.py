"""Column products of training rows, and ridge regression from them, inside Spark tasks.

Shipped with the task by value, so executors need NumPy and pyarrow but not
this package.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

HELD_NUMBERS = 8_000_000  # matrix entries that a task adds up before it passes them on


def partial_products(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Sum ``(1, features, label)`` products of all rows with the same keys.

    Batches hold the keys, then ``features`` and ``label``; results hold the
    keys and the flattened matrix.
    """
    held: dict[tuple, np.ndarray] = {}

    def told() -> pa.RecordBatch:
        columns = [*zip(*held), [m.ravel() for m in held.values()]]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.types)], schema.names)

    for batch in batches:
        *keys, features, label = batch.columns
        if not batch.num_rows:
            continue
        groups: dict[tuple, list[int]] = {}
        for i, key in enumerate(zip(*(k.to_pylist() for k in keys))):
            groups.setdefault(key, []).append(i)
        y = label.to_numpy(zero_copy_only=False)
        for key, places in groups.items():
            x = features.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).reshape(len(places), -1)
            rows = np.column_stack([np.ones(len(places)), x, y[places]])
            held[key] = held.get(key, 0) + rows.T @ rows
        if sum(m.size for m in held.values()) > HELD_NUMBERS:
            yield told()
            held = {}
    if held:
        yield told()


def square(products: Sequence[float]) -> np.ndarray:
    side = int(round(len(products) ** 0.5))
    return np.asarray(products, dtype=float).reshape(side, side)


def ridge(products: np.ndarray, penalty: float) -> np.ndarray:
    """Intercept and coefficients that minimise squared error plus the standardised penalty.

    The penalty on a coefficient is ``penalty / (2 sd_y) * sd_x^2``, half of
    the mean squared error being the loss.  Constant features get 0, and a
    constant label leaves only the intercept.
    """
    n = products[0, 0]
    mean = products[0, 1:] / n
    covariance = products[1:, 1:] / n - np.outer(mean, mean)
    spread = np.diag(covariance)
    moves = spread > 1e-12 * np.maximum(np.diag(products)[1:] / n, 1e-300)
    out = np.zeros(len(products) - 1)
    used = np.flatnonzero(moves[:-1])
    if moves[-1] and len(used):
        system = covariance[np.ix_(used, used)] + np.diag(penalty / np.sqrt(spread[-1]) * spread[used])
        out[1 + used] = np.linalg.solve(system, covariance[used, -1])
    out[0] = mean[-1] - out[1:] @ mean[:-1]
    return out


def ridge_of(penalty: float) -> Callable[[pd.Series], pd.Series]:
    """A column function from product matrices to ridge solutions."""

    def solve(products: pd.Series) -> pd.Series:
        return products.map(lambda p: ridge(square(p), penalty).tolist())

    return solve


def held_out_judge(penalties: Sequence[float], names: Sequence[str]) -> Callable:
    """Errors of every penalty for rows of keys and two product matrices, fitted and held out."""

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for *key, fitted, held_out in frame.itertuples(index=False):
                fitted, held_out = square(fitted), square(held_out)
                out += [(*key, penalty, round(fitted[0, 0]), round(held_out[0, 0]),
                         squared_error(held_out, ridge(fitted, penalty))) for penalty in penalties]
            yield pd.DataFrame(out, columns=list(names))

    return judge


def squared_error(products: np.ndarray, solution: np.ndarray) -> float:
    """Sum of squared errors of a solution on the rows behind the products."""
    residual = np.append(-solution, 1.0)
    return max(0.0, float(residual @ products @ residual))


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["ridge"]))
