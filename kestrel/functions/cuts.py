"""Cut a stretch of one feature's values where the cuts tell most about the label, inside a Spark task.

Shipped with the task by value, so executors need NumPy and PyArrow but not
this package.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

_LOG2 = np.log(2.0)


def spread(counts: np.ndarray) -> np.ndarray:
    """``c log2 c`` of each count, 0 for none."""
    return counts * (np.log(np.maximum(counts, 1)) / _LOG2)


def described(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, labels and entropy times rows of sets; ``counts`` has a row for each label."""
    n = counts.sum(axis=0)
    return n, (counts > 0).sum(axis=0), spread(n) - spread(counts).sum(axis=0)


def best_cut(upto: np.ndarray, low: int, high: int) -> int | None:
    """How many values lie below the best cut of the values ``low`` to ``high - 1``, if one is worth it.

    ``upto[:, i]`` counts the rows of the first ``i`` values by label.
    """
    inside, start, end = upto[:, low + 1:high], upto[:, low:low + 1], upto[:, high:high + 1]
    whole = described(end - start)
    left = described(inside - start)[2] + described(end - inside)[2]
    cut = low + 1 + int(np.argmin(np.rint(left / whole[0] * 1e9)))
    one, two = described(upto[:, cut:cut + 1] - start), described(end - upto[:, cut:cut + 1])
    cost = (np.log2(whole[0] - 1) + np.log2(3.0 ** whole[1] - 2)
            - whole[1] * whole[2] / whole[0] + one[1] * one[2] / one[0] + two[1] * two[2] / two[0])
    return cut if whole[2] - one[2] - two[2] > cost else None


def cut_stretch(labels: list[str]) -> Callable:
    """A function that finds all worthwhile cuts of a stretch from its values ``x`` and their counts of each label."""

    def run(key: tuple[pa.Scalar, ...], values: pa.Table) -> pa.Table:
        order = np.argsort(values["x"].to_numpy())
        x = values["x"].to_numpy()[order]
        upto = np.zeros((len(labels), len(x) + 1), np.int64)
        for row, label in zip(upto, labels):
            np.cumsum(values[label].to_numpy()[order], out=row[1:])
        found, stretches = [], [(0, len(x))]
        while stretches:
            low, high = stretches.pop()
            cut = best_cut(upto, low, high) if high - low > 1 else None
            if cut is not None:
                found.append((x[cut - 1] + x[cut]) / 2)
                stretches += [(low, cut), (cut, high)]
        return pa.table({"dataset": pa.array([key[0].as_py()] * len(found), pa.string()),
                         "feature": pa.array([key[1].as_py()] * len(found), pa.int32()),
                         "threshold": pa.array(found, pa.float64())})

    return run


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["cut_stretch"]))
