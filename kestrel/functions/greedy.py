"""Greedy feature selection of one dataset, inside a Spark task.

Shipped with the task by value, so executors need NumPy and pandas but not
this package.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Scores compare after rounding to this many decimals; ties go to the lower position.
SCORE_DECIMALS = 9


class Path:
    """The features that one criterion has chosen so far, and what they cost the others."""

    def __init__(self, method: str, k: int, rel: np.ndarray):
        self.method, self.k, self.rel = method, min(k, len(rel)), rel
        self.chosen: list[int] = []
        self.scores: list[float] = []
        self.sum_red, self.sum_diff, self.sum_capped = (np.zeros(len(rel)) for _ in range(3))
        self.max_diff = np.full(len(rel), -np.inf)

    @property
    def done(self) -> bool:
        return len(self.chosen) >= self.k

    def objective(self) -> np.ndarray:
        m = len(self.chosen)
        if m == 0 or self.method == "mim":
            return self.rel
        penalty = {"mifs": self.sum_red, "jmi": self.sum_diff / m, "mrmr": self.sum_red / m,
                   "icap": self.sum_capped, "if": self.max_diff}[self.method]
        return self.rel - penalty

    def ranked(self) -> tuple[np.ndarray, np.ndarray]:
        """Scores, and the same rounded with chosen features last."""
        score = self.objective()
        rounded = np.round(score, SCORE_DECIMALS)
        rounded[self.chosen] = -np.inf
        return score, rounded

    def pick(self) -> None:
        score, rounded = self.ranked()
        j = int(np.argmax(rounded))
        self.chosen.append(j)
        self.scores.append(float(score[j]))

    def absorb(self, red: np.ndarray, cond: np.ndarray) -> None:
        diff = red - cond
        self.sum_red += red
        self.sum_diff += diff
        self.sum_capped += np.maximum(0.0, diff)
        self.max_diff = np.maximum(self.max_diff, diff)

    def wanted(self, runners_up: int) -> list[int]:
        """The last pick, and the best others, whose pairs then often serve the next steps.

        There are as many others as steps to go, but at least ``runners_up`` and at most eight times that.
        """
        if self.done:
            return []
        to_go = self.k - len(self.chosen)
        ahead = min(max(to_go, runners_up), 8 * runners_up)
        others = np.argsort(-self.ranked()[1], kind="stable")[:ahead] if to_go > 1 else []
        return [self.chosen[-1], *(int(j) for j in others)]


def advance(asked: dict[str, dict[str, int]], computed: dict[str, list[int]], runners_up: int) -> Callable:
    """A function that takes a dataset's features and pairs as far as the pairs reach.

    It returns ``dataset, method, rank, feature, score`` for every pick, and
    rows without a method for the features whose pairs are wanted next.
    """

    def run(key: tuple, features: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        dataset = key[0]
        d, n, g_y = int(features["n_features"].iloc[0]), features["n"].iloc[0], features["g_y"].iloc[0]
        present = features[features["feature"].notna() & (features["feature"] < d)]

        def dense(table: pd.DataFrame, column: str, default: float) -> np.ndarray:
            out = np.full(d, default)
            out[table["feature"].to_numpy(dtype=int)] = table[column].to_numpy()
            return out

        g_x, g_xy = dense(present, "g_x", n * np.log2(n)), dense(present, "g_xy", g_y)
        rel = dense(present, "mi", 0.0)
        known = set(computed.get(dataset, []))
        by_pick = {int(s): part for s, part in pairs[pairs["feature"] < d].groupby("s")}
        out, wanted = [], set()
        for method, k in asked.get(dataset, {}).items():
            path = Path(method, k, rel)
            while not path.done:
                if path.chosen and method != "mim":
                    s = path.chosen[-1]
                    if s not in known:
                        break
                    part = by_pick.get(s, pairs.iloc[:0])
                    path.absorb(np.log2(n) + (dense(part, "g2", 0.0) - g_x) / n, (dense(part, "g3", 0.0) - g_xy + g_y) / n)
                path.pick()
            wanted.update(path.wanted(runners_up))
            out += [(dataset, method, rank, j, s) for rank, (j, s) in enumerate(zip(path.chosen, path.scores), start=1)]
        out += [(dataset, None, 0, s, 0.0) for s in sorted(wanted - known)]
        return pd.DataFrame(out, columns=["dataset", "method", "rank", "feature", "score"])

    return run


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["advance"]))
