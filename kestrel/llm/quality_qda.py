"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics.  Every class is a
Gaussian whose covariance is shrunk towards the pooled one and its diagonal;
the score compares the Mahalanobis log densities, computed with Cholesky
factors that are found once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.sharing import received, share
from kestrel.llm.text import WHITE_SPACE, byte_class, flat_bytes, in_slices, places_between

STATISTICS = (
    "log_bytes", "word_length", "letters", "upper_case", "digits", "marks",
    "line_ends", "repeated_neighbours", "distinct_words", "marked_word_ends", "one_mark_words",
)
_SPACE = byte_class(WHITE_SPACE)
_UPPER = byte_class(bytes(range(65, 91)))
_LETTER = _UPPER | byte_class(bytes(range(97, 123))) | byte_class(bytes(range(128, 256)))
_DIGIT = byte_class(b"0123456789")
_SENTENCE = byte_class(b".,;:'\"()-")
_MARK = ~(_SPACE | _LETTER | _DIGIT | _SENTENCE)


def statistics(column: pa.Array) -> np.ndarray:
    """One row of :data:`STATISTICS` per text; a null or empty text gives a row too.

    Shares go through a square root and counts through a logarithm, which
    brings their distributions nearer to a Gaussian.
    """
    data, bounds = flat_bytes(column)
    size = np.diff(bounds)
    space, mark = _SPACE[data], _MARK[data]
    first, last = np.zeros((2, len(data)), dtype=bool)  # of a word
    first[1:], last[:-1] = space[:-1], space[1:]
    first[bounds[:-1][size > 0]] = last[bounds[1:][size > 0] - 1] = True
    last &= mark
    marked = places_between(last, bounds)
    lone = places_between(last & first, bounds)
    counts = np.zeros((len(size), 256), dtype=np.int64)
    words, repeated, distinct = np.zeros((3, len(size)))
    raw = data.tobytes()
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        counts[i] = np.bincount(data[a:b], minlength=256)
        found = raw[a:b].split()
        words[i], distinct[i] = len(found), len(set(found))
        repeated[i] = sum(map(eq, found, found[1:]))
    n = {k: counts @ v for k, v in (
        ("space", _SPACE), ("letter", _LETTER), ("upper", _UPPER), ("digit", _DIGIT), ("mark", _MARK))}
    share = lambda a, b: np.sqrt(a / np.maximum(b, 1))
    return np.column_stack([
        np.log1p(size), np.log1p((size - n["space"]) / np.maximum(words, 1)),
        share(n["letter"], size), share(n["upper"], n["letter"]), share(n["digit"], size),
        share(n["mark"], size), share(counts[:, 10], size), share(repeated, words),
        np.log1p(distinct) - np.log1p(words), share(marked, words), share(lone, words)])


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, stats``: the statistics of every whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = statistics(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(rows), pa.list_(pa.float64()))], ["key", "stats"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(measure, f"key {kind}, stats array<double>").withColumnRenamed("key", key)


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors and log weights, for labels 0 and 1."""

    means: np.ndarray
    inverse_factors: np.ndarray
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        density = np.column_stack([
            c - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1)
            for m, f, c in zip(self.means, self.inverse_factors, self.constants)])
        return 1 / (1 + np.exp(np.clip(density[:, 0] - density[:, 1], -500, 500)))


def class_moments(rows: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Count, sum and sum of products of ``stats`` by ``label``, added up by Spark."""
    d = len(STATISTICS)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            label = batch.column(0).to_numpy(zero_copy_only=False)
            x = np.asarray(batch.column(1).flatten()).reshape(-1, d)
            x = np.column_stack([np.ones(len(x)), x])
            for value in (0, 1):
                part = x[label == value]
                yield pa.RecordBatch.from_pydict({
                    "label": np.full((d + 1) ** 2, value, np.int32),
                    "place": np.arange((d + 1) ** 2, dtype=np.int32), "total": (part.T @ part).ravel()})

    sums = (rows.select(F.col("label").cast("int"), "stats")
            .mapInArrow(partial, "label int, place int, total double")
            .groupBy("label", "place").agg(F.sum("total").alias("total")).collect())
    out = {value: np.zeros((d + 1) ** 2) for value in (0, 1)}
    for r in sums:
        out[r["label"]][r["place"]] = r["total"]
    tables = {k: v.reshape(d + 1, d + 1) for k, v in out.items()}
    return {k: (t[0, 0], t[0, 1:], t[1:, 1:]) for k, t in tables.items()}


def fit_discriminant(rows: DataFrame, shrink: float = 0.1, ridge: float = 1e-4) -> Discriminant:
    """Fit both classes from all rows of ``label`` (0 or 1) and ``stats``.

    A class's covariance is ``(1 - s)`` times its own plus ``s`` times the
    pooled one, where ``s`` is ``shrink`` or more for small classes, and
    ``ridge`` is added to its diagonal.  A class without rows gets the pooled
    mean and covariance and the weight of one row; rows with another or no
    label are left out.
    """
    moments = class_moments(rows.where(F.col("label").isin(0, 1)))
    d = len(STATISTICS)
    n_all = max(1.0, sum(m[0] for m in moments.values()))
    mean_all = sum(m[1] for m in moments.values()) / n_all
    scatter = {k: s2 - np.outer(s1, s1) / max(n, 1) for k, (n, s1, s2) in moments.items()}
    pooled = sum(scatter.values()) / n_all + ridge * np.eye(d)
    means, factors, constants = [], [], []
    for k in (0, 1):
        n, s1, _ = moments[k]
        s = max(shrink, d / (n + d))
        own = scatter[k] / max(n, 1)
        factor = np.linalg.cholesky((1 - s) * own + s * pooled + ridge * np.eye(d))
        means.append(s1 / n if n else mean_all)
        factors.append(np.linalg.inv(factor))
        constants.append(np.log(max(n, 1) / n_all) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(constants))


def score_quality(stats: DataFrame, model: Discriminant, key: str = "doc_id") -> DataFrame:
    """``key, score`` for rows of :func:`text_statistics`, repeated rows alike."""
    shared = share(stats.sparkSession, model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = received(shared)
        for batch in batches:
            x = np.asarray(batch.column(1).flatten()).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(known.scores(x))], ["key", "score"])

    rows = stats.select(F.col(key).alias("key"), "stats")
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(score, f"key {kind}, score double").withColumnRenamed("key", key)
