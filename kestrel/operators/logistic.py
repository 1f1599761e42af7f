"""Logistic regressions for many datasets, folds and penalties, fitted side by side.

All fits move in step: one pass over the rows gives the sums that every model
needs for its next Newton step, so cross-validation takes about as many Spark jobs as
a single fit.  The loss is the mean log loss plus ``penalty / 2`` times the squared
coefficients of standardised features, as in Spark's ``LogisticRegression``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.curvature import Problem, partial_sums, steps_of
from kestrel.operators.labels import label_text
from kestrel.operators.scoring import CLASSES
from kestrel.operators.sums import vector_sum

# A fit ends with the step that promises to lower the mean loss by less than this.
LEAST_GAIN = 1e-9
MOST_PASSES = 100


def fold_problems(rows: DataFrame, penalties: Sequence[float], held_out: Sequence[int] | None = None) -> list[Problem]:
    """A problem for each dataset, penalty and fold (or those listed) that has rows outside the fold.

    What reaches the driver are moments and label counts of each dataset and fold.
    """
    moments = Summarizer.metrics("mean", "variance").summary(array_to_vector("features"))
    parts, labels = defaultdict(dict), defaultdict(lambda: defaultdict(dict))
    for r in rows.groupBy("dataset", "fold").agg(F.count(F.lit(1)).alias("n"), moments.alias("m")).select(
            "dataset", "fold", "n", vector_to_array("m.mean").alias("mean"), vector_to_array("m.variance").alias("variance")).collect():
        parts[r["dataset"]][r["fold"]] = r["n"], np.array(r["mean"]), np.array(r["variance"]) * (r["n"] - 1)
    for r in rows.groupBy("dataset", "fold", "label", label_text(F.col("label")).alias("text")).count().collect():
        labels[r["dataset"]][r["fold"]][r["text"], r["label"]] = r["count"]
    problems = []
    for dataset, folds in sorted(parts.items()):
        for left_out in sorted(folds if held_out is None else folds.keys() & set(held_out)):
            learnt = [folds[f] for f in folds if f != left_out]
            if not learnt:
                continue
            n = sum(p[0] for p in learnt)
            centre = sum(p[0] * p[1] for p in learnt) / n
            squares = sum(p[2] + p[0] * (p[1] - centre) ** 2 for p in learnt)
            constant = squares <= 1e-20 * n * centre ** 2  # no more than the rounding of the mean
            scale = np.where(constant, 0.0, np.sqrt(squares / max(1, n - 1)))
            counts = defaultdict(int)
            for fold in folds.keys() - {left_out}:
                for label, count in labels[dataset][fold].items():
                    counts[label] += count
            classes = [label for _, label in sorted(counts, key=lambda c: (-counts[c], c[0]))]
            free = len(classes) if len(classes) > 2 else 1
            problems += [Problem(dataset, left_out, penalty, classes, n, centre, scale, np.zeros((free, len(centre) + 1)))
                         for penalty in penalties]
    return problems


def fit_side_by_side(rows: DataFrame, problems: Sequence[Problem]) -> None:
    """Bring the weights of all problems to their optimum.

    A step that raises the loss is halved until it lowers it.
    """
    open_ = [(p, p.weights, np.inf) for p in problems if len(p.labels) > 1]
    for _ in range(MOST_PASSES):
        if not open_:
            return
        now = [p for p, _, _ in open_]
        sums = (rows.where(F.col("dataset").isin(sorted({p.dataset for p in now})))
                .select("dataset", "fold", "features", "label")
                .mapInArrow(partial_sums(now, ["problem", "sums"]), "problem int, sums array<double>")
                .groupBy("problem").agg(vector_sum("sums").alias("sums")))
        steps = {r["problem"]: r for r in sums.mapInPandas(
            steps_of(now), "problem int, loss double, gain double, step array<double>").collect()}
        later = []
        for i, (problem, before, least) in enumerate(open_):
            answer = steps[i]
            if answer["loss"] > least + 1e-12:
                problem.weights = (problem.weights + before) / 2
                later.append((problem, before, least))
                continue
            before = problem.weights
            problem.weights = before + np.reshape(answer["step"], before.shape)
            if answer["gain"] > LEAST_GAIN:
                later.append((problem, before, answer["loss"]))
        open_ = later
    raise RuntimeError(f"{len(open_)} logistic regressions did not settle in {MOST_PASSES} passes")


def classes_of(problem: Problem) -> list[tuple]:
    """``label, intercept, weights`` of a fitted problem, in terms of the original features."""
    slopes = np.divide(problem.weights[:, 1:], problem.scale, out=np.zeros_like(problem.weights[:, 1:]), where=problem.scale > 0)
    rows = [(float(b), w.tolist()) for b, w in zip(problem.weights[:, 0] - slopes @ problem.centre, slopes)]
    if len(problem.labels) <= 2:
        rows = [(0.0, [0.0] * len(problem.centre)), *rows]
    return [(label, *row) for label, row in zip(problem.labels, rows)]


def fold_models(rows: DataFrame, penalties: Sequence[float], held_out: Sequence[int] | None = None) -> DataFrame:
    """``dataset, fold, reg_param, classes``: models fitted on the rows outside each fold, or those listed.

    ``rows`` has ``dataset, fold, features, label`` and is read once for each Newton
    step, so it should be a written table.  Penalties must be above 0.  Labels that
    do not occur outside the fold are no classes; a single one is always predicted.
    Datasets with all rows in one fold have no model.  The coefficients of all models
    go to every task: a few kilobytes for each.
    """
    problems = fold_problems(rows, penalties, held_out)
    fit_side_by_side(rows, problems)
    return rows.sparkSession.createDataFrame(
        [(p.dataset, p.held_out, p.penalty, classes_of(p)) for p in problems],
        f"dataset string, fold int, reg_param double, classes {CLASSES}")
