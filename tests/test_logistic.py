"""Logistic regressions fitted side by side against Spark's own, one at a time."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import models as M
from kestrel.operators.logistic import fold_models
from kestrel.operators.scoring import classes_of


@pytest.fixture(scope="module")
def rows(spark):
    """Three labels, two unbalanced ones, a label that only one fold has, and one fold alone."""
    rng = np.random.default_rng(12)
    out = []
    for ds, labels in (("three", [2.0, 10.0, 0.5]), ("rare", [1.0, -1.0]), ("lone", [3.0, 4.0]), ("one fold", [0.0, 1.0])):
        for i in range(240):
            y = labels[i % 3 % len(labels)] if ds != "rare" else labels[i % 11 == 0]
            if ds == "lone" and i % 4 != 2:
                y = 3.0
            x = rng.normal(size=3) * [1, 20, 0] + [y / 3, 500 - 3 * y, 7]  # the last feature never changes
            out.append((ds, 1 if ds == "one fold" else i % 4, [float(v) for v in x], y))
    return spark.createDataFrame(out, "dataset string, fold int, features array<double>, label double").cache()


def test_models_equal_separate_fits(rows):
    fitted = {(r["dataset"], r["fold"], r["reg_param"]): r["classes"] for r in fold_models(rows, [0.01, 1.0]).collect()}
    assert set(fitted) == {(ds, f, p) for ds in ("three", "rare", "lone") for f in range(4) for p in (0.01, 1.0)}
    for ds, fold, penalty in (("three", 0, 0.01), ("three", 3, 1.0), ("rare", 1, 0.01), ("lone", 0, 1.0), ("lone", 2, 0.01)):
        part = rows.where((F.col("dataset") == ds) & (F.col("fold") != fold))
        want = classes_of(M.fit_per_dataset("logistic_regression", part, params={"regParam": penalty, "tol": 1e-10})[ds])
        got = fitted[ds, fold, penalty]
        assert [c["label"] for c in got] == [c[0] for c in want]
        assert np.allclose([c["weights"] for c in got], [c[2] for c in want], atol=1e-5)
        # Only differences between intercepts matter.
        level = lambda b: np.array(b) - np.mean(b)
        assert np.allclose(level([c["intercept"] for c in got]), level([c[1] for c in want]), atol=2e-3)
