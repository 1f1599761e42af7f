"""Laws of the sketch-based profiles, checked against exact brute force."""

import numpy as np
import pandas as pd

from kestrel.operators.distributions import split_thresholds
from kestrel.plans.ingest import selection_rows, training_rows
from kestrel.plans.profiles import feature_split_candidates
from kestrel.plans.selection import feature_cardinality


def test_cardinality_within_five_percent(spark, sf001):
    got = feature_cardinality(spark, sf001).toPandas().set_index(["dataset", "feature"])["n_distinct"]
    rows = selection_rows(spark, sf001).toPandas()
    exact = {}
    for ds, g in rows.groupby("dataset"):
        d = int(g.n_features.iloc[0])
        values = [set() for _ in range(d)]
        present = np.zeros(d, dtype=int)
        for idx, vals in zip(g.indices, g.vals):
            for j, v in zip(idx, vals):
                values[j].add(float(v))
                present[j] += v != 0
        for j in range(d):
            vs = {v for v in values[j] if v != 0}
            exact[(ds, j)] = len(vs) + (1 if present[j] < len(g) else 0)
    exact = pd.Series(exact)
    assert len(got) == len(exact)
    ratio = got.reindex(exact.index) / exact
    assert ((ratio - 1).abs() <= 0.05).all()


def test_split_candidates_laws(spark, sf001):
    cand = feature_split_candidates(spark, sf001).toPandas()
    rows = training_rows(spark, sf001).toPandas()
    checked = 0
    for ds, g in rows.groupby("dataset"):
        x = np.vstack(g.features.to_numpy())
        for j in range(x.shape[1]):
            t = cand[(cand.dataset == ds) & (cand.feature == j)].sort_values("bin").threshold.to_numpy()
            values = np.unique(x[:, j])
            if len(values) <= 32:
                assert np.allclose(t, (values[:-1] + values[1:]) / 2), (ds, j)
            else:
                assert 1 <= len(t) <= 31
                assert (t >= values.min()).all() and (t <= values.max()).all()
                assert (np.diff(t) > 0).all()
                frac = np.array([(x[:, j] <= v).mean() for v in t])
                target = np.arange(1, len(t) + 1) / (len(t) + 1)
                if len(t) == 31:  # no ties collapsed: the quantile law applies
                    assert np.abs(frac - target).max() <= 0.02, (ds, j)
            checked += 1
    assert checked > 100


def thresholds(x, bins=32):
    """One pass over the sorted values, as a tree learner makes it."""
    values, counts = np.unique(x, return_counts=True)
    upto, middle = np.cumsum(counts), (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return middle.tolist()
    out, target = [], len(x) / bins
    for below, at, threshold in zip(upto, upto[1:], middle):
        if abs(below - target) < abs(at - target):
            out.append(threshold)
            target += len(x) / bins
    return out


def test_exact_thresholds_with_ties_and_few_values(spark):
    rng = np.random.default_rng(4)
    n = 600
    ties = np.where(rng.random(n) < 0.5, 7.0, rng.normal(size=n))
    x = np.column_stack([rng.normal(size=n), ties, rng.integers(0, 33, n), rng.integers(0, 5, n), np.ones(n)])
    rows = spark.createDataFrame([("a", r) for r in x.tolist()], "dataset string, features array<double>")
    got = split_thresholds(rows).toPandas().sort_values("bin")
    for j in range(x.shape[1]):
        mine = got[got.feature == j]
        assert mine.threshold.tolist() == thresholds(x[:, j]), j
        assert mine.bin.tolist() == list(range(1, len(mine) + 1))
    assert split_thresholds(rows.limit(0)).count() == 0
