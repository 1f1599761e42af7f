"""Supervised cuts against a recursive search on one machine."""

from collections import Counter
from math import log2

import numpy as np
from pyspark.sql import functions as F

from kestrel.operators import cut_points
from kestrel.operators.cut_points import binned, supervised_cuts
from kestrel.plans import selection


def entropy(counts):
    n = sum(counts.values())
    return -sum(c / n * log2(c / n) for c in counts.values() if c)


def plain_cuts(pairs):
    """Thresholds of one feature from sorted ``(value, label)`` pairs."""
    n, whole = len(pairs), Counter(y for _, y in pairs)
    options = []
    left, right = Counter(), Counter(whole)
    for i, (x, y) in enumerate(pairs[:-1]):
        left[y] += 1
        right[y] -= 1
        if pairs[i + 1][0] != x:
            m = ((i + 1) * entropy(left) + (n - i - 1) * entropy(right)) / n
            options.append((round(m, 9), i + 1, m))
    if not options:
        return []
    _, at, m = min(options)
    below, above = pairs[:at], pairs[at:]
    e, k = entropy(whole), len(whole)
    (e1, k1), (e2, k2) = ((entropy(c), len(c)) for c in (Counter(y for _, y in side) for side in (below, above)))
    if e - m <= (log2(n - 1) + log2(3**k - 2) - k * e + k1 * e1 + k2 * e2) / n:
        return []
    return plain_cuts(below) + [(pairs[at - 1][0] + pairs[at][0]) / 2] + plain_cuts(above)


def expected(rows):
    values = {}
    for r in rows:
        for j, x in enumerate(r["features"]):
            values.setdefault((r["dataset"], j), []).append((x, r["label"]))
    return {(ds, j, t) for (ds, j), pairs in values.items() for t in plain_cuts(sorted(pairs))}


def table(spark):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(500):
        x = float(np.round(rng.uniform(-3, 9), 2))
        label = float([2, 10, 2, 0.5][int((x + 3) // 3)]) if rng.random() < 0.95 else 10.0
        rows.append(("steps", [x, float(i % 5), 1.0, -x], label))
        rows.append(("two", [float(rng.integers(0, 3)), x], float(x > 4)))
    rows += [("one label", [float(i)], 3.0) for i in range(9)] + [("one row", [1.0], 0.0)]
    return spark.createDataFrame(rows, "dataset string, features array<double>, label double")


def test_cuts_equal_a_recursive_search(spark):
    rows = table(spark).cache()
    got = {tuple(r) for r in supervised_cuts(rows).select("dataset", "feature", "threshold").collect()}
    assert got == expected(rows.collect())
    assert len([t for ds, j, t in got if (ds, j) == ("steps", 0)]) == 3
    assert supervised_cuts(rows.limit(0)).count() == 0


def test_wide_features_are_cut_until_a_task_can_take_the_rest(spark, monkeypatch):
    rows = table(spark).cache()
    monkeypatch.setattr(cut_points, "TOGETHER", 600)
    got = {tuple(r) for r in supervised_cuts(rows).collect()}
    assert got == expected(rows.collect())


def test_short_features_are_counted_once_and_cut_without_rounds(spark, monkeypatch):
    monkeypatch.setattr(cut_points, "best_cuts", None)
    rows = table(spark).cache()
    assert {tuple(r) for r in supervised_cuts(rows).collect()} == expected(rows.collect())


def test_bins_count_the_thresholds_below(spark):
    rows = table(spark).cache()
    cuts = supervised_cuts(rows)
    of = {}
    for r in cuts.collect():
        of.setdefault((r["dataset"], r["feature"]), []).append(r["threshold"])
    want = sorted((r["dataset"], r["label"], len(r["features"]), str([
        (j, float(b)) for j, x in enumerate(r["features"]) if (b := sum(t < x for t in of.get((r["dataset"], j), [])))])) for r in rows.collect())
    got = sorted((r["dataset"], r["label"], r["n_features"], str(list(zip(r["indices"], r["vals"])))) for r in binned(rows, cuts).collect())
    assert got == want


def test_selection_from_continuous_features(spark, sf0001, monkeypatch):
    rows = selection.classification_rows(spark, sf0001).cache()
    cuts = {(r["dataset"], r["feature"], r["threshold"]) for r in selection.supervised_cut_points(spark, sf0001).collect()}
    assert cuts == expected(rows.collect())
    picked = {tuple(r) for r in selection.select_features_from_tsv(spark, sf0001).collect()}
    firsts = {(ds, feature) for ds, _, rank, feature, _ in picked if rank == 1}
    assert len(firsts) == len({ds for ds, *_ in picked}) == rows.select("dataset").distinct().count()
    doubled = rows.withColumn("features", F.transform("features", lambda x: x * 2))
    monkeypatch.setattr(selection, "classification_rows", lambda *_: doubled)
    assert {tuple(r) for r in selection.select_features_from_tsv(spark, sf0001).collect()} == picked
