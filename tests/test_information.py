"""Mutual-information criteria against hand-computed and brute-force values."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kestrel.functions.greedy import Path
from kestrel.functions.pairs import count_pairs
from kestrel.operators.information import (
    CRITERIA,
    information_selection,
    relevance_table,
    top_by_relevance,
)

# Twelve rows, label first, then six discrete features; every criterion picks
# a different set on it (values worked out by hand from the definitions).
FIXTURE = """0 2 1 0 2 2 0
0 1 0 1 1 0 0
0 1 0 2 2 2 2
0 2 1 1 0 0 0
0 2 1 2 1 1 1
0 2 1 1 1 2 2
1 1 1 0 1 0 1
1 0 1 1 1 1 0
1 0 1 2 1 1 1
1 2 1 1 1 1 2
1 0 1 0 2 1 0
1 0 2 1 2 0 0"""

EXPECTED = {
    "mim": ([0, 4, 1, 3], [0.469623, 0.365863, 0.256693, 0.091950]),
    "mifs": ([0, 2, 3, 4], [0.469623, 0.008322, -0.250295, -0.504077]),
    "jmi": ([0, 5, 4, 2], [0.469623, 0.363711, 0.379976, 0.221505]),
    "mrmr": ([0, 2, 4, 1], [0.469623, 0.008322, 0.056041, -0.089172]),
    "icap": ([0, 1, 4, 3], [0.469623, 0.229574, 0.107018, 0.091950]),
    "if": ([0, 5, 1, 4], [0.469623, 0.363711, 0.229574, 0.197044]),
}

SCHEMA = "dataset string, label double, indices array<int>, vals array<double>, n_features int"


def _sparse(dataset, matrix, labels, explicit_zeros=False):
    out = []
    d = matrix.shape[1]
    for y, x in zip(labels, matrix):
        idx = [j for j in range(d) if explicit_zeros or x[j] != 0]
        out.append((dataset, float(y), idx, [float(x[j]) for j in idx], d))
    return out


def _fixture():
    a = np.array([[float(v) for v in line.split()] for line in FIXTURE.splitlines()])
    return a[:, 1:], a[:, 0]


def test_six_criteria_on_fixture(spark):
    x, y = _fixture()
    df = spark.createDataFrame(_sparse("fx", x, y), SCHEMA)
    res = information_selection(df, list(CRITERIA), 4).toPandas()
    for method, (features, scores) in EXPECTED.items():
        got = res[res.method == method].sort_values("rank")
        assert got.feature.tolist() == features, method
        assert np.allclose(got.score.tolist(), scores, atol=1e-6), method


def _mi(a, b):
    n = len(a)
    total = 0.0
    for va, vb in itertools.product(set(a), set(b)):
        c = np.sum((a == va) & (b == vb))
        if c:
            total += c / n * np.log2(c * n / (np.sum(a == va) * np.sum(b == vb)))
    return total


def _cmi(a, b, y):
    return sum(np.mean(y == v) * _mi(a[y == v], b[y == v]) for v in set(y))


def _brute(x, y, method, k):
    d = x.shape[1]
    rel = np.array([_mi(x[:, j], y) for j in range(d)])
    chosen, scores = [], []
    for _ in range(k):
        best, best_j = None, None
        for j in range(d):
            if j in chosen:
                continue
            if not chosen or method == "mim":
                s = rel[j]
            else:
                red = np.array([_mi(x[:, j], x[:, c]) for c in chosen])
                cond = np.array([_cmi(x[:, j], x[:, c], y) for c in chosen])
                s = {
                    "mifs": rel[j] - red.sum(),
                    "jmi": rel[j] - (red - cond).mean(),
                    "mrmr": rel[j] - red.mean(),
                    "icap": rel[j] - np.maximum(0, red - cond).sum(),
                    "if": rel[j] - (red - cond).max(),
                }[method]
            if best is None or round(s, 9) > round(best, 9):
                best, best_j = s, j
        chosen.append(best_j)
        scores.append(best)
    return chosen, scores


def test_against_brute_force_with_odd_rows(spark):
    rng = np.random.default_rng(7)
    n, d = 80, 7
    y = rng.integers(0, 3, n).astype(float)
    x = rng.integers(0, 3, (n, d)).astype(float)
    x[:, 2] = np.where(rng.random(n) < 0.8, y, x[:, 2])   # informative
    x[:, 4] = 0.0                                          # never present
    x[:, 5] = x[:, 2]                                      # exact copy of an informative one
    rows = _sparse("rand", x, y)
    rows[3] = ("rand", rows[3][1], [], [], d)               # a row with no stored entries
    x[3] = 0.0
    df = spark.createDataFrame(rows, SCHEMA)
    res = information_selection(df, list(CRITERIA), 5).toPandas()
    for method in CRITERIA:
        want_f, want_s = _brute(x, y, method, 5)
        got = res[res.method == method].sort_values("rank")
        assert got.feature.tolist() == want_f, method
        assert np.allclose(got.score.tolist(), want_s, atol=1e-9), method


def test_explicit_zeros_equal_absent_entries(spark):
    x, y = _fixture()
    a = spark.createDataFrame(_sparse("fx", x, y), SCHEMA)
    b = spark.createDataFrame(_sparse("fx", x, y, explicit_zeros=True), SCHEMA)
    ra = information_selection(a, ["jmi"], 4).toPandas()
    rb = information_selection(b, ["jmi"], 4).toPandas()
    assert ra.feature.tolist() == rb.feature.tolist()
    assert np.allclose(ra.score, rb.score)


def test_relevance_laws(spark):
    x, y = _fixture()
    df = spark.createDataFrame(_sparse("fx", x, y), SCHEMA)
    rel = relevance_table(df).toPandas()
    assert (rel.mi >= -1e-12).all()
    assert (rel.mi <= np.minimum(rel.h_feature, rel.h_label) + 1e-12).all()
    for j in range(6):
        assert np.isclose(rel.set_index("feature").mi[j], _mi(x[:, j], y))


def test_top_by_relevance_ranks_missing_features(spark):
    x, y = _fixture()
    x = np.hstack([x, np.zeros((len(y), 2))])  # two positions that never appear
    df = spark.createDataFrame(_sparse("fx", x, y), SCHEMA)
    positions = spark.createDataFrame([("fx", 8, j) for j in range(8)],
                                      "dataset string, n_features int, feature int")
    top = top_by_relevance(relevance_table(df), positions, 8).orderBy("rank").toPandas()
    assert top.feature.tolist()[:4] == [0, 4, 1, 3]
    assert top.feature.tolist()[-2:] == [6, 7]        # zero scores, lower position first
    assert len(top) == 8


@pytest.mark.parametrize("k", [1, 6, 9])
def test_k_is_clamped_to_width(spark, k):
    x, y = _fixture()
    df = spark.createDataFrame(_sparse("fx", x, y), SCHEMA)
    res = information_selection(df, ["mrmr"], k).toPandas()
    assert len(res) == min(k, 6)
    assert sorted(res.feature) == sorted(set(res.feature))


def _entropy(*columns):
    counts = np.unique(np.column_stack(columns), axis=0, return_counts=True)[1]
    return np.log2(len(columns[0])) - (counts * np.log2(counts)).sum() / len(columns[0])


@pytest.mark.parametrize("method", ["mifs", "jmi"])
def test_features_with_thousands_of_values(spark, method):
    rng = np.random.default_rng(2)
    n = 3000
    y = rng.integers(0, 3, n).astype(float)
    many = rng.permutation(n).astype(float)              # every value once, one of them 0
    x = np.column_stack([many, np.round(rng.normal(y, 1), 3), (y + rng.integers(0, 2, n)) % 3, rng.integers(0, 4, n)])

    def score(j, chosen):
        a, total = x[:, j], 0.0
        for c in chosen:
            b = x[:, c]
            red = _entropy(a) + _entropy(b) - _entropy(a, b)
            cond = _entropy(a, y) + _entropy(b, y) - _entropy(a, b, y) - _entropy(y)
            total += red if method == "mifs" else (red - cond) / len(chosen)
        return _entropy(a) + _entropy(y) - _entropy(a, y) - total

    chosen, scores = [], []
    for _ in range(3):
        best = max((j for j in range(4) if j not in chosen), key=lambda j: (round(score(j, chosen), 9), -j))
        scores.append(score(best, chosen))
        chosen.append(best)
    got = information_selection(spark.createDataFrame(_sparse("many", x, y), SCHEMA), [method], 3).orderBy("rank").collect()
    assert [r["feature"] for r in got] == chosen
    assert np.allclose([r["score"] for r in got], scores, atol=1e-9)


def test_embedding_sign_criteria(spark, sf001):
    from kestrel.plans.selection import embeddings_select_all_criteria

    # Expected picks with k = 5 on the signs of the 64 embedding dimensions.
    want = {
        "mim": [55, 17, 52, 32, 4], "mifs": [55, 52, 19, 4, 39], "jmi": [55, 9, 17, 32, 52],
        "mrmr": [55, 52, 4, 17, 32], "icap": [55, 17, 52, 32, 4], "if": [55, 9, 17, 32, 21],
    }
    got = {}
    for r in embeddings_select_all_criteria(spark, sf001).orderBy("method", "rank").collect():
        got.setdefault(r["method"], []).append(r["feature"])
    assert got == want


def test_pairs_are_counted_where_the_rows_lie():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 3, (400, 5)).astype(float)
    x[:, 4] *= rng.random(400)  # nearly every value its own
    y = rng.integers(0, 2, 400)
    rows = [{"dataset": ds, "y": label, "indices": idx, "vals": vals}
            for ds, label, idx, vals, _ in _sparse("a", x, y, explicit_zeros=True) + _sparse("b", x, y)]
    kinds = pa.schema([("dataset", pa.string()), ("y", pa.float64()), ("indices", pa.list_(pa.int32())), ("vals", pa.list_(pa.float64()))])
    batches = pa.Table.from_pylist(rows, kinds).to_batches(max_chunksize=150)
    found = pa.Table.from_batches(count_pairs({"a": [1, 4]})(iter(batches))).to_pylist()
    wanted = Counter()
    for s in (1, 4):
        for row, label in zip(x, y):
            wanted[s, label, row[s], -1, 0.0] += 1
            wanted.update((s, label, row[s], j, v) for j, v in enumerate(row) if v)
    assert {r["dataset"] for r in found} == {"a"} and len(found) == len(wanted)
    assert {(r["s"], r["y"], r["xs"], r["j"], r["x"]): r["c"] for r in found} == wanted


@pytest.mark.parametrize("k, expected", [(1, 0), (3, 9), (40, 40), (300, 65)])
def test_a_pass_looks_as_far_ahead_as_steps_remain(k, expected):
    path = Path("mifs", k, np.linspace(1, 0, 400))
    path.pick()
    assert path.wanted(8) == list(range(expected))
