"""Label dictionaries, decoding, model closed forms, persistence and parameters."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from kestrel.functions import vectorized as V
from kestrel.operators import models as M
from kestrel.operators.labels import decode_columns, label_dictionary


def test_dictionary_ties_go_by_text(spark):
    rows = spark.createDataFrame([("d", 2.0), ("d", 10.0), ("d", 1.0), ("d", 1.0)],
                                 "dataset string, label double")
    got = label_dictionary(rows, ["dataset"]).orderBy("label_index").collect()
    assert [r["label"] for r in got] == [1.0, 10.0, 2.0]
    assert [r["n_rows"] for r in got] == [2, 1, 1]


@pytest.mark.parametrize("labels,probs,pred,want_pred,want_probs", [
    ([0, 1, 2], [0.5, 0.3, 0.2], 0, 0, [0.5, 0.3, 0.2]),
    ([1, 0, 2], [0.5, 0.3, 0.2], 0, 1, [0.3, 0.5, 0.2]),
    ([1, 2, 0], [0.5, 0.3, 0.2], 0, 1, [0.2, 0.5, 0.3]),
    ([2, 0, 1], [0.5, 0.3, 0.2], 0, 2, [0.3, 0.2, 0.5]),
    ([1, -1], [0.7, 0.3], 0, 1, [0.3, 0.7]),
])
def test_probabilities_follow_label_order(spark, labels, probs, pred, want_pred, want_probs):
    df = spark.createDataFrame([(float(pred), [float(p) for p in probs])],
                               "prediction double, probability array<double>")
    p, q = decode_columns([float(v) for v in labels], F.col("prediction"), F.col("probability"))
    row = df.select(p.alias("p"), q.alias("q")).first()
    assert row["p"] == want_pred
    assert np.allclose(row["q"], want_probs)


def _table(spark, xs, ys, ds="d"):
    return spark.createDataFrame([(ds, [float(v) for v in x], float(y), None) for x, y in zip(xs, ys)],
                                 "dataset string, features array<double>, label double, weight double")


def test_ridge_matches_closed_form(spark):
    rows = _table(spark, [[0], [1], [2], [3]], [1, 3, 5, 7])
    lr = M.predictor(M.fit_one("linear_regression", rows, {"solver": "normal"}))
    assert np.isclose(lr.coefficients[0], 1.914386, atol=1e-6)
    assert np.isclose(lr.intercept, 1.128421, atol=1e-6)


def test_ridge_against_numpy_normal_equations(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3)) * [1.0, 5.0, 0.2]
    y = x @ [2.0, -1.0, 4.0] + 3 + rng.normal(size=200)
    rows = _table(spark, x.tolist(), y.tolist())
    lr = M.predictor(M.fit_one("linear_regression", rows, {"solver": "normal"}))
    # minimise (1/2n)|y - b - Xw|^2 + (lam / (2 sd_y)) sum sd_j^2 w_j^2
    lam, n = 0.1, len(y)
    sd, sd_y = x.std(axis=0), y.std()
    xc, yc = x - x.mean(axis=0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc / n + np.diag(lam / sd_y * sd ** 2), xc.T @ yc / n)
    assert np.allclose(lr.coefficients.toArray(), w, atol=1e-6)
    assert np.isclose(lr.intercept, y.mean() - x.mean(axis=0) @ w, atol=1e-6)


def test_naive_bayes_values(spark):
    rows = _table(spark, [[2, 0], [1, 1], [0, 3]], [0, 0, 1])
    model = M.fit_one("naive_bayes", rows, None, ["0.0", "1.0"])
    nb = M.predictor(model)
    assert np.allclose(np.exp(nb.pi.toArray()), [0.6, 0.4])
    assert np.allclose(np.exp(nb.theta.toArray()), [[2 / 3, 1 / 3], [0.2, 0.8]])
    scored = M.predict(model, _table(spark, [[1, 1]], [0]), ["label"]).first()
    assert np.allclose(scored["probability"], [0.6757, 0.3243], atol=1e-4)


def test_tree_finds_the_planted_split(spark):
    rows = _table(spark, [[0], [1], [2], [3]], [1, 3, 5, 7])
    tree = M.predictor(M.fit_one("decision_tree_regressor", rows, {"maxDepth": 1}))
    assert tree.numNodes == 3
    pred = tree.transform(M.with_vector(rows)).select("prediction").collect()
    assert [r[0] for r in pred] == [2.0, 2.0, 6.0, 6.0]


def test_boosting_lowers_training_error(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(0, 10, size=(150, 2))
    y = np.sin(x[:, 0]) * 3 + x[:, 1]
    rows = _table(spark, x.tolist(), y.tolist())
    errs = []
    for it in (1, 10):
        m = M.fit_one("gbt_regressor", rows, {"maxIter": it, "maxDepth": 2})
        p = M.predict(m, rows, ["label"]).select(F.avg((F.col("prediction") - F.col("label")) ** 2))
        errs.append(p.first()[0])
    assert errs[1] < errs[0]


def test_save_load_round_trip_and_width_check(spark, tmp_path):
    rows = _table(spark, [[0, 1], [1, 0], [2, 2], [3, 1]], [2, 10, 2, 10])
    texts = ["10.0", "2.0"]
    # Naive Bayes keeps no training summary, so the fresh model scores directly.
    model = M.fit_one("naive_bayes", rows, None, texts)
    loaded = M.load_models(M.save_models({"d": model}, str(tmp_path / "nb")))["d"]
    assert M.predict(model, rows, ["label"]).collect() == M.predict(loaded, rows, ["label"]).collect()
    assert M.labels_of(loaded) == [10.0, 2.0]
    with pytest.raises(ValueError):
        M.check_width(loaded, 3, "d")
    lr = M.detached(M.fit_one("logistic_regression", rows, None, texts), str(tmp_path / "lr"))
    assert M.predict(lr, rows, ["label"]).count() == 4


def test_unknown_model_is_refused():
    with pytest.raises(ValueError):
        M.model_kind("Naive_Bayes")


def test_parameter_checks():
    got = {k: s for k, s, _ in M.check_params(
        "decision_tree_classifier",
        {"maxDepth": 5.0, "seed": 11, "colour": "red", "maxBins": 5.5, "impurity": "entropy"})}
    assert got == {"maxDepth": V.APPLIED, "seed": V.APPLIED, "colour": V.IGNORED,
                   "maxBins": V.REJECTED, "impurity": V.APPLIED}
    lr = {k: s for k, s, _ in M.check_params("logistic_regression", {"regParam": 1, "fitIntercept": False})}
    assert lr == {"regParam": V.APPLIED, "fitIntercept": V.APPLIED}


def test_weights_change_the_fit(spark):
    base = spark.createDataFrame(
        [("d", [0.0], 1.0, 1.0), ("d", [1.0], 3.0, 1.0), ("d", [2.0], 5.0, 1.0), ("d", [3.0], 9.0, 10.0)],
        "dataset string, features array<double>, label double, weight double")
    plain = M.predictor(M.fit_one("linear_regression", base, {"solver": "normal"}))
    weighted = M.predictor(M.fit_one("linear_regression", base, {"solver": "normal", "weightCol": "weight"}))
    assert not np.isclose(plain.coefficients[0], weighted.coefficients[0])


def test_vector_round_trip(spark):
    rows = _table(spark, [[1.5, -2.0]], [0])
    v = M.with_vector(rows).select(vector_to_array(M.FEATURES).alias("a")).first()["a"]
    assert list(v) == [1.5, -2.0]


def _logistic_gradient(x, t, b, beta, lam, l1=False):
    """Gradient of mean logistic loss plus the standardised penalty at (b, beta)."""
    m = b + x @ beta
    p = 1 / (1 + np.exp(-m))
    sd = x.std(axis=0, ddof=1)
    g_beta = x.T @ (p - t) / len(t)
    g_b = np.mean(p - t)
    if not l1:
        g_beta = g_beta + lam * sd ** 2 * beta
    return g_b, g_beta, sd


def test_logistic_regression_is_optimal(spark):
    rng = np.random.default_rng(11)
    n, d = 300, 4
    x = rng.normal(size=(n, d)) * [1, 3, 0.5, 2]
    t = (x @ [1.0, -0.3, 2.0, 0.1] + rng.normal(size=n) > 0).astype(float)
    rows = _table(spark, x.tolist(), t.tolist())
    model = M.fit_one("logistic_regression", rows, {"tol": 1e-10, "maxIter": 500}, ["0.0", "1.0"])
    labels = M.labels_of(model)
    lr = M.predictor(model)
    # Class index 1 is the less frequent label; flip the target to match.
    target = (t == labels[1]).astype(float)
    g_b, g_beta, _ = _logistic_gradient(x, target, lr.intercept, lr.coefficients.toArray(), 0.1)
    assert abs(g_b) < 1e-5 and np.abs(g_beta).max() < 1e-5


def test_weighted_naive_bayes_with_a_label_of_no_weight(spark):
    rows = spark.createDataFrame(
        [("d", [1.0, 2.0], 0.0, 2.0), ("d", [3.0, 0.0], 0.0, 1.0), ("d", [5.0, 1.0], 1.0, 0.0)],
        "dataset string, features array<double>, label double, weight double")
    nb = M.predictor(M.fit_one("naive_bayes", rows, {"weightCol": "weight"}, ["0.0", "1.0"]))
    assert np.allclose(nb.pi.toArray(), np.log([4 / 5, 1 / 5]))
    assert np.allclose(nb.theta.toArray(), np.log([[6 / 11, 5 / 11], [1 / 2, 1 / 2]]))


def _small_tables(spark, folder):
    """Invented lines whose best splits are known: the label is a step of the first feature."""
    from tests.tables import write_tables

    steps = [f"{i // 2}\t{(i * 7) % 5}\t{[1, 2, 10][i // 20]}\t" for i in range(60)]
    return write_tables(spark, folder, datasets=[("steps", "classification", 2), ("line", "regression", 2)], train={
        "steps": steps, "line": [f"{i // 2}\t{(i * 7) % 5}\t{[5, 1, 3][i // 20]}\t2" for i in range(60)]})


def test_figures_of_trees_and_forests(spark, tmp_path):
    from kestrel.plans import training

    folder = _small_tables(spark, str(tmp_path))
    tree = training.train_decision_tree_classifier(spark, folder).collect()
    assert [tuple(r) for r in tree] == [("steps", 60, 3, 2, 5, 1.0)]
    tree = training.train_decision_tree_regressor(spark, folder).first()
    assert tuple(tree)[:4] == ("line", 60, 2, 5) and tree["train_rmse"] == pytest.approx(0, abs=1e-9)
    assert tree["label_std"] == pytest.approx(np.std([5.0, 1.0, 3.0]))
    forest = training.train_random_forest_classifier(spark, folder).first()
    assert (forest["dataset"], forest["n_rows"], forest["n_classes"], forest["n_trees"]) == ("steps", 60, 3, 20)
    assert 1 <= forest["max_depth"] <= 5 and 0.9 <= forest["train_accuracy"] <= 1
    forest = training.train_random_forest_regressor(spark, folder).first()
    assert (forest["dataset"], forest["n_rows"], forest["n_trees"]) == ("line", 60, 20)
    assert 1 <= forest["max_depth"] <= 5 and forest["train_rmse"] < forest["label_std"] / 2
    saved = M.load_models({"c": f"{training.model_root(spark, folder, 'random_forest_classifier')}/steps"})["c"]
    assert M.labels_of(saved) == [1.0, 10.0, 2.0] and M.predictor(saved).getSeed() == M.SEED
