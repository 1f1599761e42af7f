"""Models from additive sums against full fits, and table scoring against fitted pipelines."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import models as M
from kestrel.operators import sums as S
from kestrel.operators.scoring import model_table, score_linear
from kestrel.plans import validation


@pytest.fixture(scope="module")
def rows(spark):
    """Two classification datasets with three and two labels and one with a single label."""
    rng = np.random.default_rng(4)
    out = []
    for ds, labels, width in (("a", [2.0, 10.0, 0.5], 3), ("b", [-1.0, 1.0], 2), ("c", [7.0], 4)):
        for i in range(120):
            y = labels[i % len(labels)]
            out.append((i, ds, [float(v) for v in rng.poisson(2 + abs(y) % 3, width)], y))
    return spark.createDataFrame(out, "line_id long, dataset string, features array<double>, label double").cache()


def same_scores(left, right):
    got, want = ({(r["dataset"], r["line_id"]): r for r in t.collect()} for t in (left, right))
    assert got.keys() == want.keys() and got
    for k, r in want.items():
        assert got[k]["prediction"] == pytest.approx(r["prediction"], abs=1e-8)
        if "probability" in r:
            assert np.allclose(got[k]["probability"], r["probability"], atol=1e-9)


@pytest.mark.parametrize("name", ["naive_bayes", "logistic_regression"])
def test_one_plan_scores_as_the_fitted_models_do(spark, rows, tmp_path, name):
    models = M.fit_per_dataset(name, rows)
    table = score_linear(rows, model_table(spark, models), ["line_id", "dataset"])
    loaded = M.load_models(M.save_models(models, str(tmp_path / name)))
    same_scores(table, M.predict_per_dataset(loaded, rows, {"a": 3, "b": 2, "c": 4}, True))


def test_naive_bayes_from_sums_equals_a_full_fit_after_adding_and_taking_away(spark, rows):
    days = [S.label_sums(rows.where(F.col("line_id") % 3 == d)) for d in range(3)]
    whole = S.added(*days)
    full = M.fit_per_dataset("naive_bayes", rows)
    same_scores(score_linear(rows, S.naive_bayes_models(whole), ["line_id", "dataset"]),
                score_linear(rows, model_table(spark, full), ["line_id", "dataset"]))
    rest = M.fit_per_dataset("naive_bayes", rows.where("line_id % 3 != 1"))
    same_scores(score_linear(rows, S.naive_bayes_models(S.without(whole, days[1])), ["line_id", "dataset"]),
                score_linear(rows, model_table(spark, rest), ["line_id", "dataset"]))


def test_plan_does_not_grow_with_the_datasets(spark, rows):
    plans = []
    for n in (1, 300):
        table = spark.createDataFrame([(f"d{i}", [(1.0, 0.0, [1.0]), (2.0, 0.5, [0.0])]) for i in range(n)],
                                      "dataset string, classes array<struct<label:double,intercept:double,weights:array<double>>>")
        plan = score_linear(rows, table, ["line_id"])._jdf.queryExecution().analyzed().toString()
        plans.append(plan.count("\n"))
    assert plans[0] == plans[1]


def test_a_row_of_another_width_is_refused(spark, rows):
    models = S.naive_bayes_models(S.label_sums(rows.where("dataset = 'b'")))
    with pytest.raises(Exception, match="width"):
        score_linear(rows.withColumn("dataset", F.lit("b")), models, ["line_id"]).collect()


def regression(spark, n=400):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(n, 3)) * [1.0, 5.0, 0.0] + [0.0, 50.0, 2.0]  # the last feature never changes
    y = x @ [2.0, -1.0, 4.0] + rng.normal(size=n)
    data = [(i, ds, [float(v) for v in x[i]], float(y[i]) if ds == "r" else 3.0) for i in range(n) for ds in ("r", "constant")]
    return spark.createDataFrame(data, "line_id long, dataset string, features array<double>, label double")


def test_ridge_from_products_equals_separate_fits(spark):
    data = regression(spark).cache()
    errors = {(r["dataset"], r["reg_param"]): r for r in S.ridge_cross_validation(data, [0.1, 1.0], F.col("line_id") % 4, 4).collect()}
    assert len(errors) == 4
    for ds in ("r", "constant"):
        total = 0.0
        for fold in range(4):
            part = data.where(F.col("dataset") == ds)
            model = M.fit_one("linear_regression", part.where(F.col("line_id") % 4 != fold), {"regParam": 1.0, "solver": "normal"})
            scored = M.predict(model, part.where(F.col("line_id") % 4 == fold), ["label"])
            total += scored.select(F.sum((F.col("prediction") - F.col("label")) ** 2)).first()[0]
        assert errors[ds, 1.0]["n_rows"] == 400
        assert errors[ds, 1.0]["cv_error"] == pytest.approx((total / 400) ** 0.5, rel=1e-6, abs=1e-6)
    one_fold = S.ridge_cross_validation(data.where("line_id % 4 = 2"), [0.1], F.col("line_id") % 4, 4)
    assert one_fold.count() == 0


def test_backtest_predicts_each_block_from_the_earlier_ones(spark, sf0001):
    got = validation.backtest_by_arrival(spark, sf0001).toPandas().sort_values(["dataset", "block"])
    assert len(got) > 50 and got.groupby("dataset").block.is_monotonic_increasing.all()
    for _, blocks in got.groupby("dataset"):
        reached = (blocks.n_train + blocks.n_test).tolist()
        assert reached[:-1] == blocks.n_train.tolist()[1:]
    # One block of one dataset of each task against a separate fit.
    rows = validation.training_rows(spark, sf0001).toPandas().sort_values(["ingested_at", "line_id"])
    tasks = {r["dataset"]: r["task"] for r in validation.catalogue(spark, sf0001).collect()}
    for task, name in (("classification", "naive_bayes"), ("regression", "linear_regression")):
        row = got[(got.dataset.map(tasks) == task) & (got.block == 7)].iloc[0]
        own = rows[rows.dataset == row.dataset].reset_index(drop=True)
        block = 1 + 10 * own.index // len(own)
        make = lambda part: spark.createDataFrame(
            [("d", [float(v) for v in f], float(y)) for f, y in zip(part.features, part.label)], "dataset string, features array<double>, label double")
        train, test = make(own[block < 7]), make(own[block == 7])
        model = M.fit_per_dataset(name, train)["d"]
        scored = score_linear(test, model_table(spark, {"d": model}), ["label"]).toPandas()
        gap = scored.prediction - scored.label
        want = (gap != 0).mean() if task == "classification" else (gap ** 2).mean() ** 0.5
        assert (row.n_train, row.n_test) == ((block < 7).sum(), (block == 7).sum())
        assert row.error == pytest.approx(want, rel=1e-6)
