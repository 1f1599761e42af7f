"""Choices made on held-out rows: penalties, thresholds, numbers of trees and kinds of model."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from kestrel.operators import models as M
from kestrel.operators.scoring import model_table, score_linear
from kestrel.plans import validation as V


def test_threshold_figures_against_all_thresholds(spark):
    rng = np.random.default_rng(3)
    data = {
        "ties": [(bool(p), float(np.round(np.clip(rng.normal(0.3 + 0.2 * p, 0.2), 0, 1), 1))) for p in rng.integers(0, 2, 300)],
        "above half": [(i % 3 == 0, 0.6 + 0.3 * (i % 3 == 0) + i / 1000) for i in range(60)],
        "certain": [(True, 1.0), (True, 1.0), (False, 1.0)],
        "wrong": [(True, 0.1), (False, 0.9)],
    }
    table = spark.createDataFrame([(ds, *r) for ds, rows in data.items() for r in rows], "dataset string, positive boolean, score double")
    got = {r["dataset"]: r for r in V.threshold_figures(table).collect()}
    assert got.keys() == data.keys()
    for ds, rows in data.items():
        positive, score = (np.array(c) for c in zip(*rows))
        f1 = lambda t: 2 * (positive & (score > t)).sum() / (positive.sum() + (score > t).sum())
        row, high, low = got[ds], score[positive][:, None], score[~positive][None]
        assert row["f1"] == pytest.approx(max(f1(t) for t in {0.0, *score} if t < 1))
        assert row["f1"] == pytest.approx(f1(row["threshold"])) and 0 <= row["threshold"] < 1
        assert row["f1_default"] == pytest.approx(f1(0.5))
        assert row["auc"] == pytest.approx(((high > low) + (high == low) / 2).mean())
        assert row["n_rows"] == len(rows)


def test_decision_thresholds_of_two_label_datasets(spark, sf0001):
    rows = V.choose_decision_threshold(spark, sf0001).collect()
    assert rows and all(r["f1"] >= r["f1_default"] and 0 <= r["auc"] <= 1 for r in rows)
    labels = V.folded_rows(spark, sf0001).groupBy("dataset").agg(F.count_distinct("label").alias("n"), F.count("*").alias("rows"))
    assert {(r["dataset"], r["n_rows"]) for r in rows} == {(r["dataset"], r["rows"]) for r in labels.where("n = 2").collect()}


def test_penalty_errors_equal_separate_fits(spark, sf0001):
    got = V.tune_reg_param(spark, sf0001).toPandas()
    assert (got.groupby("dataset").best.sum() == 1).all() and (got.groupby("dataset").size() == 3).all()
    rows = V.folded_rows(spark, sf0001)
    dataset = rows.groupBy("dataset").count().orderBy(F.desc("count")).first()["dataset"]
    rows, wrong = rows.where(F.col("dataset") == dataset).cache(), 0
    for fold in range(4):
        model = M.fit_per_dataset("logistic_regression", rows.where(F.col("fold") != fold), params={"regParam": 0.1})[dataset]
        scored = score_linear(rows.where(F.col("fold") == fold), model_table(spark, {dataset: model}), ["label"])
        wrong += scored.where("prediction != label").count()
    row = got[(got.dataset == dataset) & (got.reg_param == 0.1)].iloc[0]
    assert row.n_rows == rows.count() and row.cv_error == pytest.approx(wrong / row.n_rows)


def test_boosting_ends_when_held_out_rows_gain_no_more(spark, sf0001):
    rows = V.choose_boosting_rounds(spark, sf0001).collect()
    assert len({r["n_trees"] for r in rows}) > 1  # the data decide
    held_out, _ = V.held_out_rows(spark, sf0001)
    for r in rows:
        assert 1 <= r["n_trees"] <= V.MOST_TREES and r["test_rmse"] <= r["first_rmse"]
    model = PipelineModel.load(f"{V.boosted_root(spark, sf0001)}/{r['dataset']}")
    assert M.predictor(model).getNumTrees == r["n_trees"]
    scored = M.predict(model, held_out.where((F.col("dataset") == r["dataset"]) & F.col("held_out")), ["label"]).toPandas()
    assert len(scored) == r["n_test"]
    assert r["test_rmse"] == pytest.approx(((scored.prediction - scored.label) ** 2).mean() ** 0.5)


def test_best_model_of_each_dataset_is_fitted_on_all_rows(spark, sf0001):
    got = V.compare_models_on_holdout(spark, sf0001).toPandas()
    assert (got.groupby("dataset").best.sum() == 1).all()
    assert set(got.model_name) == set(M.MODELS)
    for _, row in got[got.best].iterrows():
        assert row.error == got[got.dataset == row.dataset].error.min()
        model = PipelineModel.load(f"{V.best_root(spark, sf0001)}/{row.dataset}")
        assert (M.labels_of(model) is None) == (row.model_name in M.REGRESSORS)
    rows, _ = V.held_out_rows(spark, sf0001)
    row = got[got.model_name == "decision_tree_regressor"].iloc[0]
    own = rows.where(F.col("dataset") == row.dataset)
    tree = M.fit_one("decision_tree_regressor", own.where("NOT held_out"))
    scored = M.predict(tree, own.where("held_out"), ["label"]).toPandas()
    assert row.error == pytest.approx(((scored.prediction - scored.label) ** 2).mean() ** 0.5)
