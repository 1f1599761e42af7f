"""Training specs: every status, ignored names and saved models, on small tables."""

import datetime as dt
import logging

import pytest

from kestrel.operators import models as M
from kestrel.plans import requests
from tests.tables import write_tables

WHEN = dt.datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up datasets: ``counts`` (no negative values), ``signed`` (some), ``prices`` and one without lines."""
    train = {
        "counts": [f"{i % 3}\t{i % 2}\t{i % 2}\t" for i in range(40)],
        "signed": [f"{i - 5}\t1\t{i % 2}\t1" for i in range(20)],
        "prices": [f"{i}\t{2 * i + i % 3}\t{2 * i + i % 3}\t" for i in range(30)] + ["bad line"],
    }
    specs = [
        (1, "counts", "logistic_regression", None), (2, "counts", "Logistic_Regression", None), (3, "nowhere", "naive_bayes", "{}"),
        (4, "counts", "naive_bayes", "{maxIter: 3}"), (5, "counts", "decision_tree_classifier", '{"maxDepth": 5.5, "maxBins": 16}'),
        (6, "signed", "naive_bayes", "{}"), (7, "counts", "naive_bayes", '{"modelType": "bernoulli"}'),
        (8, "silent", "linear_regression", None), (9, "prices", "decision_tree_regressor", '\f{"maxDepth": 1.0, "colour": "red"}'),
        (10, "prices", "linear_regression", '{"weightCol": "weight", "regParam": 0}'), (11, "prices", "linear_regression", '{"weightCol": "mass"}'),
    ]
    return write_tables(
        spark, str(tmp_path_factory.mktemp("specs")),
        datasets=[("counts", "classification", 2), ("signed", "classification", 2), ("prices", "regression", 2), ("silent", "regression", 2)],
        train=train, score={"prices": ["1\t2", "3\t4", "5"], "counts": ["1\t0"]}, specs=[(*s, WHEN) for s in specs])


def test_every_spec_has_a_status(spark, folder, caplog):
    with caplog.at_level(logging.WARNING):
        got = {r["spec_id"]: (r["status"], r["n_rows"]) for r in requests.train_by_spec(spark, folder).collect()}
    assert got == {
        1: ("trained", 40), 2: ("unknown_model", None), 3: ("unknown_dataset", None), 4: ("bad_json", None),
        5: ("rejected_value", None), 6: ("cannot_fit", None), 7: ("cannot_fit", None), 8: ("cannot_fit", None),
        9: ("trained", 30), 10: ("trained", 30), 11: ("cannot_fit", None),
    }
    assert any("colour" in r.getMessage() and "ignored" in r.getMessage() for r in caplog.records)
    root = requests.spec_root(spark, folder)
    models = M.load_models({i: f"{root}/{i}" for i in (1, 9)})
    assert M.labels_of(models[1]) == [0.0, 1.0] and M.predictor(models[9]).depth == 1
    assert spark.read.parquet(f"{root}/_labels").where("spec_id = 1").count() == 2
    params = {(r["spec_id"], r["param"]): r["status"] for r in requests.validate_model_params(spark, folder).collect()}
    assert params[9, "maxDepth"] == "applied" and params[5, "maxDepth"] == "rejected_value"


def test_scores_of_every_trained_spec(spark, folder):
    got = {r["spec_id"]: (r["dataset"], r["n_written"]) for r in requests.score_by_spec(spark, folder).collect()}
    assert got == {1: ("counts", 1), 9: ("prices", 2), 10: ("prices", 2)}
