"""Side effects the jobs promise: tables written, models saved, marks recorded."""

import datetime as dt
import os

import pytest
from pyspark.ml import PipelineModel

from kestrel.operators import models as M
from kestrel.plans import ingest, training
from kestrel.session import output_path


def test_ingest_writes_table_quarantine_and_counts(spark, sf0001, tmp_path):
    root = str(tmp_path / "ingest")
    report = {r["dataset"]: r for r in ingest.ingest_labelled_to_tables(spark, sf0001, root).collect()}
    table = ingest.ingested(spark, root)
    quarantine = ingest.ingested(spark, root, ingest.REJECTED)
    assert table.count() == ingest.ingest_labelled_tsv(spark, sf0001).count()
    assert quarantine.count() == ingest.quarantine_labelled_lines(spark, sf0001).count()
    assert sum(r["n_valid"] for r in report.values()) == table.count()
    assert sum(r["n_invalid"] for r in report.values()) == quarantine.count()
    assert os.path.isdir(f"{root}/lines/outcome=valid/dataset=retail_flags_v4")


def test_libsvm_ingest_counts_comments(spark, sf0001, tmp_path):
    root = str(tmp_path / "libsvm")
    report = ingest.ingest_libsvm_to_tables(spark, sf0001, root)
    want = {r["dataset"]: r["n_comment"] for r in ingest.libsvm_comment_counts(spark, sf0001).collect()}
    got = {r["dataset"]: r["n_comment"] for r in report.collect() if r["n_comment"]}
    assert got == want


def test_training_saves_models_with_dictionaries(spark, sf0001):
    models, _ = training.train_models(spark, sf0001, "naive_bayes", exclude_negative=True)
    root = training.model_root(spark, sf0001, "naive_bayes")
    for ds, model in models.items():
        loaded = PipelineModel.load(f"{root}/{ds}")
        assert loaded.stages[0].labels == model.stages[0].labels
    refused = spark.read.parquet(f"{root}/_refused")
    assert set(refused.collect()) == set(training.naive_bayes_refusals(spark, sf0001).collect())


def test_retrain_only_changed_and_moves_the_mark(spark, sf0001, tmp_path):
    state = str(tmp_path / "state")
    first = training.retrain_changed(spark, sf0001, ["linear_regression"], state,
                                     last_run=dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc))
    assert first.where("retrain").count() > 0
    again = training.retrain_changed(spark, sf0001, ["linear_regression"], state)
    assert again.where("retrain").count() == 0


def test_scoring_ingest_writes_table_and_quarantine(spark, sf0001, tmp_path):
    root = str(tmp_path / "score")
    report = ingest.ingest_unlabelled_to_tables(spark, sf0001, root)
    valid = sum(r["n_valid"] for r in report.collect())
    assert valid == ingest.ingested(spark, root).count()
    assert valid == ingest.ingest_unlabelled_tsv(spark, sf0001).count()


def test_parameter_statuses_on_the_spec_table(spark, sf001):
    from kestrel.plans.requests import validate_model_params

    got = {(r["spec_id"], r["param"]): r["status"] for r in validate_model_params(spark, sf001).collect()}
    assert got[(1000184149, "maxDepth")] == "rejected_value"      # 5.5 is not an integer
    assert got[(1000021001, "maxDepth")] == "applied"             # 5.0 converts
    assert got[(1008808395, "colour")] == "ignored_unknown"       # no such parameter
    assert got[(1003509522, "regParam")] == "applied"             # an int for a double


def test_ingest_jobs_leave_their_tables(spark, sf0001):
    rows = ingest.ingest_libsvm(spark, sf0001)
    root = output_path(spark, sf0001, "ingest-libsvm")
    assert ingest.ingested(spark, root).count() == rows.count() > 0
    assert ingest.ingested(spark, root, ingest.REJECTED).count() == ingest.quarantine_libsvm_lines(spark, sf0001).count()
    assert spark.read.parquet(f"{root}/counts").agg({"n_valid": "sum"}).first()[0] == rows.count()


def test_scoring_writes_json_lines_and_counts(spark, sf0001):
    scores = training.score_naive_bayes(spark, sf0001)
    root = training.prediction_root(spark, sf0001, "naive_bayes")
    assert spark.read.json(f"{root}/rows").count() == scores.count() > 0
    assert spark.read.parquet(f"{root}/counts").agg({"n_written": "sum"}).first()[0] == scores.count()


def test_saved_models_score_without_fitting(spark, sf0001, monkeypatch):
    first = {(r["line_id"], r["model_name"]): r for r in training.score_with_saved_models(spark, sf0001).collect()}
    monkeypatch.setattr(M, "fit_one", None)  # any fit would fail now
    again = training.score_with_saved_models(spark, sf0001).collect()
    assert {(r["line_id"], r["model_name"]): r for r in again} == first and len(again) == len(first)
    assert {name for _, name in first} == set(M.MODELS)
    versions = {(r["dataset"], r["model_name"]): r["model_version"] for r in again}
    assert len(set(versions.values())) == len(versions)
    monkeypatch.undo()
    for r in training.score_linear_regression(spark, sf0001).collect():
        assert r["prediction"] == pytest.approx(first[r["line_id"], "linear_regression"]["prediction"], rel=1e-8, abs=1e-8)
    training.score_decision_tree_regressor(spark, sf0001)
    training.model_round_trip_naive_bayes(spark, sf0001)

    def saved_versions():
        scored = training.score_with_saved_models(spark, sf0001).select("dataset", "model_name", "model_version").distinct()
        return {(r["dataset"], r["model_name"]): r["model_version"] for r in scored.collect()}

    assert saved_versions() == versions  # scoring jobs leave them alone
    training.train_linear_regression(spark, sf0001)
    changed = {key for key, version in saved_versions().items() if version != versions[key]}
    assert changed == {key for key in versions if key[1] == "linear_regression"}


def test_dictionary_is_a_table_beside_the_models(spark, sf0001):
    models, _ = training.train_models(spark, sf0001, "naive_bayes", exclude_negative=True)
    table = spark.read.parquet(f"{training.model_root(spark, sf0001, 'naive_bayes')}/_labels")
    for ds, model in models.items():
        rows = table.where(table.dataset == ds).orderBy("label_index").collect()
        assert [r["label"] for r in rows] == M.labels_of(model)


def test_missing_models_share_the_parsed_rows(spark, sf0001, tmp_path, monkeypatch):
    parsed = []
    read = training.training_rows
    monkeypatch.setattr(training, "training_rows", lambda *a: parsed.append(a) or read(*a))
    monkeypatch.setattr(training, "model_root", lambda spark, folder, name, params=None: f"{tmp_path}/{name}")
    names = ["linear_regression", "naive_bayes"]
    training.train_missing_models(spark, sf0001, names)
    assert len(parsed) == 1 and all(training.saved_models(spark, sf0001, name) for name in names)
    assert len(parsed) == 1
