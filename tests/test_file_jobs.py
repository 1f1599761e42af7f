"""Training, prediction and selection on plain files."""

import logging

import numpy as np
import pytest

from kestrel.operators.selection import report_lines, select_features
from kestrel.plans.files import dictionary_path, predict_file, select_features_from_files, train_on_file
from kestrel.sources.files import read_libsvm_folder, read_libsvm_rows


def write(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def test_classifier_on_files(spark, tmp_path, caplog):
    lines = [f"{i % 7}\t{(i * 3) % 5}\t{10.0 if i % 7 > 3 else 2}\t" for i in range(70)]
    train = write(tmp_path / "train.tsv", ["f1\tf2\tlabel\tweight", *lines, "1\t2", ""])
    score = write(tmp_path / "score.tsv", ["6\t1", "0\t1", "0\t1", " 5 \t2e0"])
    where = str(tmp_path / "model")
    with caplog.at_level(logging.WARNING):
        train_on_file(spark, train, "logistic_regression", where)
    assert "3 lines" in caplog.text
    assert [tuple(r) for r in spark.read.parquet(dictionary_path(where)).orderBy("label_index").collect()] == [(0, 2.0), (1, 10.0)]
    scored, n = predict_file(spark, score, where, str(tmp_path / "out"))
    rows = sorted(scored.collect())
    assert n == 4 and [r["features"] for r in rows] == [[0, 1], [0, 1], [5, 2], [6, 1]]
    assert [r["prediction"] for r in rows] == [2, 2, 10, 10] and rows[0] == rows[1]
    assert all(np.isclose(sum(r["probability"]), 1) and r["probability"][1] == max(r["probability"]) for r in rows[2:])
    written = spark.read.json(str(tmp_path / "out"))
    assert set(written.columns) == {"prediction", "probability"} and written.count() == 4


def test_regressor_on_files_keeps_the_model_when_a_fit_fails(spark, tmp_path):
    train = write(tmp_path / "train.tsv", [f"{i}\t{2 * i + 1}\t1.5" for i in range(20)])
    score = write(tmp_path / "score.tsv", ["3"])
    where = str(tmp_path / "model")
    train_on_file(spark, train, "linear_regression", where, {"regParam": 0.0})
    with pytest.raises(Exception):
        train_on_file(spark, write(tmp_path / "bad.tsv", ["x\ty\tz"]), "linear_regression", where)
    scored, n = predict_file(spark, score, where, str(tmp_path / "out"))
    assert n == 1 and scored.first()["prediction"] == pytest.approx(7) and scored.first()["probability"] is None
    with pytest.raises(ValueError):
        train_on_file(spark, train, "Linear_Regression", where)


def test_selection_of_many_files_at_once(spark, tmp_path):
    rng = np.random.default_rng(1)

    def lines(width, labels):
        out = ["# made up", "", "1 0:3", "1 2:1 1:1"]
        for i in range(80):
            y = labels[i % len(labels)]
            values = rng.integers(0, 3, width)
            values[1] = i % len(labels)
            out.append(f"{y} " + " ".join(f"{j + 1}:{v}" for j, v in enumerate(values) if v))
        return out

    root = tmp_path / "in"
    paths = {"wide": write(root / "wide" / "part-0", lines(14, ["+1", "-1"])), "flat.libsvm": write(root / "flat.libsvm", lines(3, [0, 1, 2])),
             "labels": write(root / "labels", ["1", "2.0", "1"])}
    methods = ["lasso", "mim", "if"]
    got = {(r["dataset"], r["method_pos"]): (r["n_features"], r["line"]) for r in
           select_features_from_files(spark, str(root), methods, 4, str(tmp_path / "reports")).collect()}
    assert len(got) == 9 and got["flat.libsvm", 1] == (3, "lasso") and got["labels", 2] == (0, "mim")
    for name in ("wide", "flat.libsvm"):
        alone = report_lines(select_features(read_libsvm_rows(spark, paths[name], dataset=name), methods, 4), methods, [name])
        assert {r["method_pos"]: r["line"] for r in alone.collect()} == {p: line for (ds, p), (_, line) in got.items() if ds == name}
        assert got[name, 2][1].split("\t")[1] == "1"
        report = [r[0] for r in spark.read.text(f"{tmp_path}/reports/dataset={name}").collect()]
        assert report == [got[name, p][1] for p in (1, 2, 3)]
    with pytest.raises(ValueError):
        select_features_from_files(spark, str(root), ["MIM"], 4, str(tmp_path / "reports"))


def test_libsvm_files_are_parsed_once(spark, tmp_path):
    (tmp_path / "a").write_text("1 1:2 3:1\n0 2:1\nx\n")
    rows = read_libsvm_folder(spark, str(tmp_path))
    assert "RLIKE" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r["label"], r["indices"], r["n_features"]) for r in rows.collect()) == [(0.0, [1], 3), (1.0, [0, 2], 3)]
