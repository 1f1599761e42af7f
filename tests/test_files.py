"""Plain landing files: write rows in the format, read them back, compare."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from kestrel.plans.ingest import selection_rows, training_rows
from kestrel.sources import files


def test_labelled_tsv_round_trip(spark, sf0001, tmp_path):
    rows = training_rows(spark, sf0001).where(F.col("dataset") == "retail_flags_v4")
    path = str(tmp_path / "retail.tsv")
    files.write_labelled_tsv(rows, path)
    back = files.read_labelled_tsv(spark, path, 16)
    assert back.where(F.col("reason").isNotNull()).count() == 0
    want = sorted((tuple(r["features"]), r["label"], r["weight"]) for r in rows.collect())
    got = sorted((tuple(r["features"]), r["label"], r["weight"]) for r in back.collect())
    assert got == want


def test_ragged_and_malformed_file_lines(spark, tmp_path):
    path = tmp_path / "bad.tsv"
    # Made-up lines: a good one, a short one, a word, and a blank line.
    path.write_text("1\t2\t0\t1\n1\t2\n1\tNA\t0\t1\n\n")
    got = sorted((r["line"], r["reason"]) for r in files.read_labelled_tsv(spark, str(path), 2).collect())
    assert got == [("", "empty"), ("1\t2", "wrong_width"), ("1\t2\t0\t1", None),
                   ("1\tNA\t0\t1", "not_a_number")]


def test_libsvm_round_trip_with_spark_reader(spark, sf0001, tmp_path):
    rows = selection_rows(spark, sf0001).where(F.col("dataset") == "pricing_daily_v4")
    path = str(tmp_path / "pricing.libsvm")
    files.write_libsvm(rows, path)
    back = files.read_libsvm(spark, path, 60).select("label", vector_to_array("features").alias("x"))
    dense = {}
    for r in rows.collect():
        x = np.zeros(60)
        x[list(r["indices"])] = r["vals"]
        dense.setdefault(r["label"], []).append(tuple(x))
    got = {}
    for r in back.collect():
        got.setdefault(r["label"], []).append(tuple(r["x"]))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in dense.items()}


def test_select_from_file_and_report(spark, tmp_path):
    from kestrel.operators.selection import report_lines, select_features

    # Made-up LIBSVM lines: label, then 1-based index:value pairs; a comment and a bad line.
    path = tmp_path / "small.libsvm"
    path.write_text("# exported\n0 1:2 2:1\n0 1:1 3:2\n1 2:1 3:1\n1 3:2\n1 2:2 3:1\nx 1:1\n")
    rows = files.read_libsvm_rows(spark, str(path))
    assert rows.count() == 5 and rows.first()["n_features"] == 3
    methods = ["mim", "jmi", "mim"]
    picked = select_features(rows, methods, 2).orderBy("method_pos", "rank").collect()
    assert [(r["method_pos"], r["rank"]) for r in picked] == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 2)]
    assert picked[0]["feature"] == picked[4]["feature"]
    lines = {r["method_pos"]: r["line"] for r in
             report_lines(select_features(rows, methods, 2), methods, ["file"]).collect()}
    assert lines[1].split("\t")[0] == "mim" and len(lines[1].split("\t")) == 3


def test_unknown_method_fails_before_work(spark):
    from kestrel.operators.selection import select_features

    df = spark.createDataFrame([], "dataset string, label double, indices array<int>, "
                                   "vals array<double>, n_features int")
    with pytest.raises(ValueError):
        select_features(df, ["mim", "MIM"], 3)
    with pytest.raises(ValueError):
        select_features(df, [], 3)


def test_reduced_rows_are_training_files(spark, sf0001):
    from kestrel.plans.ingest import selection_rows
    from kestrel.plans.selection import reduce_to_selected_features, select_mim
    from kestrel.session import output_path

    picked = {}
    for r in select_mim(spark, sf0001).orderBy("dataset", "rank").collect():
        picked.setdefault(r["dataset"], []).append(r["feature"])
    want = {}
    for r in selection_rows(spark, sf0001).collect():
        stored = dict(zip(r["indices"], r["vals"]))
        want[r["line_id"]] = (r["dataset"], r["label"], [stored.get(j, 0.0) for j in picked[r["dataset"]]])
    got = {r["line_id"]: tuple(r)[1:] for r in reduce_to_selected_features(spark, sf0001).collect()}
    assert got == want
    name = next(iter(picked))
    rows = files.read_labelled_tsv(spark, f"{output_path(spark, sf0001, 'reduced')}/dataset={name}", len(picked[name]))
    assert rows.where("reason IS NOT NULL").isEmpty()
    assert sorted((r["label"], r["features"], r["weight"]) for r in rows.select("label", "features", "weight").collect()) == sorted(
        (label, features, None) for ds, label, features in want.values() if ds == name)
