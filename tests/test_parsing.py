"""Line validation and typing on small hand-made lines, odd cases included."""

import pytest

from kestrel.sources import lines as L

CATALOGUE = [("tsv2", 2), ("tsv3", 3)]
SELECTION = [("sel4", 4)]


def _lines(spark, rows):
    data = [(i, ds, f"/landing/{ds}/f.tsv", line, None) for i, (ds, line) in enumerate(rows)]
    return spark.createDataFrame(
        data, "line_id bigint, dataset string, file_name string, line string, ingested_at timestamp")


def _cat(spark, rows):
    return spark.createDataFrame(rows, "dataset string, n_features int")


def _by_line(df):
    return {r["line"]: r for r in df.collect()}


def test_labelled_reasons_and_values(spark):
    rows = [
        ("tsv2", "0.5\t2\t1\t0.25"),        # features [0.5, 2], label 1, weight 0.25
        ("tsv2", "0.5\t2\t1\t"),            # empty weight -> null, nothing shifts
        ("tsv2", " 1 \t2\t1.00\t1\r"),      # spaces and a carriage return are trimmed
        ("tsv2", "1.234e+00\t-2\t+1\t3"),   # exponent and signs
        ("tsv2", ""),                       # empty line
        ("tsv2", "   "),                    # blank line
        ("tsv2", "1\t2\t3"),                # one field short
        ("tsv2", "NA\t2\t1\t1"),            # word instead of number
        ("tsv2", "1,25\t2\t1\t1"),          # decimal comma
        ("tsv2", "1\t\t1\t1"),              # empty feature
        ("tsv2", "1e999\t2\t1\t1"),         # overflows to infinity
        ("tsv2", "NaN\t2\t1\t1"),
        ("nowhere", "1\t2\t1\t1"),          # dataset not in the catalogue
    ]
    got = _by_line(L.parse_labelled(_lines(spark, rows), _cat(spark, CATALOGUE)))
    ok = got["0.5\t2\t1\t0.25"]
    assert ok["reason"] is None and list(ok["features"]) == [0.5, 2.0]
    assert ok["label"] == 1.0 and ok["weight"] == 0.25
    empty_weight = got["0.5\t2\t1\t"]
    assert empty_weight["reason"] is None and empty_weight["weight"] is None
    assert empty_weight["label"] == 1.0
    trimmed = got[" 1 \t2\t1.00\t1\r"]
    assert trimmed["reason"] is None and trimmed["label"] == 1.0 and trimmed["weight"] == 1.0
    assert list(got["1.234e+00\t-2\t+1\t3"]["features"]) == [1.234, -2.0]
    assert got[""]["reason"] == "empty"
    assert got["   "]["reason"] == "empty"
    assert got["1\t2\t3"]["reason"] == "wrong_width"
    for bad in ["NA\t2\t1\t1", "1,25\t2\t1\t1", "1\t\t1\t1", "1e999\t2\t1\t1", "NaN\t2\t1\t1"]:
        assert got[bad]["reason"] == "not_a_number", bad
    assert got["1\t2\t1\t1"]["reason"] == "unknown_dataset"


def test_unlabelled_requires_every_field(spark):
    rows = [("tsv3", "1\t2\t3"), ("tsv3", "1\t2\t"), ("tsv3", "1\t2"), ("tsv3", "1\t2\t3\t4")]
    got = _by_line(L.parse_unlabelled(_lines(spark, rows), _cat(spark, CATALOGUE)))
    assert got["1\t2\t3"]["reason"] is None and list(got["1\t2\t3"]["features"]) == [1.0, 2.0, 3.0]
    assert got["1\t2\t"]["reason"] == "not_a_number"
    assert got["1\t2"]["reason"] == "wrong_width"
    assert got["1\t2\t3\t4"]["reason"] == "wrong_width"


@pytest.mark.parametrize("line,reason", [
    ("1 1:2 4:1", None),
    ("+1  2:3.0   3:1  ", None),
    ("0", None),
    ("2.0 4:1", None),
    ("x 1:2", "bad_label"),
    ("1 7:", "bad_token"),
    ("1 1:2 a:1", "bad_token"),
    ("1 0:2", "index_out_of_range"),
    ("1 5:2", "index_out_of_range"),
    ("1 3:2 2:1", "unsorted"),
    ("1 2:2 2:1", "unsorted"),
])
def test_libsvm_reasons(spark, line, reason):
    got = L.parse_libsvm(_lines(spark, [("sel4", line)]), _cat(spark, SELECTION)).first()
    assert not got["comment"]
    assert got["reason"] == reason


def test_libsvm_values_and_comments(spark):
    rows = [("sel4", "+1 1:2 4:1"), ("sel4", "  # exported batch"), ("sel4", ""), ("other", "# note")]
    got = _by_line(L.parse_libsvm(_lines(spark, rows), _cat(spark, SELECTION)))
    row = got["+1 1:2 4:1"]
    assert row["label"] == 1.0 and list(row["indices"]) == [0, 3] and list(row["vals"]) == [2.0, 1.0]
    for c in ["  # exported batch", "", "# note"]:
        assert got[c]["comment"] and got[c]["reason"] is None


def test_copies_count_once(spark):
    df = _lines(spark, [("tsv2", "1\t2\t1\t1")])
    doubled = df.unionByName(df)
    assert L.labelled_rows(doubled, _cat(spark, CATALOGUE)).count() == 1


def test_negative_zero_is_the_label_zero(spark):
    from kestrel.sources.lines import parse_labelled

    lines = spark.createDataFrame([(1, "d", "1\t-0\t1"), (2, "d", "1\t0\t1")], "line_id long, dataset string, line string")
    datasets = spark.createDataFrame([("d", 1)], "dataset string, n_features int")
    assert {str(r["label"]) for r in parse_labelled(lines, datasets).collect()} == {"0.0"}


def test_json_without_plain_numbers_is_refused():
    import pandas as pd

    from kestrel.functions.vectorized import json_object_status

    texts = pd.Series(['{"regParam": NaN}', '{"regParam": 1}', None])
    assert json_object_status(texts).tolist() == ["bad_json", "ok", "ok"]


def test_lines_are_parsed_once(spark):
    lines = _lines(spark, [("tsv2", "0.5\t2\t1\t1"), ("tsv2", "x")])
    for rows in (L.labelled_rows(lines, _cat(spark, CATALOGUE)), L.unlabelled_rows(lines, _cat(spark, CATALOGUE)),
                 L.libsvm_rows(lines, _cat(spark, SELECTION))):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert "RLIKE" in plan and not [step for step in plan.splitlines() if "Filter" in step and "RLIKE" in step]
