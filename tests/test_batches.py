"""Daily merges applied in steps, with reruns, equal one merge of everything."""

import datetime as dt

from kestrel.plans import batches
from kestrel.plans.batches import apply_daily_batches, read_merged

UTC = dt.timezone.utc


def _rows(spark):
    base = dt.datetime(2026, 3, 1, 23, 30, tzinfo=UTC)
    data = []
    for i in range(40):
        when = base + dt.timedelta(hours=7 * i)
        data.append((i, "d", [float(i)], float(i % 2), None, when))
    # An id seen again two days later (a copy) keeps its first day.
    data.append((3, "d", [3.0], 1.0, None, base + dt.timedelta(days=5)))
    return spark.createDataFrame(
        data, "line_id bigint, dataset string, features array<double>, label double, "
              "weight double, ingested_at timestamp")


def _snapshot(spark, table):
    return sorted(map(tuple, read_merged(spark, table).select("line_id", "first_batch").collect()))


def test_stepwise_equals_single_pass(spark, tmp_path):
    rows = _rows(spark)
    one = str(tmp_path / "one")
    apply_daily_batches(spark, rows, one)
    steps = str(tmp_path / "steps")
    last = None
    seen = []
    while True:
        new_last = apply_daily_batches(spark, rows, steps, max_days=2)
        if new_last == last:
            break
        snap = _snapshot(spark, steps)
        assert all(r in snap for r in seen)      # earlier rows never change
        seen, last = snap, new_last
    assert _snapshot(spark, one) == _snapshot(spark, steps)
    ids = [r[0] for r in _snapshot(spark, one)]
    assert len(ids) == len(set(ids)) == 40
    first = dict(_snapshot(spark, one))
    assert str(first[3]) == "2026-03-02"


def test_rerun_is_a_no_op(spark, tmp_path):
    rows = _rows(spark)
    table = str(tmp_path / "t")
    a = apply_daily_batches(spark, rows, table)
    before = _snapshot(spark, table)
    b = apply_daily_batches(spark, rows, table)
    assert a == b and before == _snapshot(spark, table)


def test_batches_are_utc_days_in_any_session_zone(spark, tmp_path):
    rows = _rows(spark)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        apply_daily_batches(spark, rows, str(tmp_path / "la"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    apply_daily_batches(spark, rows, str(tmp_path / "utc"))
    assert _snapshot(spark, str(tmp_path / "la")) == _snapshot(spark, str(tmp_path / "utc"))


def test_nothing_is_lost_when_a_run_stops_before_its_mark(spark, tmp_path, monkeypatch):
    rows = _rows(spark)
    table = str(tmp_path / "stopped")
    monkeypatch.setattr(batches, "_last_applied", lambda *_: None)  # as if the mark had never been written
    apply_daily_batches(spark, rows.where("line_id != 1"), table)
    apply_daily_batches(spark, rows, table)
    whole = str(tmp_path / "whole")
    apply_daily_batches(spark, rows, whole)
    assert _snapshot(spark, table) == _snapshot(spark, whole)


def test_lines_that_land_after_their_day_was_applied_are_merged(spark, tmp_path):
    rows = _rows(spark)
    table = str(tmp_path / "late")
    last = apply_daily_batches(spark, rows.where("line_id NOT IN (0, 7)"), table)
    before = _snapshot(spark, table)
    assert apply_daily_batches(spark, rows, table) == last
    after = _snapshot(spark, table)
    assert set(before) < set(after) and [i for i, _ in after] == list(range(40))
