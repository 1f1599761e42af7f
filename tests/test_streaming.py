"""Streams stopped and restarted over a landing folder give the batch answer."""

import os

import pyarrow.parquet as pq
import pytest

from kestrel.plans.ingest import dataset_validation_report, training_rows
from kestrel.sources.tables import catalogue
from kestrel.streaming import jobs as S
from kestrel.streaming.lines import read_batches, run_available, stream_root


def _land(folder, landing, table, parts):
    """Copy a line table into ``landing`` as several files, in arrival order."""
    t = pq.read_table(os.path.join(folder, f"{table}.parquet")).sort_by("ingested_at")
    n = t.num_rows
    cuts = [round(n * i / parts) for i in range(parts + 1)]
    chunks = [t.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]
    return chunks


@pytest.fixture
def landing(tmp_path):
    d = tmp_path / "landing"
    d.mkdir()
    return str(d)


def test_ingest_survives_restart_and_redelivery(spark, sf0001, landing, tmp_path):
    chunks = _land(sf0001, landing, "train_lines", 2)
    cat = catalogue(spark, sf0001)
    root = str(tmp_path / "out")
    pq.write_table(chunks[0], os.path.join(landing, "train_lines-000.parquet"))
    run_available(S.ingest_labelled_stream(spark, landing, cat, root))
    first = read_batches(spark, f"{root}/table").count()
    # The rest arrives, together with a late redelivery of early lines.
    pq.write_table(chunks[1], os.path.join(landing, "train_lines-001.parquet"))
    pq.write_table(chunks[0].slice(0, 25), os.path.join(landing, "train_lines-002.parquet"))
    run_available(S.ingest_labelled_stream(spark, landing, cat, root))
    got = read_batches(spark, f"{root}/table")
    want = training_rows(spark, sf0001)
    assert 0 < first < got.count()
    assert got.count() == want.count()
    assert got.select("line_id").distinct().count() == got.count()
    key = ["line_id", "label", "weight"]
    assert sorted(map(tuple, got.select(*key).collect())) == sorted(map(tuple, want.select(*key).collect()))


def test_label_counts_do_not_double_count(spark, sf0001, landing, tmp_path):
    chunks = _land(sf0001, landing, "train_lines", 3)
    cat = catalogue(spark, sf0001)
    root = str(tmp_path / "counts")
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(landing, f"train_lines-{i:03d}.parquet"))
        pq.write_table(chunk.slice(0, 5), os.path.join(landing, f"train_lines-{i:03d}-again.parquet"))
        run_available(S.label_counts_stream(spark, landing, cat, root))
    got = {(r["dataset"], r["label"]): r["n_rows"] for r in
           read_batches(spark, f"{root}/counts").collect()}
    rows = training_rows(spark, sf0001).join(
        cat.where("task = 'classification'").select("dataset"), "dataset", "left_semi")
    want = {(r["dataset"], r["label"]): r["count"] for r in rows.groupBy("dataset", "label").count().collect()}
    assert got == want


def test_stream_select_mim_equals_batch(spark, sf0001):
    from kestrel.plans.selection import select_mim

    got = sorted(map(tuple, S.stream_select_mim(spark, sf0001).select("dataset", "rank", "feature").collect()))
    want = sorted(map(tuple, select_mim(spark, sf0001).select("dataset", "rank", "feature").collect()))
    assert got == want


def test_stream_reads_a_table_of_part_files(spark, sf0001, landing, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/train_lines.parquet")
    lines.repartition(4).write.parquet(f"{landing}/train_lines.parquet")
    root = str(tmp_path / "parts")
    run_available(S.ingest_labelled_stream(spark, landing, catalogue(spark, sf0001), root))
    assert read_batches(spark, f"{root}/table").count() == training_rows(spark, sf0001).count()


def test_jobs_go_on_after_a_stop(spark, sf0001, landing):
    chunks = _land(sf0001, landing, "train_lines", 2)
    for table in ("datasets", "score_lines", "libsvm_lines"):
        pq.write_table(pq.read_table(f"{sf0001}/{table}.parquet"), f"{landing}/{table}.parquet")
    put = lambda chunk, n: pq.write_table(chunk, f"{landing}/train_lines-{n}.parquet")
    counted = lambda: {(r["source"], r["dataset"]): tuple(r)[2:] for r in S.stream_validation_report(spark, landing).collect()}
    put(chunks[0], 0)
    first = counted()
    root = stream_root(spark, landing, "validation", ["train_lines", "score_lines", "libsvm_lines"])
    batches = os.listdir(f"{root.removeprefix('file:')}/counts")
    put(chunks[1], 1)
    put(chunks[0].slice(0, 25), 2)
    want = {(r["source"], r["dataset"]): (r["n_valid"], r["n_comment"], r["n_invalid"]) for r in dataset_validation_report(spark, sf0001).collect()}
    assert first != want == counted()
    assert set(batches) < set(os.listdir(f"{root.removeprefix('file:')}/counts"))  # earlier batches stay
    put(chunks[0], 1)  # replaced: the stream has to start anew
    assert counted() == first
