"""Several selection methods on one table, and the report they produce.

``select_features`` checks every method name before any job runs, runs the
information criteria together (one staged input, shared pair statistics) and
the lasso search per dataset, and returns one ranked list per method in the
order the methods were asked for, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.information import CRITERIA, select_features as greedy_paths
from kestrel.operators.lasso import lasso_selection
from kestrel.sources.staging import stage_by_dataset

METHODS = (*CRITERIA, "lasso")

RESULT = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("method_pos", T.IntegerType()),
    T.StructField("method", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])


def check_methods(methods: list[str]) -> None:
    """At least one method, and every name exactly one of :data:`METHODS`."""
    if not methods:
        raise ValueError("no selection method given")
    unknown = [m for m in methods if m not in METHODS]
    if unknown:
        raise ValueError(f"unknown selection methods {unknown}; known: {list(METHODS)}")


def select_features(rows: DataFrame, methods: list[str], k: int) -> DataFrame:
    """Run ``methods`` on every dataset of sparse ``rows`` with ``k`` features each.

    ``rows`` has ``dataset, label, indices, vals, n_features``.  ``k`` must be
    at least 1 and is clamped to each dataset's width.
    """
    check_methods(methods)
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = rows.sparkSession
    staged = stage_by_dataset(rows.select("dataset", "label", "indices", "vals", "n_features"),
                              "select-rows")
    widths = {r["dataset"]: int(r["n"]) for r in
              staged.groupBy("dataset").agg(F.max("n_features").alias("n")).collect()}
    info = sorted({m for m in methods if m != "lasso"})
    paths: dict[tuple[str, str], list] = {}
    if info:
        plan = [(ds, m, min(k, d)) for ds, d in sorted(widths.items()) for m in info]
        for ds, m, rank, j, s in greedy_paths(staged, plan):
            paths.setdefault((ds, m), []).append((rank, j, s))
    if "lasso" in methods:
        for ds, rank, j, s in lasso_selection(staged, {ds: min(k, d) for ds, d in widths.items()}):
            paths.setdefault((ds, "lasso"), []).append((rank, j, s))
    out = [(ds, pos, m, r, j, s)
           for ds in sorted(widths)
           for pos, m in enumerate(methods, start=1)
           for r, j, s in paths.get((ds, m), [])]
    return spark.createDataFrame(out, RESULT)


def report_of(selected: DataFrame, slots: DataFrame, key: str) -> DataFrame:
    """One line per slot (``key, method_pos, method``): the name, then the positions, tab-separated.

    A method that chose nothing still gets its line (the name alone).
    """
    per_slot = selected.groupBy(key, "method_pos").agg(
        F.array_sort(F.collect_list(F.struct("rank", "feature"))).alias("picks"))
    positions = F.coalesce(F.col("picks.feature").cast("array<string>"), F.array().cast("array<string>"))
    return slots.join(per_slot, [key, "method_pos"], "left").select(
        key, "method_pos", F.concat_ws("\t", "method", positions).alias("line"))


def report_lines(selected: DataFrame, methods: list[str], datasets: list[str]) -> DataFrame:
    """The report of :func:`select_features`: a line per dataset and method asked for."""
    slots = selected.sparkSession.createDataFrame(
        [(ds, pos, m) for ds in datasets for pos, m in enumerate(methods, start=1)],
        "dataset string, method_pos int, method string")
    return report_of(selected, slots, "dataset")
