"""Mutual-information feature selection on sparse rows.

Input rows carry ``dataset, label, indices, vals, n_features``: the stored
(non-zero) entries of a sparse feature vector with 0-based positions.  Values
and labels are treated as categories; an absent position has value 0.

Scores, with base-2 logarithms and ``p`` the share of rows:

* ``rel(X)    = I(X;Y)``
* ``red(s)    = I(X;X_s)``
* ``cond(s)   = I(X;X_s | Y) = sum_y p(y) I(X;X_s | Y=y)``

Criteria (``S`` the features chosen so far):

=======  ========================================
mim      ``rel``
mifs     ``rel - sum_S red``               (beta = 1)
jmi      ``rel - mean_S (red - cond)``
mrmr     ``rel - mean_S red``
icap     ``rel - sum_S max(0, red - cond)``
if       ``rel - max_S (red - cond)``
=======  ========================================

How the work is laid out:

* Counts never expand a row to all ``d`` positions.  Each row explodes only
  its stored entries plus one marker entry; zero cells are derived by
  subtracting the non-zero counts from row totals.  Features that never
  appear score 0 and still rank.
* Entropies come from sums of ``c log2 c`` over marginals, so mutual
  information needs no per-cell joins.
* A greedy round needs only the pairs with the feature picked last, for
  every dataset and criterion at once: the picks go to the tasks that read
  the rows, which count ``(dataset, s, j, x, x_s, y)`` with array operations
  (see :mod:`kestrel.functions.pairs`).  What is shuffled are those counts: a
  contingency table per pick, of features x values x values x labels,
  whatever the number of rows.  No rows are shuffled, however large a dataset
  is, and rows are never joined to rows.
* Each pass also computes the pairs of the best runner-up candidates, more of
  them the more steps are to go, so one pass over the rows usually serves
  several greedy steps and long selections need few passes.
* The running penalties never leave the executors: a task per dataset takes all
  its criteria as far as the computed pairs reach.  It holds a few numbers for
  every feature and computed pick, whatever the number of rows; the driver
  sees the picks alone.  A pair computed for one criterion serves the others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.greedy import SCORE_DECIMALS, advance
from kestrel.functions.pairs import count_pairs
from kestrel.session import scratch_root
from kestrel.sources.staging import stage_by_dataset

CRITERIA = ("mim", "mifs", "jmi", "mrmr", "icap", "if")

# Least number of extra candidates whose pairs are computed alongside each pick; a pass over the rows then often serves several rounds.
SPECULATIVE_PICKS = 8

_LOG2 = float(np.log(2.0))


def _log2(c: Column) -> Column:
    return F.log(c) / F.lit(_LOG2)


def _entries(indices: Column, vals: Column) -> Column:
    """Stored entries as ``struct(j, x)`` plus a ``(-1, 0)`` row marker.

    Built from code-generated array functions only; stored zeros are dropped
    after the explode by :func:`_keep_entry`.
    """
    stored = F.arrays_zip(indices.cast("array<int>").alias("j"), vals.cast("array<double>").alias("x"))
    marker = F.array(F.struct(F.lit(-1).alias("j"), F.lit(0.0).alias("x")))
    return F.concat(stored, marker)


def _keep_entry(e: Column) -> Column:
    """The row marker and every non-zero stored value."""
    return (e["j"] < 0) | (e["x"] != 0)


def value_at(indices: Column, vals: Column, position: Column) -> Column:
    """Value of a sparse row at a 0-based position (0 when absent)."""
    pos = F.array_position(indices, position).cast("int")
    return F.when(pos > 0, F.element_at(vals, pos)).otherwise(F.lit(0.0)).cast("double")


def _f(c: Column) -> Column:
    """``c * log2(c)``, with ``f(0) = 0``: the building block of entropies.

    For a table of counts ``c_a`` summing to ``n``, ``H(A) = log2(n) -
    G(A) / n`` with ``G(A) = sum_a f(c_a)``; mutual information then follows
    from sums of ``G`` over marginals, so no per-cell joins are needed.
    """
    return F.when(c > 0, c * _log2(c)).otherwise(F.lit(0.0))


def relevance_cells(rows: DataFrame) -> DataFrame:
    """Value-by-label counts ``dataset, j, x, y, c`` of the stored entries.

    Each row contributes its non-zero entries plus one marker (``j = -1``)
    that counts rows per label.  The result is bounded by features x values
    x labels, whatever the number of rows, and it merges by addition, so a
    stream can keep it as running state.
    """
    return (
        rows.select("dataset", F.col("label").cast("double").alias("y"),
                    F.explode(_entries(F.col("indices"), F.col("vals"))).alias("e"))
        .where(_keep_entry(F.col("e")))
        .select("dataset", "y", F.col("e.j").alias("j"), F.col("e.x").alias("x"))
        .groupBy("dataset", "j", "x", "y")
        .agg(F.count("*").cast("double").alias("c"))
    )


def relevance_table(rows: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """Per dataset and present feature: entropy terms and ``I(X;Y)``.

    Returns ``dataset, feature, n_values, h_feature, h_label, mi, g_x, g_xy,
    g_y, n``.  Only features with at least one stored non-zero entry appear;
    any other position is constant 0 (one value, no entropy, no information).
    The zero cell of a feature is ``n_y - (non-zero count)``, so rows are never
    expanded to every position.  ``cells`` may be given precomputed (see
    :func:`relevance_cells`).
    """
    if cells is None:
        # The cell table is small and feeds several aggregates; a reliable
        # checkpoint keeps the row scan to one pass and survives executor loss.
        cells = _checkpointed(relevance_cells(rows))
    labels = cells.where(F.col("j") < 0).select("dataset", "y", F.col("c").alias("n_y"))
    per_ds = labels.groupBy("dataset").agg(
        F.sum("n_y").alias("n"), F.sum(_f(F.col("n_y"))).alias("g_y"))
    nz = cells.where(F.col("j") >= 0)
    # G(X, Y): non-zero cells, plus the zero cell of each label.
    by_y = nz.groupBy("dataset", "j", "y").agg(
        F.sum("c").alias("s"), F.sum(_f(F.col("c"))).alias("fc"))
    g_xy = (
        by_y.join(labels, ["dataset", "y"])
        .groupBy("dataset", "j")
        .agg(F.sum(F.col("fc") + _f(F.col("n_y") - F.col("s")) - _f(F.col("n_y"))).alias("g_xy_part"))
    )
    # G(X): non-zero values, plus the zero value.
    by_x = nz.groupBy("dataset", "j", "x").agg(F.sum("c").alias("c_x"))
    g_x = by_x.groupBy("dataset", "j").agg(
        F.sum(_f(F.col("c_x"))).alias("g_x_nz"),
        F.sum("c_x").alias("s"),
        F.count("*").alias("n_nonzero_values"),
    )
    out = (
        g_x.join(g_xy, ["dataset", "j"]).join(per_ds, "dataset")
        .select(
            "dataset", F.col("j").alias("feature"), "n", "g_y",
            (F.col("g_x_nz") + _f(F.col("n") - F.col("s"))).alias("g_x"),
            (F.col("g_xy_part") + F.col("g_y")).alias("g_xy"),
            (F.col("n_nonzero_values") + F.when(F.col("n") > F.col("s"), 1).otherwise(0))
            .alias("n_values"),
        )
    )
    n, lg = F.col("n"), _log2(F.col("n"))
    result = out.select(
        "dataset", "feature", "n_values",
        (lg - F.col("g_x") / n).alias("h_feature"),
        (lg - F.col("g_y") / n).alias("h_label"),
        (lg + (F.col("g_xy") - F.col("g_x") - F.col("g_y")) / n).alias("mi"),
        "g_x", "g_xy", "g_y", "n",
    )
    return result


def dataset_totals(rows: DataFrame) -> DataFrame:
    """``dataset, n_features, n, g_y``: width, rows and label term of each dataset."""
    counts = rows.groupBy("dataset", "n_features", F.col("label").cast("double").alias("y")).agg(
        F.count("*").cast("double").alias("n_y"))
    return counts.groupBy("dataset", "n_features").agg(
        F.sum("n_y").alias("n"), F.sum(_f(F.col("n_y"))).alias("g_y"))


def pair_table(rows: DataFrame, picks: dict[str, list[int]]) -> DataFrame:
    """Entropy terms of every present feature jointly with each picked one.

    ``picks`` lists positions ``s`` by dataset.  Returns ``dataset, s, feature, g2, g3``:
    the parts of ``G(X, X_s)`` and ``G(X, X_s, Y)`` contributed by the
    candidate ``X`` beyond ``G(X_s)`` and ``G(X_s, Y)``.  With ``G(X)`` and
    ``G(X, Y)`` from :func:`relevance_table`::

        red  = log2(n) + (g2 - G(X)) / n
        cond = (g3 - G(X, Y) + G(Y)) / n

    A feature without stored entries has ``g2 = g3 = 0`` and ``red = cond = 0``.

    The row pass counts ``(dataset, s, j, x, x_s, y)`` where the rows lie, so
    only counts are shuffled.  Sums of ``c log2 c`` over those counts follow in
    grouped aggregates, so a feature may have any number of values.
    """
    counted = rows.select("dataset", F.col("label").cast("double").alias("y"), F.col("indices").cast("array<int>"),
                          F.col("vals").cast("array<double>")).mapInArrow(count_pairs(picks), PAIR_COUNTS)
    cells = _checkpointed(counted.groupBy("dataset", "s", "j", "x", "xs", "y").agg(F.sum("c").alias("c")))
    pick, candidate = ["dataset", "s"], ["dataset", "s", "j"]
    rows_xsy = cells.where("j < 0").select(*pick, "xs", "y", F.col("c").alias("m"))
    rows_xs = rows_xsy.groupBy(*pick, "xs").agg(F.sum("m").alias("m"))
    present = cells.where("j >= 0")

    def beyond_pick(counts: DataFrame, totals: DataFrame, cell: list[str], name: str) -> DataFrame:
        """Per candidate, the term that its values and its zeros add in every cell of the pick."""
        by_cell = counts.groupBy(*candidate, *cell).agg(F.sum("c").alias("s_c"), F.sum(_f(F.col("c"))).alias("f_c"))
        added = F.col("f_c") + _f(F.col("m") - F.col("s_c")) - _f(F.col("m"))
        return by_cell.join(totals, [*pick, *cell]).groupBy(*candidate).agg(F.sum(added).alias(name))

    g3 = beyond_pick(present, rows_xsy, ["xs", "y"], "g3")
    without_label = present.groupBy(*candidate, "x", "xs").agg(F.sum("c").alias("c"))
    g2 = beyond_pick(without_label, rows_xs, ["xs"], "g2")
    return g2.join(g3, candidate).select("dataset", "s", F.col("j").alias("feature"), "g2", "g3")


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a small intermediate table in the checkpoint folder."""
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def select_features(rows: DataFrame, plan: list[tuple[str, str, int]]) -> list[tuple]:
    """Run greedy criteria; ``plan`` lists ``(dataset, method, k)`` paths.

    Returns ``(dataset, method, rank, feature, score)`` tuples, ranks from 1.
    ``k`` is clamped to the dataset's width.  ``rows`` should be a staged
    (materialised) table, since every pass reads it again.
    """
    asked: dict[str, dict[str, int]] = {}
    for ds, method, k in plan:
        if method not in CRITERIA:
            raise ValueError(f"unknown criterion {method!r}")
        longest = asked.setdefault(ds, {})
        longest[method] = max(longest.get(method, 0), int(k))
    rows = rows.where(F.col("dataset").isin(*asked))
    features = _checkpointed(dataset_totals(rows).join(
        relevance_table(rows).select("dataset", "feature", "mi", "g_x", "g_xy"), "dataset", "left"))
    spark = rows.sparkSession
    pairs = spark.createDataFrame([], PAIRS)
    computed: dict[str, list[int]] = {}
    while True:
        found = features.groupBy("dataset").cogroup(pairs.groupBy("dataset")).applyInPandas(
            advance(asked, computed, SPECULATIVE_PICKS), SELECTION_SCHEMA).collect()
        wanted = [(r["dataset"], r["feature"]) for r in found if r["method"] is None]
        if not wanted:
            break
        for ds, s in wanted:
            computed.setdefault(ds, []).append(s)
        # Only datasets with open paths are read (partition pruning on the staged table).
        active = rows.where(F.col("dataset").isin(*{ds for ds, _ in wanted}))
        picks: dict[str, list[int]] = {}
        for ds, s in wanted:
            picks.setdefault(ds, []).append(s)
        pairs = pairs.unionByName(_checkpointed(pair_table(active, picks)))
    picked: dict[tuple[str, str], list[tuple]] = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        picked.setdefault((r["dataset"], r["method"]), []).append(tuple(r))
    return [row for ds, method, k in plan for row in picked.get((ds, method), [])[:max(0, int(k))]]


PAIRS = "dataset string, s int, feature int, g2 double, g3 double"
PAIR_COUNTS = "dataset string, s int, y double, xs double, j int, x double, c double"

SELECTION_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])


def information_selection(rows: DataFrame, methods: list[str], k: int) -> DataFrame:
    """Top ``k`` features of every dataset for each criterion in ``methods``.

    Returns ``dataset, method, rank, feature, score``.  The input is read
    once, kept across rounds, and released at the end.
    """
    unknown = [m for m in methods if m not in CRITERIA]
    if unknown or not methods:
        raise ValueError(f"unknown or missing criteria {unknown}; known: {list(CRITERIA)}")
    spark: SparkSession = rows.sparkSession
    staged = stage_by_dataset(
        rows.select("dataset", "label", "indices", "vals", "n_features"), "selection-rows")
    datasets = [r["dataset"] for r in staged.select("dataset").distinct().collect()]
    plan = [(ds, m, k) for ds in sorted(datasets) for m in methods]
    return spark.createDataFrame(select_features(staged, plan), SELECTION_SCHEMA)


def top_by_relevance(relevance: DataFrame, positions: DataFrame, k: int) -> DataFrame:
    """The ``k`` positions of highest ``I(X;Y)`` per dataset, as a DataFrame.

    ``positions`` lists ``dataset, feature, n_features`` for every position, so
    features that never appear (score 0) still rank.  Scores compare after
    rounding; ties go to the lower position.  Only ``k`` rows per dataset are
    kept, with ``k`` clamped to the dataset's width.
    """
    scored = positions.join(relevance.select("dataset", "feature", "mi"),
                            ["dataset", "feature"], "left").select(
        "dataset", "feature", "n_features", F.coalesce("mi", F.lit(0.0)).alias("score"))
    order = Window.partitionBy("dataset").orderBy(
        F.round("score", SCORE_DECIMALS).desc(), F.col("feature").asc())
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= F.least(F.lit(k), F.col("n_features")))
        .select("dataset", F.col("rank").cast("int"), F.col("feature").cast("int"), "score")
    )
