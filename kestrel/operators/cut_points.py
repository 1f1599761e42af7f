"""Cut continuous features where the cuts tell most about the label.

A feature's rows are halved at the threshold that leaves the least label
entropy, as long as the gain is worth the description of the cut (the minimum
description length rule of Fayyad and Irani), and both halves are cut in turn.

The distinct values of all features are counted once, with their labels.  A
task takes all cuts of a feature together, as long as its counts are few enough
(``TOGETHER``).  Features with more values are first cut by Spark, one cut of
every wide stretch in each round, until all stretches are short enough for a
task; so no task holds more, however many values a feature has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.cuts import cut_stretch
from kestrel.operators.distributions import FEATURE, cumulative
from kestrel.operators.labels import encode_labels, label_dictionary
from kestrel.session import remove_at_exit, scratch_path

STRETCH = [*FEATURE, "low", "high"]

# Counts, of values by labels, that one task cuts together; bounds its memory.
TOGETHER = 4_000_000


def _kept(table: DataFrame, name: str) -> DataFrame:
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    remove_at_exit(table.sparkSession, path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def labelled_values(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Distinct values ``x`` of every feature with their rows of each label, and the names of those counts.

    There is a count for each class index, as many as the dataset with most labels has.
    """
    dictionary = label_dictionary(rows, ["dataset"])
    n_labels = (dictionary.agg(F.max("label_index")).first()[0] or 0) + 1
    cells = encode_labels(rows, dictionary, ["dataset"]).select(
        "dataset", "label_index", F.posexplode("features").alias("feature", "x"))
    labels = [f"{k}" for k in range(n_labels)]
    values = cells.groupBy(*FEATURE, "x").agg(*[F.count_if(F.col("label_index") == int(k)).alias(k) for k in labels])
    return _kept(values, "labelled-values"), labels


def _spread(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(count)).otherwise(0.0)


def _total(columns: list[Column]) -> Column:
    return sum(columns[1:], columns[0])


def _described(counts: list[Column]) -> tuple[Column, Column, Column]:
    """Rows, labels and entropy times rows of a set with these label counts."""
    n = _total(counts)
    return n, _total([(c > 0).cast("int") for c in counts]), _spread(n) - _total([_spread(c) for c in counts])


def supervised_cuts(rows: DataFrame) -> DataFrame:
    """``dataset, feature, threshold`` of every worthwhile cut.

    ``rows`` has ``dataset, features, label``.  Thresholds are midpoints
    between neighbouring values; of equally good ones, to nine decimals, the
    lowest is taken.
    """
    values, labels = labelled_values(rows)
    most = max(1, TOGETHER // len(labels))
    wide = _kept(values.groupBy(*FEATURE).agg(F.count(F.lit(1)).alias("high")).where(F.col("high") > most), "wide-features")
    short = values.join(wide, FEATURE, "left_anti").withColumn("low", F.lit(0).cast("long"))
    cuts = None
    if not wide.isEmpty():
        cuts, rest = wide_cuts(values.join(wide, FEATURE, "left_semi"), labels, most)
        short = short.unionByName(rest)
    found = short.groupBy(*FEATURE, "low").applyInArrow(cut_stretch(labels), "dataset string, feature int, threshold double")
    return _kept(found if cuts is None else found.unionByName(cuts), "cuts")


def wide_cuts(values: DataFrame, labels: list[str], most: int) -> tuple[DataFrame, DataFrame]:
    """Cut features until no stretch that may be cut again has more than ``most`` values.

    Returns the cuts as ``dataset, feature, threshold``, and the values of the
    stretches that are left, each known by its feature and ``low``.
    """
    running = _kept(cumulative(values.withColumn("place", F.lit(1)), ["place", *labels]).drop("place").withColumnRenamed(
        "upto_place", "place"), "running-values")
    stretches = running.groupBy(*FEATURE).agg(
        F.lit(0).cast("long").alias("low"), F.max("place").alias("high"),
        *[F.lit(0).cast("long").alias(f"from_{k}") for k in labels], *[F.max(f"upto_{k}").alias(f"to_{k}") for k in labels])
    cuts, short = [], []
    while not stretches.isEmpty():
        best = _kept(best_cuts(running, stretches, len(labels)), "best-cuts")
        cuts.append(best.select(*FEATURE, "place"))
        left = best.select(*FEATURE, "low", F.col("place").alias("high"), *[f"from_{k}" for k in labels],
                           *[F.col(f"cut_{k}").alias(f"to_{k}") for k in labels])
        right = best.select(*FEATURE, F.col("place").alias("low"), "high", *[F.col(f"cut_{k}").alias(f"from_{k}") for k in labels],
                            *[f"to_{k}" for k in labels])
        halves = left.unionByName(right)
        short.append(halves.where(F.col("high") - F.col("low") <= most).select(*STRETCH))
        stretches = halves.where(F.col("high") - F.col("low") > most)
    sides = reduce(DataFrame.unionByName, cuts).select(
        *FEATURE, F.col("place").alias("cut"), F.explode(F.array("place", F.col("place") + 1)).alias("place"))
    thresholds = sides.join(running, [*FEATURE, "place"]).groupBy(*FEATURE, "cut").agg((F.sum("x") / 2).alias("threshold")).drop("cut")
    rest = running.join(reduce(DataFrame.unionByName, short), FEATURE).where("place > low AND place <= high")
    return thresholds, rest.select(*values.columns, "low")


def best_cuts(values: DataFrame, stretches: DataFrame, n_labels: int) -> DataFrame:
    """The best cut of each stretch that is worth it: the last ``place`` below it, with the label counts there."""
    labels = range(n_labels)
    below = [F.col(f"upto_{k}") - F.col(f"from_{k}") for k in labels]
    above = [F.col(f"to_{k}") - F.col(f"upto_{k}") for k in labels]
    left = _described(below)[2] + _described(above)[2]
    ends = [*(f"from_{k}" for k in labels), *(f"to_{k}" for k in labels)]
    n = _total([F.col(f"to_{k}") - F.col(f"from_{k}") for k in labels])
    inside = values.join(stretches, FEATURE).where("place > low AND place < high").withColumn("rank", F.rint(left / n * 1e9))
    # Places and running counts grow together, so their minima belong to the same value.  Plain minima need no sort.
    lowest = inside.groupBy(*STRETCH).agg(F.min("rank").alias("rank"))
    chosen = inside.join(lowest, [*STRETCH, "rank"]).groupBy(*STRETCH, *ends).agg(
        F.min("place").alias("place"), *[F.min(f"upto_{k}").alias(f"cut_{k}") for k in labels])
    whole = _described([F.col(f"to_{k}") - F.col(f"from_{k}") for k in labels])
    one = _described([F.col(f"cut_{k}") - F.col(f"from_{k}") for k in labels])
    two = _described([F.col(f"to_{k}") - F.col(f"cut_{k}") for k in labels])
    entropy = lambda part: part[2] / part[0]
    cost = (F.log2(whole[0] - 1) + F.log2(F.pow(F.lit(3.0), whole[1]) - 2)
            - whole[1] * entropy(whole) + one[1] * entropy(one) + two[1] * entropy(two))
    return chosen.where(whole[2] - one[2] - two[2] > cost)


def binned(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Replace each feature value by the number of its feature's thresholds below it.

    Returns the sparse rows ``dataset, label, indices, vals, n_features`` that
    the selection operators take, with bin 0 left out.
    """
    by_feature = cuts.groupBy(*FEATURE).agg(F.collect_list("threshold").alias("thresholds"))
    by_dataset = by_feature.groupBy("dataset").agg(F.map_from_entries(F.collect_list(F.struct("feature", "thresholds"))).alias("cuts"))
    bins = F.transform("features", lambda x, j: F.size(F.filter(
        F.coalesce(F.try_element_at("cuts", j), F.array().cast("array<double>")), lambda t: t < x)))
    filled = F.filter(F.transform("bins", lambda b, j: F.struct(j.alias("index"), b.cast("double").alias("bin"))), lambda e: e["bin"] > 0)
    return rows.join(by_dataset, "dataset", "left").withColumn(
        "cuts", F.coalesce("cuts", F.create_map().cast("map<int,array<double>>"))).withColumn("bins", bins).withColumn("filled", filled).select(
        "dataset", "label", F.col("filled.index").alias("indices"), F.col("filled.bin").alias("vals"), F.size("features").alias("n_features"))
