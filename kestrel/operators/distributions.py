"""Exact distributions of feature values, for features with any number of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import remove_at_exit, scratch_path

FEATURE = ["dataset", "feature"]


def feature_values(rows: DataFrame, count: str) -> DataFrame:
    """``dataset, feature, x`` and how many rows have that value, as ``count``."""
    cells = rows.select("dataset", F.posexplode("features").alias("feature", "x"))
    return cells.groupBy(*FEATURE, "x").agg(F.count(F.lit(1)).alias(count))


def cumulative(values: DataFrame, counts: list[str]) -> DataFrame:
    """Add ``upto_<count>``: the sum of each count over a feature's values up to ``x``.

    Values are dealt to tasks by range, and each range enters the later ones by
    its totals only, so no task holds all values of a feature.  The ranges are
    written down first: a task that runs again must find the same ones.
    """
    spark = values.sparkSession
    path = scratch_path(spark, "value-ranges")
    ranged = values.repartitionByRange(*FEATURE, "x").withColumn("part", F.spark_partition_id())
    ranged.write.parquet(path)
    remove_at_exit(spark, path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    earlier = Window.partitionBy(*FEATURE).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*FEATURE, "part").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    starts = ranged.groupBy(*FEATURE, "part").agg(*[F.sum(c).alias(c) for c in counts]).select(
        *FEATURE, "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in counts])
    return ranged.join(starts, [*FEATURE, "part"]).select(
        *values.columns, *[(F.col(f"before_{c}") + F.sum(c).over(inside)).alias(f"upto_{c}") for c in counts])


def distribution_distance(left: DataFrame, right: DataFrame) -> DataFrame:
    """Largest difference between two samples' shares of rows up to any value.

    Returns ``dataset, feature, n_left, n_right, distance`` for the features
    that both sides have (the Kolmogorov-Smirnov distance).
    """
    both = feature_values(left, "left").join(feature_values(right, "right"), [*FEATURE, "x"], "full").fillna(
        0, ["left", "right"])
    ranked = cumulative(both, ["left", "right"])
    n = ranked.groupBy(*FEATURE).agg(F.sum("left").alias("n_left"), F.sum("right").alias("n_right")).where(
        "n_left > 0 AND n_right > 0")
    gap = F.abs(F.col("upto_left") / F.col("n_left") - F.col("upto_right") / F.col("n_right"))
    return ranked.join(n, FEATURE).groupBy(*FEATURE, "n_left", "n_right").agg(F.max(gap).alias("distance"))


def split_thresholds(rows: DataFrame, bins: int = 32) -> DataFrame:
    """Thresholds between a feature's values that cut its rows into even bins.

    Returns ``dataset, feature, bin, threshold``.  With at most ``bins``
    distinct values, all midpoints between neighbours are thresholds.  With
    more, the ``k``-th lies before the first value at which the rows so far
    are nearer to ``k / bins`` of all rows below it than up to it, but at least
    one value behind the threshold before.
    """
    values = cumulative(feature_values(rows, "n").withColumn("one", F.lit(1)), ["n", "one"]).select(
        *FEATURE, "x", "n", F.col("upto_n").alias("rows"), F.col("upto_one").alias("place"))
    sums = values.groupBy(*FEATURE).agg(F.sum("n").alias("total"), F.max("place").alias("n_values"))
    # The last share that a value is beyond; whole numbers keep it exact.
    passed = F.expr(f"((2 * rows - n) * {bins} - 1) div (2 * total)")
    inner = values.where("place > 1").join(sums, FEATURE)
    first = (inner.where(F.col("n_values") > bins).groupBy(*FEATURE, passed.alias("passed")).agg(F.min("place").alias("place"))
             .where("passed > 0").select(*FEATURE, "place", F.explode(F.sequence(F.lit(1).cast("long"), "passed")).alias("bin"))
             .groupBy(*FEATURE, "bin").agg(F.min("place").alias("place")))
    so_far = Window.partitionBy(*FEATURE).orderBy("bin")  # over fewer than ``bins`` rows
    even = first.select(*FEATURE, "bin", (F.col("bin") + F.max(F.col("place") - F.col("bin")).over(so_far)).alias("place"))
    every = inner.where(F.col("n_values") <= bins).select(*FEATURE, (F.col("place") - 1).alias("bin"), "place")
    neighbours = even.unionByName(every).select(*FEATURE, "bin", F.explode(F.array(F.col("place") - 1, "place")).alias("place"))
    return neighbours.join(values, [*FEATURE, "place"]).groupBy(*FEATURE, "bin").agg(
        (F.sum("x") / 2).alias("threshold"), F.count(F.lit(1)).alias("sides")).where("sides = 2").drop("sides")
