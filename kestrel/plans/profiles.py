"""Label dictionaries and per-feature profiles of the training tables."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.distributions import distribution_distance, split_thresholds
from kestrel.operators.labels import encode_labels as attach_index
from kestrel.operators.labels import label_dictionary as dictionary_of
from kestrel.plans.ingest import scoring_rows, training_rows
from kestrel.session import scratch_root
from kestrel.sources.embeddings import quality_labels
from kestrel.sources.staging import stage_by_dataset
from kestrel.sources.tables import catalogue, read_table

# Tree learners consider at most this many bins per continuous feature.
MAX_BINS = 32

EMBEDDINGS_LABEL_DICTIONARY_SQL = """
WITH c AS (SELECT CAST(label AS DOUBLE) AS label, count(*) AS n_rows
           FROM embeddings WHERE label IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, CAST(label AS VARCHAR)) - 1 AS INTEGER) AS label_index,
       label, CAST(n_rows AS BIGINT) AS n_rows
FROM c
"""

LABELS_QUALITY_DICTIONARY_SQL = """
WITH d AS (SELECT DISTINCT ON (doc_id) doc_id, quality FROM labels WHERE quality IS NOT NULL),
c AS (SELECT CAST(quality AS DOUBLE) AS label, count(*) AS n_rows FROM d GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, CAST(label AS VARCHAR)) - 1 AS INTEGER) AS label_index,
       label, CAST(n_rows AS BIGINT) AS n_rows
FROM c
"""


def _classification_rows(spark: SparkSession, folder: str) -> DataFrame:
    cls = catalogue(spark, folder).where(F.col("task") == "classification").select("dataset")
    return training_rows(spark, folder).join(cls, "dataset", "left_semi")


def label_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Per classification dataset, labels numbered from 0 by frequency."""
    return dictionary_of(_classification_rows(spark, folder), ["dataset"]).select(
        "dataset", "label_index", "label", "n_rows")


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each classification training row with its label's class index."""
    rows = stage_by_dataset(_classification_rows(spark, folder).select("line_id", "dataset", "label"), "labels")
    return attach_index(rows, dictionary_of(rows, ["dataset"]), ["dataset"]).select(
        "line_id", "dataset", "label", "label_index")


def embeddings_label_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Embedding labels numbered from 0 by frequency."""
    e = read_table(spark, folder, "embeddings").where(F.col("label").isNotNull()).select(
        F.col("label").cast("double").alias("label"))
    return dictionary_of(e).select("label_index", "label", "n_rows")


def labels_quality_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Document quality values numbered from 0 by frequency."""
    return dictionary_of(quality_labels(spark, folder)).select("label_index", "label", "n_rows")


def _cells(rows: DataFrame) -> DataFrame:
    """``dataset, feature, x``: one row per training value (rows are narrow arrays)."""
    return rows.select("dataset", F.posexplode("features").alias("feature", "x"))


def feature_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, spreads and range of every feature of every TSV dataset.

    Spark ML's ``Summarizer`` aggregates whole feature vectors per dataset in
    mergeable partial buffers, so no row per value is ever created and a hot
    dataset is combined map-side before its one small merge.
    """
    rows = training_rows(spark, folder).select("dataset", array_to_vector("features").alias("v"))
    metrics = Summarizer.metrics("count", "mean", "variance", "min", "max")
    per_dataset = rows.groupBy("dataset").agg(metrics.summary(F.col("v")).alias("m")).select(
        "dataset", F.col("m.count").alias("n"),
        F.arrays_zip(
            vector_to_array("m.mean").alias("mean"), vector_to_array("m.variance").alias("var"),
            vector_to_array("m.min").alias("lo"), vector_to_array("m.max").alias("hi"),
        ).alias("z"),
    )
    n = F.col("n")
    return per_dataset.select("dataset", "n", F.posexplode("z").alias("feature", "s")).select(
        "dataset", F.col("feature").cast("int"), n.cast("bigint").alias("n"),
        F.col("s.mean").alias("mean"),
        F.sqrt(F.col("s.var") * (n - 1) / n).alias("std_pop"),
        F.when(n > 1, F.sqrt(F.col("s.var"))).alias("std_sample"),
        F.col("s.lo").alias("min"), F.col("s.hi").alias("max"),
    )


def feature_split_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate thresholds per feature for trees with 32 bins.

    A feature with at most 32 distinct values gets the midpoints of
    consecutive values, exactly.  Others get up to 31 thresholds at evenly
    spaced quantiles from a mergeable quantile sketch, so no feature's values
    are ever sorted in one task.  A HyperLogLog estimate picks the branch;
    features near the boundary are counted exactly.
    """
    # Rows are parsed once and read twice (sketch, then exact values); the
    # sketch, one row per feature, is checkpointed before it is size-checked.
    cells = _cells(stage_by_dataset(training_rows(spark, folder), "split-rows"))
    scratch_root(spark)
    sketch = cells.groupBy("dataset", "feature").agg(
        F.approx_count_distinct("x", rsd=0.01).alias("approx_distinct"),
        F.percentile_approx(
            "x", [i / MAX_BINS for i in range(1, MAX_BINS)], 10_000).alias("quantiles"),
    ).checkpoint(eager=True)
    # Exact distinct values only where the estimate is near or below the limit.
    few = sketch.where(F.col("approx_distinct") <= 2 * MAX_BINS).select("dataset", "feature")
    values = cells.join(few, ["dataset", "feature"], "left_semi").select(
        "dataset", "feature", "x").distinct()
    n_values = values.groupBy("dataset", "feature").agg(F.count("*").alias("n_distinct"))
    small = n_values.where(F.col("n_distinct") <= MAX_BINS).select("dataset", "feature")
    w = Window.partitionBy("dataset", "feature").orderBy("x")
    mids = (
        values.join(small, ["dataset", "feature"], "left_semi")
        .select("dataset", "feature", ((F.lag("x").over(w) + F.col("x")) / 2).alias("threshold"))
        .where(F.col("threshold").isNotNull())
    )
    big = sketch.join(small, ["dataset", "feature"], "left_anti").select(
        "dataset", "feature", F.explode(F.array_distinct("quantiles")).alias("threshold"))
    both = mids.unionByName(big)
    order = Window.partitionBy("dataset", "feature").orderBy("threshold")
    return both.select(
        "dataset", F.col("feature").cast("int"),
        F.row_number().over(order).cast("int").alias("bin"),
        "threshold",
    )


def feature_split_candidates_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Thresholds of trees with 32 bins, from every training row instead of a sketch."""
    found = split_thresholds(training_rows(spark, folder), MAX_BINS)
    return found.select("dataset", F.col("feature").cast("int"), F.col("bin").cast("int"), "threshold")


def scoring_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature's values in the scoring rows lie from those in the training rows.

    ``distance`` is 0 for equal distributions and 1 for ranges that do not overlap.
    """
    found = distribution_distance(training_rows(spark, folder), scoring_rows(spark, folder))
    return found.select("dataset", F.col("feature").cast("int"), F.col("n_left").alias("n_train"),
                        F.col("n_right").alias("n_score"), "distance")
