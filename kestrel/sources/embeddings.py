"""Readers that shape the shared ``embeddings`` and ``labels`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

EMBEDDING_WIDTH = 64


def clean_embeddings(spark: SparkSession, folder: str, width: int = EMBEDDING_WIDTH) -> DataFrame:
    """Rows with a label and a full-width embedding free of nulls and NaN.

    Returns ``vec_id, label (double), embedding (array<double>)``.
    """
    e = read_table(spark, folder, "embeddings")
    ok = (
        F.col("label").isNotNull()
        & F.col("embedding").isNotNull()
        & (F.size("embedding") == width)
        & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v))
    )
    return e.where(ok).select(
        "vec_id",
        F.col("label").cast("double").alias("label"),
        F.transform("embedding", lambda v: v.cast("double")).alias("embedding"),
    )


def sign_rows(embeddings: DataFrame, dataset: str = "embeddings",
              width: int = EMBEDDING_WIDTH) -> DataFrame:
    """Binarise each element (1 when positive) into sparse selection rows.

    Output matches the LIBSVM row shape: ``dataset, label, indices, vals,
    n_features`` with the positive positions stored as value 1.
    """
    positive = F.filter(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda i: F.element_at("embedding", i + 1) > 0,
    )
    return embeddings.select(
        F.lit(dataset).alias("dataset"),
        "label",
        positive.alias("indices"),
        F.transform(positive, lambda i: F.lit(1.0)).alias("vals"),
        F.lit(width).alias("n_features"),
        "vec_id",
    )


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Document quality targets: one row per ``doc_id`` with a non-null value."""
    return (
        read_table(spark, folder, "labels")
        .where(F.col("quality").isNotNull())
        .dropDuplicates(["doc_id"])
        .select("doc_id", F.col("quality").cast("double").alias("label"))
    )
