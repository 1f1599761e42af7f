"""Readers for the landing tables and the dataset catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TSV_TASKS = ("classification", "regression")
SELECTION_TASK = "selection"

LINE_TABLES = ("train_lines", "score_lines", "libsvm_lines")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The dataset catalogue: ``dataset, task, n_features``."""
    return read_table(spark, folder, "datasets").select("dataset", "task", "n_features")


def tsv_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets whose files are tab-separated (classification or regression)."""
    return catalogue(spark, folder).where(F.col("task").isin(*TSV_TASKS))


def selection_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets whose files are LIBSVM (task ``selection``)."""
    return catalogue(spark, folder).where(F.col("task") == SELECTION_TASK)


def lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw line table: ``line_id, dataset, file_name, line, ingested_at``."""
    return read_table(spark, folder, table).select(
        "line_id", "dataset", "file_name", "line", "ingested_at"
    )
