"""Readers for plain landing files: labelled TSV, unlabelled TSV and LIBSVM.

These wrap the line validators for files that are not yet in a line table:
``spark.read.text`` gives one row per physical line, and the same checks as
for the line tables apply (``reason`` says why a line was refused).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources import lines as L
from kestrel.sources.staging import stage_by_dataset


def _text_lines(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.lit(dataset).alias("dataset"),
        F.input_file_name().alias("file_name"),
        F.col("value").alias("line"),
        F.current_timestamp().alias("ingested_at"),
    )


def _one_dataset(spark: SparkSession, dataset: str, n_features: int) -> DataFrame:
    return spark.createDataFrame([(dataset, int(n_features))], "dataset string, n_features int")


def common_width(spark: SparkSession, path: str) -> int:
    """The number of tab-separated fields that most lines have."""
    widths = spark.read.text(path).groupBy(F.size(F.split("value", "\t")).alias("fields")).count()
    found = widths.orderBy(F.desc("count"), F.desc("fields")).first()
    if found is None:
        raise ValueError(f"{path} has no lines")
    return found["fields"]


def read_labelled_tsv(spark: SparkSession, path: str, n_features: int,
                      dataset: str = "file") -> DataFrame:
    """Parse labelled TSV files (features, label, weight) with their check results.

    Valid rows have ``features``, ``label`` and ``weight`` (null when the last
    field is empty); refused lines keep ``reason``.
    """
    return L.parse_labelled(_text_lines(spark, path, dataset), _one_dataset(spark, dataset, n_features))


def read_unlabelled_tsv(spark: SparkSession, path: str, n_features: int,
                        dataset: str = "file") -> DataFrame:
    """Parse unlabelled TSV files (features only) with their check results."""
    return L.parse_unlabelled(_text_lines(spark, path, dataset), _one_dataset(spark, dataset, n_features))


def read_libsvm(spark: SparkSession, path: str, n_features: int | None = None) -> DataFrame:
    """LIBSVM files as ``label, features`` (sparse vectors), via Spark's own source.

    Give ``n_features`` to fix the width; otherwise Spark infers it from the
    largest index, which costs one extra pass.
    """
    reader = spark.read.format("libsvm")
    if n_features:
        reader = reader.option("numFeatures", int(n_features))
    return reader.load(path)


def read_libsvm_rows(spark: SparkSession, path: str, n_features: int | None = None,
                     dataset: str = "file") -> DataFrame:
    """Valid rows of LIBSVM files in the sparse shape the selection operators take.

    Returns ``dataset, label, indices, vals, n_features``.  Without
    ``n_features`` the width is the largest index seen, as LIBSVM readers
    infer it (one extra pass).
    """
    text = _text_lines(spark, path, dataset)
    if n_features is None:
        probe = L.parse_libsvm(text, _one_dataset(spark, dataset, 2 ** 31 - 1))
        n_features = probe.where(F.col("reason").isNull() & ~F.col("comment")).select(
            F.max(F.array_max("indices")) + 1).first()[0] or 0
    parsed = L.parse_libsvm(text, _one_dataset(spark, dataset, n_features))
    return parsed.where(~F.col("comment") & F.col("reason").isNull()).select(
        "dataset", "label", "indices", "vals", "n_features")


def read_libsvm_folder(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows of all LIBSVM files below ``root``, each entry of it a dataset of its own.

    Returns ``dataset, label, indices, vals, n_features``.  The dataset is
    named after the entry, a file or a folder of part files (``x`` for one
    called ``dataset=x``); its width is the largest index in its valid lines.
    The lines are parsed once, into a table in the scratch folder.
    """
    folder = root.rstrip("/").rsplit("/", 1)[-1]
    text = spark.read.option("recursiveFileLookup", "true").text(root).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.regexp_extract("_metadata.file_path", f"/{re.escape(folder)}/(?:[^/=]+=)?([^/]+)", 1).alias("dataset"),
        F.col("value").alias("line"))
    any_width = text.select("dataset").distinct().withColumn("n_features", F.lit(2**31 - 1))
    parsed = L.parse_libsvm(text, any_width)
    valid = stage_by_dataset(L.typed_rows(parsed, ~F.col("comment") & F.col("reason").isNull(), ["label", "indices", "vals"]).select(
        "dataset", "label", "indices", "vals"), "file-rows")
    widths = valid.groupBy("dataset").agg(F.coalesce(F.max(F.array_max("indices")) + 1, F.lit(0)).cast("int").alias("n_features"))
    return valid.join(widths, "dataset").select("dataset", "label", "indices", "vals", "n_features")


def labelled_line() -> Column:
    """A row's ``features, label, weight`` as a labelled TSV line (empty weight when null)."""
    return F.concat_ws(
        "\t",
        F.array_join(F.transform("features", lambda x: x.cast("string")), "\t"),
        F.col("label").cast("string"),
        F.coalesce(F.col("weight").cast("string"), F.lit("")),
    )


def write_labelled_tsv(rows: DataFrame, path: str) -> None:
    """Write ``features, label, weight`` rows as labelled TSV text."""
    rows.select(labelled_line().alias("value")).write.mode("overwrite").text(path)


def write_libsvm(rows: DataFrame, path: str) -> None:
    """Write ``label, indices, vals`` rows as LIBSVM text with 1-based indices."""
    pairs = F.zip_with("indices", "vals",
                       lambda i, v: F.concat((i + 1).cast("string"), F.lit(":"), v.cast("string")))
    line = F.concat_ws(" ", F.col("label").cast("string"), F.array_join(pairs, " "))
    rows.select(line.alias("value")).write.mode("overwrite").text(path)
