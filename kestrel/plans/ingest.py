"""Ingest jobs: typed rows, quarantines and line-level reports.

Every job is ``job(spark, folder) -> DataFrame`` over the landing tables in
``folder``.  Status of a line is computed map-side (one projection after a
join with the catalogue); the only shuffles are the de-duplication by
``line_id`` and small grouped counts, all keyed so that a hot dataset is
spread over many tasks (line ids, file names) before it is summed per
dataset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import output_path
from kestrel.sources import lines as L
from kestrel.sources.staging import rebalanced
from kestrel.sources.tables import (
    LINE_TABLES,
    lines,
    selection_catalogue,
    tsv_catalogue,
)

UTC = dt.timezone.utc


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return L.parse_labelled(
        L.distinct_lines(lines(spark, folder, "train_lines")), tsv_catalogue(spark, folder)
    )


def _unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    return L.parse_unlabelled(
        L.distinct_lines(lines(spark, folder, "score_lines")), tsv_catalogue(spark, folder)
    )


def _libsvm(spark: SparkSession, folder: str) -> DataFrame:
    return L.parse_libsvm(
        L.distinct_lines(lines(spark, folder, "libsvm_lines")), selection_catalogue(spark, folder)
    )


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid labelled rows of every TSV dataset, one per ``line_id``."""
    return L.labelled_rows(lines(spark, folder, "train_lines"), tsv_catalogue(spark, folder))


def scoring_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid unlabelled rows of every TSV dataset, one per ``line_id``."""
    return L.unlabelled_rows(lines(spark, folder, "score_lines"), tsv_catalogue(spark, folder))


def selection_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid LIBSVM rows of every selection dataset, one per ``line_id``."""
    return L.libsvm_rows(lines(spark, folder, "libsvm_lines"), selection_catalogue(spark, folder))


VALID, REJECTED, COMMENT = "valid", "rejected", "comment"
QUARANTINE = ["line_id", "dataset", "file_name", "line", "reason"]


def ingested(spark: SparkSession, root: str, outcome: str = VALID) -> DataFrame:
    """The lines of one outcome that an ingest job has written under ``root``."""
    return spark.read.parquet(f"{root}/lines").where(F.col("outcome") == outcome)


def ingest_labelled_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed training rows: features, label and optional weight per valid line.

    Writes typed rows, rejected lines and the counts per dataset (see
    :func:`ingest_labelled_to_tables`), and returns the rows.
    """
    root = output_path(spark, folder, "ingest-labelled")
    ingest_labelled_to_tables(spark, folder, root)
    return ingested(spark, root).select(*training_rows(spark, folder).columns)


def quarantine_labelled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled lines that cannot become training rows, with the first reason."""
    return _labelled(spark, folder).where(F.col("reason").isNotNull()).select(
        "line_id", "dataset", "file_name", "line", "reason"
    )


def ingest_unlabelled_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed scoring rows per valid unlabelled line.

    Writes typed rows, rejected lines and the counts per dataset (see
    :func:`ingest_unlabelled_to_tables`), and returns the rows.
    """
    root = output_path(spark, folder, "ingest-unlabelled")
    ingest_unlabelled_to_tables(spark, folder, root)
    return ingested(spark, root).select(*scoring_rows(spark, folder).columns)


def quarantine_unlabelled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring lines that cannot be scored, with the first reason."""
    return _unlabelled(spark, folder).where(F.col("reason").isNotNull()).select(
        "line_id", "dataset", "file_name", "line", "reason"
    )


def ingest_libsvm(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse labelled rows of selection datasets with 0-based positions.

    Writes typed rows, rejected lines and the counts per dataset (see
    :func:`ingest_libsvm_to_tables`), and returns the rows.
    """
    root = output_path(spark, folder, "ingest-libsvm")
    ingest_libsvm_to_tables(spark, folder, root)
    return ingested(spark, root).select(*selection_rows(spark, folder).columns)


def quarantine_libsvm_lines(spark: SparkSession, folder: str) -> DataFrame:
    """LIBSVM lines that are neither rows nor comments, with the first reason."""
    return _libsvm(spark, folder).where(F.col("reason").isNotNull()).select(
        "line_id", "dataset", "file_name", "line", "reason"
    )


def libsvm_comment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Comment and empty LIBSVM lines per dataset (distinct line ids)."""
    return (
        _libsvm(spark, folder)
        .where(F.col("comment"))
        .groupBy("dataset")
        .agg(F.count("*").alias("n_comment"))
    )


def _line_status(spark: SparkSession, folder: str) -> DataFrame:
    """``source, dataset, line_id, file_name, status`` for every stored row.

    Status is ``valid``, ``comment`` or ``invalid``; it is computed before
    de-duplication so the following aggregation moves only narrow rows.
    """
    tsv = tsv_catalogue(spark, folder).select("dataset", F.col("n_features").cast("int"))
    sel = selection_catalogue(spark, folder).select("dataset", F.col("n_features").cast("int"))

    def status_of(reason):
        return F.when(reason.isNull(), "valid").otherwise("invalid")

    train = (
        lines(spark, folder, "train_lines")
        .join(tsv, "dataset", "left")
        .select(
            F.lit("train_lines").alias("source"), "dataset", "line_id", "file_name",
            status_of(L.labelled_reason(F.col("line"), F.col("n_features"))).alias("status"),
        )
    )
    score = (
        lines(spark, folder, "score_lines")
        .join(tsv, "dataset", "left")
        .select(
            F.lit("score_lines").alias("source"), "dataset", "line_id", "file_name",
            status_of(L.unlabelled_reason(F.col("line"), F.col("n_features"))).alias("status"),
        )
    )
    libsvm = (
        lines(spark, folder, "libsvm_lines")
        .join(sel, "dataset", "left")
        .select(
            F.lit("libsvm_lines").alias("source"), "dataset", "line_id", "file_name",
            F.when(L.libsvm_is_comment(F.col("line")), "comment")
            .otherwise(status_of(L.libsvm_reason(F.col("line"), F.col("n_features"))))
            .alias("status"),
        )
    )
    return train.unionByName(score).unionByName(libsvm)


def dataset_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per source table and dataset: stored rows, ids, valid, comment, invalid, retry."""
    per_id = _line_status(spark, folder).groupBy(
        "source", "dataset", "line_id", "file_name", "status"
    ).agg(F.count("*").alias("copies"))
    retry = F.col("file_name").rlike(r"-retry\.(tsv|libsvm)$")
    return per_id.groupBy("source", "dataset").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count("*").cast("bigint").alias("n_ids"),
        F.count(F.when(F.col("status") == "valid", 1)).cast("bigint").alias("n_valid"),
        F.count(F.when(F.col("status") == "comment", 1)).cast("bigint").alias("n_comment"),
        F.count(F.when(F.col("status") == "invalid", 1)).cast("bigint").alias("n_invalid"),
        F.count(F.when(retry, 1)).cast("bigint").alias("n_retry"),
    )


def dataset_width_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and tab-field count: distinct line ids and files."""
    per_file = (
        lines(spark, folder, "train_lines")
        .select("dataset", "file_name", "line_id",
                F.size(F.split("line", "\t", -1)).alias("n_fields"))
        .distinct()
        .groupBy("dataset", "n_fields", "file_name")
        .agg(F.count("*").alias("n"))
    )
    return per_file.groupBy("dataset", "n_fields").agg(
        F.sum("n").cast("bigint").alias("n_ids"),
        F.count("*").cast("bigint").alias("n_files"),
    )


def dedupe_redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct line ids minus lines re-sent in a retry file of the same text.

    Only files that have a retry counterpart are shuffled for the text
    comparison; all other lines pass straight through.
    """
    rows = L.distinct_lines(lines(spark, folder, "train_lines")).select(
        "line_id", "dataset", "file_name", "line"
    )
    is_retry = F.col("file_name").endswith("-retry.tsv")
    retry = rows.where(is_retry).withColumn(
        "base_file", F.regexp_replace("file_name", r"-retry\.tsv$", ".tsv")
    )
    bases = retry.select("dataset", F.col("base_file").alias("file_name")).distinct()
    originals = rows.join(bases, ["dataset", "file_name"], "left_semi").select(
        "dataset", F.col("file_name").alias("base_file"), "line"
    ).distinct()
    kept_retry = retry.join(originals, ["dataset", "base_file", "line"], "left_anti")
    return rows.where(~is_retry).select("line_id", "dataset", "file_name").unionByName(
        kept_retry.select("line_id", "dataset", "file_name")
    )


def late_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that arrived more than 24 hours after their file began."""
    parts = []
    for table in LINE_TABLES:
        parts.append(
            lines(spark, folder, table)
            .select(F.lit(table).alias("source"), "line_id", "dataset", "file_name", "ingested_at")
            .distinct()
        )
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    starts = u.groupBy("source", "file_name").agg(F.min("ingested_at").alias("start"))
    delay = (F.unix_micros("ingested_at") - F.unix_micros("start")) / F.lit(3.6e9)
    return (
        u.join(starts, ["source", "file_name"])
        .select("source", "dataset", delay.alias("delay"))
        .groupBy("source", "dataset")
        .agg(
            F.count("*").cast("bigint").alias("n_lines"),
            F.count(F.when(F.col("delay") > 24, 1)).cast("bigint").alias("n_late"),
            F.coalesce(F.max("delay"), F.lit(0.0)).cast("double").alias("max_delay_hours"),
        )
    )


SNAPSHOT_CUTOFF = dt.datetime(2026, 7, 1, tzinfo=UTC)
LAST_TRAINING_RUN = dt.datetime(2026, 10, 1, tzinfo=UTC)


def training_snapshot(spark: SparkSession, folder: str, cutoff: dt.datetime) -> DataFrame:
    """Training rows as they stood just before ``cutoff``.

    The time filter sits on the raw scan so Parquet row groups after the
    cutoff are skipped.
    """
    raw = lines(spark, folder, "train_lines").where(F.col("ingested_at") < F.lit(cutoff))
    return L.labelled_rows(raw, tsv_catalogue(spark, folder)).select(
        "line_id", "dataset", "features", "label", "weight"
    )


def training_snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows as of 2026-07-01 00:00 UTC, for reproducing an old model."""
    return training_snapshot(spark, folder, SNAPSHOT_CUTOFF)


def changed_datasets(spark: SparkSession, folder: str, last_run: dt.datetime) -> DataFrame:
    """Per TSV dataset: valid lines before and since ``last_run``, and whether to retrain."""
    rows = training_rows(spark, folder)
    counts = rows.groupBy("dataset").agg(
        F.count(F.when(F.col("ingested_at") < F.lit(last_run), 1)).alias("n_before"),
        F.count(F.when(F.col("ingested_at") >= F.lit(last_run), 1)).alias("n_new"),
    )
    cat = tsv_catalogue(spark, folder).select("dataset")
    return cat.join(counts, "dataset", "left").select(
        "dataset",
        F.coalesce("n_before", F.lit(0)).cast("bigint").alias("n_before"),
        F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
        (F.coalesce("n_new", F.lit(0)) > 0).alias("retrain"),
    )


def scored_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per TSV dataset with scoring rows: valid and rejected distinct line ids."""
    cat = tsv_catalogue(spark, folder).select("dataset", F.col("n_features").cast("int"))
    status = (
        lines(spark, folder, "score_lines")
        .join(cat, "dataset")
        .select(
            "dataset", "line_id",
            L.unlabelled_reason(F.col("line"), F.col("n_features")).isNull().alias("ok"),
        )
        .distinct()
    )
    return (
        status.groupBy("dataset")
        .agg(
            F.count(F.when(F.col("ok"), 1)).cast("bigint").alias("n_scored"),
            F.count(F.when(~F.col("ok"), 1)).cast("bigint").alias("n_rejected"),
        )
        .where(F.col("n_scored") > 0)
    )


def _ingest_to(parsed: DataFrame, columns: list[str], root: str) -> DataFrame:
    """Write a parsed line table once, by outcome and dataset, and count what was written.

    ``root/lines`` has the typed ``columns`` of valid lines, and the text and
    ``reason`` of rejected ones.
    """
    spark = parsed.sparkSession
    comment = F.col("comment") if "comment" in parsed.columns else F.lit(False)
    outcome = F.when(comment, COMMENT).when(F.col("reason").isNull(), VALID).otherwise(REJECTED)
    judged = parsed.withColumn("outcome", outcome).withColumn("line", F.when(F.col("outcome") == REJECTED, F.col("line")))
    kept = list(dict.fromkeys([*columns, *QUARANTINE, "outcome"]))
    rebalanced(judged.select(*kept)).write.mode("overwrite").partitionBy("outcome", "dataset").parquet(f"{root}/lines")
    written = spark.read.schema(judged.select(*kept).schema).parquet(f"{root}/lines")
    counts = written.groupBy("dataset").agg(*[
        F.count_if(F.col("outcome") == o).alias(name) for o, name in ((VALID, "n_valid"), (REJECTED, "n_invalid"), (COMMENT, "n_comment"))])
    counts.write.mode("overwrite").parquet(f"{root}/counts")
    return spark.read.schema(counts.schema).parquet(f"{root}/counts")


def ingest_labelled_to_tables(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Parse labelled lines once; write typed rows and rejected lines under ``root``
    (read them with :func:`ingested`); write and return their counts per dataset."""
    columns = ["line_id", "dataset", "file_name", "features", "label", "weight", "ingested_at"]
    return _ingest_to(_labelled(spark, folder), columns, root)


def ingest_unlabelled_to_tables(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Parse scoring lines once; write typed rows and rejected lines; return counts."""
    columns = ["line_id", "dataset", "file_name", "features", "ingested_at"]
    return _ingest_to(_unlabelled(spark, folder), columns, root)


def ingest_libsvm_to_tables(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Parse LIBSVM lines once; write sparse rows and rejected lines; return valid,
    invalid and comment counts per dataset."""
    columns = ["line_id", "dataset", "label", "indices", "vals", "n_features"]
    return _ingest_to(_libsvm(spark, folder), columns, root)
