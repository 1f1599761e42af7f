"""Streaming ingest, counting, selection and scoring jobs.

Each ``*_stream`` function starts one or more streaming queries over a
landing folder and returns them; a restart with the same checkpoint folder
continues where the last run stopped.  The ``stream_*`` jobs at the bottom
run those queries over every file currently in a folder (``availableNow``),
then read the resulting tables back as batch DataFrames.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators import models as M
from kestrel.operators.information import relevance_cells, relevance_table, top_by_relevance
from kestrel.sources import lines as L
from kestrel.sources.tables import LINE_TABLES, catalogue
from kestrel.streaming.lines import (
    batch_writer,
    keep_latest,
    line_stream,
    new_lines,
    read_batches,
    run_available,
    start,
    stream_root,
    use_rocksdb_state,
)

TRAINING_SCHEMA = ("line_id bigint, dataset string, features array<double>, label double, "
                   "weight double, ingested_at timestamp")
QUARANTINE_SCHEMA = "line_id bigint, dataset string, file_name string, line string, reason string"


def _tsv(cat: DataFrame) -> DataFrame:
    return cat.where(F.col("task").isin("classification", "regression"))


def _sel(cat: DataFrame) -> DataFrame:
    return cat.where(F.col("task") == "selection")


def ingest_labelled_stream(spark: SparkSession, landing: str, cat: DataFrame, root: str) -> StreamingQuery:
    """Append valid training rows and quarantined lines as labelled lines land.

    Writes ``root/table`` (typed rows) and ``root/quarantine``; progress and
    the seen-id state live in ``root/checkpoint``.
    """
    parsed = L.parse_labelled(new_lines(line_stream(spark, landing, "train_lines")), _tsv(cat))

    def sink(df: DataFrame, batch_id: int) -> None:
        df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = df.where(F.col("reason").isNull()).select(
                "line_id", "dataset", "features", "label", "weight", "ingested_at")
            batch_writer(f"{root}/table")(good, batch_id)
            bad = df.where(F.col("reason").isNotNull()).select(
                "line_id", "dataset", "file_name", "line", "reason")
            batch_writer(f"{root}/quarantine")(bad, batch_id)
        finally:
            df.unpersist()

    return start(parsed, "ingest_labelled", f"{root}/checkpoint", sink)


def label_counts_stream(spark: SparkSession, landing: str, cat: DataFrame, root: str) -> StreamingQuery:
    """Running label counts per classification dataset over valid labelled lines."""
    cls = cat.where(F.col("task") == "classification")
    parsed = L.parse_labelled(new_lines(line_stream(spark, landing, "train_lines")), cls)
    counts = (
        parsed.where(F.col("reason").isNull())
        .groupBy("dataset", "label")
        .agg(F.count("*").alias("n_rows"))
    )
    return start(counts, "label_counts", f"{root}/checkpoint", keep_latest(f"{root}/counts"),
                 mode="complete")


def _status_stream(spark: SparkSession, landing: str, cat: DataFrame) -> DataFrame:
    tsv = _tsv(cat).select("dataset", F.col("n_features").cast("int"))
    sel = _sel(cat).select("dataset", F.col("n_features").cast("int"))

    def tagged(table, lookup_df, reason):
        s = new_lines(line_stream(spark, landing, table)).join(lookup_df, "dataset", "left")
        return s.select(F.lit(table).alias("source"), "line_id", "dataset", "file_name", "line",
                        reason(F.col("line"), F.col("n_features")).alias("reason"),
                        F.lit(False).alias("comment"))

    train = tagged("train_lines", tsv, L.labelled_reason)
    score = tagged("score_lines", tsv, L.unlabelled_reason)
    lib = new_lines(line_stream(spark, landing, "libsvm_lines")).join(sel, "dataset", "left")
    comment = L.libsvm_is_comment(F.col("line"))
    libsvm = lib.select(
        F.lit("libsvm_lines").alias("source"), "line_id", "dataset", "file_name", "line",
        F.when(~comment, L.libsvm_reason(F.col("line"), F.col("n_features"))).alias("reason"),
        comment.alias("comment"),
    )
    return train.unionByName(score).unionByName(libsvm)


VALIDATION_COUNTS = "source string, dataset string, n_valid bigint, n_comment bigint, n_invalid bigint"


def validation_stream(spark: SparkSession, landing: str, cat: DataFrame, root: str) -> StreamingQuery:
    """Valid, comment and invalid counts per source and dataset of each batch, and the quarantine.

    Each table is read once.  Batches hold new lines only, so their counts in
    ``root/counts`` add up (see :func:`validation_totals`).
    """
    valid, comment, invalid = ~F.col("comment") & F.col("reason").isNull(), F.col("comment"), F.col("reason").isNotNull()

    def sink(df: DataFrame, batch_id: int) -> None:
        df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            counts = df.groupBy("source", "dataset").agg(
                F.count_if(valid).alias("n_valid"), F.count_if(comment).alias("n_comment"), F.count_if(invalid).alias("n_invalid"))
            batch_writer(f"{root}/counts")(counts, batch_id)
            bad = df.where(invalid).select("source", "line_id", "dataset", "file_name", "line", "reason")
            batch_writer(f"{root}/quarantine")(bad, batch_id)
        finally:
            df.unpersist()

    return start(_status_stream(spark, landing, cat), "validation", f"{root}/checkpoint", sink)


def validation_totals(spark: SparkSession, root: str) -> DataFrame:
    """The counts of all batches so far together."""
    return read_batches(spark, f"{root}/counts", VALIDATION_COUNTS).groupBy("source", "dataset").agg(
        *[F.sum(c).alias(c) for c in ("n_valid", "n_comment", "n_invalid")])


def select_mim_stream(spark: SparkSession, landing: str, cat: DataFrame, root: str) -> StreamingQuery:
    """Keep value-by-label counts of valid LIBSVM rows as state; publish them each batch."""
    parsed = L.parse_libsvm(new_lines(line_stream(spark, landing, "libsvm_lines")), _sel(cat))
    rows = parsed.where(~F.col("comment") & F.col("reason").isNull())
    cells = relevance_cells(rows)
    return start(cells, "select_mim", f"{root}/checkpoint", keep_latest(f"{root}/cells"), mode="complete")


def published_top_features(spark: SparkSession, cat: DataFrame, cells_path: str, k: int) -> DataFrame:
    """Top ``k`` features per selection dataset from the published counts."""
    cells = spark.read.parquet(cells_path).drop("batch_id")
    positions = _sel(cat).select(
        "dataset", "n_features",
        F.explode(F.sequence(F.lit(0), F.col("n_features") - 1)).alias("feature"))
    rel = relevance_table(None, cells=cells)
    return top_by_relevance(rel, positions.join(
        rel.select("dataset").distinct(), "dataset", "left_semi"), k)


def score_naive_bayes_stream(spark: SparkSession, landing: str, cat: DataFrame,
                             models: dict, root: str) -> StreamingQuery:
    """Score scoring lines as they land with saved per-dataset naive Bayes models.

    Models are loaded once, before the stream starts.  Each micro-batch is a
    static DataFrame, so the batch scorer applies; predictions and
    quarantined lines are written per batch id.
    """
    widths = {r["dataset"]: int(r["n_features"]) for r in cat.collect()}
    parsed = L.parse_unlabelled(new_lines(line_stream(spark, landing, "score_lines")), _tsv(cat))

    def sink(df: DataFrame, batch_id: int) -> None:
        df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = df.where(F.col("reason").isNull())
            scorable = valid.where(F.col("dataset").isin(*models) & (F.array_min("features") >= 0))
            pred = M.predict_per_dataset(models, scorable, widths, True)
            batch_writer(f"{root}/predictions")(pred, batch_id)
            bad = df.where(F.col("reason").isNotNull()).select(
                "line_id", "dataset", "file_name", "line", "reason")
            batch_writer(f"{root}/quarantine")(bad, batch_id)
        finally:
            df.unpersist()

    return start(parsed, "score_naive_bayes", f"{root}/checkpoint", sink)


# ---------------------------------------------------------------- jobs


def stream_ingest_labelled_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every labelled line in ``folder`` into the training table; return it."""
    root = stream_root(spark, folder, "ingest", ["train_lines"])
    use_rocksdb_state(spark)
    run_available(ingest_labelled_stream(spark, folder, catalogue(spark, folder), root))
    return read_batches(spark, f"{root}/table", TRAINING_SCHEMA).select(
        "line_id", "dataset", "features", "label", "weight", "ingested_at")


def stream_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream labelled lines and return the running label counts."""
    root = stream_root(spark, folder, "label-counts", ["train_lines"])
    use_rocksdb_state(spark)
    run_available(label_counts_stream(spark, folder, catalogue(spark, folder), root))
    return read_batches(spark, f"{root}/counts", "dataset string, label double, n_rows bigint").select(
        "dataset", "label", F.col("n_rows").cast("bigint"))


def stream_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all three line tables and return valid / comment / invalid counts."""
    root = stream_root(spark, folder, "validation", LINE_TABLES)
    use_rocksdb_state(spark)
    run_available(validation_stream(spark, folder, catalogue(spark, folder), root))
    return validation_totals(spark, root)


def stream_select_mim(spark: SparkSession, folder: str) -> DataFrame:
    """Stream LIBSVM lines, keep counts as state and return the top 10 per dataset."""
    root = stream_root(spark, folder, "select-mim", ["libsvm_lines"])
    use_rocksdb_state(spark)
    cat = catalogue(spark, folder)
    run_available(select_mim_stream(spark, folder, cat, root))
    return published_top_features(spark, cat, f"{root}/cells", 10)


def stream_score_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Score scoring lines as a stream with the naive Bayes models last saved (trained first if there are none)."""
    from kestrel.plans.training import saved_models

    root = stream_root(spark, folder, "score-naive-bayes", ["score_lines"])
    use_rocksdb_state(spark)
    models = saved_models(spark, folder, "naive_bayes")
    run_available(score_naive_bayes_stream(spark, folder, catalogue(spark, folder), models, root))
    return read_batches(spark, f"{root}/predictions", M.PREDICTION_SCHEMA.simpleString()).select(
        "line_id", "dataset", "prediction", "probability")
