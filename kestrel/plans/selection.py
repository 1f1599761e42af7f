"""Feature-selection jobs over LIBSVM datasets and the embeddings table."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.cut_points import binned, supervised_cuts
from kestrel.operators.information import (
    CRITERIA,
    information_selection,
    relevance_table,
    top_by_relevance,
    value_at,
)
from kestrel.operators.lasso import indexed, lasso_selection, penalty_path, select_dense
from kestrel.operators.selection import report_lines, select_features
from kestrel.plans.ingest import selection_rows, training_rows
from kestrel.session import output_path
from kestrel.sources.embeddings import clean_embeddings, sign_rows
from kestrel.sources.files import labelled_line
from kestrel.sources.staging import rebalanced, stage_by_dataset
from kestrel.sources.tables import catalogue, selection_catalogue

# Features picked per dataset by the catalogue-wide selection jobs.
DEFAULT_K = 10
# Features picked on the sign of each embedding dimension.
EMBEDDING_K = 5


def select_by_criterion(spark: SparkSession, folder: str, method: str,
                        k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` best features of every selection dataset under one criterion."""
    ranked = information_selection(selection_rows(spark, folder), [method], k)
    return ranked.select("dataset", "rank", "feature", "score")


def select_mim(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 features per selection dataset by mutual information with the label.

    Entirely a DataFrame plan: one grouped count of value-by-label cells,
    entropy sums per feature, and a per-dataset ranking window over the
    catalogue's positions.
    """
    positions = selection_catalogue(spark, folder).select(
        "dataset", "n_features",
        F.explode(F.sequence(F.lit(0), F.col("n_features") - 1)).alias("feature"))
    rows = selection_rows(spark, folder)
    rel = relevance_table(rows)
    present = positions.join(rel.select("dataset").distinct(), "dataset", "left_semi")
    return top_by_relevance(rel, present, DEFAULT_K)


def select_mifs(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy mutual information feature selection (beta = 1), 10 per dataset."""
    return select_by_criterion(spark, folder, "mifs")


def select_jmi(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy joint mutual information, 10 features per dataset."""
    return select_by_criterion(spark, folder, "jmi")


def select_mrmr(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy minimum redundancy, maximum relevance, 10 features per dataset."""
    return select_by_criterion(spark, folder, "mrmr")


def select_icap(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy interaction capping, 10 features per dataset."""
    return select_by_criterion(spark, folder, "icap")


def select_if(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy informative fragments, 10 features per dataset."""
    return select_by_criterion(spark, folder, "if")


def _positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every 0-based position of every selection dataset (catalogue-sized)."""
    return selection_catalogue(spark, folder).select(
        "dataset", F.explode(F.sequence(F.lit(0), F.col("n_features") - 1)).alias("feature")
    )


def relevance_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual information, feature entropy and label entropy of every position."""
    rel = relevance_table(selection_rows(spark, folder))
    h_label = rel.select("dataset", "h_label").distinct()
    return (
        _positions(spark, folder)
        .join(h_label, "dataset")
        .join(rel.drop("h_label", "n"), ["dataset", "feature"], "left")
        .select(
            "dataset",
            F.col("feature").cast("int").alias("feature"),
            F.coalesce("n_values", F.lit(1)).cast("bigint").alias("n_values"),
            F.coalesce("h_feature", F.lit(0.0)).alias("h_feature"),
            "h_label",
            F.coalesce("mi", F.lit(0.0)).alias("mi"),
        )
    )


def feature_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct values of every LIBSVM position (absent counts as 0).

    A HyperLogLog sketch per position (1% relative error) merges map-side, so
    the cost does not depend on how many distinct values a feature has.
    """
    rows = stage_by_dataset(selection_rows(spark, folder), "cardinality-rows")
    n_rows = rows.groupBy("dataset").agg(F.count("*").alias("n_rows"))
    entries = rows.select(
        "dataset",
        F.explode(F.arrays_zip(F.col("indices").alias("j"), F.col("vals").alias("x"))).alias("e"),
    ).select("dataset", F.col("e.j").alias("feature"), F.col("e.x").alias("x"))
    nonzero = entries.where(F.col("x") != 0).groupBy("dataset", "feature").agg(
        F.approx_count_distinct("x", rsd=0.01).alias("n_nonzero_values"),
        F.count("*").alias("n_nonzero_rows"),
    )
    has_zero = F.coalesce(F.col("n_nonzero_rows"), F.lit(0)) < F.col("n_rows")
    return (
        _positions(spark, folder)
        .join(n_rows, "dataset")
        .join(nonzero, ["dataset", "feature"], "left")
        .select(
            "dataset",
            F.col("feature").cast("int").alias("feature"),
            (F.coalesce("n_nonzero_values", F.lit(0)) + F.when(has_zero, 1).otherwise(0))
            .cast("bigint").alias("n_distinct"),
        )
    )


def _embedding_rows(spark: SparkSession, folder: str) -> DataFrame:
    return sign_rows(clean_embeddings(spark, folder))


def embeddings_select_mim(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 embedding dimensions whose sign carries most information on the label."""
    ranked = information_selection(_embedding_rows(spark, folder), ["mim"], EMBEDDING_K)
    return ranked.select("method", "rank", "feature", "score")


def embeddings_select_all_criteria(spark: SparkSession, folder: str) -> DataFrame:
    """All six criteria with k = 5 on the signs of the embedding dimensions."""
    ranked = information_selection(_embedding_rows(spark, folder), list(CRITERIA), EMBEDDING_K)
    return ranked.select("method", "rank", "feature", "score")


def select_lasso(spark: SparkSession, folder: str) -> DataFrame:
    """About 10 features per two-label selection dataset by the L1 penalty search."""
    rows = stage_by_dataset(selection_rows(spark, folder), "lasso-rows")
    widths = {r["dataset"]: int(r["n_features"])
              for r in selection_catalogue(spark, folder).collect()}
    found = lasso_selection(rows, {d: min(DEFAULT_K, w) for d, w in widths.items()})
    return spark.createDataFrame(found, "dataset string, rank int, feature int, score double")


def lasso_penalty_path(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero L1 coefficients at a fixed penalty ladder per two-label dataset."""
    found = penalty_path(stage_by_dataset(selection_rows(spark, folder), "lasso-rows"))
    return spark.createDataFrame(found, "dataset string, reg_param double, nnz int, n_rows bigint")


def embeddings_select_lasso(spark: SparkSession, folder: str) -> DataFrame:
    """About 10 embedding dimensions for the target ``label < 5`` by the L1 search."""
    e = clean_embeddings(spark, folder).select(
        F.lit("embeddings").alias("dataset"),
        (F.col("label") < 5).cast("double").alias("label"),
        F.lit(64).alias("n_features"),
        array_to_vector("embedding").alias("features_vec"),
    )
    found = select_dense(indexed(e), {"embeddings": DEFAULT_K})
    return spark.createDataFrame([(r, j, s) for _, r, j, s in found],
                                 "rank int, feature int, score double")


def reduce_to_selected_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each selection dataset's rows with only the features that :func:`select_mim` picks, in rank order.

    The same rows are written as labelled TSV files with an empty weight, a
    folder for each dataset, so that the training jobs can read them.
    """
    ranked = F.array_sort(F.collect_list(F.struct("rank", "feature")))
    picked = select_mim(spark, folder).groupBy("dataset").agg(ranked.alias("picked"))
    values = F.transform("picked.feature", lambda j: value_at(F.col("indices"), F.col("vals"), j))
    rows = stage_by_dataset(selection_rows(spark, folder).join(picked, "dataset").select(
        "line_id", "dataset", F.col("label").cast("double").alias("label"), values.alias("features")), "reduced-rows")
    lines = rows.withColumn("weight", F.lit(None).cast("double")).select("dataset", labelled_line().alias("line"))
    rebalanced(lines).write.mode("overwrite").partitionBy("dataset").text(output_path(spark, folder, "reduced"))
    return rows.select("line_id", "dataset", "label", "features")


# ---------------------------------------------------------------- continuous features


def classification_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``dataset, features, label`` of every valid training row of the classification datasets."""
    wanted = catalogue(spark, folder).where("task = 'classification'").select("dataset")
    return training_rows(spark, folder).join(wanted, "dataset", "left_semi").select("dataset", "features", "label")


def supervised_cut_points(spark: SparkSession, folder: str) -> DataFrame:
    """The thresholds that cut each continuous feature into the bins that tell most about the label."""
    cuts = supervised_cuts(stage_by_dataset(classification_rows(spark, folder), "cut-rows"))
    order = Window.partitionBy("dataset", "feature").orderBy("threshold")
    return cuts.select("dataset", "feature", F.row_number().over(order).alias("bin"), "threshold")


def select_features_from_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best features of each classification dataset by all six information criteria.

    Continuous features enter by the bins of :func:`supervised_cut_points`.
    Also writes the selection report, a line for each dataset and method.
    """
    rows = stage_by_dataset(classification_rows(spark, folder), "cut-rows")
    picked = select_features(binned(rows, supervised_cuts(rows)), list(CRITERIA), 10)
    datasets = sorted(r["dataset"] for r in picked.select("dataset").distinct().collect())
    report_lines(picked, list(CRITERIA), datasets).orderBy("dataset", "method_pos").select("dataset", "line").coalesce(1).write.mode(
        "overwrite").partitionBy("dataset").text(output_path(spark, folder, "reports/continuous"))
    return picked.drop("method_pos")
