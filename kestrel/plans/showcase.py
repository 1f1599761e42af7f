"""Models on the shared tables: embeddings (classification) and lineitem (regression)."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import models as M
from kestrel.operators.information import information_selection
from kestrel.session import scratch_path
from kestrel.sources.embeddings import clean_embeddings, sign_rows
from kestrel.sources.tables import read_table

LINEITEM_FEATURES = ("l_quantity", "l_discount", "l_tax")


def _labelled_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return clean_embeddings(spark, folder).withColumn("dataset", F.lit("embeddings"))


def _fit_and_score(rows: DataFrame, name: str, params: dict | None = None) -> DataFrame:
    """Fit one classifier on all rows (``features`` array, ``label``) and score them."""
    texts = [t for t, _ in M.dictionaries(rows)["embeddings"]]
    model = M.detached(M.fit_one(name, rows, params, texts),
                       scratch_path(rows.sparkSession, f"embeddings-{name}"))
    return M.predict(model, rows, ["vec_id"])


def embeddings_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial L2 logistic regression on raw embeddings, scored on the same rows."""
    rows = _labelled_embeddings(spark, folder).withColumnRenamed("embedding", "features")
    return _fit_and_score(rows, "logistic_regression")


def _sign_features(spark: SparkSession, folder: str) -> DataFrame:
    e = _labelled_embeddings(spark, folder)
    return e.select(
        "vec_id", "dataset", "label",
        F.transform("embedding", lambda v: F.when(v > 0, 1.0).otherwise(0.0)).alias("features"),
    )


def embeddings_naive_bayes_bernoulli(spark: SparkSession, folder: str) -> DataFrame:
    """Bernoulli naive Bayes on the signs of the embeddings, scored on the same rows."""
    return _fit_and_score(_sign_features(spark, folder), "naive_bayes", {"modelType": "bernoulli"})


def embeddings_select_then_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Pick 5 sign features by mutual information, then multinomial naive Bayes on them."""
    chosen = information_selection(
        sign_rows(clean_embeddings(spark, folder)), ["mim"], 5
    ).orderBy("rank").collect()
    positions = [int(r["feature"]) for r in chosen]
    signs = _sign_features(spark, folder)
    rows = signs.select(
        "vec_id", "dataset", "label",
        F.array(*[F.element_at("features", j + 1) for j in positions]).alias("features"),
    )
    return _fit_and_score(rows, "naive_bayes")


def _lineitem(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["l_extendedprice", *LINEITEM_FEATURES]
    li = read_table(spark, folder, "lineitem").select(*cols).dropna(subset=cols)
    return VectorAssembler(inputCols=list(LINEITEM_FEATURES), outputCol=M.FEATURES).transform(
        li.withColumnRenamed("l_extendedprice", "label"))


def lineitem_ridge_price(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge regression of line price on quantity, discount and tax (all rows)."""
    est = M.build_estimator("linear_regression", {"solver": "normal"}, label_col="label")
    model = est.fit(_lineitem(spark, folder))
    terms = [("intercept", float(model.intercept))] + [
        (name, float(c)) for name, c in zip(LINEITEM_FEATURES, model.coefficients.toArray())]
    return spark.createDataFrame(terms, "term string, coefficient double")


def lineitem_tree_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-5 regression tree of line price; reports size and training error."""
    data = _lineitem(spark, folder)
    est = M.build_estimator("decision_tree_regressor", label_col="label")
    model = est.fit(data)
    err = F.col("prediction") - F.col("label")
    stats = model.transform(data).agg(
        F.count("*").cast("bigint").alias("n_rows"),
        F.sqrt(F.avg(err * err)).alias("train_rmse"),
        F.stddev_pop("label").alias("label_std"),
    )
    return stats.select(
        "n_rows", F.lit(model.depth).cast("int").alias("depth"),
        F.lit(model.numNodes).cast("int").alias("n_nodes"), "train_rmse", "label_std",
    )
