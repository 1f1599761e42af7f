"""Score the rows of any number of datasets with models that are a table.

A linear model is a row: its keys and ``classes``, an array of ``label,
intercept, weights`` in class-index order.  Logistic regression and naive
Bayes have an entry for each label, ridge regression has one without a label.
Rows meet their model by a join, so the plan is the same for one dataset and
for thousands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import models as M

LINEAR_KINDS = ("logistic_regression", "naive_bayes", "linear_regression")

CLASSES = "array<struct<label:double,intercept:double,weights:array<double>>>"


def classes_of(model: PipelineModel) -> list[tuple]:
    """``label, intercept, weights`` of a fitted linear model, in class-index order."""
    fitted, labels = M.predictor(model), M.labels_of(model)
    if labels is None:
        return [(None, float(fitted.intercept), fitted.coefficients.toArray().tolist())]
    none = [0.0] * fitted.numFeatures
    if len(labels) == 1:
        return [(labels[0], 0.0, none)]
    if hasattr(fitted, "theta"):
        rows = zip(fitted.pi.toArray(), fitted.theta.toArray())
    elif fitted.coefficientMatrix.numRows == 1:
        # Two classes share one row of coefficients, which speaks for the second.
        rows = [(0.0, none), (fitted.intercept, fitted.coefficients.toArray())]
    else:
        rows = zip(fitted.interceptVector.toArray(), fitted.coefficientMatrix.toArray())
    return [(label, float(b), [float(w) for w in weights]) for label, (b, weights) in zip(labels, rows)]


def model_table(spark: SparkSession, models: dict[str, PipelineModel]) -> DataFrame:
    """Fitted linear models by dataset as a table ``dataset, classes``."""
    return spark.createDataFrame([(ds, classes_of(m)) for ds, m in sorted(models.items())], f"dataset string, classes {CLASSES}")


def score_linear(rows: DataFrame, models: DataFrame, keep: Sequence[str], by: Sequence[str] = ("dataset",)) -> DataFrame:
    """``*keep, prediction, probability`` for every row whose group has a model.

    The prediction is the label of the highest probability, the lower class
    index if several have it; probabilities go by ascending label.  Regression
    has no probability.  A row whose width differs from its model's is refused
    with an error.
    """
    fits = F.when(F.size("features") == F.size(F.col("classes")[0]["weights"]), F.col("features")).otherwise(
        F.raise_error(F.concat(F.lit("a row's width differs from that of its model: "), F.col(by[0]).cast("string"))))
    dot = lambda c: F.aggregate(F.zip_with("features", c["weights"], lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
    margins = (
        rows.join(models, list(by)).withColumn("features", fits)
        .withColumn("margins", F.transform("classes", lambda c: c["intercept"] + dot(c)))
        .withColumn("top", F.array_max("margins"))
        .withColumn("odds", F.transform("margins", lambda m: F.exp(m - F.col("top"))))
        .withColumn("total", F.aggregate("odds", F.lit(0.0), lambda a, b: a + b))
    )
    regression = F.col("classes")[0]["label"].isNull()
    best = F.element_at("classes", F.array_position("margins", F.col("top")).cast("int"))["label"]
    ordered = F.array_sort(F.zip_with("classes", "odds", lambda c, o: F.struct(c["label"].alias("label"), o.alias("odds"))))
    return margins.select(
        *keep, F.when(regression, F.col("margins")[0]).otherwise(best).alias("prediction"),
        F.when(~regression, F.transform(ordered, lambda o: o["odds"] / F.col("total"))).alias("probability"))
