"""Training data reduced to sums that can be added and taken away.

Naive Bayes needs no more than each label's row count and feature sums, and
ridge regression no more than the products of every pair of columns.  Both are
kept as tables with one row for each dataset and label, or dataset.  New days
are added to them, a fold or an earlier day is taken away, and models follow
from the tables without reading any training row again.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from kestrel.functions.products import held_out_judge, partial_products, ridge_of
from kestrel.operators.labels import label_text

DATASET = ("dataset",)


def vector_sum(values: str) -> Column:
    """Element-wise sum of an array column over a group."""
    return vector_to_array(Summarizer.metrics("sum").summary(array_to_vector(F.col(values)))["sum"])


# ---------------------------------------------------------------- naive Bayes


def label_sums(rows: DataFrame, by: Sequence[str] = DATASET) -> DataFrame:
    """``*by, label, n_rows, n_negative, sums``: counts and feature sums of each label.

    ``n_negative`` counts rows with a negative feature, which naive Bayes refuses.
    """
    return rows.groupBy(*by, "label").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.array_min("features") < 0).alias("n_negative"),
        vector_sum("features").alias("sums"))


def added(sums: DataFrame, *more: DataFrame, by: Sequence[str] = DATASET) -> DataFrame:
    """The sums of all tables' rows together; labels without rows go."""
    for table in more:
        sums = sums.unionByName(table)
    return sums.groupBy(*by, "label").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_negative").alias("n_negative"), vector_sum("sums").alias("sums"),
    ).where("n_rows > 0")


def without(sums: DataFrame, part: DataFrame, by: Sequence[str] = DATASET) -> DataFrame:
    """The sums of the rows that are in ``sums`` but not in its part."""
    negated = part.withColumns({"n_rows": -F.col("n_rows"), "n_negative": -F.col("n_negative"),
                                "sums": F.transform("sums", lambda s: -s)})
    return added(sums, negated, by=by)


def naive_bayes_models(sums: DataFrame, by: Sequence[str] = DATASET, smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes as a table for :func:`kestrel.operators.scoring.score_linear`.

    Groups with a negative feature get no model.
    """
    whole = Window.partitionBy(*by)
    likelihood = lambda total: F.transform(
        "sums", lambda s: F.log(s + smoothing) - F.log(total + smoothing * F.size("sums")))
    total = F.aggregate("sums", F.lit(0.0), lambda a, b: a + b)
    classes = sums.withColumns({
        "refused": F.sum("n_negative").over(whole) > 0,
        "intercept": F.log(F.col("n_rows") + smoothing) - F.log(
            F.sum("n_rows").over(whole) + smoothing * F.count(F.lit(1)).over(whole)),
        "total": total,
    }).where("NOT refused").withColumn("weights", likelihood(F.col("total")))
    ordered = F.array_sort(F.collect_list(F.struct(
        (-F.col("n_rows")).alias("order"), label_text(F.col("label")).alias("text"), "label", "intercept", "weights")))
    return classes.groupBy(*by).agg(ordered.alias("classes")).select(
        *by, F.transform("classes", lambda c: F.struct(c["label"].alias("label"), c["intercept"].alias("intercept"),
                                                       c["weights"].alias("weights"))).alias("classes"))


# ---------------------------------------------------------------- ridge regression


def column_products(rows: DataFrame, by: Sequence[str] = DATASET) -> DataFrame:
    """``*by, products``: the flattened matrix of summed products of ``(1, features, label)``.

    Tasks add up their own rows, so a matrix for each task and group crosses the shuffle.
    """
    chosen = rows.select(*by, F.col("features").cast("array<double>"), F.col("label").cast("double"))
    result = rows.select(*by, F.lit(None).cast("array<double>").alias("products")).schema
    schema: pa.Schema = to_arrow_schema(result)
    partial = chosen.mapInArrow(lambda batches: partial_products(batches, schema), result)
    return added_products(partial, by)


def added_products(products: DataFrame, by: Sequence[str] = DATASET) -> DataFrame:
    return products.groupBy(*by).agg(vector_sum("products").alias("products"))


def ridge_models(products: DataFrame, penalty: float = 0.1, by: Sequence[str] = DATASET) -> DataFrame:
    """Ridge regression as a table for :func:`kestrel.operators.scoring.score_linear`."""
    solution = F.pandas_udf(ridge_of(penalty), "array<double>")
    return products.withColumn("solution", solution("products")).select(*by, F.array(F.struct(
        F.lit(None).cast("double").alias("label"), F.col("solution")[0].alias("intercept"),
        F.expr("slice(solution, 2, size(solution) - 1)").alias("weights"))).alias("classes"))


def held_out_errors(pairs: DataFrame, penalties: Sequence[float], by: Sequence[str]) -> DataFrame:
    """Errors of ridge models on rows that they were not fitted on, from products alone.

    ``pairs`` has ``*by, fitted, held_out``, two product matrices.  Returns
    ``*by, reg_param, n_train, n_test, squared_error`` for each penalty.
    """
    kinds = ", ".join(f"`{c}` {pairs.schema[c].dataType.simpleString()}" for c in by)
    names = [*by, "reg_param", "n_train", "n_test", "squared_error"]
    return pairs.select(*by, "fitted", "held_out").mapInPandas(
        held_out_judge(penalties, names), f"{kinds}, reg_param double, n_train bigint, n_test bigint, squared_error double")


def ridge_cross_validation(rows: DataFrame, penalties: Sequence[float], fold: Column, folds: int) -> DataFrame:
    """Cross-validated error of every penalty and dataset, from one pass over the rows.

    Returns ``dataset, reg_param, n_rows, cv_error``, the root mean squared
    error over all rows when each fold is predicted from the others.  Datasets
    with all rows in one fold give none.
    """
    parts = column_products(rows.withColumn("fold", fold.cast("int")), ["dataset", "fold"])
    others = parts.select("dataset", "products", F.explode(F.array_remove(
        F.sequence(F.lit(0), F.lit(folds - 1)), F.col("fold"))).alias("fold"))
    fitted = added_products(others, ["dataset", "fold"]).withColumnRenamed("products", "fitted")
    errors = held_out_errors(parts.withColumnRenamed("products", "held_out").join(fitted, ["dataset", "fold"]),
                             penalties, ["dataset", "fold"])
    return errors.groupBy("dataset", "reg_param").agg(
        F.sum("n_test").alias("n_rows"), F.sqrt(F.sum("squared_error") / F.sum("n_test")).alias("cv_error"))
