"""Label dictionaries: class indices by frequency, and their inverses.

A classifier is trained on class indices, numbered from 0 by row count,
most frequent first, ties broken by the label's text as a double (so
``10.0`` precedes ``2.0``) -- the order Spark's ``StringIndexer`` uses.  The
dictionary of every dataset is computed by one grouped count over all
datasets, and each model stores its own as a fitted ``StringIndexerModel``.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def label_text(label: Column) -> Column:
    """The label as text, the way Spark writes a double (``1.0``, ``-1.0``)."""
    return label.cast("double").cast("string")


def label_dictionary(rows: DataFrame, by: list[str] | None = None,
                     label: str = "label") -> DataFrame:
    """Number each group's distinct labels from 0, most frequent first.

    Returns ``*by, label_index, label, n_rows``.  Counting is a grouped
    aggregate with map-side combining, so a hot group costs no more than its
    number of distinct labels after the partial step.
    """
    by = by or []
    counts = rows.where(F.col(label).isNotNull()).groupBy(
        *by, F.col(label).cast("double").alias("label")
    ).agg(F.count("*").alias("n_rows"))
    order = Window.partitionBy(*by).orderBy(F.desc("n_rows"), label_text(F.col("label")))
    return counts.select(
        *by,
        (F.row_number().over(order) - 1).cast("int").alias("label_index"),
        "label",
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def encode_labels(rows: DataFrame, dictionary: DataFrame, by: list[str]) -> DataFrame:
    """Attach ``label_index`` to each row by joining its group's dictionary.

    The dictionary has one row per (group, label); adaptive execution
    broadcasts it while it is small.
    """
    return rows.join(dictionary.select(*by, "label", "label_index"), [*by, "label"])


def indexer_for(label_texts: list[str], input_col: str = "label",
                output_col: str = "label_index") -> StringIndexerModel:
    """A fitted ``StringIndexerModel`` holding a precomputed dictionary.

    ``label_texts`` are the labels as Spark writes them (see
    :func:`label_text`), in class-index order.  Building the model from the
    grouped counts avoids a separate fitting pass per dataset; it is saved
    inside each classifier pipeline, so the dictionary travels with the model.
    """
    return StringIndexerModel.from_labels(
        list(label_texts), inputCol=input_col, outputCol=output_col, handleInvalid="error"
    )


def decode_columns(labels_by_index: list[float], prediction: Column,
                   probability: Column | None):
    """Map a class-index prediction back to the label, and reorder probabilities.

    Returns ``(prediction, probability)`` expressions: the prediction as the
    original label, the probabilities listed by ascending label value rather
    than by class index.  The dictionary is a literal array, so Catalyst
    folds it into generated code.
    """
    labels = F.array(*[F.lit(float(v)) for v in labels_by_index])
    pred = F.element_at(labels, prediction.cast("int") + 1)
    if probability is None:
        return pred, None
    order = sorted(range(len(labels_by_index)), key=lambda i: labels_by_index[i])
    arr = probability
    prob = F.array(*[F.element_at(arr, i + 1) for i in order])
    return pred, prob
