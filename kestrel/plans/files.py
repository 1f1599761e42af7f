"""Train, predict and select features on plain files, without a catalogue or line tables."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import models as M
from kestrel.operators.labels import decode_columns
from kestrel.operators.selection import check_methods, report_of, select_features
from kestrel.sources import files

log = logging.getLogger(__name__)


def dictionary_path(model_path: str) -> str:
    """The table ``label_index, label`` that lies beside a classifier."""
    return f"{model_path.rstrip('/')}-labels"


def train_on_file(spark: SparkSession, path: str, name: str, model_path: str, params: dict | None = None,
                  n_features: int | None = None) -> PipelineModel:
    """Fit the named model on labelled TSV files and save it with its label dictionary.

    Lines hold the features, the label and a weight that may be empty.  The
    width is that of most lines unless given; other lines are refused and
    counted in a warning.  An earlier model is replaced only after the fit.
    """
    kind = M.model_kind(name)
    width = n_features or files.common_width(spark, path) - 2
    lines = files.read_labelled_tsv(spark, path, width).persist()
    try:
        rows = lines.where("reason IS NULL")
        if refused := lines.where("reason IS NOT NULL").count():
            log.warning("%d lines of %s refused", refused, path)
        texts = [text for text, _ in M.dictionaries(rows).get("file", [])] if kind.family == M.CLASSIFICATION else None
        model = M.fit_one(name, rows, params, texts)
    finally:
        lines.unpersist()
    model.write().overwrite().save(model_path)
    if texts is not None:
        M.write_dictionary(model, dictionary_path(model_path))
    return model


def predict_file(spark: SparkSession, path: str, model_path: str, predictions_path: str) -> tuple[DataFrame, int]:
    """Score unlabelled TSV files with a saved model; nothing is fitted.

    Predictions, and a classifier's probabilities by ascending label, are
    written as JSON lines, replacing earlier ones.  Returns the scored rows
    (``features, prediction, probability``) and their number.
    """
    model = PipelineModel.load(model_path)
    rows = files.read_unlabelled_tsv(spark, path, M.predictor(model).numFeatures).where("reason IS NULL")
    scored = M.predictor(model).transform(M.with_vector(rows))
    probability = F.lit(None).cast("array<double>")
    prediction = F.col("prediction").cast("double")
    if M.labels_of(model) is not None:
        labels = [r["label"] for r in spark.read.parquet(dictionary_path(model_path)).orderBy("label_index").collect()]
        prediction, probability = decode_columns(labels, prediction, vector_to_array(F.col("probability")))
    scored = scored.select("features", prediction.alias("prediction"), probability.alias("probability"))
    seen = Observation()
    scored.observe(seen, F.count(F.lit(1)).alias("n")).select("prediction", "probability").write.mode("overwrite").json(predictions_path)
    log.info("%d rows of %s scored", seen.get["n"], path)
    return scored, seen.get["n"]


def select_features_from_files(spark: SparkSession, root: str, methods: list[str], k: int, reports: str) -> DataFrame:
    """Run selection methods on every LIBSVM file below ``root`` and write one report for each.

    An entry of ``root``, a file or a folder of part files, is a dataset, and
    its width is the largest index in its valid lines.  All are read and ranked
    together.  Returns ``dataset, method_pos, n_features, line``, the method's
    name and its positions joined by tabs; the lines of a dataset are also
    text under ``reports/dataset=<name>``, replacing earlier reports.
    """
    check_methods(methods)
    rows = files.read_libsvm_folder(spark, root)
    widths = rows.groupBy("dataset").agg(F.max("n_features").alias("n_features"))
    asked = spark.createDataFrame(list(enumerate(methods, start=1)), "method_pos int, method string")
    slots = widths.select("dataset").join(F.broadcast(asked))
    picked = select_features(rows.where("n_features > 0"), methods, k)
    lines = report_of(picked, slots, "dataset").join(widths, "dataset").select(
        "dataset", "method_pos", "n_features", "line")
    lines = spark.createDataFrame(lines.collect(), lines.schema)  # a line for each dataset and method
    lines.repartition("dataset").sortWithinPartitions("dataset", "method_pos").select("dataset", "line").write.mode(
        "overwrite").partitionBy("dataset").text(reports)
    return lines
