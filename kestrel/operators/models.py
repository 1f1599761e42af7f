"""Model registry, per-dataset training, scoring, saving and loading.

Eight Spark ML estimators are offered by name.  Classifiers learn class
indices from a label dictionary (most frequent label first) and the fitted
``PipelineModel`` keeps that dictionary as its first stage, so a saved model
is one unit that decodes its own predictions.

Per-dataset fitting: the training rows are staged once as a table
partitioned by ``dataset`` in the shared scratch folder, so each fit reads
only its own partition; fits of different datasets run concurrently from a
small thread pool (each is an ordinary distributed Spark ML job).  The driver
holds only fitted models, never rows.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.vectorized import judged_params
from kestrel.operators.labels import decode_columns, indexer_for, label_dictionary, label_text
from kestrel.session import fit_parallelism
from kestrel.sources.staging import stage_by_dataset

log = logging.getLogger(__name__)

CLASSIFICATION = "classification"
REGRESSION = "regression"

FEATURES = "features_vec"
LABEL_INDEX = "label_index"

# Seed of every randomised learner, so reruns on the same partitioning agree.
SEED = 42

# Stands for 0 in a weighted naive Bayes fit, far below any rounding of its results.
LEAST_WEIGHT = 1e-15


@dataclass(frozen=True)
class ModelKind:
    name: str
    family: str
    factory: Callable[[], object]
    defaults: dict


MODELS: dict[str, ModelKind] = {
    k.name: k
    for k in [
        ModelKind("logistic_regression", CLASSIFICATION, LogisticRegression, {"regParam": 0.1}),
        ModelKind("decision_tree_classifier", CLASSIFICATION, DecisionTreeClassifier, {"seed": SEED}),
        ModelKind("naive_bayes", CLASSIFICATION, NaiveBayes, {}),
        ModelKind("random_forest_classifier", CLASSIFICATION, RandomForestClassifier, {"seed": SEED}),
        ModelKind("linear_regression", REGRESSION, LinearRegression, {"regParam": 0.1}),
        ModelKind("decision_tree_regressor", REGRESSION, DecisionTreeRegressor, {"seed": SEED}),
        ModelKind("gbt_regressor", REGRESSION, GBTRegressor, {"seed": SEED}),
        ModelKind("random_forest_regressor", REGRESSION, RandomForestRegressor, {"seed": SEED}),
    ]
}

CLASSIFIERS = [k for k, v in MODELS.items() if v.family == CLASSIFICATION]
REGRESSORS = [k for k, v in MODELS.items() if v.family == REGRESSION]


def model_kind(name: str) -> ModelKind:
    """Look a model up by its exact name; any other name is an error."""
    try:
        return MODELS[name]
    except KeyError:
        raise ValueError(f"unknown model {name!r}; known: {sorted(MODELS)}") from None


def converters(name: str) -> dict[str, Callable]:
    """The converter of every parameter that the named model takes."""
    return {p.name: p.typeConverter for p in model_kind(name).factory().params}


def check_params(name: str, params: dict | None) -> list[tuple[str, str, str]]:
    """:func:`judged_params` for the overrides of one model."""
    return judged_params(converters(name), params or {})


def build_estimator(name: str, params: dict | None = None, label_col: str | None = None):
    """The named estimator with the defaults, then the user's overrides, applied.

    Unknown parameter names are ignored with a warning; a value that does not
    convert raises ``TypeError``.
    """
    kind = model_kind(name)
    est = kind.factory()
    for key, value in {**kind.defaults, **(params or {})}.items():
        if not est.hasParam(key):
            log.warning("model %s has no parameter %r; ignored", name, key)
            continue
        est._set(**{key: value})
    if label_col is None:
        label_col = LABEL_INDEX if kind.family == CLASSIFICATION else "label"
    est.setFeaturesCol(FEATURES).setLabelCol(label_col)
    return est


def with_vector(rows: DataFrame) -> DataFrame:
    """Add the ``features_vec`` column (a dense vector) from ``features``."""
    return rows.withColumn(FEATURES, array_to_vector(F.col("features")))


def dictionaries(rows: DataFrame) -> dict[str, list[tuple[str, float]]]:
    """Per dataset, ``(label text, label)`` in class-index order.

    One grouped count over all datasets; the result is catalogue-sized.
    """
    d = label_dictionary(rows, ["dataset"]).select(
        "dataset", "label_index", "label", label_text(F.col("label")).alias("text"))
    out: dict[str, list] = {}
    for r in d.orderBy("dataset", "label_index").collect():
        out.setdefault(r["dataset"], []).append((r["text"], float(r["label"])))
    return out


def fit_one(name: str, rows: DataFrame, params: dict | None = None,
            label_texts: list[str] | None = None) -> PipelineModel:
    """Fit one model on one dataset's rows (``features`` array, ``label``)."""
    kind = model_kind(name)
    est = build_estimator(name, params)
    stages = []
    if kind.family == CLASSIFICATION:
        if label_texts is None:
            raise ValueError("a classifier needs its label dictionary")
        stages.append(indexer_for(label_texts))
    weight = est.getOrDefault("weightCol") if est.hasParam("weightCol") and est.isSet("weightCol") else None
    data = with_vector(rows)
    if weight:
        value = F.coalesce(F.col(weight), F.lit(1.0))
        # Naive Bayes cannot fit a label of no weight at all.
        data = data.withColumn(weight, F.greatest(value, F.lit(LEAST_WEIGHT)) if name == "naive_bayes" else value)
    return Pipeline(stages=[*stages, est]).fit(data)


def fit_per_dataset(name: str, rows: DataFrame, datasets: list[str] | None = None,
                    params: dict | None = None, staged: bool = True) -> dict[str, PipelineModel]:
    """Fit ``name`` on every dataset of ``rows`` (or those listed), concurrently."""
    kind = model_kind(name)
    data = stage_by_dataset(rows, f"train-{name}") if staged else rows
    dicts = dictionaries(data) if kind.family == CLASSIFICATION else {}
    if datasets is None:
        datasets = sorted(r["dataset"] for r in data.select("dataset").distinct().collect())
    if kind.family == CLASSIFICATION:
        datasets = [d for d in datasets if d in dicts]

    def job(ds: str):
        texts = [t for t, _ in dicts[ds]] if ds in dicts else None
        return ds, fit_one(name, data.where(F.col("dataset") == ds), params, texts)

    if not datasets:
        return {}
    with ThreadPoolExecutor(max_workers=min(fit_parallelism(rows.sparkSession), len(datasets))) as pool:
        return dict(pool.map(job, datasets))


def detached(model: PipelineModel, path: str) -> PipelineModel:
    """Save a fitted pipeline to ``path`` and return the reloaded unit.

    The reloaded model has no training summary (which references the
    driver's session), so it can be shipped to tasks from any session.
    """
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def labels_of(model: PipelineModel) -> list[float] | None:
    """The class labels of a fitted classifier pipeline, in class-index order."""
    first = model.stages[0]
    if hasattr(first, "labels") and len(model.stages) > 1:
        return [float(t) for t in first.labels]
    return None


def predictor(model: PipelineModel):
    return model.stages[-1]


def check_width(model: PipelineModel, width: int, dataset: str = "") -> None:
    """Refuse to score rows whose width differs from the model's."""
    n = predictor(model).numFeatures
    if n != width:
        raise ValueError(f"model of dataset {dataset!r} has {n} features, rows have {width}")


PREDICTION_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("probability", T.ArrayType(T.DoubleType())),
])


def predict(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Score rows; ``keep`` columns pass through.

    Classifiers return the original label and probabilities listed by
    ascending label value; regressors return ``prediction`` only.
    """
    out = model.transform(with_vector(rows))
    labels = labels_of(model)
    if labels is None:
        return out.select(*keep, F.col("prediction").cast("double").alias("prediction"))
    pred, prob = decode_columns(labels, F.col("prediction"), vector_to_array(F.col("probability")))
    return out.select(*keep, pred.alias("prediction"), prob.alias("probability"))


def predict_per_dataset(models: dict[str, PipelineModel], rows: DataFrame,
                        widths: dict[str, int], classification: bool,
                        keep: tuple[str, ...] = ("line_id", "dataset")) -> DataFrame:
    """Score each dataset's rows with its own model; one union of the parts."""
    spark = rows.sparkSession
    parts = []
    for ds, model in sorted(models.items()):
        check_width(model, widths[ds], ds)
        parts.append(predict(model, rows.where(F.col("dataset") == ds), list(keep)))
    schema = PREDICTION_SCHEMA if classification else T.StructType(PREDICTION_SCHEMA.fields[:3])
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), parts)


def save_models(models: dict[str, PipelineModel], root: str) -> dict[str, str]:
    """Save each dataset's pipeline under ``root/<dataset>``, overwriting.

    The label dictionaries of classifiers (``dataset, label_index, label``)
    are also a table, ``root/_labels``.
    """
    paths = {ds: f"{root.rstrip('/')}/{ds}" for ds in models}

    def save(ds: str) -> None:
        models[ds].write().overwrite().save(paths[ds])
        if labels_of(models[ds]) is not None:
            write_dictionary(models[ds], f"{root.rstrip('/')}/_labels/dataset={ds}")

    if models:
        with ThreadPoolExecutor(max_workers=min(8, len(models))) as pool:
            list(pool.map(save, models))
    return paths


def write_dictionary(model: PipelineModel, path: str) -> None:
    """Write a classifier's labels as the table ``label_index, label``."""
    spark = SparkSession.active()
    spark.createDataFrame(list(enumerate(labels_of(model))), "label_index int, label double").coalesce(
        1).write.mode("overwrite").parquet(path)


def load_models(paths: dict[str, str]) -> dict[str, PipelineModel]:
    """Load pipelines by path; the model type is read from the saved metadata."""
    if not paths:
        return {}
    with ThreadPoolExecutor(max_workers=min(8, len(paths))) as pool:
        return dict(pool.map(lambda kv: (kv[0], PipelineModel.load(kv[1])), paths.items()))


def label_stats(rows: DataFrame) -> DataFrame:
    """Per dataset: ``n_rows`` and the population standard deviation of the label."""
    return rows.groupBy("dataset").agg(
        F.count("*").cast("bigint").alias("n_rows"),
        F.stddev_pop("label").alias("label_std"),
    )


def negative_datasets(rows: DataFrame) -> set[str]:
    """Datasets with any negative feature value (refused by naive Bayes)."""
    mins = rows.groupBy("dataset").agg(F.min(F.array_min("features")).alias("lo"))
    return {r["dataset"] for r in mins.where(F.col("lo") < 0).collect()}
