"""Training and batch-scoring jobs, one model per dataset.

Each job reads the landing tables in ``folder``, keeps the valid rows (one
per line id), fits the named Spark ML model on every dataset of the right
task and reports the fitted parameters or fit statistics as a DataFrame.
Scoring jobs apply those models to the valid scoring rows and return
predictions in terms of the original labels.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import models as M
from kestrel.operators.scoring import CLASSES, LINEAR_KINDS, classes_of, model_table, score_linear
from kestrel.operators.sums import column_products, label_sums, naive_bayes_models, ridge_models
from kestrel.plans.ingest import LAST_TRAINING_RUN, changed_datasets, scoring_rows, training_rows
from kestrel.session import output_path, path_exists
from kestrel.sources.staging import rebalanced
from kestrel.sources.tables import catalogue


log = logging.getLogger(__name__)


def _task_rows(spark: SparkSession, folder: str, task: str, rows: DataFrame | None = None) -> DataFrame:
    rows = rows if rows is not None else training_rows(spark, folder)
    cat = catalogue(spark, folder).where(F.col("task") == task).select("dataset")
    return rows.join(cat, "dataset", "left_semi")


def _widths(spark: SparkSession, folder: str) -> dict[str, int]:
    return {r["dataset"]: int(r["n_features"]) for r in catalogue(spark, folder).collect()}


def model_root(spark: SparkSession, folder: str, name: str, params: dict | None = None) -> str:
    """Where the models of one kind (and override set) are saved, one folder per dataset."""
    suffix = "".join(f"-{k}={v}" for k, v in sorted((params or {}).items()))
    return output_path(spark, folder, f"models/{name}{suffix}")


def train_models(spark: SparkSession, folder: str, name: str, params: dict | None = None,
                 exclude_negative: bool = False, only: list[str] | None = None,
                 save: bool = True, reload: bool = True, root: str | None = None,
                 staged: DataFrame | None = None) -> tuple[dict, DataFrame]:
    """Fit ``name`` on every dataset of its task; returns ``(models, staged rows)``.

    Each fitted pipeline (with its label dictionary, width and seed) is saved
    under ``root``, by default :func:`model_root`, replacing an earlier model of the same dataset;
    a dictionary is only ever written together with a model that fitted.  The
    reloaded pipelines are returned: they carry no training summary, which
    would otherwise tie every scoring task to the driver's session.  Jobs that
    only read fitted parameters pass ``reload=False``.

    With ``exclude_negative``, datasets with negative features get no model and
    are listed with the reason in ``<root>/_refused``.  Jobs that train several
    kinds pass the training rows as a table partitioned by dataset, ``staged``.
    """
    root = root or model_root(spark, folder, name, params)
    kind = M.model_kind(name)
    if staged is None:
        rows = _task_rows(spark, folder, kind.family)
    else:
        tasks = catalogue(spark, folder).where(F.col("task") == kind.family).select("dataset").collect()
        rows = staged.where(F.col("dataset").isin(*{r["dataset"] for r in tasks}))
    if only is not None:
        rows = rows.where(F.col("dataset").isin(*only))
    if staged is None:
        rows = M.stage_by_dataset(rows, f"rows-{name}")
    datasets = sorted(r["dataset"] for r in rows.select("dataset").distinct().collect())
    if exclude_negative:
        refused = M.negative_datasets(rows)
        datasets = [d for d in datasets if d not in refused]
        if only is None:
            _refusals(spark, refused).write.mode("overwrite").parquet(f"{root}/_refused")
    models = M.fit_per_dataset(name, rows, datasets, params, staged=False)
    if save:
        paths = M.save_models(models, root)
        trained = f"{root}/_trained"  # made by a full training, extended by later ones of some datasets
        if only is None or path_exists(spark, trained):
            _df(spark, [(ds,) for ds in models], "dataset string").write.mode(
                "overwrite" if only is None else "append").parquet(trained)
        if reload:
            # Later steps use the saved units, as a separate scoring run would.
            models = M.load_models(paths)
    return models, rows


def _refusals(spark: SparkSession, datasets: set[str]) -> DataFrame:
    return _df(spark, [(d, "negative features") for d in sorted(datasets)], "dataset string, reason string")


def _df(spark: SparkSession, data: list, schema: str) -> DataFrame:
    return spark.createDataFrame(data, schema)


# ---------------------------------------------------------------- linear models


def linear_coefficients(models: dict) -> list[tuple]:
    out = []
    for ds, m in sorted(models.items()):
        lr = M.predictor(m)
        out.append((ds, -1, float(lr.intercept)))
        out.extend((ds, j, float(c)) for j, c in enumerate(lr.coefficients.toArray()))
    return out


def train_linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge regression (lambda 0.1, standardised penalty) per regression dataset.

    Rows are ``dataset, term, coefficient`` with term -1 the intercept.
    """
    models, _ = train_models(spark, folder, "linear_regression", reload=False)
    return _df(spark, linear_coefficients(models), "dataset string, term int, coefficient double")


def train_linear_regression_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge regression per regression dataset, each line weighted by its weight field."""
    models, _ = train_models(spark, folder, "linear_regression",
                             {"weightCol": "weight"}, reload=False)
    return _df(spark, linear_coefficients(models), "dataset string, term int, coefficient double")


def logistic_coefficients(models: dict) -> list[tuple]:
    out = []
    for ds, m in sorted(models.items()):
        labels = M.labels_of(m)
        lr = M.predictor(m)
        if lr.coefficientMatrix.numRows == 1:
            # Two classes have one row, for the second label; a single class is its own.
            out.append((ds, labels[-1], -1, float(lr.intercept)))
            out.extend((ds, labels[-1], j, float(c)) for j, c in enumerate(lr.coefficients.toArray()))
        else:
            coef = lr.coefficientMatrix.toArray()
            icpt = lr.interceptVector.toArray()
            for k, label in enumerate(labels):
                out.append((ds, label, -1, float(icpt[k])))
                out.extend((ds, label, j, float(c)) for j, c in enumerate(coef[k]))
    return out


def train_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """L2-penalised logistic regression on class indices per classification dataset."""
    models, _ = train_models(spark, folder, "logistic_regression", reload=False)
    return _df(spark, logistic_coefficients(models),
               "dataset string, label double, term int, coefficient double")


def train_logistic_regression_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Penalised logistic regression per classification dataset with line weights."""
    models, _ = train_models(spark, folder, "logistic_regression", {"weightCol": "weight"}, reload=False)
    return _df(spark, logistic_coefficients(models),
               "dataset string, label double, term int, coefficient double")


# ---------------------------------------------------------------- naive Bayes


def naive_bayes_parameters(models: dict, with_index: bool = True) -> list[tuple]:
    out = []
    for ds, m in sorted(models.items()):
        labels = M.labels_of(m)
        nb = M.predictor(m)
        pi = nb.pi.toArray()
        theta = nb.theta.toArray()
        for k, label in enumerate(labels):
            for j, t in enumerate(theta[k]):
                row = (ds, label, k, j, float(pi[k]), float(t))
                out.append(row if with_index else (ds, label, j, float(pi[k]), float(t)))
    return out


def train_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) per classification dataset.

    Datasets with a negative feature value are refused and listed beside the
    models; :func:`naive_bayes_refusals` returns them.
    """
    models, _ = train_models(spark, folder, "naive_bayes", exclude_negative=True,
                             reload=False)
    return _df(spark, naive_bayes_parameters(models),
               "dataset string, label double, label_index int, feature int, "
               "log_prior double, log_likelihood double")


def naive_bayes_refusals(spark: SparkSession, folder: str) -> DataFrame:
    """Classification datasets refused by naive Bayes, with the reason."""
    rows = _task_rows(spark, folder, M.CLASSIFICATION)
    return _refusals(spark, M.negative_datasets(rows))


def train_naive_bayes_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial naive Bayes per classification dataset with line weights."""
    models, _ = train_models(spark, folder, "naive_bayes", {"weightCol": "weight"},
                             exclude_negative=True, reload=False)
    return _df(spark, naive_bayes_parameters(models, with_index=False),
               "dataset string, label double, feature int, log_prior double, log_likelihood double")


# ---------------------------------------------------------------- trees


def _training_predictions(models: dict, rows: DataFrame, spark, folder) -> DataFrame:
    widths = _widths(spark, folder)
    classification = any(M.labels_of(m) is not None for m in models.values())
    return M.predict_per_dataset(models, rows, widths, classification,
                                 keep=("line_id", "dataset", "label"))


def _accuracy(models, rows, spark, folder) -> DataFrame:
    pred = _training_predictions(models, rows, spark, folder)
    return pred.groupBy("dataset").agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("train_accuracy"))


def _regression_errors(models, rows, spark, folder) -> DataFrame:
    pred = _training_predictions(models, rows, spark, folder)
    err = F.col("prediction") - F.col("label")
    return pred.groupBy("dataset").agg(
        F.sqrt(F.avg(err * err)).alias("train_rmse"),
        F.avg(F.abs(err)).alias("train_mae"),
    )


def train_decision_tree_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Gini tree (depth 5, 32 bins) per classification dataset, with fit statistics."""
    models, rows = train_models(spark, folder, "decision_tree_classifier")
    shape = _df(spark, [(ds, len(M.labels_of(m)), M.predictor(m).depth, M.predictor(m).numNodes)
                        for ds, m in models.items()],
                "dataset string, n_classes int, depth int, n_nodes int")
    return (
        M.label_stats(rows).join(shape, "dataset").join(_accuracy(models, rows, spark, folder), "dataset")
        .select("dataset", "n_rows", "n_classes", "depth", "n_nodes", "train_accuracy")
    )


def train_random_forest_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """20-tree Gini forest (depth 5) per classification dataset, with fit statistics."""
    models, rows = train_models(spark, folder, "random_forest_classifier")
    shape = _df(spark, [(ds, len(M.labels_of(m)), len(M.predictor(m).trees),
                         max(t.depth for t in M.predictor(m).trees))
                        for ds, m in models.items()],
                "dataset string, n_classes int, n_trees int, max_depth int")
    return (
        M.label_stats(rows).join(shape, "dataset").join(_accuracy(models, rows, spark, folder), "dataset")
        .select("dataset", "n_rows", "n_classes", "n_trees", "max_depth", "train_accuracy")
    )


def train_decision_tree_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Variance tree (depth 5, 32 bins) per regression dataset, with fit statistics."""
    models, rows = train_models(spark, folder, "decision_tree_regressor")
    shape = _df(spark, [(ds, M.predictor(m).depth, M.predictor(m).numNodes) for ds, m in models.items()],
                "dataset string, depth int, n_nodes int")
    return (
        M.label_stats(rows).join(shape, "dataset")
        .join(_regression_errors(models, rows, spark, folder), "dataset")
        .select("dataset", "n_rows", "depth", "n_nodes", "train_rmse", "label_std")
    )


def train_gbt_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees (20 rounds, step 0.1, squared loss) per regression dataset."""
    models, rows = train_models(spark, folder, "gbt_regressor")
    shape = _df(spark, [(ds, len(M.predictor(m).trees)) for ds, m in models.items()],
                "dataset string, n_trees int")
    return (
        M.label_stats(rows).join(shape, "dataset")
        .join(_regression_errors(models, rows, spark, folder), "dataset")
        .select("dataset", "n_rows", "n_trees", "train_rmse", "label_std")
    )


def train_gbt_regressor_absolute_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees under absolute loss per regression dataset.

    ``label_mad`` is the mean absolute deviation from the median.  Any value
    between the two middle order statistics minimises that sum, so the
    streaming quantile sketch gives the same deviation without sorting a
    dataset in one task.
    """
    models, rows = train_models(spark, folder, "gbt_regressor", {"lossType": "absolute"})
    shape = _df(spark, [(ds, len(M.predictor(m).trees)) for ds, m in models.items()],
                "dataset string, n_trees int")
    med = rows.groupBy("dataset").agg(
        F.percentile_approx("label", 0.5, 10_000).alias("median"))
    mad = rows.join(med, "dataset").groupBy("dataset").agg(
        F.avg(F.abs(F.col("label") - F.col("median"))).alias("label_mad"))
    return (
        M.label_stats(rows).join(shape, "dataset").join(mad, "dataset")
        .join(_regression_errors(models, rows, spark, folder), "dataset")
        .select("dataset", "n_rows", "n_trees", "train_mae", "label_mad")
    )


def train_random_forest_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """20-tree variance forest (depth 5) per regression dataset, with fit statistics."""
    models, rows = train_models(spark, folder, "random_forest_regressor")
    shape = _df(spark, [(ds, len(M.predictor(m).trees), max(t.depth for t in M.predictor(m).trees))
                        for ds, m in models.items()],
                "dataset string, n_trees int, max_depth int")
    return (
        M.label_stats(rows).join(shape, "dataset")
        .join(_regression_errors(models, rows, spark, folder), "dataset")
        .select("dataset", "n_rows", "n_trees", "max_depth", "train_rmse", "label_std")
    )


# ---------------------------------------------------------------- scoring


def rows_to_score(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Valid scoring rows of the datasets that the named model is for."""
    rows = _task_rows(spark, folder, M.model_kind(name).family, scoring_rows(spark, folder))
    if name == "naive_bayes":
        rows = rows.where(F.array_min("features") >= 0)
    return rows.select("line_id", "dataset", "features")


def score_rows(spark: SparkSession, folder: str, name: str, models: dict) -> DataFrame:
    """Score every valid scoring row of the datasets that have a model."""
    staged = M.stage_by_dataset(rows_to_score(spark, folder, name), f"score-{name}")
    return M.predict_per_dataset(models, staged, _widths(spark, folder),
                                 M.model_kind(name).family == M.CLASSIFICATION)


def scoring_root(spark: SparkSession, folder: str, name: str) -> str:
    """Where a scoring job keeps the models that it fits for itself, apart from the trained ones."""
    return output_path(spark, folder, f"models-of-scoring/{name}")


def score_with(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Train ``name`` per dataset, then score that dataset's scoring rows.

    The predictions are written as JSON lines per dataset, replacing earlier
    ones, with the number of rows written beside them, and returned as written.
    Models that training jobs have saved stay as they are.
    """
    models, _ = train_models(spark, folder, name, root=scoring_root(spark, folder, name))
    return delivered(score_rows(spark, folder, name, models), prediction_root(spark, folder, name))


def prediction_root(spark: SparkSession, folder: str, name: str) -> str:
    return output_path(spark, folder, f"predictions/{name}")


def delivered(predictions: DataFrame, root: str, by: tuple[str, ...] = ("dataset",)) -> DataFrame:
    """Write predictions to ``root/rows``, a folder for each dataset, and their counts to ``root/counts``.

    Returns the rows as written.
    """
    spark = predictions.sparkSession
    rebalanced(predictions).write.mode("overwrite").partitionBy("dataset").json(f"{root}/rows")
    written = spark.read.schema(predictions.schema).json(f"{root}/rows").select(*predictions.columns)
    written.groupBy(*by).agg(F.count(F.lit(1)).alias("n_written")).write.mode("overwrite").parquet(f"{root}/counts")
    return written


def score_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes scores per scoring line: original label, probabilities by label.

    All models come from one table of label counts and feature sums.
    """
    sums = label_sums(_task_rows(spark, folder, M.CLASSIFICATION))
    scores = score_linear(rows_to_score(spark, folder, "naive_bayes"), naive_bayes_models(sums), ["line_id", "dataset"])
    return delivered(scores, prediction_root(spark, folder, "naive_bayes"))


def score_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression scores per scoring line of every classification dataset."""
    models, _ = train_models(spark, folder, "logistic_regression", save=False)
    scores = score_linear(rows_to_score(spark, folder, "logistic_regression"), model_table(spark, models), ["line_id", "dataset"])
    return delivered(scores, prediction_root(spark, folder, "logistic_regression"))


def score_linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge regression predictions per scoring line of every regression dataset.

    All models come from one table of column products.
    """
    models = ridge_models(column_products(_task_rows(spark, folder, M.REGRESSION)))
    scores = score_linear(rows_to_score(spark, folder, "linear_regression"), models, ["line_id", "dataset"])
    return delivered(scores.drop("probability"), prediction_root(spark, folder, "linear_regression"))


def score_decision_tree_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Decision tree scores per scoring line of every classification dataset."""
    return score_with(spark, folder, "decision_tree_classifier")


def score_random_forest_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest scores per scoring line of every classification dataset."""
    return score_with(spark, folder, "random_forest_classifier")


def score_decision_tree_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Regression tree predictions per scoring line of every regression dataset."""
    return score_with(spark, folder, "decision_tree_regressor")


def score_gbt_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted-tree predictions per scoring line of every regression dataset."""
    return score_with(spark, folder, "gbt_regressor")


def score_random_forest_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest predictions per scoring line of every regression dataset."""
    return score_with(spark, folder, "random_forest_regressor")


# ---------------------------------------------------------------- persistence


def model_round_trip_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Save every naive Bayes pipeline, load it back by path and score with it."""
    loaded, _ = train_models(spark, folder, "naive_bayes", exclude_negative=True,
                             root=scoring_root(spark, folder, "naive_bayes"))
    return score_rows(spark, folder, "naive_bayes", loaded)


def train_missing_models(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Train those of the named kinds that have never been trained for this folder, on rows parsed once."""
    missing = [name for name in names if not path_exists(spark, f"{model_root(spark, folder, name)}/_trained")]
    if missing:
        rows = M.stage_by_dataset(training_rows(spark, folder), "train-missing")
        for name in missing:
            train_models(spark, folder, name, exclude_negative=name == "naive_bayes", reload=False, staged=rows)


def saved_models(spark: SparkSession, folder: str, name: str) -> dict:
    """The models of one kind that the last training left, by dataset.

    They are trained only when that has never been done for this folder.
    """
    train_missing_models(spark, folder, [name])
    root = model_root(spark, folder, name)
    datasets = [r["dataset"] for r in spark.read.parquet(f"{root}/_trained").distinct().collect()]
    return M.load_models({ds: f"{root}/{ds}" for ds in datasets})


def score_with_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Score every dataset with all of its saved models, without fitting any.

    One row per scoring row and model.  ``model_version`` is the identity of the
    saved pipeline: it stays until the model is trained again.  The predictions
    are written as JSON lines with the rows scored per dataset, model and
    version beside them, and returned as written.  A model of another width than
    its dataset's lines is left out with a warning; the others go on.
    """
    rows = M.stage_by_dataset(scoring_rows(spark, folder).select("line_id", "dataset", "features"), "score-saved")
    widths = _widths(spark, folder)
    train_missing_models(spark, folder, list(M.MODELS))
    tables, parts = [], []
    for name in M.MODELS:
        for ds, model in sorted(saved_models(spark, folder, name).items()):
            if M.predictor(model).numFeatures != widths.get(ds):
                log.warning("%s of dataset %s has %d features, its lines have %s; not scored",
                            name, ds, M.predictor(model).numFeatures, widths.get(ds))
            elif name in LINEAR_KINDS:
                tables.append((ds, name, model.uid, classes_of(model)))
            else:
                answers = M.predict(model, rows.where(F.col("dataset") == ds), ["line_id", "dataset"])
                parts.append(answers.select(
                    "line_id", "dataset", F.lit(name).alias("model_name"), F.lit(model.uid).alias("model_version"), "prediction",
                    (F.col("probability") if "probability" in answers.columns else F.lit(None).cast("array<double>")).alias("probability")))
    linear = _df(spark, tables, f"dataset string, model_name string, model_version string, classes {CLASSES}")
    scored = score_linear(rows.withColumn("least", F.array_min("features")), linear,
                          ["line_id", "dataset", "model_name", "model_version", "least"])
    scored = scored.where((F.col("model_name") != "naive_bayes") | (F.col("least") >= 0)).drop("least")
    for part in parts:
        scored = scored.unionByName(part)
    return delivered(scored, prediction_root(spark, folder, "saved-models"), ("dataset", "model_name", "model_version"))


def write_predictions_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write ridge predictions per regression dataset as JSON lines; count rows written."""
    score_linear_regression(spark, folder)
    counts = spark.read.parquet(f"{prediction_root(spark, folder, 'linear_regression')}/counts")
    return counts.where(F.col("n_written") > 0)


# ---------------------------------------------------------------- retraining


def retrain_changed(spark: SparkSession, folder: str, names: list[str], state: str,
                    last_run: dt.datetime | None = None) -> DataFrame:
    """Retrain the named models only for datasets with valid lines since the last run.

    ``last_run`` is read from the small table at ``state`` unless given; after
    the models are saved, the run's start time becomes the new mark.  Returns
    the decision per dataset.
    """
    started = dt.datetime.now(dt.timezone.utc)
    if last_run is None and path_exists(spark, state):
        last_run = spark.read.parquet(state).first()["last_run"]
    decision = changed_datasets(spark, folder, last_run or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
    decided = decision.collect()  # one row per dataset of the catalogue
    tasks = {r["dataset"]: r["task"] for r in catalogue(spark, folder).collect()}
    for name in names:
        todo = sorted(r["dataset"] for r in decided if r["retrain"] and tasks[r["dataset"]] == M.model_kind(name).family)
        if todo:
            train_models(spark, folder, name, only=todo, exclude_negative=name == "naive_bayes", reload=False)
    _df(spark, [(started,)], "last_run timestamp").write.mode("overwrite").parquet(state)
    return _df(spark, decided, decision.schema)


def retrain_changed_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain the linear models of datasets with valid lines since 2026-10-01 UTC.

    Returns the decision for every dataset and records the time of this run.
    """
    return retrain_changed(spark, folder, ["logistic_regression", "linear_regression"],
                           output_path(spark, folder, "last-run"), LAST_TRAINING_RUN)
