"""Jobs that judge models on rows they were not fitted on.

Folds and blocks are kept as sums (see ``kestrel.operators.sums``), so the
training rows are read once however many models are compared.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import models as M
from kestrel.operators import sums as S
from kestrel.operators.distributions import cumulative
from kestrel.operators.labels import label_dictionary
from kestrel.operators.logistic import fold_models
from kestrel.operators.scoring import LINEAR_KINDS, score_linear
from kestrel.plans.ingest import training_rows
from kestrel.session import fit_parallelism, output_path, remove_at_exit, scratch_path
from kestrel.sources.staging import stage_by_dataset
from kestrel.sources.tables import catalogue

PENALTIES = (0.01, 0.1, 1.0)
PENALTY_FOLDS = 4
BLOCKS = 10
BLOCK = ["dataset", "block"]
TEST_SHARE = 5  # one row of so many is held out, by line id
MOST_TREES = 100


def tune_ridge_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """Choose each regression dataset's ridge penalty by four-fold cross-validation.

    A row's fold is the remainder of its line id.  ``best`` marks the lowest
    error of a dataset, the larger penalty if several have it.
    """
    regression = catalogue(spark, folder).where("task = 'regression'").select("dataset")
    rows = training_rows(spark, folder).join(regression, "dataset", "left_semi")
    errors = S.ridge_cross_validation(rows, PENALTIES, F.pmod("line_id", F.lit(PENALTY_FOLDS)), PENALTY_FOLDS)
    return with_best(errors, "cv_error", F.desc("reg_param"))


def with_best(errors: DataFrame, error: str, tie: Column | str) -> DataFrame:
    """Mark the row of each dataset's lowest error as ``best``, the first by ``tie`` if several have it."""
    order = Window.partitionBy("dataset").orderBy(error, tie)
    return errors.select("*", (F.row_number().over(order) == 1).alias("best"))


def folded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Classification rows with ``fold``, the remainder of their line id, as a written table."""
    classification = catalogue(spark, folder).where("task = 'classification'").select("dataset")
    rows = training_rows(spark, folder).join(classification, "dataset", "left_semi")
    fold = F.pmod("line_id", F.lit(PENALTY_FOLDS)).cast("int")
    return stage_by_dataset(rows.select("dataset", fold.alias("fold"), "features", "label"), "folds")


def tune_reg_param(spark: SparkSession, folder: str) -> DataFrame:
    """Choose the penalty of each dataset's logistic or ridge regression by four-fold cross-validation.

    The error is the share of wrong labels, or the root mean squared error for regression.  All
    logistic models are fitted side by side, and the ridge models come from one pass.
    """
    rows = folded_rows(spark, folder)
    scored = score_linear(rows, fold_models(rows, PENALTIES), ["dataset", "reg_param", "label"], ["dataset", "fold"])
    wrong = scored.groupBy("dataset", "reg_param").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg((F.col("prediction") != F.col("label")).cast("double")).alias("cv_error"))
    return with_best(wrong, "cv_error", F.desc("reg_param")).unionByName(tune_ridge_penalty(spark, folder))


def threshold_figures(scores: DataFrame) -> DataFrame:
    """The threshold of highest F1 for each dataset's scores ``dataset, positive, score``.

    Returns ``dataset, n_rows, threshold, f1, f1_default, auc``, where
    ``f1_default`` is for a threshold of 0.5.  A row is called positive if its score exceeds the
    threshold; every score from 0 up to but not including 1 is tried, and 0 itself.  Counts are exact, and no
    task holds all scores of a dataset.
    """
    counts = scores.groupBy("dataset", F.lit(0).alias("feature"), F.col("score").alias("x")).agg(
        F.count_if("positive").alias("positives"), F.count_if(~F.col("positive")).alias("others"))
    total = counts.groupBy("dataset").agg(F.sum("positives").alias("p"), F.sum("others").alias("n"))
    steps = cumulative(counts, ["positives", "others"]).join(total, "dataset")
    f1 = lambda hits, alarms: 2 * hits / (hits + alarms + F.col("p"))
    tried = steps.select("*", f1(F.col("p") - F.col("upto_positives"), F.col("n") - F.col("upto_others")).alias("f1"))
    everything = f1(F.col("p"), F.col("n"))  # a threshold of 0 below all scores
    below = lambda limit: F.col("x") < limit
    best = tried.groupBy("dataset", "p", "n").agg(
        F.max(F.when(below(1), F.struct("f1", F.col("x").alias("threshold")))).alias("best"),
        F.max_by("f1", F.when(F.col("x") <= 0.5, F.col("x"))).alias("f1_default"),
        F.min("x").alias("least"),
        F.sum(F.col("others") * (F.col("p") - F.col("upto_positives") + F.col("positives") / 2)).alias("won"))
    open_start = F.when(F.col("least") > 0, F.struct(everything.alias("f1"), F.lit(0.0).alias("threshold")))
    chosen = best.withColumn("best", F.greatest("best", open_start))
    return chosen.select("dataset", (F.col("p") + F.col("n")).alias("n_rows"), "best.threshold", "best.f1",
                         F.coalesce("f1_default", everything).alias("f1_default"), (F.col("won") / F.col("p") / F.col("n")).alias("auc"))


def choose_decision_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Choose the threshold at which each two-label dataset's logistic regression finds its rarer label best.

    Every row is scored by a model fitted on the other three of four folds.
    """
    rows = folded_rows(spark, folder)
    labels = label_dictionary(rows, ["dataset"]).groupBy("dataset").agg(
        F.max_by("label", "label_index").alias("positive_label"), F.min_by("label", "label_index").alias("other"),
        F.count(F.lit(1)).alias("n_labels")).where("n_labels = 2")
    rows = rows.join(labels, "dataset", "left_semi")
    scored = score_linear(rows, fold_models(rows, [0.1]), ["dataset", "label"], ["dataset", "fold"]).join(labels, "dataset")
    # Probabilities go by ascending label; a model that knows one label is sure of it.
    score = F.when(F.size("probability") == 1, (F.col("prediction") == F.col("positive_label")).cast("double")).otherwise(
        F.element_at("probability", F.when(F.col("positive_label") > F.col("other"), 2).otherwise(1)))
    figures = threshold_figures(scored.select("dataset", (F.col("label") == F.col("positive_label")).alias("positive"), score.alias("score")))
    return labels.select("dataset", "positive_label").join(figures, "dataset")


def held_out_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Training rows with ``task`` and ``held_out``, and the sizes of datasets with rows on both sides."""
    tasks = catalogue(spark, folder).select("dataset", "task")
    rows = stage_by_dataset(training_rows(spark, folder).join(tasks, "dataset").select(
        "dataset", "task", "features", "label", (F.col("line_id") % TEST_SHARE == 0).alias("held_out")), "held-out")
    sizes = rows.groupBy("dataset", "task").agg(
        F.count_if(~F.col("held_out")).alias("n_train"), F.count_if("held_out").alias("n_test"))
    return rows, sizes.where("n_train > 0 AND n_test > 0")


def choose_boosting_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Boost trees for each regression dataset until the error on held-out rows stops falling.

    A fifth of the rows is held out.  Boosting ends with the first tree that lowers their mean squared
    error by less than a ten-thousandth, or after 100 trees.  The model of the trees before it is saved
    for each dataset, in the folder :func:`boosted_root`.
    """
    rows, sizes = held_out_rows(spark, folder)
    sizes = {r["dataset"]: r for r in sizes.where("task = 'regression'").collect()}
    models = M.fit_per_dataset("gbt_regressor", rows, sorted(sizes), {
        "maxIter": MOST_TREES, "validationIndicatorCol": "held_out", "validationTol": 1e-4}, staged=False)
    M.save_models(models, boosted_root(spark, folder))

    def judged(dataset: str) -> tuple:
        test = M.with_vector(rows.where((F.col("dataset") == dataset) & F.col("held_out")))
        trees = M.predictor(models[dataset])
        errors = trees.evaluateEachIteration(test, "squared")
        return (dataset, sizes[dataset]["n_train"], sizes[dataset]["n_test"], trees.getNumTrees,
                float(errors[-1]) ** 0.5, float(errors[0]) ** 0.5)

    with ThreadPoolExecutor(fit_parallelism(spark)) as pool:
        return spark.createDataFrame(list(pool.map(judged, sorted(models))), (
            "dataset string, n_train bigint, n_test bigint, n_trees int, test_rmse double, first_rmse double"))


def boosted_root(spark: SparkSession, folder: str) -> str:
    return output_path(spark, folder, "models/gbt_regressor-chosen-rounds")


def compare_models_on_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Compare all models of each dataset's task on a held-out fifth of its rows.

    The error is the share of wrong labels, or the root mean squared error for regression.  The
    best model is fitted again on all rows and saved, in the folder :func:`best_root`.  Naive Bayes
    is left out where a feature is negative.
    """
    rows, sizes = held_out_rows(spark, folder)
    datasets = {r["dataset"]: r["task"] for r in sizes.collect()}
    rows = rows.where(F.col("dataset").isin(sorted(datasets)))
    train, test = rows.where("NOT held_out"), rows.where("held_out")
    labelled = rows.where("task = 'classification'").withColumn("fold", F.col("held_out").cast("int"))
    sums = S.label_sums(labelled.where("NOT held_out")).join(
        S.label_sums(labelled).where("n_negative > 0").select("dataset").distinct(), "dataset", "left_anti")
    linear = {
        "logistic_regression": fold_models(labelled, [0.1], [1]).select("dataset", "classes"),
        "naive_bayes": S.naive_bayes_models(sums),
        "linear_regression": S.ridge_models(S.column_products(train.where("task = 'regression'"))),
    }
    keep = ["dataset", "task", "label"]
    scratch = scratch_path(spark, "compared-models")
    remove_at_exit(spark, scratch)
    parts = []
    for place, name in enumerate(M.MODELS):
        if name in LINEAR_KINDS:
            scores = [score_linear(test, linear[name], keep)]
        else:
            own = sorted(ds for ds, task in datasets.items() if task == M.model_kind(name).family)
            fitted = M.fit_per_dataset(name, train, own, staged=False)
            if any(getattr(M.predictor(model), "hasSummary", False) for model in fitted.values()):
                fitted = M.load_models(M.save_models(fitted, f"{scratch}/{name}"))  # a summary would tie tasks to this session
            scores = [M.predict(model, test.where(F.col("dataset") == ds), keep) for ds, model in fitted.items()]
        parts += [s.select(*keep, "prediction", F.lit(place).alias("place"), F.lit(name).alias("model_name")) for s in scores]
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    gap = F.col("prediction") - F.col("label")
    errors = scored.groupBy("dataset", "task", "place", "model_name").agg(
        F.avg((gap != 0).cast("double")).alias("wrong"), F.sqrt(F.avg(gap * gap)).alias("rmse")).select(
        "dataset", "place", "model_name", F.when(F.col("task") == M.CLASSIFICATION, F.col("wrong")).otherwise(F.col("rmse")).alias("error"))
    compared = with_best(errors.join(sizes, "dataset"), "error", "place").select(
        "dataset", "model_name", "n_train", "n_test", "error", "best")
    answers = compared.collect()  # at most four rows for each dataset
    for name in M.MODELS:
        if won := sorted(r["dataset"] for r in answers if r["best"] and r["model_name"] == name):
            M.save_models(M.fit_per_dataset(name, rows.where(F.col("dataset").isin(won)), won, staged=False), best_root(spark, folder))
    return spark.createDataFrame(answers, compared.schema)


def best_root(spark: SparkSession, folder: str) -> str:
    return output_path(spark, folder, "models/best-on-held-out-rows")


def arrival_blocks(rows: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """``dataset, line_id, block``: tenths of each dataset's rows in order of arrival, from 1."""
    arrivals = rows.select("dataset", F.lit(0).alias("feature"), F.struct("ingested_at", "line_id").alias("x"), F.lit(1).alias("n"))
    total = rows.groupBy("dataset").agg(F.count(F.lit(1)).alias("total"))
    return cumulative(arrivals, ["n"]).join(total, "dataset").select(
        "dataset", F.col("x.line_id").alias("line_id"),
        (F.expr(f"({blocks} * (upto_n - 1)) div total") + 1).cast("int").alias("block"))


def for_later_blocks(parts: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """Repeat each block's sums for every later block, whose model they belong to."""
    return parts.where(F.col("block") < blocks).withColumn(
        "block", F.explode(F.sequence(F.col("block") + 1, F.lit(blocks))))


def backtest_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Replay regular retraining: predict each tenth of a dataset's rows from all that came before.

    Classification datasets use naive Bayes and report the share of wrong
    labels; those with a negative feature are left out.  Regression datasets use ridge
    regression and report the root mean squared error.
    """
    rows = stage_by_dataset(training_rows(spark, folder).join(catalogue(spark, folder).select("dataset", "task"), "dataset").select(
        "line_id", "dataset", "task", "features", "label", "ingested_at"), "backtest")
    placed = rows.join(arrival_blocks(rows), ["dataset", "line_id"])

    labelled = placed.where("task = 'classification'")
    sums = S.label_sums(labelled, BLOCK)
    refused = sums.where("n_negative > 0").select("dataset").distinct()
    earlier = S.added(for_later_blocks(sums.join(refused, "dataset", "left_anti")), by=BLOCK)
    fitted = earlier.groupBy(*BLOCK).agg(F.sum("n_rows").alias("n_train"))
    scored = score_linear(labelled, S.naive_bayes_models(earlier, BLOCK), [*BLOCK, "label"], BLOCK)
    wrong = scored.groupBy(*BLOCK).agg(
        F.count(F.lit(1)).alias("n_test"), F.avg((F.col("prediction") != F.col("label")).cast("double")).alias("error"))

    products = S.column_products(placed.where("task = 'regression'"), BLOCK)
    pairs = products.withColumnRenamed("products", "held_out").join(
        S.added_products(for_later_blocks(products), BLOCK).withColumnRenamed("products", "fitted"), BLOCK)
    errors = S.held_out_errors(pairs, [0.1], BLOCK).withColumn("error", F.sqrt(F.col("squared_error") / F.col("n_test")))
    columns = [*BLOCK, "n_train", "n_test", "error"]
    return fitted.join(wrong, BLOCK).select(columns).unionByName(errors.select(columns))
