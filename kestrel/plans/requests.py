"""Jobs driven by user requests: training specs and feature-selection requests.

Requests are validated as a whole before any work starts; only valid ones are
run.  Running a request reads its dataset's rows once (persisted) for all of
its methods, and a greedy path shared by several requests on the same dataset
and criterion is computed once and cut to each request's ``k``.
"""

from __future__ import annotations

import json
import logging
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.vectorized import REJECTED, json_object_status, judged_params
from kestrel.operators import models as M
from kestrel.operators.information import select_features
from kestrel.operators.lasso import lasso_searches
from kestrel.operators.selection import METHODS, report_of
from kestrel.plans.ingest import scoring_rows, selection_rows, training_rows
from kestrel.session import fit_parallelism, output_path
from kestrel.sources.staging import stage_by_dataset
from kestrel.sources.tables import catalogue, read_table, selection_catalogue, tsv_catalogue

log = logging.getLogger(__name__)

VALIDATE_SELECTION_REQUESTS_SQL = """
SELECT r.request_id,
  CASE
    WHEN d.dataset IS NULL THEN 'unknown_dataset'
    WHEN r.num_features IS NULL OR r.num_features < 1 THEN 'bad_k'
    WHEN len(r.methods) = 0 THEN 'no_methods'
    WHEN len(list_filter(r.methods, lambda m: m NOT IN ('mim', 'mifs', 'jmi', 'mrmr', 'icap', 'if', 'lasso'))) > 0
      THEN 'unknown_method'
    ELSE 'ok'
  END AS status,
  CASE WHEN d.dataset IS NOT NULL AND r.num_features >= 1 AND len(r.methods) > 0
        AND len(list_filter(r.methods, lambda m: m NOT IN ('mim', 'mifs', 'jmi', 'mrmr', 'icap', 'if', 'lasso'))) = 0
       THEN CAST(least(r.num_features, d.n_features) AS INTEGER) END AS k_used
FROM selection_requests r
LEFT JOIN (SELECT dataset, n_features FROM datasets WHERE task = 'selection') d USING (dataset)
"""


# ---------------------------------------------------------------- training specs


_json_object_check = F.pandas_udf(json_object_status, T.StringType())


def spec_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every spec with ``status`` (first failing check) and model ``family``."""
    specs = read_table(spark, folder, "model_specs")
    tsv = tsv_catalogue(spark, folder).select("dataset", F.lit(True).alias("registered"))
    family = F.create_map(*[x for name, kind in M.MODELS.items() for x in (F.lit(name), F.lit(kind.family))])
    fam = F.element_at(family, F.col("model_name"))
    return specs.join(tsv, "dataset", "left").select(
        "spec_id", "dataset", "model_name", "params",
        F.when(fam.isNull(), "unknown_model")
        .when(F.col("registered").isNull(), "unknown_dataset")
        .otherwise(_json_object_check(F.col("params"))).alias("status"),
        fam.alias("family"),
    )


def validate_model_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Check each training spec: known model, registered dataset, parameters that parse."""
    return spec_status(spark, folder).select("spec_id", "status", "family")


def validate_model_params(spark: SparkSession, folder: str) -> DataFrame:
    """Per spec and parameter: applied, ignored as unknown, or rejected for its value.

    The parameters that each model takes are looked up once; tasks then put
    every override through the converter of its parameter.
    """
    converters = {name: M.converters(name) for name in M.MODELS}

    def check(batches):
        for batch in batches:
            rows = [(spec_id, name, *judged) for spec_id, name, params in batch.itertuples(index=False)
                    for judged in judged_params(converters[name], json.loads(params.strip()))]
            yield pd.DataFrame(rows, columns=["spec_id", "model_name", "param", "status", "detail"])

    ok = spec_status(spark, folder).where((F.col("status") == "ok") & F.col("params").isNotNull())
    return ok.select("spec_id", "model_name", "params").mapInPandas(
        check, "spec_id bigint, model_name string, param string, status string, detail string")


REJECTED_VALUE = "rejected_value"
CANNOT_FIT = "cannot_fit"
TRAINED = "trained"


def checked_specs(spark: SparkSession, folder: str) -> list[dict]:
    """Every spec with its parsed overrides and ``status``, before anything is fitted.

    A spec with any override whose value does not convert is ``rejected_value``
    as a whole; unknown parameter names are left to be ignored.
    """
    specs = []
    for r in spec_status(spark, folder).orderBy("spec_id").collect():
        spec = {"id": int(r["spec_id"]), "dataset": r["dataset"], "model": r["model_name"], "status": r["status"], "params": {}}
        if r["status"] == "ok" and r["params"]:
            spec["params"] = json.loads(r["params"].strip())
            if any(status == REJECTED for _, status, _ in M.check_params(r["model_name"], spec["params"])):
                spec["status"] = REJECTED_VALUE
        specs.append(spec)
    return specs


def spec_root(spark: SparkSession, folder: str) -> str:
    """Where the models of specs are saved, one folder per spec id."""
    return output_path(spark, folder, "models/specs")


def train_specs(spark: SparkSession, folder: str) -> list[dict]:
    """Fit and save a model for every sound spec; adds ``n_rows`` and the final status to each."""
    specs = checked_specs(spark, folder)
    sound = [s for s in specs if s["status"] == "ok"]
    rows = training_rows(spark, folder).where(F.col("dataset").isin(*{s["dataset"] for s in sound}))
    staged = M.stage_by_dataset(rows, "train-specs")
    dicts = M.dictionaries(staged) if any(M.model_kind(s["model"]).family == M.CLASSIFICATION for s in sound) else {}
    counts = {r["dataset"]: int(r["n"]) for r in staged.groupBy("dataset").agg(F.count("*").alias("n")).collect()}
    root = spec_root(spark, folder)

    def job(spec: dict) -> None:
        spec["status"] = CANNOT_FIT
        if spec["dataset"] not in counts:
            return
        texts = [text for text, _ in dicts.get(spec["dataset"], [])] or None
        try:
            model = M.fit_one(spec["model"], staged.where(F.col("dataset") == spec["dataset"]), spec["params"], texts)
            model.write().overwrite().save(f"{root}/{spec['id']}")
            if M.labels_of(model) is not None:
                M.write_dictionary(model, f"{root}/_labels/spec_id={spec['id']}")
        except Exception as exc:  # a spec that can't be fitted must not stop the others
            log.warning("spec %d (%s on %s) can't be fitted: %s", spec["id"], spec["model"], spec["dataset"], exc)
            return
        spec.update(status=TRAINED, n_rows=counts[spec["dataset"]])

    with ThreadPoolExecutor(max_workers=fit_parallelism(spark)) as pool:
        list(pool.map(job, sound))
    return specs


def train_by_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Train each sound spec with its overrides over the defaults, save the model, and report every spec.

    ``status`` is the first that applies: ``unknown_model``, ``unknown_dataset``,
    ``bad_json``, ``rejected_value``, ``cannot_fit`` or ``trained``; ``n_rows``
    counts the training rows of trained specs.
    """
    return spark.createDataFrame(
        [(s["id"], s["dataset"], s["model"], s["status"], s.get("n_rows")) for s in train_specs(spark, folder)],
        "spec_id bigint, dataset string, model_name string, status string, n_rows bigint")


def score_by_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Score each dataset's scoring rows with every spec's saved model; one JSON folder per spec.

    Returns ``spec_id, dataset, model_name, n_written`` for every trained spec.
    """
    trained = {s["id"]: s for s in train_specs(spark, folder) if s["status"] == TRAINED}
    models = M.load_models({i: f"{spec_root(spark, folder)}/{i}" for i in trained})
    staged = M.stage_by_dataset(scoring_rows(spark, folder).select("line_id", "dataset", "features"), "score-specs")
    scored = spark.createDataFrame([], "line_id bigint, dataset string, prediction double, probability array<double>, spec_id bigint")
    for i, model in sorted(models.items()):
        part = M.predict(model, staged.where(F.col("dataset") == trained[i]["dataset"]), ["line_id", "dataset"])
        scored = scored.unionByName(part.withColumn("spec_id", F.lit(i).cast("bigint")), allowMissingColumns=True)
    out = output_path(spark, folder, "predictions/specs")
    scored.write.mode("overwrite").partitionBy("spec_id").json(out)
    written = spark.read.schema(scored.schema).json(out).groupBy("spec_id").agg(F.count(F.lit(1)).alias("n_written"))
    about = spark.createDataFrame([(i, s["dataset"], s["model"]) for i, s in trained.items()],
                                  "spec_id bigint, dataset string, model_name string")
    return about.join(written, "spec_id", "left").fillna(0, ["n_written"])


def train_all_models_per_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """All four classifiers per classification dataset and four regressors per regression one.

    One staged training table feeds every (dataset, model) fit; fits run
    concurrently and each model is saved with its label dictionary.
    """
    staged = M.stage_by_dataset(training_rows(spark, folder), "train-all")
    tasks = {r["dataset"]: r["task"] for r in
             catalogue(spark, folder).where(F.col("task").isin("classification", "regression")).collect()}
    counts = {r["dataset"]: int(r["n"]) for r in
              staged.groupBy("dataset").agg(F.count("*").alias("n")).collect()}
    present = sorted(ds for ds in tasks if counts.get(ds))
    cls = [ds for ds in present if tasks[ds] == M.CLASSIFICATION]
    dicts = M.dictionaries(staged.where(F.col("dataset").isin(*cls))) if cls else {}
    negative = M.negative_datasets(staged.where(F.col("dataset").isin(*cls))) if cls else set()
    root = output_path(spark, folder, "models/all")
    pairs = [(ds, name) for ds in present
             for name in (M.CLASSIFIERS if tasks[ds] == M.CLASSIFICATION else M.REGRESSORS)]

    def job(pair):
        ds, name = pair
        if name == "naive_bayes" and ds in negative:
            return (ds, name, "refused", counts[ds], None, "negative features")
        texts = [t for t, _ in dicts.get(ds, [])] or None
        try:
            model = M.fit_one(name, staged.where(F.col("dataset") == ds), None, texts)
            path = f"{root}/{name}/{ds}"
            model.write().overwrite().save(path)
            return (ds, name, "trained", counts[ds], path, "")
        except Exception as exc:  # reported per model; the other fits go on
            return (ds, name, "failed", counts[ds], None, str(exc).splitlines()[0][:300])

    with ThreadPoolExecutor(max_workers=fit_parallelism(spark)) as pool:
        rows = list(pool.map(job, pairs))
    return spark.createDataFrame(
        rows, "dataset string, model_name string, status string, n_rows bigint, "
              "model_path string, detail string")


# ---------------------------------------------------------------- selection requests


def request_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every selection request with ``status`` and ``k_used``."""
    req = read_table(spark, folder, "selection_requests")
    sel = selection_catalogue(spark, folder).select("dataset", F.col("n_features").alias("width"))
    known = F.forall("methods", lambda m: m.isin(*METHODS))
    status = (
        F.when(F.col("width").isNull(), "unknown_dataset")
        .when(F.col("num_features").isNull() | (F.col("num_features") < 1), "bad_k")
        .when(F.size("methods") == 0, "no_methods")
        .when(~known, "unknown_method")
        .otherwise("ok")
    )
    return req.join(sel, "dataset", "left").select(
        "request_id", "dataset", "methods", status.alias("status"),
        F.when(status == "ok", F.least("num_features", "width")).cast("int").alias("k_used"),
    )


def validate_selection_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Check each selection request: registered dataset, usable k, known methods."""
    return request_status(spark, folder).select("request_id", "status", "k_used")


REQUEST_RESULT = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("method_pos", T.IntegerType()),
    T.StructField("method", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])


def run_requests(spark: SparkSession, folder: str) -> tuple[list, list]:
    """Run every valid request; returns ``(result tuples, (request, pos, method) list)``."""
    ok = request_status(spark, folder).where(F.col("status") == "ok").orderBy("request_id").collect()
    slots = [(int(r["request_id"]), pos, m, r["dataset"], int(r["k_used"]))
             for r in ok for pos, m in enumerate(r["methods"], start=1)]
    if not slots:
        return [], []
    datasets = sorted({s[3] for s in slots})
    rows = stage_by_dataset(selection_rows(spark, folder).where(F.col("dataset").isin(*datasets)),
                            "request-rows")
    longest: dict[tuple[str, str], int] = {}
    for _, _, m, ds, k in slots:
        if m != "lasso":
            longest[(ds, m)] = max(longest.get((ds, m), 0), k)
    asked: dict[str, list[int]] = {}
    for ds, k in sorted({(ds, k) for _, _, m, ds, k in slots if m == "lasso"}):
        asked.setdefault(ds, []).append(k)
    # Both are long rows of short jobs, so they run side by side.
    with ThreadPoolExecutor(max_workers=1) as pool:
        searches = pool.submit(lasso_searches, rows, asked) if asked else None
        ranked = select_features(rows, [(ds, m, k) for (ds, m), k in sorted(longest.items())])
        lasso = searches.result() if searches else {}
    paths: dict[tuple[str, str], list] = {}
    for ds, m, rank, j, s in ranked:
        paths.setdefault((ds, m), []).append((rank, j, s))
    out = []
    for rid, pos, m, ds, k in slots:
        picked = lasso.get((ds, k), []) if m == "lasso" else paths.get((ds, m), [])[:k]
        out.extend((rid, pos, m, r, j, s) for r, j, s in picked)
    return out, [(rid, pos, m) for rid, pos, m, _, _ in slots]


def run_and_report(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Run every valid request and write the report as a text folder, replacing an earlier one.

    Returns the chosen features and the report, one line per request and method.
    """
    out, slots = run_requests(spark, folder)
    results = spark.createDataFrame(out, REQUEST_RESULT)
    report = report_of(results, spark.createDataFrame(slots, "request_id bigint, method_pos int, method string"),
                       "request_id")
    report.orderBy("request_id", "method_pos").select("line").write.mode("overwrite").text(
        output_path(spark, folder, "reports/selection"))
    return results, report


def select_by_request(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid request's methods, in order, on its dataset with its k; also writes the report."""
    return run_and_report(spark, folder)[0]


def write_selection_report(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the selection report, after writing it."""
    return run_and_report(spark, folder)[1]
