"""Training, tuning, comparison and scoring jobs.

Everything starts from the raw extracts: reports are built, split (seeded,
stratified), prepared with statistics fitted on training rows, and the
prepared table is written once to the job's work folder so later fits read
it from storage instead of replaying the whole lineage.  Models, result
tables and the run log live under a model store folder per input folder.
"""

from __future__ import annotations

import ast
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators import features as FE
from vigil.operators import metrics as M
from vigil.operators import models as MD
from vigil.operators import sampling as S
from vigil.plans import preparation as PR
from vigil.plans.store import Ledger, last_record, load_model, model_store, promote, save_model
from vigil.session import materialize, path_exists, work_dir
from vigil.sources.extracts import read_table

EXPERIMENT = "severity-classification"
SELECT_TOP_K = 12
SELECT_KEEP = 10
CV_FOLDS = 5
TUNE_FOLDS = 3
CONCURRENT_FITS = 5


@dataclass
class Context:
    """A prepared training context: the stored feature table and its statistics.

    ``store`` is shared by all jobs on the same extracts, ``run`` is this job's own folder.
    """
    prepared: DataFrame
    featurizer: FE.ReportFeaturizerModel
    store: str
    run: str

    @property
    def train(self) -> DataFrame:
        return self.prepared.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.prepared.filter(F.col("split") == "test")


def store_prepared(reports: DataFrame, store: str) -> Context:
    """Prepare reports that have a ``split`` column, and store the result.

    It is stored in as many files as tasks can run, or fits would read it in one
    task, and in a fixed order, so that a second run draws the same samples.
    The reports are stored first, as fitting the statistics reads them several times.
    """
    reports = materialize(reports)
    run = f"{store}/jobs/{uuid.uuid4().hex}"
    prepared, featurizer = FE.prepare_features(reports)
    spark = reports.sparkSession
    (prepared.repartition(spark.sparkContext.defaultParallelism, "report_id").sortWithinPartitions("report_id")
     .write.parquet(f"{run}/prepared"))
    return Context(spark.read.parquet(f"{run}/prepared"), featurizer, store, run)


def context(spark: SparkSession, folder: str) -> Context:
    """Build, split and prepare the reports of a folder once."""
    return store_prepared(PR.split_reports(spark, folder), model_store(spark, folder))


# ---------------------------------------------------------------------------
# Feature selection.
# ---------------------------------------------------------------------------

def recursive_elimination(train: DataFrame, features: list[str], keep: int = SELECT_KEEP,
                          C: float = 1.0) -> list[tuple[str, int, bool, int | None]]:
    """Drop the feature with the smallest summed squared coefficient until ``keep`` remain.

    Each round standardizes the remaining features on the training rows and
    fits a multinomial L2 logistic regression (distributed); only the
    coefficient matrix returns to the driver.  Ties drop the feature listed
    first.  Returns (feature, position, kept, dropped_round) per input feature.
    Of many rows, equal ones add the same to the loss and are fitted as one with a weight.
    """
    n = train.count()
    stats = {r["feature"]: r for r in FE.standardization_stats(train, features).collect()}
    train = (MD.joined(train.withColumn(MD.WEIGHT, F.lit(1.0)), features) if n > MD.SINGLE_ROWS
             else train.withColumn(MD.COPIES, F.lit(1))).withColumn("label", F.col(MD.LABEL).cast("double"))
    # Each of many short passes over the rows takes a task for every partition.
    train = train.coalesce(train.sparkSession.sparkContext.defaultParallelism).persist()
    remaining = list(features)
    dropped: dict[str, int] = {}
    rnd = 0
    while len(remaining) > keep:
        rnd += 1
        rows = FE.standardize(train, [(f, float(stats[f]["mean"] or 0.0), float(stats[f]["scale"] or 1.0))
                                      for f in remaining])
        rows = VectorAssembler(inputCols=remaining, outputCol="features").transform(rows)
        lr = LogisticRegression(family="multinomial", standardization=False, elasticNetParam=0.0,
                                regParam=1.0 / (C * max(n, 1)), maxIter=1000, weightCol=MD.COPIES).fit(rows)
        coef = lr.coefficientMatrix.toArray()
        weight = [float((coef[:, j] ** 2).sum()) for j in range(len(remaining))]
        j = min(range(len(remaining)), key=lambda i: (weight[i], i))
        dropped[remaining.pop(j)] = rnd
    train.unpersist()
    return [(f, i, f not in dropped, dropped.get(f)) for i, f in enumerate(features)]


def selected_features(ctx: Context) -> list[str]:
    """Top 12 by mutual information, then recursive elimination down to 10."""
    top = FE.top_k_features(FE.mutual_information(ctx.train), SELECT_TOP_K).orderBy("rank").collect()
    ranked = [r["feature"] for r in top]
    return [f for f, _, kept, _ in recursive_elimination(ctx.train, ranked, SELECT_KEEP) if kept]


# ---------------------------------------------------------------------------
# Parameters.
# ---------------------------------------------------------------------------

def parse_params(text: str) -> dict:
    """Settings printed as a Python dict literal, back to a dict."""
    return ast.literal_eval(text)


def ledger(ctx: Context, k: int, features: list[str]) -> Ledger:
    """Finished fits on the same reports, folds and features."""
    key = hashlib.md5(repr((k, features, PR.SEED)).encode()).hexdigest()[:12]
    return Ledger(ctx.prepared.sparkSession, f"{ctx.store}/fits/{key}")


def search(ctx: Context, name: str, grid: dict, features: list[str],
           parallelism: int | None = None) -> DataFrame:
    """Three-fold search of one model's grid; one row per candidate and fold.

    Fits are submitted from up to ``parallelism`` driver threads (default: the
    cluster's default parallelism), so many small fits share the executors.  A
    search that was stopped goes on where it was.
    """
    parallelism = parallelism or max(4, ctx.prepared.sparkSession.sparkContext.defaultParallelism)
    folded = materialize(S.stratified_folds(ctx.train, TUNE_FOLDS, "report_id", MD.LABEL, PR.SEED))
    rows = MD.fold_scores([(name, c) for c in MD.grid_candidates(grid)], folded, TUNE_FOLDS, features,
                          parallelism, ledger(ctx, TUNE_FOLDS, features))
    schema = ("model_name string, candidate int, params string, fold int, test_score double, "
              "fit_time double, score_time double")
    return ctx.prepared.sparkSession.createDataFrame([tuple(r.values()) for r in rows], schema)


def tune(ctx: Context, name: str, features: list[str], grid: dict | None = None) -> tuple[dict, float, DataFrame]:
    """Best settings of a model by three-fold search (overrides applied after)."""
    scores = search(ctx, name, grid or MD.DEFAULT_GRIDS[name], features)
    ranked = MD.rank_candidates(scores)
    best = MD.best_candidate(ranked).first()
    params = parse_params(best["params"])
    params.update(MD.TUNED_OVERRIDES.get(name, {}))
    ranked.orderBy("rank_test_score", "candidate").coalesce(1).write \
        .option("header", True).csv(f"{ctx.run}/tuning/{name}")
    return params, float(best["mean_test_score"]), scores


# ---------------------------------------------------------------------------
# Fit, score and compare.
# ---------------------------------------------------------------------------

def fit_and_score(ctx: Context, name: str, features: list[str],
                  params: dict | None = None) -> tuple[PipelineModel, DataFrame, dict]:
    """A fitted and saved model, the scored test rows, and the model's record."""
    model = MD.fit_model(name, ctx.train, features, params)
    record = save_model(ctx.prepared.sparkSession, ctx.store, PipelineModel(stages=[ctx.featurizer, *model.stages]))
    return model, MD.score(model, ctx.test), record


def cross_validate_models(ctx: Context, features: list[str], params: dict[str, dict] | None = None,
                          names: list[str] = MD.MODEL_NAMES) -> DataFrame:
    """Five-fold macro F1 per model and fold, with mean and population std.

    A run that was stopped goes on where it was.
    """
    folded = materialize(S.stratified_folds(ctx.train, CV_FOLDS, "report_id", MD.LABEL, PR.SEED))
    rows = MD.fold_scores([(n, (params or {}).get(n, {})) for n in names], folded, CV_FOLDS, features,
                          CONCURRENT_FITS, ledger(ctx, CV_FOLDS, features))
    spark = ctx.prepared.sparkSession
    df = spark.createDataFrame([(r["model_name"], r["fold"], r["test_score"]) for r in rows],
                               "model_name string, fold int, f1_macro double")
    stats = df.groupBy("model_name").agg(F.avg("f1_macro").alias("cv_mean"),
                                         F.stddev_pop("f1_macro").alias("cv_std"))
    return df.join(stats, "model_name")


def compare(ctx: Context, features: list[str], params: dict[str, dict]) -> tuple[DataFrame, DataFrame]:
    """Fit every model, score the test rows, write the comparison and promote the best model.

    Returns the comparison and the scored test rows.
    """
    spark = ctx.prepared.sparkSession
    with ThreadPoolExecutor(max_workers=3) as pool:
        fitted = dict(zip(MD.MODEL_NAMES, pool.map(
            lambda n: fit_and_score(ctx, n, features, params.get(n)), MD.MODEL_NAMES)))
    for n, (_, part, _) in fitted.items():
        MD.scored_for_metrics(part, n).write.mode("append").parquet(f"{ctx.run}/test_scores")
    scored = spark.read.parquet(f"{ctx.run}/test_scores")
    summary = M.summary_metrics(scored, ["model_name"])
    auc = M.roc_auc(scored, ["model_name"]).select("model_name", F.bround("auc_macro", 4).alias("auc_roc"))
    cv = cross_validate_models(ctx, features, params)
    cvs = cv.groupBy("model_name").agg(F.bround(F.first("cv_mean"), 4).alias("cv_f1_mean"),
                                       F.bround(F.first("cv_std"), 4).alias("cv_f1_std"))
    table = summary.join(cvs, "model_name").join(auc, "model_name")
    best = M.pick_best(table).first()["model_name"]
    table = table.withColumn("is_best", F.col("model_name") == best)
    cols = ["model_name", "f1_macro", "f1_weighted", "precision_macro", "recall_macro", "f1_mild",
            "f1_moderate", "f1_severe", "cv_f1_mean", "cv_f1_std", "auc_roc", "is_best"]
    table = spark.createDataFrame(table.select(*cols).collect(), table.select(*cols).schema)
    importance = [(n, f, v) for n in ("random_forest", "xgboost") for f, v in MD.feature_importance(fitted[n][0], features)]
    for name, result in (("model_comparison", table), ("confusion_matrices", M.confusion_matrix(scored, ["model_name"])),
                         ("feature_importance", MD.importance_table(spark, importance, features))):
        result.coalesce(1).write.option("header", True).csv(f"{ctx.run}/{name}")
    append_runs(ctx, table, params, {n: record["path"] for n, (_, _, record) in fitted.items()})
    promote(spark, ctx.store, best)
    return table, scored


def append_runs(ctx: Context, table: DataFrame, params: dict[str, dict], paths: dict[str, str]) -> None:
    """Append one run record per model to the runs table (never rewriting old runs)."""
    spark, runs = ctx.prepared.sparkSession, []
    metric_cols = [c for c in table.columns if c not in ("model_name", "is_best")]
    for row in table.collect():
        name = row["model_name"]
        used = {**MD.DEFAULT_PARAMS[name], **(params.get(name) or {})}
        metrics = {c: float(row[c]) for c in metric_cols if row[c] is not None}
        artifacts = [paths[name], f"{ctx.run}/confusion_matrices", f"{ctx.run}/feature_importance"]
        runs.append((EXPERIMENT, name, {k: str(v) for k, v in used.items()}, metrics, artifacts))
    schema = T.StructType([
        T.StructField("experiment", T.StringType()), T.StructField("run_name", T.StringType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("artifacts", T.ArrayType(T.StringType())),
    ])
    spark.createDataFrame(runs, schema).withColumn("logged_at", F.current_timestamp()).coalesce(1) \
        .write.mode("append").parquet(f"{ctx.store}/runs")


# ---------------------------------------------------------------------------
# Jobs taking (spark, folder).
# ---------------------------------------------------------------------------

def _test_predictions(ctx: Context, name: str, features: list[str] | None = None) -> DataFrame:
    features = features or selected_features(ctx)
    _, scored, _ = fit_and_score(ctx, name, features)
    return scored.select("report_id", "prediction", *M.PROB_COLS)


def train_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    return _test_predictions(context(spark, folder), "logistic_regression")


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _test_predictions(context(spark, folder), "random_forest")


def train_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    return _test_predictions(context(spark, folder), "xgboost")


def recursive_feature_elimination(spark: SparkSession, folder: str) -> DataFrame:
    ctx = context(spark, folder)
    top = FE.top_k_features(FE.mutual_information(ctx.train), SELECT_TOP_K).orderBy("rank").collect()
    rows = recursive_elimination(ctx.train, [r["feature"] for r in top], SELECT_KEEP)
    return spark.createDataFrame(rows, "feature string, position int, kept boolean, dropped_round int")


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    feats = selected_features(context(spark, folder))
    return spark.createDataFrame(list(zip(feats, range(len(feats)))), "feature string, position int")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    ctx = context(spark, folder)
    features = selected_features(ctx)
    names = ("random_forest", "xgboost")
    with ThreadPoolExecutor(len(names)) as pool:
        models = list(pool.map(lambda name: MD.fit_model(name, ctx.train, features), names))
    rows = [(name, f, v) for name, model in zip(names, models) for f, v in MD.feature_importance(model, features)]
    return MD.importance_table(spark, rows, features)


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    ctx = context(spark, folder)
    return cross_validate_models(ctx, selected_features(ctx))


def rank_candidates(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Ranked tuning results from per-fold search scores, written as one CSV folder per model.

    They go to ``out_dir``, or to a new folder under the shared one.
    """
    ranked = MD.rank_candidates(read_table(spark, folder, "fold_scores"))
    out_dir = out_dir or f"{work_dir(spark, 'vigil-tuning')}/{uuid.uuid4().hex}"
    for r in ranked.select("model_name").distinct().collect():
        (ranked.filter(F.col("model_name") == r[0]).orderBy("rank_test_score", "candidate")
         .coalesce(1).write.option("header", True).csv(f"{out_dir}/{r[0]}_tuning_results"))
    return ranked


def grid_search(spark: SparkSession, folder: str, model_name: str = "logistic_regression",
                grid: dict | None = None) -> DataFrame:
    ctx = context(spark, folder)
    return search(ctx, model_name, grid or MD.DEFAULT_GRIDS[model_name], selected_features(ctx))


def _tune_job(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        ctx = context(spark, folder)
        params, score_, _ = tune(ctx, name, selected_features(ctx))
        return spark.createDataFrame([(name, MD.params_text(params), score_)],
                                     "model_name string, best_params string, best_score double")
    job.__name__ = f"tune_{name}"
    return job


tune_logistic_regression = _tune_job("logistic_regression")
tune_random_forest = _tune_job("random_forest")
tune_boosted_trees = _tune_job("xgboost")


def _tuned(ctx: Context, features: list[str], grids: dict[str, dict] | None) -> dict[str, dict]:
    return {n: tune(ctx, n, features, (grids or {}).get(n))[0] for n in MD.MODEL_NAMES}


def train_and_compare(spark: SparkSession, folder: str, grids: dict[str, dict] | None = None) -> DataFrame:
    """Tune the three models, compare them on one split and promote the best.

    ``grids`` replaces the default search grid of the models it names.
    """
    ctx = context(spark, folder)
    features = selected_features(ctx)
    return compare(ctx, features, _tuned(ctx, features, grids))[0]


def train_end_to_end(spark: SparkSession, folder: str, grids: dict[str, dict] | None = None) -> DataFrame:
    """Whole run: reports, split, features, selection, tuning, comparison, evaluation, promotion."""
    from vigil.plans.evaluation import evaluate_scored, write_tables
    from vigil.plans.reports import build_reports

    ctx = context(spark, folder)
    build_reports(spark, folder, f"{ctx.run}/reports")
    features = selected_features(ctx)
    table, scored = compare(ctx, features, _tuned(ctx, features, grids))
    write_tables(evaluate_scored(scored, table.filter("is_best").first()["model_name"]), f"{ctx.run}/evaluation")
    return table


def promote_default_model(spark: SparkSession, folder: str, names: tuple[str, ...] = tuple(MD.MODEL_NAMES)) -> DataFrame:
    """Fit the classifiers with their default settings, compare them on the test rows, promote the best.

    Neither tuning nor cross-validation runs, so this is the quick way to a
    production model.  The test scores are kept with it.
    """
    ctx = context(spark, folder)
    features = selected_features(ctx)
    with ThreadPoolExecutor(len(names)) as pool:
        scored = list(pool.map(lambda name: fit_and_score(ctx, name, features)[1], names))
    for name, part in zip(names, scored):
        MD.scored_for_metrics(part, name).write.mode("append").parquet(f"{ctx.run}/test_scores")
    table = M.summary_metrics(spark.read.parquet(f"{ctx.run}/test_scores"), ["model_name"])
    best = M.pick_best(table).first()["model_name"]
    promote(spark, ctx.store, best)
    return table.withColumn("is_best", F.col("model_name") == best)


def production_model(spark: SparkSession, folder: str) -> tuple[PipelineModel, dict]:
    """The production model and its record; one with default settings is trained if there is none."""
    place = f"{model_store(spark, folder)}/production"
    if last_record(spark, place) is None:
        promote_default_model(spark, folder)
    record = last_record(spark, place)
    return load_model(record), record


def score_with(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Prepare and score rows with a saved model; features that they lack count as 0."""
    prepared = FE.align_features(model.stages[0].transform(rows), MD.feature_list_of(model))
    return MD.score(PipelineModel(stages=model.stages[1:]), prepared, keep)


def score_reports_batch(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Production-model predictions for every labelled report.

    The predictions are written to ``out_path``, or to a new folder under the shared one.
    """
    from vigil.plans.reports import reports_from_folder

    model, _ = production_model(spark, folder)
    scored = score_with(model, reports_from_folder(spark, folder), ["report_id"])
    out_path = out_path or f"{work_dir(spark, 'vigil-predictions')}/{uuid.uuid4().hex}"
    M.predict_with_confidence(scored, ["report_id"]).select(
        "report_id", "prediction_encoded", "prediction_label", "confidence", "prob_mild",
        "prob_moderate", "prob_severe", "needs_review").write.parquet(out_path)
    return spark.read.parquet(out_path)


def save_load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test reports with the reloaded production model.

    Loading checks that the name, feature list, medians, dose threshold and
    scaling statistics equal the saved ones.
    """
    model, _ = production_model(spark, folder)
    test = PR.split_reports(spark, folder).filter(F.col("split") == "test")
    return score_with(model, test, ["report_id"]).select("report_id", "prediction", *M.PROB_COLS)


def log_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The runs recorded by the latest comparison (trained first if needed)."""
    path = f"{model_store(spark, folder)}/runs"
    if not path_exists(spark, path):
        train_and_compare(spark, folder)
    runs = spark.read.parquet(path)
    latest = runs.agg(F.max("logged_at")).first()[0]
    return runs.filter(F.col("logged_at") == latest).drop("logged_at")


def score_notes(spark: SparkSession, folder: str, threshold: float = M.REVIEW_THRESHOLD) -> DataFrame:
    """Score every clinical note with the production model.

    Notes become complete field records (service reply or rules, then
    defaults), the production bundle prepares and scores them in one
    projection, and probabilities are reported as percentages with one
    decimal.  Blank notes are not scored.  Notes carry no label and no
    duplicates, so they skip de-duplication and the label filter.
    """
    from vigil.operators.notes import notes_to_fields

    model, _ = production_model(spark, folder)
    fields = notes_to_fields(read_table(spark, folder, "clinical_notes"),
                             read_table(spark, folder, "llm_replies"))
    rows = fields.select(
        "note_id", F.col("age").cast("double").alias("age"), "gender", "weight_kg", "dosage_mg",
        "route", "num_concomitant_drugs", "symptom_count", "has_comorbidity", "has_prior_reaction",
        F.struct(*[F.col(c) for c in fields.columns if c not in ("note_id", "source")])
        .alias("extracted_fields"))
    scored = score_with(model, rows, ["note_id", "extracted_fields"])
    conf = F.greatest(*[F.col(c) for c in M.PROB_COLS])
    return scored.select(
        "note_id", M.label_name("prediction").alias("prediction"),
        F.bround(conf * 100, 1).alias("confidence"),
        *[F.bround(F.col(c) * 100, 1).alias(n) for c, n in
          zip(M.PROB_COLS, ["prob_mild", "prob_moderate", "prob_severe"])],
        (conf < F.lit(threshold)).alias("needs_review"), "extracted_fields")
