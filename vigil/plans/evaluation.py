"""Evaluation jobs over stored model scores.

``model_scores`` holds one row per report and model with the recorded label
and three class probabilities.  Each job groups by ``model_name``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import metrics as M
from vigil.operators.calibration import calibrate
from vigil.plans.store import model_store, promote
from vigil.session import materialize, work_dir
from vigil.sources.extracts import read_table

BY = ["model_name"]


def scored_table(spark: SparkSession, folder: str) -> DataFrame:
    return M.from_model_scores(read_table(spark, folder, "model_scores"))


def predict_with_confidence(spark: SparkSession, folder: str) -> DataFrame:
    return M.predict_with_confidence(scored_table(spark, folder),
                                     ["score_id", "model_name", "report_id"])


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return M.confusion_matrix(scored_table(spark, folder), BY)


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return M.classification_report(scored_table(spark, folder), BY)


def summary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.summary_metrics(scored_table(spark, folder), BY)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return M.roc_curve(scored_table(spark, folder), BY)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return M.roc_auc(scored_table(spark, folder), BY)


def roc_auc_approx(spark: SparkSession, folder: str) -> DataFrame:
    return M.roc_auc_approx(scored_table(spark, folder), BY)


def calibration_curve(spark: SparkSession, folder: str) -> DataFrame:
    return M.calibration_curve(scored_table(spark, folder), BY)


def brier_score(spark: SparkSession, folder: str) -> DataFrame:
    return M.brier_score(scored_table(spark, folder), BY)


def abstain_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return M.abstain_sweep(scored_table(spark, folder), BY)


def review_rate(spark: SparkSession, folder: str) -> DataFrame:
    return M.review_rate(scored_table(spark, folder), BY)


def pick_best_model(spark: SparkSession, folder: str) -> DataFrame:
    """The best model by rounded macro F1; the comparison of all models is written as a table.

    It becomes the production model if a model of that name was trained from these extracts.
    """
    summary = materialize(M.summary_metrics(scored_table(spark, folder), BY))
    write_tables({"model_comparison": summary}, f"{work_dir(spark, 'vigil-evaluation')}/{uuid.uuid4().hex}")
    best = M.pick_best(summary).select("model_name", "f1_macro")
    for row in best.collect():
        promote(spark, model_store(spark, folder), row["model_name"])
    return best


def calibrate_scores(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Stored scores with probabilities that match observed frequencies.

    The calibration functions are written for later scores, to ``out_path`` or
    to a new folder under the shared one.
    """
    calibrated, functions = calibrate(read_table(spark, folder, "model_scores"))
    functions.write.parquet(out_path or f"{work_dir(spark, 'vigil-calibration')}/{uuid.uuid4().hex}")
    return calibrated


def evaluation_tables(scored: DataFrame, by: list[str] = BY) -> dict[str, DataFrame]:
    """Every evaluation table of one scored set, all from the same persisted rows."""
    return {
        "classification_report": M.classification_report(scored, by),
        "roc_curve": M.roc_curve(scored, by),
        "roc_auc": M.roc_auc(scored, by),
        "calibration_curve": M.calibration_curve(scored, by),
        "brier_score": M.brier_score(scored, by),
        "abstain_sweep": M.abstain_sweep(scored, by),
    }


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write each table as CSV with a header row, one folder per table."""
    for name, df in tables.items():
        df.write.mode("overwrite").option("header", True).csv(f"{out_dir}/{name}")


def evaluate_scored(scored: DataFrame, model_name: str | None = None,
                    out_dir: str | None = None) -> dict[str, DataFrame]:
    """Full evaluation of one model's scored rows.

    The model defaults to the best by rounded macro F1.  The rows are
    stored once in the checkpoint folder so every table reads the same scored
    set; with ``out_dir`` all tables are written.
    """
    if model_name is None:
        model_name = M.pick_best(M.summary_metrics(scored, BY)).first()["model_name"]
    rows = materialize(scored.filter(F.col("model_name") == model_name))
    tables = evaluation_tables(rows)
    if out_dir:
        write_tables(tables, out_dir)
    return tables


def evaluate_model(spark: SparkSession, folder: str, model_name: str | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Classification report of one model (default: the best).

    ROC, calibration, Brier and abstain tables are written beside it, to
    ``out_dir`` or to a new folder under the shared one.
    """
    out_dir = out_dir or f"{work_dir(spark, 'vigil-evaluation')}/{uuid.uuid4().hex}"
    return evaluate_scored(scored_table(spark, folder), model_name, out_dir)["classification_report"]
