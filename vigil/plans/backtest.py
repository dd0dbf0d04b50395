"""How well a classifier predicts the reports that arrive after it was trained."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import metrics as M
from vigil.operators import models as MD
from vigil.plans.modeling import selected_features, store_prepared
from vigil.plans.reports import load_extracts
from vigil.plans.store import model_store
from vigil.session import materialize
from vigil.streaming.ingest import ReportsTable, quarters_of

CONCURRENT_QUARTERS = 4
RESULT = ("quarter string, train_reports long, new_reports long, f1_macro double, f1_mild double, "
          "f1_moderate double, f1_severe double, baseline_f1 double")


def predict_arrivals(before: DataFrame, after: DataFrame, store: str, name: str = "random_forest",
                     params: dict | None = None) -> tuple | None:
    """Train on the reports known before, and score the model on those that are only in ``after``.

    Medians, selected features and class weights come from the training reports
    alone.  Returns how many reports there were to train on and to predict, the
    model's macro F1 and F1 of each class, and the macro F1 of giving every new
    report the most frequent training severity (the milder on a tie).  None if
    there is nothing to train on or to predict.
    """
    new = after.join(before.select("report_id"), "report_id", "left_anti")
    ctx = store_prepared(before.withColumn("split", F.lit("train")).unionByName(new.withColumn("split", F.lit("test"))), store)
    sizes = {(r["split"], r[MD.LABEL]): r["count"] for r in ctx.prepared.groupBy("split", MD.LABEL).count().collect()}
    known, arrived = ({label: n for (part, label), n in sizes.items() if part == split} for split in ("train", "test"))
    if not arrived:
        return None
    model = MD.fit_model(name, ctx.train, selected_features(ctx), params)
    scored = MD.scored_for_metrics(MD.score(model, ctx.test), name)
    commonest = min(known, key=lambda label: (-known[label], label))
    always = scored.withColumns({"model_name": F.lit("baseline"), **{
        c: F.lit(float(label == commonest)) for label, c in enumerate(M.PROB_COLS)}})
    found = {r["model_name"]: r for r in M.summary_metrics(scored.unionByName(always), ["model_name"], rounded=False).collect()}
    return (sum(known.values()), sum(arrived.values()), *[found[name][f"f1_{c}"] for c in ("macro", "mild", "moderate", "severe")],
            found["baseline"]["f1_macro"])


def backtest(spark: SparkSession, extracts: dict[str, DataFrame], store: str, name: str = "random_forest",
             params: dict | None = None) -> DataFrame:
    """One row for each quarter that brought new reports when there were earlier ones to learn from.

    The reports table grows quarter by quarter as it would have at the time, so
    lines of later quarters change nothing.  Several quarters are fitted at once.
    """
    table = ReportsTable(spark, f"{store}/backtests/{uuid.uuid4().hex}")
    quarters = quarters_of(extracts)
    for quarter in quarters:
        table.merge_quarter(quarter, extracts)

    def known(at: int) -> DataFrame:
        return materialize(table.reports(quarters[at]).drop("clinical_note", "drug_name", "adverse_event"))

    def of(at: int) -> tuple | None:
        before = tables[at - 1]
        if not before.take(1):
            return None
        found = predict_arrivals(before, tables[at], store, name, params)
        return found and (quarters[at], *found)

    with ThreadPoolExecutor(CONCURRENT_QUARTERS) as pool:
        tables = list(pool.map(known, range(len(quarters))))
        rows = [row for row in pool.map(of, range(1, len(quarters))) if row]
    return spark.createDataFrame(rows, RESULT)


def backtest_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the random forest on each quarter's new reports, and of always guessing the commonest severity."""
    return backtest(spark, load_extracts(spark, folder), model_store(spark, folder))
