"""Evaluation queries over stored model scores against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck
from vigil.operators import metrics as M
from vigil.plans import evaluation as E

CASES = [
    (E.predict_with_confidence, M.PREDICT_WITH_CONFIDENCE_SQL),
    (E.confusion_matrix, M.CONFUSION_MATRIX_SQL),
    (E.classification_report, M.CLASSIFICATION_REPORT_SQL),
    (E.summary_metrics, M.SUMMARY_METRICS_SQL),
    (E.roc_curve, M.ROC_CURVE_SQL),
    (E.roc_auc, M.ROC_AUC_SQL),
    (E.calibration_curve, M.CALIBRATION_CURVE_SQL),
    (E.brier_score, M.BRIER_SCORE_SQL),
    (E.abstain_sweep, M.ABSTAIN_SWEEP_SQL),
    (E.review_rate, M.REVIEW_RATE_SQL),
    (E.pick_best_model, M.PICK_BEST_MODEL_SQL),
    (E.evaluate_model, M.EVALUATE_MODEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, which):
    folder = f"{data_root}/{which}"
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_auc_approx_within_bound(spark, sf_dir):
    exact = {r[0]: r[1] for r in E.roc_auc(spark, sf_dir).select("model_name", "auc_macro").collect()}
    approx = {r[0]: r[1] for r in E.roc_auc_approx(spark, sf_dir).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert (v is None) == (approx[k] is None)
        if v is not None:
            assert abs(v - approx[k]) <= 0.005


def _scored(spark, rows):
    return spark.createDataFrame(rows, "model_name string, label int, p_mild double, "
                                       "p_moderate double, p_severe double")


def test_absent_class_is_keyed_by_name(spark):
    # Made-up scores where Moderate never occurs, as actual or predicted.
    s = _scored(spark, [("m", 0, 0.7, 0.1, 0.2), ("m", 2, 0.1, 0.1, 0.8), ("m", 2, 0.6, 0.1, 0.3)])
    r = M.summary_metrics(s, ["model_name"]).first()
    assert r["f1_moderate"] == 0.0
    assert r["f1_mild"] == pytest.approx(round(2 * 0.5 * 1 / 1.5, 4))
    assert r["f1_macro"] == pytest.approx(round((2 / 3 + 2 / 3) / 2, 4))


def test_tied_scores_form_one_point_and_half_credit(spark):
    s = _scored(spark, [("m", 0, 0.5, 0.25, 0.25), ("m", 1, 0.5, 0.25, 0.25),
                        ("m", 2, 0.2, 0.2, 0.6), ("m", 0, 0.9, 0.05, 0.05)])
    pts = M.roc_curve(s, ["model_name"]).filter("class_label = 'Mild'").orderBy(
        F.col("threshold").desc_nulls_first()).collect()
    assert [(p["fpr"], p["tpr"]) for p in pts] == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]
    auc = M.roc_auc(s, ["model_name"]).first()["auc_mild"]
    assert auc == pytest.approx(0.875)


def test_lower_class_wins_a_tie(spark):
    s = _scored(spark, [("m", 0, 0.4, 0.4, 0.2), ("m", 1, 0.2, 0.4, 0.4), ("m", 2, 1 / 3, 1 / 3, 1 / 3)])
    got = [r["prediction_encoded"] for r in
           M.predict_with_confidence(s, ["label"]).orderBy("label").collect()]
    assert got == [0, 1, 0]
