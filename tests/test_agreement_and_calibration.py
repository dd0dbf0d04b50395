"""Agreement of two records and calibrated scores, on made-up rows and by their laws."""

import pytest
from pyspark.sql import functions as F

from vigil.operators import agreement
from vigil.operators.calibration import CLASSES, calibrate
from vigil.plans import evaluation as EV
from vigil.plans import notes as NP


def test_every_kind_of_agreement(spark):
    schema = "note_id long, age int, gender string, dosage_mg double, severity_indicators array<string>"
    rules = spark.createDataFrame([(1, 5, "Male", 1.0, ["icu", "fatal"]), (2, None, "Unknown", 2.0, []), (3, 7, " ", None, None),
                                   (9, 1, "x", 1.0, [])], schema)
    replies = spark.createDataFrame([(1, 5, " MALE ", 1.0 + 1e-12, ["fatal", "icu", "icu"]), (2, None, "female", 2.1, ["death"]),
                                     (3, None, "unknown", None, [""])], schema).withColumn("drug_name", F.lit("a"))
    got = {r["field"]: tuple(r)[1:] for r in agreement.compare_records(rules, replies).collect()}
    assert len(got) == 13 and got["age"] == (1, 0, 1, 1, 0, 1.0) and got["gender"] == (1, 1, 0, 1, 0, 1.0)
    assert got["dosage_mg"] == (1, 0, 0, 1, 1, 0.5) and got["severity_indicators"] == (1, 1, 0, 1, 0, 1.0)
    assert got["drug_name"] == (0, 3, 0, 0, 0, None) and got["weight_kg"] == (3, 0, 0, 0, 0, None)


def test_agreement_counts_every_usable_note(spark, sf_dir):
    usable = NP.parse_llm_reply(spark, sf_dir).filter("usable").select("note_id")
    notes = NP.extract_with_rules(spark, sf_dir).join(usable, "note_id").count()
    rows = NP.compare_rules_with_replies(spark, sf_dir).collect()
    assert len(rows) == 13 and all(sum(r[c] for c in agreement.COUNTS) == notes > 0 for r in rows)
    assert all(r["only_rules"] == r["same"] == r["different"] == 0 for r in rows if r["field"] in ("weight_kg", "drug_name"))


def _isotonic(points):
    """The closest non-decreasing function by pooling, for ``(x, y)`` rows."""
    pools = []
    for x in sorted({x for x, _ in points}):
        ys = [y for at, y in points if at == x]
        pools.append([sum(ys), len(ys), [x]])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            total, count, xs = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + count, pools[-1][2] + xs]
    return {x: total / count for total, count, xs in pools for x in xs}


def test_calibrated_scores_equal_pooling(spark, small_dir):
    before = spark.read.parquet(f"{small_dir}/model_scores.parquet")
    rows = before.collect()
    functions = {(m, c): _isotonic([(r[c], float(r["actual"] == label)) for r in rows if r["model_name"] == m])
                 for m in {r["model_name"] for r in rows} for c, label in CLASSES.items()}
    after = EV.calibrate_scores(spark, small_dir)
    got = {r["score_id"]: r for r in after.collect()}
    assert after.columns == before.columns and len(got) == len(rows)
    for r in rows:
        values = [functions[r["model_name"], c][r[c]] for c in CLASSES]
        want = [v / sum(values) if sum(values) else 1 / 3 for v in values]
        assert [got[r["score_id"]][c] for c in CLASSES] == pytest.approx(want, abs=1e-9)
        assert got[r["score_id"]]["actual"] == r["actual"]


def test_corners_of_a_calibration_function(spark):
    rows = [("m", a, p, (1 - p) / 2, (1 - p) / 2) for p, a in ((0.2, "Mild"), (0.4, "Severe"), (0.4, "Mild"), (0.7, "Mild"))]
    _, functions = calibrate(spark.createDataFrame(rows, "model_name string, actual string, p_mild double, p_moderate double, p_severe double"))
    got = {r["probability"]: r["calibrated"] for r in functions.filter("class_name = 'Mild'").collect()}
    assert got == {0.2: pytest.approx(2 / 3), 0.4: pytest.approx(2 / 3), 0.7: 1.0}
