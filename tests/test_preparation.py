"""Split, feature and selection-input jobs against reference SQL, plus their laws."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck
from vigil.operators import features as FE
from vigil.operators import sampling as S
from vigil.plans import preparation as P

CASES = [
    (P.stratified_split, P.STRATIFIED_SPLIT_SQL),
    (P.stratified_folds, P.STRATIFIED_FOLDS_SQL),
    (P.split_by_keys, P.SPLIT_BY_KEYS_SQL),
    (P.prepare_features, P.PREPARE_FEATURES_SQL),
    (P.fit_medians, P.FIT_MEDIANS_SQL),
    (P.standardize_features, P.STANDARDIZE_FEATURES_SQL),
    (P.balanced_class_weights, P.BALANCED_CLASS_WEIGHTS_SQL),
    (P.mutual_information, P.MUTUAL_INFORMATION_SQL),
    (P.top_k_features, P.TOP_K_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, which):
    folder = f"{data_root}/{which}"
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_allocation_is_proportional():
    for counts in [{0: 596, 1: 70, 2: 373}, {0: 1, 1: 1, 2: 1}, {0: 5, 1: 10}, {0: 7}]:
        alloc = S.test_allocation(counts, 0.2)
        total = sum(counts.values())
        assert sum(alloc.values()) == -(-total // 5)
        assert all(abs(alloc[c] - 0.2 * n) < 1 for c, n in counts.items())


def test_folds_are_balanced_within_class(spark, sf_dir):
    folds = P.stratified_folds(spark, sf_dir, k=3)
    labels = P.split_reports(spark, sf_dir).select("report_id", FE.TARGET)
    sizes = folds.join(labels, "report_id").groupBy(FE.TARGET, "fold").count().collect()
    by_class = {}
    for r in sizes:
        by_class.setdefault(r[FE.TARGET], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 and len(v) == 3 for v in by_class.values())


def test_split_ignores_partitioning(spark, sf_dir):
    reports = P.labelled_reports(spark, sf_dir)
    a = S.stratified_split(reports).select("report_id", "split")
    b = S.stratified_split(reports.repartition(5)).select("report_id", "split")
    assert a.exceptAll(b).count() == 0


def test_approx_medians_within_rank_bound(spark, sf_dir):
    train = P.split_reports(spark, sf_dir).filter("split = 'train'")
    approx = P.fit_medians_approx(spark, sf_dir).first()
    clipped = FE.clipped(train)
    for col, name in [("age", "age_median"), ("weight_kg", "weight_median"),
                      ("dosage_mg", "dose_median")]:
        vals = sorted(r[0] for r in clipped.select(col).dropna().collect())
        v = approx[name]
        below = sum(1 for x in vals if x < v)
        at_or_below = sum(1 for x in vals if x <= v)
        n = len(vals)
        assert below - 0.01 * n <= n / 2 <= at_or_below + 0.01 * n


@pytest.mark.parametrize("ages,expected", [([], None), ([7.0], 7.0), ([1.0, 1.0, 9.0], 1.0), ([3.0, None, 8.0], 5.5),
                                           ([float(i * 7 % 100) for i in range(100)], 49.5)])
def test_exact_medians_by_hand(spark, ages, expected):
    rows = spark.createDataFrame([(a, 5.0, None) for a in ages], "age double, weight_kg double, dosage_mg double")
    got = FE.medians(rows.repartition(4)).first()
    assert (got["age"], got["weight_kg"], got["dosage_mg"]) == (expected, 5.0 if ages else None, None)


def test_test_rows_never_change_training_statistics(spark, sf_dir):
    reports = P.split_reports(spark, sf_dir)
    # Made-up change: every test row gets an extreme age, weight and dose.
    altered = reports.withColumns({
        "age": F.when(F.col("split") == "test", F.lit(119.0)).otherwise(F.col("age")),
        "weight_kg": F.when(F.col("split") == "test", F.lit(299.0)).otherwise(F.col("weight_kg")),
        "dosage_mg": F.when(F.col("split") == "test", F.lit(9999.0)).otherwise(F.col("dosage_mg")),
    })
    _, m1 = FE.prepare_features(reports)
    _, m2 = FE.prepare_features(altered)
    assert m1.medians() == m2.medians()


def test_unfitted_model_refuses_rows(spark, sf_dir):
    with pytest.raises(ValueError):
        FE.ReportFeaturizerModel().transform(P.split_reports(spark, sf_dir))


def test_hand_worked_buckets_and_flags(spark):
    rows = [(i, a, 70.0, d, "Male", "Oral", "Mild", 0, 1, 0, 0, "train")
            for i, (a, d) in enumerate([(0.0, 10.0), (18.0, 20.0), (18.5, 30.0), (40.0, 40.0),
                                        (65.0, None), (65.5, 10.0), (120.0, 10.0)])]
    df = spark.createDataFrame(rows, "report_id long, age double, weight_kg double, dosage_mg double, "
                                     "gender string, route string, severity string, "
                                     "num_concomitant_drugs int, symptom_count int, has_comorbidity int, "
                                     "has_prior_reaction int, split string")
    out, model = FE.prepare_features(df)
    got = {r["report_id"]: r for r in out.collect()}
    assert [got[i]["age_group"] for i in range(7)] == [4, 0, 1, 1, 2, 3, 3]
    assert model.medians()["dosage_mg"] == 15.0
    assert [got[i]["high_dose_flag"] for i in range(7)] == [0, 1, 1, 1, 0, 0, 0]
