"""Report-building queries against their reference SQL, plus hand-worked cases."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck
from vigil.functions import cleaning as C
from vigil.operators import reports as R
from vigil.plans import reports as P

CASES = [
    (P.scan_quarterly_files, R.SCAN_QUARTERLY_FILES_SQL),
    (P.to_number, R.TO_NUMBER_SQL),
    (P.age_to_years, R.AGE_TO_YEARS_SQL),
    (P.weight_to_kg, R.WEIGHT_TO_KG_SQL),
    (P.outcome_to_severity, R.OUTCOME_TO_SEVERITY_SQL),
    (P.standardize_gender, R.STANDARDIZE_GENDER_SQL),
    (P.standardize_route, R.STANDARDIZE_ROUTE_SQL),
    (P.first_drug_per_report, R.FIRST_DRUG_PER_REPORT_SQL),
    (P.first_reaction_per_report, R.FIRST_REACTION_PER_REPORT_SQL),
    (P.worst_outcome_per_report, R.WORST_OUTCOME_PER_REPORT_SQL),
    (P.dedup_keep_first, R.DEDUP_KEEP_FIRST_SQL),
    (P.build_reports, R.BUILD_REPORTS_SQL),
    (P.class_distribution, R.CLASS_DISTRIBUTION_SQL),
    (P.count_duplicate_reports, R.COUNT_DUPLICATE_REPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, which):
    folder = f"{data_root}/{which}"
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_approx_report_count_within_bound(spark, sf_dir):
    got = {r["extract"]: r["distinct_reports"] for r in P.approx_report_count(spark, sf_dir).collect()}
    want = dict(duck(sf_dir).execute(R.EXACT_REPORT_COUNT_SQL).fetchall())
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) <= 0.05 * want[k]


def test_partitioning_does_not_change_reports(spark, sf_dir):
    e = P.load_extracts(spark, sf_dir)
    a = R.build_reports(e["demo"], e["drug"], e["reac"], e["outc"])
    b = R.build_reports(*(e[k].repartition(7) for k in ["demo", "drug", "reac", "outc"]))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hand_worked_units(spark):
    df = spark.createDataFrame(
        [("7", "DEC"), ("18", " mon "), ("40", None), ("abc", "YR"), ("1e2", "YRS"),
         ("-1", "YR"), (" 4d", "YR"), ("٦٨", "YR")],
        "age string, age_cod string")
    got = [r[0] for r in df.select(C.age_to_years("age", "age_cod")).collect()]
    assert got == [70.0, 1.5, 40.0, None, 100.0, -1.0, None, None]
    w = spark.createDataFrame([("100", "lbs"), ("70", "KG"), ("3000", "GMS"), ("1,000", "KG")],
                              "wt string, wt_cod string")
    assert [r[0] for r in w.select(C.weight_to_kg("wt", "wt_cod")).collect()] == \
        [45.3592, 70.0, 3000.0, None]


def test_note_age_text_matches_python_repr(spark):
    values = [68.0, 0.41666666666666663, 3 / 8760, 5.7e-05, 1e-05, 1e16, 12345678.5, -1.0,
              1300.0, 0.001, 1e7, 123456789012345.6, 2.5e-4]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(C.python_float_text("v")).collect()]
    assert got == [repr(v) for v in values]


def test_first_values_column_by_column(spark):
    # Made-up DRUG lines: the first line lacks dose and route.
    drug = spark.createDataFrame(
        [(1, "A", None, None, "f1", 1), (1, "B", "20", "oral", "f1", 2),
         (2, "C", "n/k", "NA", "f1", 3), (2, "D", "20", "IV", "f1", 4)],
        "primaryid long, drugname string, dose_amt string, route string, src_file string, line_no long")
    got = {r["report_id"]: r for r in R.first_drug_per_report(drug).collect()}
    assert (got[1]["drug_name"], got[1]["dosage_mg"], got[1]["route"]) == ("A", 20.0, "oral")
    assert (got[2]["drug_name"], got[2]["dose_amt"], got[2]["dosage_mg"], got[2]["route"]) == \
        ("C", "n/k", None, "IV")
