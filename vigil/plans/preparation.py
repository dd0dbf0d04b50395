"""Split, feature and selection-input jobs over a folder of raw extracts.

Every job rebuilds the labelled reports from the four extracts, splits them
with the seeded stratified split and fits statistics on training rows only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import features as FE
from vigil.operators import reports as R
from vigil.operators import sampling as S
from vigil.plans.reports import reports_from_folder
from vigil.session import materialize, work_dir
from vigil.sources.extracts import read_table

SEED = 42
TEST_FRACTION = 0.2


def labelled_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports with the encoded label (rows without a label are dropped)."""
    reports = reports_from_folder(spark, folder)
    return (reports.withColumn(FE.TARGET, FE.code_of(F.col("severity"), FE.SEVERITY_CODES, None))
            .filter(F.col(FE.TARGET).isNotNull()))


def split_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled reports with the seeded 80/20 stratified ``split`` column.

    The split is made on report ids and labels alone.  The reports are stored
    once without their notes and names, which no model reads.
    """
    needed = ["report_id", "severity", FE.TARGET, "age", "gender", "weight_kg", "dosage_mg", "route",
              "num_concomitant_drugs", "symptom_count", "has_comorbidity", "has_prior_reaction"]
    reports = materialize(labelled_reports(spark, folder).select(*needed))
    return reports.join(key_split(reports).select("report_id", "split"), "report_id")


def key_split(reports: DataFrame) -> DataFrame:
    """The seeded split of report ids and labels."""
    return S.stratified_split(reports.select("report_id", FE.TARGET), "report_id", FE.TARGET, TEST_FRACTION, SEED)


def prepared(spark: SparkSession, folder: str) -> tuple[DataFrame, FE.ReportFeaturizerModel]:
    return FE.prepare_features(split_reports(spark, folder))


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return prepared(spark, folder)[0].filter(F.col("split") == "train")


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    keys = materialize(labelled_reports(spark, folder).select("report_id", FE.TARGET))
    return key_split(keys).select("report_id", "split")


def stratified_folds(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    train = split_reports(spark, folder).filter(F.col("split") == "train")
    return S.stratified_folds(train, k, "report_id", FE.TARGET, SEED).select("report_id", "fold")


def split_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    reports = reports_from_folder(spark, folder)
    keys = read_table(spark, folder, "model_scores").select("report_id")
    return S.split_by_keys(reports, keys).select("report_id", "split")


def prepare_features(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The feature table; the fitted statistics are saved for later scoring.

    They go to ``out_path``, or to a new folder under the shared one.
    """
    table, featurizer = prepared(spark, folder)
    featurizer.save(out_path or f"{work_dir(spark, 'vigil-features')}/{uuid.uuid4().hex}")
    return table


def fit_medians(spark: SparkSession, folder: str) -> DataFrame:
    train = split_reports(spark, folder).filter(F.col("split") == "train")
    return FE.fit_medians(train)


def fit_medians_approx(spark: SparkSession, folder: str) -> DataFrame:
    train = split_reports(spark, folder).filter(F.col("split") == "train")
    return FE.fit_medians(train, approx=True)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    return FE.standardization_stats(training_rows(spark, folder))


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return S.balanced_class_weights(training_rows(spark, folder), FE.TARGET)


def mutual_information(spark: SparkSession, folder: str) -> DataFrame:
    return FE.mutual_information(training_rows(spark, folder))


def top_k_features(spark: SparkSession, folder: str, k: int = 12) -> DataFrame:
    return FE.top_k_features(FE.mutual_information(training_rows(spark, folder)), k)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw extracts.
# ---------------------------------------------------------------------------

_SPLIT_WITH_CLASS_SQL = S.SPLIT_SQL_TEMPLATE.format(reports=R.BUILD_REPORTS_SQL)

STRATIFIED_SPLIT_SQL = f"SELECT report_id, split FROM ({_SPLIT_WITH_CLASS_SQL})"

STRATIFIED_FOLDS_SQL = S.FOLDS_SQL_TEMPLATE.format(split=_SPLIT_WITH_CLASS_SQL, k=5)

SPLIT_BY_KEYS_SQL = f"""
WITH rep AS ({R.BUILD_REPORTS_SQL})
SELECT report_id, CASE WHEN report_id IN (SELECT report_id FROM model_scores) THEN 'test'
                       ELSE 'train' END AS split
FROM rep
"""

_CLIPPED_SQL = f"""
WITH sp AS ({_SPLIT_WITH_CLASS_SQL}), rep AS ({R.BUILD_REPORTS_SQL}),
c AS (
  SELECT rep.report_id, sp.split, coalesce(gender, 'Unknown') AS gender, coalesce(route, 'Unknown') AS route,
         sp.cls AS severity_encoded, num_concomitant_drugs, symptom_count, has_comorbidity, has_prior_reaction,
         CASE WHEN age < 0 THEN 0.0 WHEN age > 120 THEN 120.0 ELSE age END AS age,
         CASE WHEN weight_kg < 20 THEN 20.0 WHEN weight_kg > 300 THEN 300.0 ELSE weight_kg END AS weight_kg,
         CASE WHEN dosage_mg < 0 THEN 0.0 WHEN dosage_mg > 10000 THEN 10000.0 ELSE dosage_mg END AS dosage_mg
  FROM rep JOIN sp ON rep.report_id = sp.report_id),
m AS (SELECT median(age) AS am, median(weight_kg) AS wm, median(dosage_mg) AS dm FROM c WHERE split = 'train')"""

FIT_MEDIANS_SQL = _CLIPPED_SQL + """
SELECT CAST(am AS DOUBLE) AS age_median, CAST(wm AS DOUBLE) AS weight_median,
       CAST(dm AS DOUBLE) AS dose_median, CAST(dm AS DOUBLE) AS dose_threshold FROM m
"""

# Exact medians; the sketch must land within 1% of rank of these.
EXACT_MEDIANS_SQL = FIT_MEDIANS_SQL

_PREPARED_SQL = _CLIPPED_SQL + """,
i AS (SELECT c.report_id, c.split, c.gender, c.route, c.severity_encoded, c.num_concomitant_drugs,
             c.symptom_count, c.has_comorbidity, c.has_prior_reaction,
             coalesce(c.age, m.am) AS age, coalesce(c.weight_kg, m.wm) AS weight_kg,
             coalesce(c.dosage_mg, m.dm) AS dosage_mg, m.dm FROM c CROSS JOIN m),
p AS (
  SELECT report_id, split, age, weight_kg, dosage_mg, CAST(num_concomitant_drugs AS INTEGER) AS num_concomitant_drugs,
         CAST(symptom_count AS INTEGER) AS symptom_count, CAST(has_comorbidity AS INTEGER) AS has_comorbidity,
         CAST(has_prior_reaction AS INTEGER) AS has_prior_reaction,
         CAST(CASE gender WHEN 'Male' THEN 0 WHEN 'Female' THEN 1 ELSE 2 END AS INTEGER) AS gender_encoded,
         CAST(CASE route WHEN 'Oral' THEN 0 WHEN 'Intravenous' THEN 1 WHEN 'Subcutaneous' THEN 2
                         WHEN 'Topical' THEN 3 ELSE 4 END AS INTEGER) AS route_encoded,
         CAST(CASE WHEN age > 0 AND age <= 18 THEN 0 WHEN age > 18 AND age <= 40 THEN 1
                   WHEN age > 40 AND age <= 65 THEN 2 WHEN age > 65 AND age <= 120 THEN 3 ELSE 4 END AS INTEGER)
           AS age_group,
         CAST(CASE WHEN dosage_mg > dm THEN 1 ELSE 0 END AS INTEGER) AS high_dose_flag,
         CAST(CASE WHEN age > 65 THEN 1 ELSE 0 END AS INTEGER) AS elderly_flag,
         CAST(severity_encoded AS INTEGER) AS severity_encoded
  FROM i)"""

PREPARE_FEATURES_SQL = _PREPARED_SQL + """
SELECT * FROM p
"""

_FEATURE_LIST = FE.FEATURES

STANDARDIZE_FEATURES_SQL = _PREPARED_SQL + ",\ns AS (\n" + "\nUNION ALL\n".join(
    f"  SELECT '{f}' AS feature, {i} AS position, avg(CAST({f} AS DOUBLE)) AS mean, "
    f"stddev_pop(CAST({f} AS DOUBLE)) AS std FROM p WHERE split = 'train'"
    for i, f in enumerate(_FEATURE_LIST)) + """)
SELECT feature, CAST(position AS INTEGER) AS position, mean, std,
       CASE WHEN std = 0 THEN 1.0 ELSE std END AS scale FROM s
"""

BALANCED_CLASS_WEIGHTS_SQL = _PREPARED_SQL + """
, c2 AS (SELECT severity_encoded, count(*) AS row_count FROM p WHERE split = 'train' GROUP BY ALL)
SELECT severity_encoded, row_count,
       sum(row_count) OVER () / (count(*) OVER () * row_count) AS weight FROM c2
"""


def _binned_sql(f: str) -> str:
    if f in ("age", "weight_kg", "dosage_mg"):
        lo, hi = f"(SELECT min({f}) FROM t)", f"(SELECT max({f}) FROM t)"
        return (f"CASE WHEN {hi} = {lo} THEN 0.0 ELSE "
                f"CAST(least(floor(({f} - {lo}) / (({hi} - {lo}) / 10)), 9) AS DOUBLE) END")
    return f"CAST({f} AS DOUBLE)"


MUTUAL_INFORMATION_SQL = _PREPARED_SQL + """,
t AS (SELECT * FROM p WHERE split = 'train'),
l AS (""" + "\nUNION ALL\n".join(
    f"  SELECT '{f}' AS feature, {_binned_sql(f)} AS x, severity_encoded AS y FROM t"
    for f in _FEATURE_LIST) + """),
n AS (SELECT feature, x, y, count(*) AS n FROM l GROUP BY ALL),
w AS (SELECT feature, n, sum(n) OVER (PARTITION BY feature) AS nn,
             sum(n) OVER (PARTITION BY feature, x) AS nx, sum(n) OVER (PARTITION BY feature, y) AS ny FROM n)
SELECT feature, greatest(sum(n / nn * ln(n * nn / (nx * ny))), 0.0) AS mi FROM w GROUP BY feature
"""

TOP_K_FEATURES_SQL = f"""
WITH mi AS ({MUTUAL_INFORMATION_SQL}),
o AS (SELECT *, list_position({_FEATURE_LIST!r}, feature) AS pos FROM mi)
SELECT feature, CAST(row_number() OVER (ORDER BY mi DESC, pos) AS INTEGER) AS rank, mi FROM o
QUALIFY rank <= 12
"""
