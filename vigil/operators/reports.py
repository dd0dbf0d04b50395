"""From raw extract lines to one labelled row per report.

Every child extract (DRUG, REAC, OUTC) is reduced to one row per report
*before* it is joined, so the joins never fan out and each aggregate is a
partial (map-side) aggregation followed by one shuffle on the report id.  All
four reduced tables are hash-partitioned on the same key, so the joins that
follow reuse that partitioning instead of shuffling again.

"First" always means file order: ``src_file`` then ``line_no``.  Picking the
first value is written as a ``min`` over a struct whose leading fields are the
file position, which is deterministic under any partitioning and needs no
window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions import cleaning as C

ORDER_COLS = ("src_file", "line_no")

REPORT_COLUMNS = [
    "report_id", "case_id", "age", "gender", "weight_kg", "country", "drug_name",
    "dosage_mg", "route", "adverse_event", "severity", "num_concomitant_drugs",
    "symptom_count", "has_comorbidity", "has_prior_reaction", "clinical_note",
]

# Values the reports table carries before notes are mined.
PLACEHOLDER_VALUES = {
    "num_concomitant_drugs": 0,
    "symptom_count": 1,
    "has_comorbidity": 0,
    "has_prior_reaction": 0,
}


def _first_known(column: str, order=ORDER_COLS) -> F.Column:
    """First non-missing value of ``column`` in file order, as an aggregate."""
    c = F.col(column)
    known = c.isNotNull() & ~c.isin(C.MISSING_TOKENS)
    picked = F.min(F.when(known, F.struct(*[F.col(o) for o in order], c.alias("v"))))
    return picked.getField("v")


def first_line_per_key(df: DataFrame, key: str = "primaryid", order=ORDER_COLS) -> DataFrame:
    """The whole first line (in file order) of each key.

    One aggregate: the minimum of a struct led by the file position.  Lines
    delivered twice are identical, so whichever copy wins is the same row.
    """
    rest = [c for c in df.columns if c not in (key, *order)]
    first = F.min(F.struct(*[F.col(c) for c in (*order, *rest)])).alias("_first")
    return (df.groupBy(key).agg(first)
            .select(key, *[F.col("_first").getField(c).alias(c) for c in (*order, *rest)])
            .select(*df.columns))


def dedup_keep_first(demo: DataFrame) -> DataFrame:
    """Earliest DEMO line of each report (by primaryid, not caseid)."""
    return first_line_per_key(demo, "primaryid")


def first_drug_per_report(drug: DataFrame) -> DataFrame:
    """First known drug name, dose text and route per report, column by column.

    The three values may come from different lines.  The chosen dose text is
    parsed after it is picked, so 'n/k' before '20' gives a NULL dose.
    """
    agg = drug.groupBy("primaryid").agg(
        _first_known("drugname").alias("drug_name"),
        _first_known("dose_amt").alias("dose_amt"),
        _first_known("route").alias("route"),
    )
    return agg.select(
        F.col("primaryid").alias("report_id"), "drug_name", "dose_amt",
        C.to_number("dose_amt").alias("dosage_mg"), "route",
    )


def first_reaction_per_report(reac: DataFrame) -> DataFrame:
    """First known reaction term per report, kept exactly as written."""
    return (reac.groupBy("primaryid").agg(_first_known("pt").alias("adverse_event"))
            .select(F.col("primaryid").alias("report_id"), "adverse_event"))


def outcome_to_severity(outc: DataFrame) -> DataFrame:
    """Severity label and rank of every outcome line (exact code match)."""
    rank = C.severity_rank("outc_cod")
    return outc.select("primaryid", "src_file", "line_no", "outc_cod",
                       C.severity_label(rank).alias("severity"),
                       rank.cast("int").alias("severity_rank"))


def worst_outcome_per_report(outc: DataFrame) -> DataFrame:
    """Highest severity over all outcome lines of each report.

    A plain ``max`` of the rank, so it is a hash aggregate with map-side
    combining; line order and repeats do not matter.
    """
    agg = outc.groupBy("primaryid").agg(F.max(C.severity_rank("outc_cod")).alias("severity_rank"))
    return agg.select(F.col("primaryid").alias("report_id"),
                      C.severity_label("severity_rank").alias("severity"),
                      F.col("severity_rank").cast("int").alias("severity_rank"))


def build_reports(demo: DataFrame, drug: DataFrame, reac: DataFrame, outc: DataFrame) -> DataFrame:
    """One labelled row per report from the four raw extracts.

    Only reports with at least one outcome line are kept (the outcome side is
    joined first and inner, so unlabelled reports leave the plan early).  Orphan
    child lines find no DEMO line and drop out in the joins.
    """
    demo_cols = demo.select("primaryid", "caseid", "age", "age_cod", "sex", "wt", "wt_cod",
                            "occr_country", "src_file", "line_no")
    first_demo = first_line_per_key(demo_cols, "primaryid")
    worst = (outc.groupBy("primaryid")
             .agg(F.max(C.severity_rank("outc_cod")).alias("severity_rank")))
    drugs = drug.groupBy("primaryid").agg(
        _first_known("drugname").alias("drug_name"),
        _first_known("dose_amt").alias("dose_amt"),
        _first_known("route").alias("route_raw"),
    )
    reactions = reac.groupBy("primaryid").agg(_first_known("pt").alias("adverse_event"))
    joined = (first_demo.join(worst, "primaryid", "inner")
              .join(drugs, "primaryid", "left")
              .join(reactions, "primaryid", "left"))
    age = C.age_to_years("age", "age_cod")
    gender = C.standardize_gender("sex")
    out = joined.select(
        F.col("primaryid").alias("report_id"),
        F.col("caseid").alias("case_id"),
        age.alias("age"),
        gender.alias("gender"),
        C.weight_to_kg("wt", "wt_cod").alias("weight_kg"),
        C.null_if_missing("occr_country").alias("country"),
        F.col("drug_name"),
        C.to_number("dose_amt").alias("dosage_mg"),
        C.standardize_route("route_raw").alias("route"),
        F.col("adverse_event"),
        C.severity_label("severity_rank").alias("severity"),
        *[F.lit(v).cast("int").alias(k) for k, v in PLACEHOLDER_VALUES.items()],
        C.compose_note(age, gender, F.col("adverse_event")).alias("clinical_note"),
    )
    return out.filter(F.col("severity").isNotNull())


def class_distribution(reports: DataFrame, label: str = "severity") -> DataFrame:
    """Reports per class with their share, largest class first."""
    counts = reports.groupBy(label).agg(F.count(F.lit(1)).alias("report_count"))
    # The grouped table holds one row per class, so a global window over it is tiny.
    total = F.sum("report_count").over(_whole())
    return (counts.select(label, "report_count", (F.col("report_count") / total).alias("share"))
            .orderBy(F.desc("report_count"), F.col(label)))


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy()


def count_duplicate_reports(demo: DataFrame, outc: DataFrame) -> DataFrame:
    """Labelled DEMO lines before dedup, reports after, and the difference."""
    labelled = demo.select("primaryid").join(outc.select("primaryid"), "primaryid", "left_semi")
    agg = labelled.agg(F.count(F.lit(1)).alias("rows_before"),
                       F.count_distinct("primaryid").alias("reports"))
    return agg.select("rows_before", "reports",
                      (F.col("rows_before") - F.col("reports")).alias("duplicates_removed"))


def approx_report_count(extracts: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct report ids per extract (HyperLogLog++, one pass each)."""
    parts = [df.agg(F.approx_count_distinct("primaryid", rsd).cast("double").alias("distinct_reports"))
             .select(F.lit(name).alias("extract"), "distinct_reports")
             for name, df in extracts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the report queries, over the raw extract tables.
# ---------------------------------------------------------------------------

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in C.MISSING_TOKENS)


def _nul(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_TOKENS_SQL}) THEN NULL ELSE {x} END)"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _num(x: str) -> str:
    s = _strip(x)
    v = f"TRY_CAST({s} AS DOUBLE)"
    return (f"(CASE WHEN regexp_full_match({s}, '{C.NUMBER_PATTERN[1:-1]}') "
            f"AND isfinite({v}) THEN {v} END)")


def _age_years(age: str, cod: str) -> str:
    u = f"upper({_strip(cod)})"
    return (f"({_num(age)} * CASE {u} WHEN 'YR' THEN CAST(1 AS DOUBLE) WHEN 'DEC' THEN CAST(10 AS DOUBLE) "
            f"WHEN 'MON' THEN CAST(1 AS DOUBLE)/12 WHEN 'WK' THEN CAST(1 AS DOUBLE)/52 "
            f"WHEN 'DY' THEN CAST(1 AS DOUBLE)/365 WHEN 'HR' THEN CAST(1 AS DOUBLE)/8760 "
            f"ELSE CAST(1 AS DOUBLE) END)")


def _weight_kg(wt: str, cod: str) -> str:
    return f"(CASE WHEN upper({_strip(cod)}) = 'LBS' THEN {_num(wt)} * 0.453592 ELSE {_num(wt)} END)"


def _rank(code: str) -> str:
    return (f"(CASE WHEN {code} IN ('DE','LT','HO') THEN 2 WHEN {code} IN ('DS','CA') THEN 1 "
            f"ELSE 0 END)")


def _label(rank: str) -> str:
    return f"(CASE {rank} WHEN 2 THEN 'Severe' WHEN 1 THEN 'Moderate' WHEN 0 THEN 'Mild' END)"


def _gender(sex: str) -> str:
    return f"(CASE WHEN {sex} = 'M' THEN 'Male' WHEN {sex} = 'F' THEN 'Female' ELSE 'Unknown' END)"


def _route(r: str) -> str:
    s = f"lower({_strip(r)})"
    return (f"(CASE {s} WHEN 'oral' THEN 'Oral' WHEN 'intravenous' THEN 'Intravenous' "
            f"WHEN 'subcutaneous' THEN 'Subcutaneous' WHEN 'topical' THEN 'Topical' "
            f"ELSE 'Unknown' END)")


def _first_known_sql(col: str) -> str:
    return (f"arg_min({col}, (src_file, line_no)) FILTER (WHERE {col} IS NOT NULL "
            f"AND {col} NOT IN ({_TOKENS_SQL}))")


SCAN_QUARTERLY_FILES_SQL = f"""
SELECT primaryid, caseid, {_nul('caseversion')} AS caseversion, {_nul('i_f_code')} AS i_f_code,
       {_nul('rept_cod')} AS rept_cod, {_nul('age')} AS age, {_nul('age_cod')} AS age_cod,
       {_nul('sex')} AS sex, {_nul('wt')} AS wt, {_nul('wt_cod')} AS wt_cod,
       {_nul('occr_country')} AS occr_country, {_nul('fda_dt')} AS fda_dt, src_file, line_no
FROM demo_raw
"""

TO_NUMBER_SQL = f"""
SELECT primaryid, src_file, line_no, dose_amt, {_num('dose_amt')} AS dose_value FROM drug_raw
"""

AGE_TO_YEARS_SQL = f"""
SELECT primaryid, src_file, line_no, {_age_years('age', 'age_cod')} AS age_years FROM demo_raw
"""

WEIGHT_TO_KG_SQL = f"""
SELECT primaryid, src_file, line_no, {_weight_kg('wt', 'wt_cod')} AS weight_kg FROM demo_raw
"""

OUTCOME_TO_SEVERITY_SQL = f"""
SELECT primaryid, src_file, line_no, outc_cod, {_label(_rank('outc_cod'))} AS severity,
       CAST({_rank('outc_cod')} AS INTEGER) AS severity_rank
FROM outc_raw
"""

STANDARDIZE_GENDER_SQL = f"""
SELECT primaryid, src_file, line_no, sex, {_gender('sex')} AS gender FROM demo_raw
"""

STANDARDIZE_ROUTE_SQL = f"""
SELECT primaryid, src_file, line_no, route AS route_raw, {_route('route')} AS route FROM drug_raw
"""

FIRST_DRUG_PER_REPORT_SQL = f"""
WITH f AS (
  SELECT primaryid,
         {_first_known_sql('drugname')} AS drug_name,
         {_first_known_sql('dose_amt')} AS dose_amt,
         {_first_known_sql('route')} AS route
  FROM drug_raw GROUP BY primaryid)
SELECT primaryid AS report_id, drug_name, dose_amt, {_num('dose_amt')} AS dosage_mg, route FROM f
"""

FIRST_REACTION_PER_REPORT_SQL = f"""
SELECT primaryid AS report_id, {_first_known_sql('pt')} AS adverse_event
FROM reac_raw GROUP BY primaryid
"""

WORST_OUTCOME_PER_REPORT_SQL = f"""
WITH w AS (SELECT primaryid, max({_rank('outc_cod')}) AS r FROM outc_raw GROUP BY primaryid)
SELECT primaryid AS report_id, {_label('r')} AS severity, CAST(r AS INTEGER) AS severity_rank FROM w
"""

DEDUP_KEEP_FIRST_SQL = """
SELECT primaryid, caseid, caseversion, i_f_code, rept_cod, age, age_cod, sex, wt, wt_cod,
       occr_country, fda_dt, src_file, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY primaryid ORDER BY src_file, line_no) AS rn
      FROM demo_raw) WHERE rn = 1
"""

BUILD_REPORTS_SQL = f"""
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY primaryid ORDER BY src_file, line_no) AS rn
                 FROM demo_raw) WHERE rn = 1),
o AS (SELECT primaryid, max({_rank('outc_cod')}) AS r FROM outc_raw GROUP BY primaryid),
g AS (SELECT primaryid, {_first_known_sql('drugname')} AS drug_name,
             {_first_known_sql('dose_amt')} AS dose_amt, {_first_known_sql('route')} AS route_raw
      FROM drug_raw GROUP BY primaryid),
e AS (SELECT primaryid, {_first_known_sql('pt')} AS adverse_event FROM reac_raw GROUP BY primaryid),
j AS (
  SELECT d.primaryid AS report_id, d.caseid AS case_id, {_age_years('d.age', 'd.age_cod')} AS age,
         {_gender('d.sex')} AS gender, {_weight_kg('d.wt', 'd.wt_cod')} AS weight_kg,
         {_nul('d.occr_country')} AS country, g.drug_name, {_num('g.dose_amt')} AS dosage_mg,
         {_route('g.route_raw')} AS route, e.adverse_event, {_label('o.r')} AS severity
  FROM d JOIN o ON d.primaryid = o.primaryid
  LEFT JOIN g ON d.primaryid = g.primaryid
  LEFT JOIN e ON d.primaryid = e.primaryid)
SELECT *, 0 AS num_concomitant_drugs, 1 AS symptom_count, 0 AS has_comorbidity,
       0 AS has_prior_reaction,
       lower(coalesce(CAST(age AS VARCHAR), 'unknown') || ' year old ' || gender
             || ' patient reported ' || coalesce(adverse_event, 'adverse event')) AS clinical_note
FROM j
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH r AS ({BUILD_REPORTS_SQL}),
c AS (SELECT severity, count(*) AS report_count FROM r GROUP BY severity)
SELECT severity, report_count, report_count / sum(report_count) OVER () AS share
FROM c ORDER BY report_count DESC, severity
"""

COUNT_DUPLICATE_REPORTS_SQL = """
WITH l AS (SELECT primaryid FROM demo_raw WHERE primaryid IN (SELECT primaryid FROM outc_raw))
SELECT count(*) AS rows_before, count(DISTINCT primaryid) AS reports,
       count(*) - count(DISTINCT primaryid) AS duplicates_removed FROM l
"""

# Exact distinct counts; the estimate must lie within 5% of these.
EXACT_REPORT_COUNT_SQL = """
SELECT 'demo' AS extract, CAST(count(DISTINCT primaryid) AS DOUBLE) AS distinct_reports FROM demo_raw
UNION ALL SELECT 'drug', CAST(count(DISTINCT primaryid) AS DOUBLE) FROM drug_raw
UNION ALL SELECT 'reac', CAST(count(DISTINCT primaryid) AS DOUBLE) FROM reac_raw
UNION ALL SELECT 'outc', CAST(count(DISTINCT primaryid) AS DOUBLE) FROM outc_raw
"""
