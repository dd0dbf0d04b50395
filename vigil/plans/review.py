"""Jobs that look at the extracts themselves: faults, signals, counts and drift."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import audit, drift, signals
from vigil.operators import notes as N
from vigil.operators import reports as R
from vigil.plans.reports import load_extracts, reports_from_folder
from vigil.session import work_dir
from vigil.sources.extracts import read_table


def audit_extracts(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Faulty lines per extract, file and fault.

    The lines themselves are written for review, with all their faults, to
    ``out_path`` or to a new folder under the shared one.
    """
    out_path = out_path or f"{work_dir(spark, 'vigil-review')}/{uuid.uuid4().hex}"
    audit.faulty_lines(**load_extracts(spark, folder, check=False)).write.parquet(out_path)
    return audit.count_faults(spark.read.parquet(out_path))


def count_drugs_and_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """Further drugs and reactions of every labelled report."""
    return signals.count_drugs_and_reactions(**load_extracts(spark, folder))


def drug_reaction_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Proportional reporting ratio of every drug and reaction pair."""
    extracts = load_extracts(spark, folder)
    return signals.drug_reaction_signals(extracts["demo"], extracts["drug"], extracts["reac"])


def compare_notes_with_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of every feature value among reports and among notes, and their distance."""
    notes = N.notes_to_fields(read_table(spark, folder, "clinical_notes"), read_table(spark, folder, "llm_replies"))
    return drift.compare_values(drift.coded_features(reports_from_folder(spark, folder)), drift.coded_features(notes),
                                ("report", "note"))


def _coded_sql(rows: str) -> str:
    codes = ", ".join(["CASE gender WHEN 'Male' THEN 0 WHEN 'Female' THEN 1 ELSE 2 END AS gender_encoded",
                       "CASE route WHEN 'Oral' THEN 0 WHEN 'Intravenous' THEN 1 WHEN 'Subcutaneous' THEN 2 "
                       "WHEN 'Topical' THEN 3 ELSE 4 END AS route_encoded",
                       "CASE WHEN age IS NULL THEN NULL WHEN age <= 0 THEN 4 WHEN age <= 18 THEN 0 WHEN age <= 40 THEN 1 "
                       "WHEN age <= 65 THEN 2 ELSE 3 END AS age_group"])
    return (f"UNPIVOT (SELECT {codes}, {', '.join(drift.COMPARED[3:])} FROM ({rows})) "
            f"ON {', '.join(f'CAST({c} AS INTEGER) AS {c}' for c in drift.COMPARED)} INTO NAME feature VALUE value")


COMPARE_NOTES_WITH_REPORTS_SQL = f"""
WITH a AS (SELECT feature, value, count(*) AS n FROM ({_coded_sql(R.BUILD_REPORTS_SQL)}) GROUP BY ALL),
b AS (SELECT feature, value, count(*) AS n FROM ({_coded_sql(N.NOTES_TO_FIELDS_SQL)}) GROUP BY ALL),
j AS (SELECT feature, value, coalesce(a.n, 0) AS report_count, coalesce(b.n, 0) AS note_count FROM a FULL JOIN b USING (feature, value)),
s AS (SELECT *, report_count / nullif(sum(report_count) OVER (PARTITION BY feature), 0) AS report_share,
             note_count / nullif(sum(note_count) OVER (PARTITION BY feature), 0) AS note_share FROM j)
SELECT *, sum(abs(report_share - note_share)) OVER (PARTITION BY feature) / 2 AS difference FROM s
"""
