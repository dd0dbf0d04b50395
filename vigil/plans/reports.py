"""Report-building jobs over a folder of landed extract tables.

Each function takes a session and the folder holding ``demo_raw``,
``drug_raw``, ``reac_raw`` and ``outc_raw`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import cleaning as C
from vigil.operators import reports as R
from vigil.session import work_dir
from vigil.sources import extracts as X

log = logging.getLogger(__name__)


def load_extracts(spark: SparkSession, folder: str, check: bool = True) -> dict[str, DataFrame]:
    """The four raw extracts with their declared text schemas.

    With ``check`` the job fails when an extract is missing or has no rows.
    """
    out = {}
    for name in X.EXTRACTS:
        df = X.read_extract(spark, folder, name)
        if check:
            X.require_rows(df, f"{name} extract")
        out[name] = df
    return out


def reports_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    e = load_extracts(spark, folder)
    return R.build_reports(e["demo"], e["drug"], e["reac"], e["outc"])


def scan_quarterly_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every DEMO line, missing tokens as NULL, file position kept."""
    return X.scan_quarterly_files(spark, folder, "demo")


def to_number(spark: SparkSession, folder: str) -> DataFrame:
    """Dose text of every DRUG line parsed to a number."""
    d = X.read_extract(spark, folder, "drug")
    return d.select("primaryid", "src_file", "line_no", "dose_amt",
                    C.to_number("dose_amt").alias("dose_value"))


def age_to_years(spark: SparkSession, folder: str) -> DataFrame:
    """Age of every DEMO line in years."""
    d = X.read_extract(spark, folder, "demo")
    return d.select("primaryid", "src_file", "line_no",
                    C.age_to_years("age", "age_cod").alias("age_years"))


def weight_to_kg(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every DEMO line in kilograms."""
    d = X.read_extract(spark, folder, "demo")
    return d.select("primaryid", "src_file", "line_no",
                    C.weight_to_kg("wt", "wt_cod").alias("weight_kg"))


def outcome_to_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Severity label and rank of every outcome line."""
    return R.outcome_to_severity(X.read_extract(spark, folder, "outc"))


def standardize_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Standard gender of every DEMO line."""
    d = X.read_extract(spark, folder, "demo")
    return d.select("primaryid", "src_file", "line_no", "sex",
                    C.standardize_gender("sex").alias("gender"))


def standardize_route(spark: SparkSession, folder: str) -> DataFrame:
    """Standard route of every DRUG line."""
    d = X.read_extract(spark, folder, "drug")
    return d.select("primaryid", "src_file", "line_no", F.col("route").alias("route_raw"),
                    C.standardize_route("route").alias("route"))


def first_drug_per_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.first_drug_per_report(X.read_extract(spark, folder, "drug"))


def first_reaction_per_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.first_reaction_per_report(X.read_extract(spark, folder, "reac"))


def worst_outcome_per_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.worst_outcome_per_report(X.read_extract(spark, folder, "outc"))


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    return R.dedup_keep_first(X.read_extract(spark, folder, "demo"))


def build_reports(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """One labelled row per report with demographics, first drug and reaction, worst outcome.

    The table is written to ``out_path``, or to a new folder under the shared
    one, and read back; its class counts and the repeats removed are logged.
    """
    return store_reports(spark, load_extracts(spark, folder), out_path)


def build_reports_from_files(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The same table from a folder of downloaded quarterly text files."""
    return store_reports(spark, {n: X.read_delimited_quarters(spark, folder, n) for n in X.EXTRACTS}, out_path)


def store_reports(spark: SparkSession, extracts: dict[str, DataFrame], out_path: str | None = None) -> DataFrame:
    """Build, write and log the reports table of the four extracts."""
    out_path = out_path or f"{work_dir(spark, 'vigil-reports')}/{uuid.uuid4().hex}"
    R.build_reports(*(extracts[n] for n in X.EXTRACTS)).write.parquet(out_path)
    written = spark.read.parquet(out_path)
    for row in R.class_distribution(written).collect():
        log.info("severity %s: %d reports (%.4f)", row["severity"], row["report_count"], row["share"])
    removed = R.count_duplicate_reports(extracts["demo"], extracts["outc"]).first()["duplicates_removed"]
    log.info("removed %d repeated DEMO lines", removed)
    return written


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return R.class_distribution(reports_from_folder(spark, folder))


def count_duplicate_reports(spark: SparkSession, folder: str) -> DataFrame:
    e = load_extracts(spark, folder, check=False)
    return R.count_duplicate_reports(e["demo"], e["outc"])


def approx_report_count(spark: SparkSession, folder: str) -> DataFrame:
    e = load_extracts(spark, folder, check=False)
    return R.approx_report_count(e)
