"""Incremental (quarter by quarter) build of the reports table over a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.plans.reports import load_extracts
from vigil.session import folder_key, work_dir
from vigil.streaming import ingest


def _root(spark: SparkSession, kind: str, folder: str) -> str:
    return f"{work_dir(spark, kind)}/{folder_key(spark, folder)}"


def ingest_quarter_upsert(spark: SparkSession, folder: str, quarters: list[str] | None = None) -> DataFrame:
    """Merge the quarters of ``folder`` one by one into a persisted reports table."""
    return ingest.ingest_quarters(spark, load_extracts(spark, folder), _root(spark, "vigil-ingest", folder),
                                  quarters)
