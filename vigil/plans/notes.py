"""Note extraction jobs over a folder holding ``clinical_notes`` and ``llm_replies``."""

from __future__ import annotations

import uuid

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import agreement
from vigil.operators import notes as O
from vigil.session import work_dir
from vigil.sources.extracts import read_table


def _notes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "clinical_notes")


def _replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "llm_replies")


def extract_with_rules(spark: SparkSession, folder: str) -> DataFrame:
    return O.extract_with_rules(_notes(spark, folder))


def _rule_field(*names: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return O.extract_with_rules(_notes(spark, folder)).select("note_id", *names)
    return job


extract_age = _rule_field("age")
extract_gender = _rule_field("gender")
extract_dosage = _rule_field("dosage_mg")
extract_onset_days = _rule_field("time_to_onset_days")
extract_route = _rule_field("route")
extract_severity_indicators = _rule_field("severity_indicators")
count_concomitant_drugs = _rule_field("num_concomitant_drugs")
extract_history_flags = _rule_field("has_comorbidity", "has_prior_reaction")
count_symptoms = _rule_field("symptom_count")
extract_event_phrase = _rule_field("adverse_event")


def parse_llm_reply(spark: SparkSession, folder: str) -> DataFrame:
    return O.parse_llm_reply(_replies(spark, folder))


def extract_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    return O.extract_with_fallback(_notes(spark, folder), _replies(spark, folder))


def notes_to_fields(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the complete extracted-fields table and return it read back.

    It goes to ``out_path``, or to a new folder under the shared one.
    """
    out_path = out_path or f"{work_dir(spark, 'vigil-notes')}/{uuid.uuid4().hex}"
    O.notes_to_fields(_notes(spark, folder), _replies(spark, folder)).write.parquet(out_path)
    return spark.read.parquet(out_path)


def ask_service(spark: SparkSession, folder: str, complete: Callable[[str], tuple[int, str | None]],
                concurrency: int | None = None, out_path: str | None = None) -> DataFrame:
    """Ask an extraction service about every note, store the raw replies and return the stored table.

    They go to ``out_path``, or to a new folder under the shared one, so reading
    them again asks nothing again.
    """
    out_path = out_path or f"{work_dir(spark, 'vigil-replies')}/{uuid.uuid4().hex}"
    return O.save_replies(O.llm_extract(_notes(spark, folder), complete, concurrency), out_path)


def compare_rules_with_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Field by field, where the text rules and the usable replies of the service agree."""
    return agreement.compare_records(extract_with_rules(spark, folder), parse_llm_reply(spark, folder).filter("usable"))
