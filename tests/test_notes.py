"""Note extraction on hand-worked notes and replies, and against its reference SQL."""

import json

import pytest

from tests.helpers import assert_same_rows, duck
from vigil.functions import notes as N
from vigil.operators import notes as O
from vigil.plans import notes as P


def _parsed(spark, *contents):
    """Usable flags and records of replies with these made-up contents."""
    rows = [(i, 200, json.dumps({"choices": [{"message": {"content": c}}]})) for i, c in enumerate(contents)]
    return O.parse_llm_reply(spark.createDataFrame(rows, "note_id long, status long, body string")).orderBy("note_id").collect()


def test_only_whole_json_objects_are_usable(spark):
    got = _parsed(spark, '{"age": 5}', '```json\n{"age": "7"}\n```', '{"age": 5} Hope this helps!', '{"age": 5}}',
                  "{'age': 5}", '{}', '[{"age": 5}]', '{"age": 5}, {"age": 6}', '{"age": ', {"age": 5}, None)
    assert [r["usable"] for r in got] == [True, True] + [False] * 9
    assert [r["age"] for r in got] == [5, 7] + [None] * 9


def test_word_lists_hold_words_only(spark):
    got = _parsed(spark, '{"severity_indicators": ["icu", "severe"]}', '{"severity_indicators": ["a", null]}',
                  '{"severity_indicators": [null]}', '{"severity_indicators": []}', '{"severity_indicators": "icu"}')
    assert [r["severity_indicators"] for r in got] == [["icu", "severe"], None, None, [], None]


def test_failed_calls_and_broken_bodies_are_not_usable(spark):
    good = '{"choices": [{"message": {"content": "{\\"age\\": 5}"}}]}'
    rows = [(0, 200, good), (1, 500, good), (2, 200, good + " extra"), (3, 200, None), (4, 200, good.replace('"', "'"))]
    got = O.parse_llm_reply(spark.createDataFrame(rows, "note_id long, status long, body string")).collect()
    assert {r["note_id"] for r in got if r["usable"]} == {0}


def test_fallback_and_defaults(spark, sf_dir):
    fb = P.extract_with_fallback(spark, sf_dir)
    full = P.notes_to_fields(spark, sf_dir)
    assert fb.count() == full.count() == fb.select("note_id").distinct().count()
    nulls = full.select([(__import__("pyspark.sql.functions", fromlist=["col"]).col(c).isNull())
                         .cast("int").alias(c) for c in N.FIELDS]).groupBy().sum().first()
    assert all(v == 0 for v in nulls)
    rules_rows = full.filter("source = 'rules'").select("weight_kg", "drug_name").distinct().collect()
    assert [tuple(r) for r in rules_rows] == [(75.0, "Unknown")]


def test_hand_worked_cues(spark):
    # Made-up notes that exercise the substring quirks of the rules.
    rows = [(1, "A 70 yr-old man"), (2, "45-year-old patient"), (3, "68.0 year old"),
            (4, "the patient"), (5, "another dose"), (6, "2.5 mg then 1,000mg"),
            (7, "after 2 weeks"), (8, "one week"), (9, "taking 10mg of x and on 5mcg of y"),
            (10, "chest pain"), (11, "feels fine"), (12, "Developed rash. Later reported fever."),
            (13, "A ٦٨ year old"), (14, "no prior adverse events, difficulty"), (15, "   "),
            (16, None)]
    df = spark.createDataFrame(rows, "note_id long, note string")
    got = {r["note_id"]: r for r in O.extract_with_rules(df).collect()}
    assert 15 not in got and 16 not in got
    assert got[1]["age"] == 70 and got[2]["age"] is None and got[3]["age"] == 0
    assert got[4]["gender"] == "Male" and got[5]["gender"] == "Female"
    assert got[6]["dosage_mg"] == 2.5
    assert got[7]["time_to_onset_days"] == 14.0 and got[8]["time_to_onset_days"] is None
    assert got[9]["num_concomitant_drugs"] == 1
    assert got[10]["symptom_count"] == 2 and got[11]["symptom_count"] == 1
    assert got[12]["adverse_event"] == "fever"
    assert got[13]["age"] == 68
    assert got[14]["has_prior_reaction"] == 1 and got[14]["severity_indicators"] == ["icu"]


def test_llm_extract_with_stub_service(spark):
    # A made-up completion service that answers every prompt with an empty object.
    notes = spark.createDataFrame([(1, "a note"), (2, "  "), (1, "a note")], "note_id long, note string")

    def complete(prompt):
        assert prompt.startswith(O.EXTRACTION_PROMPT)
        return 200, '{"choices": [{"message": {"content": "{}"}}]}'

    out = O.llm_extract(notes, complete, concurrency=2).collect()
    assert [(r["note_id"], r["status"]) for r in out] == [(1, 200)]
    parsed = O.parse_llm_reply(spark.createDataFrame(out)).first()
    assert parsed["usable"] is False


SQL_CASES = ["extract_with_rules", "extract_age", "extract_gender", "extract_dosage", "extract_onset_days",
             "extract_route", "extract_severity_indicators", "count_concomitant_drugs",
             "extract_history_flags", "count_symptoms", "extract_event_phrase", "parse_llm_reply",
             "extract_with_fallback", "notes_to_fields"]


@pytest.mark.parametrize("name", SQL_CASES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, which):
    folder = f"{data_root}/{which}"
    assert_same_rows(getattr(P, name)(spark, folder), duck(folder), getattr(O, name.upper() + "_SQL"))
