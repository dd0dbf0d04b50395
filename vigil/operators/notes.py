"""Notes to structured fields, as table operators.

The text rules run as a narrow projection right after the scan, so only the
small extracted record (never the note text) is shuffled when notes are
de-duplicated and joined to the extraction service's replies.  Replies are
parsed with Spark's JSON and variant functions, also on the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions import cleaning as C
from vigil.functions import notes as N

NUMERIC_VARIANT = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"
INT_FIELDS = ["age", "num_concomitant_drugs", "symptom_count", "has_comorbidity",
              "has_prior_reaction"]
DOUBLE_FIELDS = ["weight_kg", "dosage_mg", "time_to_onset_days"]
STRING_FIELDS = ["gender", "drug_name", "route", "adverse_event"]


def usable_notes(notes: DataFrame) -> DataFrame:
    """Rows whose note is neither NULL nor only white space."""
    return notes.filter(F.col("note").isNotNull() & (C.strip("note") != ""))


def extract_with_rules(notes: DataFrame) -> DataFrame:
    """The 13 rule fields of every distinct usable note, before defaults.

    Rows repeated under one note_id are identical, so the records are
    de-duplicated after extraction and only records cross the shuffle.
    """
    fields = N.rule_fields("_text")
    lowered = usable_notes(notes).select("note_id", N.lowered("note").alias("_text"))
    records = lowered.select("note_id", *[c.alias(k) for k, c in fields.items()])
    return records.dropDuplicates(["note_id"])


def _whole_object(text: Column) -> Column:
    """Text that is one JSON object and nothing else, parsed; NULL for any other text.

    The parser stops after the first value, so the text is put into a list
    before an end mark, which is out of place if anything follows the object.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(', "end"]')))
    first = F.try_variant_get(listed, "$[0]", "variant")
    whole = (F.try_variant_get(listed, "$[1]", "string") == "end") & F.schema_of_variant(first).startswith("OBJECT<")
    return F.when(whole, first)


def reply_content(status: Column, body: Column) -> Column:
    """The message content of a successful reply, fences and padding removed."""
    reply = _whole_object(body)
    content = F.try_variant_get(reply, "$.choices[0].message.content", "variant")
    raw = F.when((status == 200) & (F.schema_of_variant(content) == "STRING"),
                 F.try_variant_get(reply, "$.choices[0].message.content", "string"))
    s = C.strip(raw)
    s = C.strip(F.regexp_replace(s, r"```(?:json)?", ""))
    s = F.regexp_replace(s, r"`+$", "")
    return C.strip(s)


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def _number(v: Column, name: str) -> Column:
    t = _field_type(v, name)
    as_num = F.try_variant_get(v, f"$.{name}", "double")
    as_text = C.to_number(F.try_variant_get(v, f"$.{name}", "string"))
    return F.when(t.rlike(NUMERIC_VARIANT), as_num).when(t == "STRING", as_text)


def parse_content(content: Column) -> dict[str, Column]:
    """Parsed variant and usable flag of a reply's content text (one parse per row)."""
    v = _whole_object(content)
    usable = F.coalesce(v.isNotNull() & (F.size(F.json_object_keys(content)) > 0), F.lit(False))
    return {"_v": v, "usable": usable}


def parsed_fields(v: Column, usable: Column) -> dict[str, Column]:
    """Typed fields of a parsed reply; NULL when the reply is not usable."""
    fields: dict[str, Column] = {}
    for name in N.FIELDS:
        if name in INT_FIELDS:
            c = _number(v, name).try_cast("int")
        elif name in DOUBLE_FIELDS:
            c = _number(v, name)
        elif name in STRING_FIELDS:
            c = F.when(_field_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))
        else:
            t = _field_type(v, name)
            words = F.try_variant_get(v, f"$.{name}", "array<string>")
            c = F.when(t.isin("ARRAY<STRING>", "ARRAY<VOID>") & F.forall(words, lambda w: w.isNotNull()), words)
        fields[name] = F.when(usable, c).cast(N.FIELD_TYPES[name])
    return fields


def parse_llm_reply(replies: DataFrame) -> DataFrame:
    """One typed 13-field record per reply, with a usable flag.

    The content is extracted and parsed once in its own projection; the
    fields are then read from the parsed value.
    """
    content = replies.select("note_id", reply_content(F.col("status"), F.col("body")).alias("_c"))
    parsed = content.select("note_id", *[c.alias(k) for k, c in parse_content(F.col("_c")).items()])
    fields = parsed_fields(F.col("_v"), F.col("usable"))
    return parsed.select("note_id", "usable", *[c.alias(k) for k, c in fields.items()])


def extract_with_fallback(notes: DataFrame, replies: DataFrame) -> DataFrame:
    """Per note, the usable reply record if there is one, else the rule record.

    Whole records are chosen, never single fields.  Replies for notes that are
    absent or blank do not appear (the join is driven by the notes).
    """
    rules = extract_with_rules(notes)
    parsed = parse_llm_reply(replies).filter("usable")
    llm = parsed.select("note_id", F.struct(*N.FIELDS).alias("_llm"))
    j = rules.join(llm, "note_id", "left")
    use_llm = F.col("_llm").isNotNull()
    return j.select(
        "note_id",
        F.when(use_llm, F.lit("llm")).otherwise(F.lit("rules")).alias("source"),
        *[F.when(use_llm, F.col("_llm").getField(k)).otherwise(F.col(k)).alias(k) for k in N.FIELDS],
    )


def notes_to_fields(notes: DataFrame, replies: DataFrame) -> DataFrame:
    """Complete 13-field records: the chosen record with every NULL defaulted."""
    chosen = extract_with_fallback(notes, replies)
    filled = N.with_defaults({k: F.col(k) for k in N.FIELDS})
    return chosen.select("note_id", "source", *[c.alias(k) for k, c in filled.items()])


# ---------------------------------------------------------------------------
# Calling an extraction service.
# ---------------------------------------------------------------------------

# The instruction sent with every note.
EXTRACTION_PROMPT = (
    "Extract these fields from the adverse-event note below and answer with one JSON object "
    "only, no prose and no code fences. Use null for anything the note does not state. "
    "Fields: age (integer years), gender (Male, Female or Unknown), weight_kg (number), "
    "drug_name (string), dosage_mg (number), route (Oral, Intravenous, Subcutaneous, Topical "
    "or Unknown), adverse_event (short phrase), time_to_onset_days (number), "
    "num_concomitant_drugs (integer), symptom_count (integer), has_comorbidity (0 or 1), "
    "has_prior_reaction (0 or 1), severity_indicators (list of words).\n\nNote:\n"
)

REPLY_SCHEMA = T.StructType([
    T.StructField("note_id", T.LongType()),
    T.StructField("status", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("latency_ms", T.LongType()),
])


def build_prompts(notes: DataFrame, prompt: str = EXTRACTION_PROMPT) -> DataFrame:
    """One prompt per distinct usable note, built on the JVM."""
    return (usable_notes(notes).dropDuplicates(["note_id"])
            .select("note_id", F.concat(F.lit(prompt), F.col("note")).alias("prompt")))


def llm_extract(notes: DataFrame, complete: Callable[[str], tuple[int, str | None]],
                concurrency: int | None = None) -> DataFrame:
    """Send every note's prompt to ``complete`` and keep the raw replies.

    ``complete(prompt) -> (status, body)`` is supplied by the caller; any
    exception becomes status 599 with a NULL body, so one failed call never
    fails the task.  ``concurrency`` bounds the number of partitions, and so
    the number of calls in flight.  Spark may re-run a task, so callers
    should write the replies once (for example with ``save_replies``) and
    reuse the stored table rather than recompute it.
    """
    prompts = build_prompts(notes)
    if concurrency:
        prompts = prompts.repartition(concurrency, "note_id")

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import time
        for b in batches:
            out = []
            for nid, p in zip(b["note_id"], b["prompt"]):
                t0 = time.monotonic()
                try:
                    status, body = complete(p)
                except Exception:
                    status, body = 599, None
                out.append((int(nid), int(status), body, int((time.monotonic() - t0) * 1000)))
            yield pd.DataFrame(out, columns=["note_id", "status", "body", "latency_ms"])

    return prompts.mapInPandas(call, REPLY_SCHEMA)


def save_replies(replies: DataFrame, path: str) -> DataFrame:
    """Write replies once and return the stored table."""
    replies.write.parquet(path)
    return replies.sparkSession.read.parquet(path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the note queries.  RE2 classes are ASCII, so the
# Unicode digit and white-space sets are spelled out.
# ---------------------------------------------------------------------------

_WS = r"[\s\x{0B}\x{85}\p{Z}]"
_DIGIT = r"[0-9\p{Nd}]"
_DIGITS_FROM = N.UNICODE_DIGITS.replace("'", "''")


def _sql_list(words: list[str]) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


def _sql_any(words: list[str]) -> str:
    return "(" + " OR ".join(f"contains(t, '{w}')" for w in words) + ")"


def _sql_num(pattern: str, group: int = 1) -> str:
    return (f"translate(nullif(regexp_extract(t, '{pattern}', {group}), ''), "
            f"'{_DIGITS_FROM}', '{N.ASCII_DIGIT_VALUES}')")


def _onset_sql() -> str:
    pattern = "(" + _DIGIT + r"+(?:\." + _DIGIT + "+)?)" + _WS + "*(day|hour|week)"
    x = f"TRY_CAST({_sql_num(pattern)} AS DOUBLE)"
    unit = f"regexp_extract(t, '{pattern}', 2)"
    return f"(CASE {unit} WHEN 'day' THEN {x} WHEN 'hour' THEN {x} / 24 WHEN 'week' THEN {x} * 7 END)"


_NOTES_SQL = rf"""
WITH n AS (
  SELECT DISTINCT note_id, lower(note) AS t FROM clinical_notes
  WHERE note IS NOT NULL AND regexp_replace(note, '^{_WS}+|{_WS}+$', '', 'g') <> ''),
f AS (
  SELECT note_id,
    TRY_CAST({_sql_num("(" + _DIGIT + "{1,3})" + _WS + "*(?:year|yr)(?:" + _WS + "|-)*old")} AS INTEGER) AS age,
    CASE WHEN {_sql_any(N.FEMALE_CUES)} THEN 'Female'
         WHEN {_sql_any(N.MALE_CUES)} THEN 'Male' ELSE 'Unknown' END AS gender,
    CAST(NULL AS DOUBLE) AS weight_kg, CAST(NULL AS VARCHAR) AS drug_name,
    TRY_CAST({_sql_num("(" + _DIGIT + "+(?:\\." + _DIGIT + "+)?)" + _WS + "*mg")} AS DOUBLE) AS dosage_mg,
    CASE WHEN {_sql_any(N.ROUTE_CUES[0][1])} THEN 'Oral' WHEN {_sql_any(N.ROUTE_CUES[1][1])} THEN 'Intravenous'
         WHEN {_sql_any(N.ROUTE_CUES[2][1])} THEN 'Subcutaneous' WHEN {_sql_any(N.ROUTE_CUES[3][1])} THEN 'Topical'
         ELSE 'Unknown' END AS route,
    coalesce(left(regexp_replace(coalesce({", ".join(
        f"nullif(regexp_extract(t, '{trig}{_WS}+([^.]+)', 1), '')" for trig in N.EVENT_TRIGGERS)}),
        '^{_WS}+|{_WS}+$', '', 'g'), {N.EVENT_MAX_CHARS}), 'Unknown') AS adverse_event,
    {_onset_sql()} AS time_to_onset_days,
    CAST(greatest(len(regexp_extract_all(t, '\b(?:taking|on|prescribed|administered)\b[^\n]*?\b\w+(?:mg|mcg)\b'))
                  - 1, 0) AS INTEGER) AS num_concomitant_drugs,
    CAST(greatest(len(list_filter({_sql_list(N.SYMPTOM_WORDS)}, lambda w: contains(t, w))), 1) AS INTEGER)
      AS symptom_count,
    CAST({_sql_any(N.COMORBIDITY_CUES)} AS INTEGER) AS has_comorbidity,
    CAST({_sql_any(N.PRIOR_REACTION_CUES)} AS INTEGER) AS has_prior_reaction,
    list_filter({_sql_list(N.SEVERITY_WORDS)}, lambda w: contains(t, w)) AS severity_indicators
  FROM n)"""

EXTRACT_WITH_RULES_SQL = _NOTES_SQL + "\nSELECT * FROM f"
EXTRACT_AGE_SQL = _NOTES_SQL + "\nSELECT note_id, age FROM f"
EXTRACT_GENDER_SQL = _NOTES_SQL + "\nSELECT note_id, gender FROM f"
EXTRACT_DOSAGE_SQL = _NOTES_SQL + "\nSELECT note_id, dosage_mg FROM f"
EXTRACT_ONSET_DAYS_SQL = _NOTES_SQL + "\nSELECT note_id, time_to_onset_days FROM f"
EXTRACT_ROUTE_SQL = _NOTES_SQL + "\nSELECT note_id, route FROM f"
EXTRACT_SEVERITY_INDICATORS_SQL = _NOTES_SQL + "\nSELECT note_id, severity_indicators FROM f"
COUNT_CONCOMITANT_DRUGS_SQL = _NOTES_SQL + "\nSELECT note_id, num_concomitant_drugs FROM f"
EXTRACT_HISTORY_FLAGS_SQL = _NOTES_SQL + "\nSELECT note_id, has_comorbidity, has_prior_reaction FROM f"
COUNT_SYMPTOMS_SQL = _NOTES_SQL + "\nSELECT note_id, symptom_count FROM f"
EXTRACT_EVENT_PHRASE_SQL = _NOTES_SQL + "\nSELECT note_id, adverse_event FROM f"

_JSON_NUM_TYPES = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"


def _reply_field_sql(name: str) -> str:
    path = f"'$.{name}'"
    t = f"json_type(j, {path})"
    if name in INT_FIELDS or name in DOUBLE_FIELDS:
        text = f"json_extract_string(j, {path})"
        s = f"regexp_replace({text}, '^{_WS}+|{_WS}+$', '', 'g')"
        as_text = (f"CASE WHEN regexp_full_match({s}, '{C.NUMBER_PATTERN[1:-1]}') "
                   f"AND isfinite(TRY_CAST({s} AS DOUBLE)) THEN TRY_CAST({s} AS DOUBLE) END")
        x = (f"(CASE WHEN {t} IN {_JSON_NUM_TYPES} THEN TRY_CAST(json_extract(j, {path}) AS DOUBLE) "
             f"WHEN {t} = 'VARCHAR' THEN {as_text} END)")
        return f"TRY_CAST(trunc({x}) AS INTEGER)" if name in INT_FIELDS else x
    if name in STRING_FIELDS:
        return f"(CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(j, {path}) END)"
    types = f"json_type(j, '$.{name}[*]')"
    return (f"(CASE WHEN {t} = 'ARRAY' AND len(list_filter({types}, lambda x: x NOT IN ('VARCHAR', 'NULL'))) = 0 "
            f"THEN json_extract_string(j, '$.{name}[*]') END)")


_REPLIES_SQL = rf"""
WITH r0 AS (
  SELECT note_id, CASE WHEN status = 200 AND json_valid(body)
                       THEN json_extract_string(body, '$.choices[0].message.content') END AS raw
  FROM llm_replies),
r1 AS (SELECT note_id, regexp_replace(regexp_replace(raw, '^{_WS}+|{_WS}+$', '', 'g'), '```(?:json)?', '', 'g') AS s
       FROM r0),
r2 AS (SELECT note_id, regexp_replace(regexp_replace(regexp_replace(s, '^{_WS}+|{_WS}+$', '', 'g'), '`+$', ''),
                                     '^{_WS}+|{_WS}+$', '', 'g') AS s FROM r1),
r3 AS (SELECT note_id, CASE WHEN json_valid(s) THEN CAST(s AS JSON) END AS j FROM r2),
r4 AS (SELECT note_id, j, coalesce(json_type(j) = 'OBJECT' AND len(json_keys(j)) > 0, false) AS usable FROM r3),
p AS (
  SELECT note_id, usable,
    {", ".join(f"CASE WHEN usable THEN {_reply_field_sql(k)} END AS {k}" for k in N.FIELDS)}
  FROM r4)"""

PARSE_LLM_REPLY_SQL = _REPLIES_SQL + "\nSELECT * FROM p"

EXTRACT_WITH_FALLBACK_SQL = (_NOTES_SQL + ",\n" + _REPLIES_SQL.strip()[len("WITH "):] + f"""
SELECT f.note_id, CASE WHEN p.note_id IS NOT NULL THEN 'llm' ELSE 'rules' END AS source,
  {", ".join(f"CASE WHEN p.note_id IS NOT NULL THEN p.{k} ELSE f.{k} END AS {k}" for k in N.FIELDS)}
FROM f LEFT JOIN (SELECT * FROM p WHERE usable) p ON f.note_id = p.note_id""")


def _default_sql(k: str) -> str:
    d = N.FIELD_DEFAULTS[k]
    if isinstance(d, list):
        return "CAST([] AS VARCHAR[])"
    if isinstance(d, str):
        return f"'{d}'"
    return repr(d)


NOTES_TO_FIELDS_SQL = f"""
WITH x AS ({EXTRACT_WITH_FALLBACK_SQL})
SELECT note_id, source, {", ".join(f"coalesce({k}, {_default_sql(k)}) AS {k}" for k in N.FIELDS)} FROM x
"""
