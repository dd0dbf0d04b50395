"""Rule-based field extraction from free-text clinical notes, as Column functions.

Every rule runs on the lower-cased note.  Cue tests are plain substring tests
(no word boundaries, no negation), and patterns take the leftmost match.
Patterns use Unicode character classes, so digits of any script count; such
digits are mapped to ASCII before numbers are read.

All of it is built from Spark SQL expressions (``regexp_extract``,
``regexp_count``, ``contains``, higher-order ``filter``), so extraction runs
inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age phrase: 'N year old' or 'N yr-old'.
AGE_PATTERN = r"(\d{1,3})\s*(?:year|yr)[\s-]*old"
# First number followed by 'mg'.
DOSE_PATTERN = r"(\d+(?:\.\d+)?)\s*mg"
# First number followed by a day, hour or week unit.
ONSET_PATTERN = r"(\d+(?:\.\d+)?)\s*(day|hour|week)"
# A drug mention: a verb, then on the same line the shortest run up to a word ending in mg/mcg.
CONCOMITANT_PATTERN = r"\b(?:taking|on|prescribed|administered)\b[^\n]*?\b\w+(?:mg|mcg)\b"
# Event phrase after a trigger: the text up to the next full stop.
EVENT_PATTERN = r"{trigger}\s+([^.]+)"

# Gender cues, female tested first.
FEMALE_CUES = ["female", " woman ", "she ", "her "]
MALE_CUES = ["male", " man ", "he ", "his "]
# Route cues in priority order.
ROUTE_CUES = [
    ("Oral", ["oral", "tablet"]),
    ("Intravenous", ["intravenous", " iv "]),
    ("Subcutaneous", ["subcutaneous"]),
    ("Topical", ["topical"]),
]
# Severity words, listed for reviewers in this order.
SEVERITY_WORDS = ["severe", "serious", "critical", "life-threatening", "hospitalized",
                  "emergency", "fatal", "death", "icu"]
# History cues.
COMORBIDITY_CUES = ["pre-existing", "history of", "diabetes", "hypertension", "cardiac", "renal",
                    "hepatic", "comorbidity", "condition"]
PRIOR_REACTION_CUES = ["prior reaction", "previous reaction", "allergy", "prior adverse"]
# Symptom words, each counted once.
SYMPTOM_WORDS = ["pain", "nausea", "vomiting", "headache", "rash", "fever", "dizziness", "fatigue",
                 "chest", "breathing", "hypotension", "hypertension", "dyspnea", "edema",
                 "urticaria"]
# Event triggers, tried in this order.
EVENT_TRIGGERS = ["reported", "experienced", "developed", "presented with"]
EVENT_MAX_CHARS = 60

# Fields of an extracted record and the value each takes when absent.
FIELD_DEFAULTS = {
    "age": 55,
    "gender": "Unknown",
    "weight_kg": 75.0,
    "drug_name": "Unknown",
    "dosage_mg": 50.0,
    "route": "Unknown",
    "adverse_event": "Unknown",
    "time_to_onset_days": 3.0,
    "num_concomitant_drugs": 0,
    "symptom_count": 1,
    "has_comorbidity": 0,
    "has_prior_reaction": 0,
    "severity_indicators": [],
}
FIELD_TYPES = {
    "age": "int", "gender": "string", "weight_kg": "double", "drug_name": "string",
    "dosage_mg": "double", "route": "string", "adverse_event": "string",
    "time_to_onset_days": "double", "num_concomitant_drugs": "int", "symptom_count": "int",
    "has_comorbidity": "int", "has_prior_reaction": "int", "severity_indicators": "array<string>",
}
FIELDS = list(FIELD_TYPES)


def _decimal_digits() -> tuple[str, str]:
    """Every non-ASCII decimal digit (Unicode category Nd) and its ASCII value."""
    chars = [chr(c) for c in range(0x80, 0x20000) if unicodedata.category(chr(c)) == "Nd"]
    return "".join(chars), "".join(str(unicodedata.digit(ch)) for ch in chars)


UNICODE_DIGITS, ASCII_DIGIT_VALUES = _decimal_digits()


def _u(pattern: str) -> str:
    """Make a pattern use Unicode classes for \\d, \\s, \\w and \\b."""
    return "(?U)" + pattern


def ascii_digits(c: Column) -> Column:
    return F.translate(c, UNICODE_DIGITS, ASCII_DIGIT_VALUES)


def lowered(note: Column | str) -> Column:
    c = F.col(note) if isinstance(note, str) else note
    return F.lower(c)


def _group(text: Column, pattern: str, idx: int) -> Column:
    """Group ``idx`` of the leftmost match, NULL when there is none.

    Every group used here matches at least one character, so an empty
    extract means no match and one regex pass is enough.
    """
    return F.nullif(F.regexp_extract(text, _u(pattern), idx), F.lit(""))


def extract_age(text: Column) -> Column:
    return ascii_digits(_group(text, AGE_PATTERN, 1)).try_cast("int")


def extract_gender(text: Column) -> Column:
    def any_of(cues):
        return F.lit(False) if not cues else _or([text.contains(c) for c in cues])
    return (F.when(any_of(FEMALE_CUES), F.lit("Female"))
            .when(any_of(MALE_CUES), F.lit("Male")).otherwise(F.lit("Unknown")))


def _or(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def extract_dosage(text: Column) -> Column:
    return ascii_digits(_group(text, DOSE_PATTERN, 1)).try_cast("double")


def extract_onset_days(text: Column) -> Column:
    num = ascii_digits(_group(text, ONSET_PATTERN, 1)).try_cast("double")
    unit = _group(text, ONSET_PATTERN, 2)
    return (F.when(unit == "day", num).when(unit == "hour", num / 24.0)
            .when(unit == "week", num * 7.0))


def extract_route(text: Column) -> Column:
    out = F.lit("Unknown")
    for label, cues in reversed(ROUTE_CUES):
        out = F.when(_or([text.contains(c) for c in cues]), F.lit(label)).otherwise(out)
    return out


def _present(text: Column, words: list[str]) -> Column:
    return F.filter(F.array(*[F.lit(w) for w in words]), lambda w: F.contains(text, w))


def extract_severity_indicators(text: Column) -> Column:
    return _present(text, SEVERITY_WORDS)


def count_concomitant_drugs(text: Column) -> Column:
    return F.greatest(F.regexp_count(text, F.lit(_u(CONCOMITANT_PATTERN))) - 1, F.lit(0)).cast("int")


def has_comorbidity(text: Column) -> Column:
    return _or([text.contains(c) for c in COMORBIDITY_CUES]).cast("int")


def has_prior_reaction(text: Column) -> Column:
    return _or([text.contains(c) for c in PRIOR_REACTION_CUES]).cast("int")


def count_symptoms(text: Column) -> Column:
    return F.greatest(F.size(_present(text, SYMPTOM_WORDS)), F.lit(1)).cast("int")


def extract_event_phrase(text: Column) -> Column:
    """Phrase after the first trigger (in list order) that matches, trimmed, 60 chars."""
    found = F.coalesce(*[_group(text, EVENT_PATTERN.format(trigger=t), 1) for t in EVENT_TRIGGERS])
    stripped = F.regexp_replace(found, r"(?U)^\s+|\s+$", "")
    return F.coalesce(F.substring(stripped, 1, EVENT_MAX_CHARS), F.lit("Unknown"))


def rule_fields(note: Column | str) -> dict[str, Column]:
    """The 13 rule-based fields of a note column, before defaults.

    ``note`` should already be lower-cased when the fields are built over a
    projected column (see ``extract_with_rules``), so the text is folded once.
    """
    t = F.col(note) if isinstance(note, str) else note
    return {
        "age": extract_age(t),
        "gender": extract_gender(t),
        "weight_kg": F.lit(None).cast("double"),
        "drug_name": F.lit(None).cast("string"),
        "dosage_mg": extract_dosage(t),
        "route": extract_route(t),
        "adverse_event": extract_event_phrase(t),
        "time_to_onset_days": extract_onset_days(t),
        "num_concomitant_drugs": count_concomitant_drugs(t),
        "symptom_count": count_symptoms(t),
        "has_comorbidity": has_comorbidity(t),
        "has_prior_reaction": has_prior_reaction(t),
        "severity_indicators": extract_severity_indicators(t),
    }


def with_defaults(fields: dict[str, Column]) -> dict[str, Column]:
    """Every NULL field takes its default value."""
    out = {}
    for name, c in fields.items():
        d = FIELD_DEFAULTS[name]
        if isinstance(d, list):
            default = F.array().cast(FIELD_TYPES[name])
        else:
            default = F.lit(d).cast(FIELD_TYPES[name])
        out[name] = F.coalesce(c, default)
    return out
