"""Column functions that clean raw extract fields.

All of them are plain Spark SQL expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field spellings of a missing value in the quarterly extracts.  They are
# compared untrimmed and case-sensitively (the usual CSV reader defaults).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# A plain or exponent-notation decimal number with ASCII digits.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Age unit factors to years.
AGE_UNIT_FACTORS = {
    "YR": 1.0,
    "DEC": 10.0,
    "MON": 1 / 12,
    "WK": 1 / 52,
    "DY": 1 / 365,
    "HR": 1 / 8760,
}

POUNDS_TO_KG = 0.453592

# Outcome codes and the severity they stand for; every other code is Mild.
SEVERE_OUTCOMES = ["DE", "LT", "HO"]
MODERATE_OUTCOMES = ["DS", "CA"]
SEVERITY_LABELS = ["Mild", "Moderate", "Severe"]

# Whole-value route names after lower-casing and trimming.
ROUTE_NAMES = {
    "oral": "Oral",
    "intravenous": "Intravenous",
    "subcutaneous": "Subcutaneous",
    "topical": "Topical",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str) -> Column:
    """NULL when the whole value is a missing-value token, else the value as is."""
    c = _col(c)
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (tabs and line breaks too)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def to_number(c: Column | str) -> Column:
    """Lenient text to double: finite plain or exponent decimals only, else NULL.

    ``try_cast`` alone would accept '1d', 'NaN' or 'Infinity', so the text must
    first match an ASCII number pattern.  Overflow to infinity gives NULL.
    """
    s = strip(c)
    v = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.when(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def unit_code(c: Column | str) -> Column:
    """Unit text trimmed and upper-cased."""
    return F.upper(strip(c))


def age_to_years(age: Column | str, age_cod: Column | str) -> Column:
    """Age in years: the number times the factor of its unit (1 when unknown)."""
    factors = F.create_map(*[x for k, v in AGE_UNIT_FACTORS.items() for x in (F.lit(k), F.lit(v))])
    factor = F.coalesce(F.try_element_at(factors, unit_code(age_cod)), F.lit(1.0))
    return to_number(age) * factor


def weight_to_kg(wt: Column | str, wt_cod: Column | str) -> Column:
    """Weight in kilograms: pounds are converted, every other unit kept."""
    w = to_number(wt)
    return F.when(unit_code(wt_cod) == "LBS", w * F.lit(POUNDS_TO_KG)).otherwise(w)


def severity_rank(outc_cod: Column | str) -> Column:
    """Rank of an outcome code: 2 Severe, 1 Moderate, 0 for anything else."""
    c = _col(outc_cod)
    return (F.when(c.isin(SEVERE_OUTCOMES), F.lit(2))
            .when(c.isin(MODERATE_OUTCOMES), F.lit(1))
            .otherwise(F.lit(0)))


def severity_label(rank: Column | str) -> Column:
    """Label of a severity rank."""
    r = _col(rank)
    return (F.when(r == 2, F.lit("Severe"))
            .when(r == 1, F.lit("Moderate"))
            .when(r == 0, F.lit("Mild")))


def standardize_gender(sex: Column | str) -> Column:
    """Exactly 'M' is Male, exactly 'F' is Female, everything else Unknown."""
    s = _col(sex)
    return (F.when(s == "M", F.lit("Male"))
            .when(s == "F", F.lit("Female"))
            .otherwise(F.lit("Unknown")))


def standardize_route(route: Column | str) -> Column:
    """Whole-value route name after lower-casing and trimming, else Unknown."""
    names = F.create_map(*[x for k, v in ROUTE_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(names, F.lower(strip(route))), F.lit("Unknown"))


def python_float_text(c: Column | str) -> Column:
    """Text of a double as the shortest round-trip decimal, Python style.

    '68.0', '0.00034246575342465754', '5.7e-05', '1e+16'.  Spark prints
    doubles Java style ('5.7E-5', '1.2345678E7'), so the digits and exponent
    are taken from that text and laid out again.
    """
    v = _col(c)
    s = v.cast("string")
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).cast("int")
    neg = F.when(mant.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    raw = F.regexp_replace(mant, r"[-.]", "")
    digits = F.regexp_replace(raw, r"0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    n = F.length(digits)
    sci = F.concat(
        neg,
        F.substring(digits, 1, 1),
        F.when(n > 1, F.concat(F.lit("."), F.substring(digits, 2, 1000))).otherwise(F.lit("")),
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"),
    )
    small = F.concat(neg, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    big = F.concat(
        neg,
        F.when(n <= exp + 1,
               F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0")))
         .otherwise(F.concat(F.substring(digits, 1, exp + 1), F.lit("."),
                             F.substring(digits, exp + 2, 1000))),
    )
    from_java_sci = (F.when((exp < -4) | (exp >= 16), sci)
                     .when(exp < 0, small)
                     .otherwise(big))
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(v), F.lit("nan"))
            .when(v == F.lit(float("inf")), F.lit("inf"))
            .when(v == F.lit(float("-inf")), F.lit("-inf"))
            .when(s.contains("E"), from_java_sci)
            .otherwise(s))


def compose_note(age: Column | str, gender: Column | str, event: Column | str) -> Column:
    """'<age> year old <gender> patient reported <event>', lower-cased."""
    age_text = F.coalesce(python_float_text(age), F.lit("unknown"))
    ev = F.coalesce(_col(event), F.lit("adverse event"))
    return F.lower(F.concat(age_text, F.lit(" year old "), _col(gender),
                            F.lit(" patient reported "), ev))


def as_fraction(x: float, max_denominator: int = 1_000_000) -> tuple[int, int]:
    """A float such as 0.2 as an exact small fraction (1, 5)."""
    f = Fraction(x).limit_denominator(max_denominator)
    return f.numerator, f.denominator
