"""Faults of raw extract lines that building reports would drop, blank or default silently.

Each extract is read once and each line gets the list of its faults, so a line
with several faults costs no more than one with a single fault.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions import cleaning as C
from vigil.operators import reports as R
from vigil.operators.joins import by_shuffle

OUTCOME_CODES = ["DE", "LT", "HO", "DS", "CA", "OT", "RI"]
WEIGHT_UNITS = ["KG", "LBS"]


def _present(column: str) -> Column:
    return C.null_if_missing(column).isNotNull()


def _no_number(column: str) -> Column:
    return _present(column) & C.to_number(column).isNull()


def _unknown_unit(column: str, units: list[str]) -> Column:
    return _present(column) & ~C.unit_code(column).isin(units)


def _marked(lines: DataFrame, ids: DataFrame, mark: str) -> DataFrame:
    """Add whether another table has a line's report id."""
    known = by_shuffle(ids.select("primaryid").distinct().withColumn(mark, F.lit(True)))
    return lines.join(known, "primaryid", "left").withColumn(mark, F.coalesce(mark, F.lit(False)))


def _faulty(extract: str, lines: DataFrame, faults: dict[str, Column]) -> DataFrame:
    own = [c for c in lines.columns if c not in ("copies", "known", "first_line")]
    found = F.filter(F.array(*[F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in faults.items()]),
                     lambda f: f.isNotNull())
    return lines.withColumn("faults", found).filter(F.size("faults") > 0).select(
        F.lit(extract).alias("extract"), "src_file", "line_no", "primaryid", "faults",
        (F.col("copies") - 1).alias("repeats"), F.to_json(F.struct(*own)).alias("line"))


def faulty_lines(demo: DataFrame, drug: DataFrame, reac: DataFrame, outc: DataFrame) -> DataFrame:
    """Every line with a fault: ``extract, src_file, line_no, primaryid, faults, repeats, line``.

    Lines at the same place of a file are copies; they give one row, and
    ``repeats`` counts those beyond the first.  ``line`` is the line itself as
    JSON, for review.
    """
    def once(lines: DataFrame) -> DataFrame:
        rest = [c for c in lines.columns if c not in R.ORDER_COLS]
        return lines.groupBy(*R.ORDER_COLS).agg(F.min(F.struct(*rest)).alias("line"), F.count("*").alias("copies")).select(
            *R.ORDER_COLS, "line.*", "copies")

    place = F.struct(*R.ORDER_COLS)
    repeated = {"repeated_line": F.col("copies") > 1}
    orphan = {**repeated, "no_report": ~F.col("known")}
    first = by_shuffle(demo.groupBy("primaryid").agg(F.min(place).alias("first_line")))
    parts = [
        _faulty("demo", _marked(once(demo), outc, "known").join(first, "primaryid"), {
            **repeated, "repeated_report": place > F.col("first_line"), "no_outcome": ~F.col("known"),
            "bad_age": _no_number("age"), "bad_weight": _no_number("wt"),
            "unknown_age_unit": _unknown_unit("age_cod", list(C.AGE_UNIT_FACTORS)),
            "unknown_weight_unit": _unknown_unit("wt_cod", WEIGHT_UNITS)}),
        _faulty("drug", _marked(once(drug), demo, "known"), {**orphan, "bad_dose": _no_number("dose_amt")}),
        _faulty("reac", _marked(once(reac), demo, "known"), orphan),
        _faulty("outc", _marked(once(outc), demo, "known"), {
            **orphan, "unknown_outcome": _present("outc_cod") & ~F.col("outc_cod").isin(OUTCOME_CODES)}),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def count_faults(faulty: DataFrame) -> DataFrame:
    """Faulty lines per extract, file and fault; repeated lines count each copy beyond the first."""
    return (faulty.select("extract", "src_file", "repeats", F.explode("faults").alias("fault"))
            .groupBy("extract", "src_file", "fault")
            .agg(F.sum(F.when(F.col("fault") == "repeated_line", F.col("repeats")).otherwise(1)).alias("line_count")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw extracts.
# ---------------------------------------------------------------------------

def _has(column: str) -> str:
    return f"{R._nul(column)} IS NOT NULL"


def _bad(column: str) -> str:
    return f"{_has(column)} AND {R._num(column)} IS NULL"


def _unit(column: str, units: list[str]) -> str:
    return f"{_has(column)} AND upper({R._strip(column)}) NOT IN ({', '.join(repr(u) for u in units)})"


_TESTS = {
    "demo": {"repeated_report": "EXISTS (FROM demo_raw o WHERE o.primaryid = l.primaryid AND (o.src_file, o.line_no) < (l.src_file, l.line_no))",
             "no_outcome": "primaryid NOT IN (SELECT primaryid FROM outc_raw)",
             "bad_age": _bad("age"), "bad_weight": _bad("wt"),
             "unknown_age_unit": _unit("age_cod", list(C.AGE_UNIT_FACTORS)), "unknown_weight_unit": _unit("wt_cod", WEIGHT_UNITS)},
    "drug": {"bad_dose": _bad("dose_amt")},
    "reac": {},
    "outc": {"unknown_outcome": f"{_has('outc_cod')} AND outc_cod NOT IN ({', '.join(repr(u) for u in OUTCOME_CODES)})"},
}


def _audit_sql() -> str:
    parts = []
    for extract, tests in _TESTS.items():
        tests = tests if extract == "demo" else {**tests, "no_report": "primaryid NOT IN (SELECT primaryid FROM demo_raw)"}
        parts.append(f"SELECT '{extract}' AS extract, src_file, 'repeated_line' AS fault, count(*) - count(DISTINCT line_no) "
                     f"AS line_count FROM {extract}_raw GROUP BY src_file HAVING count(*) > count(DISTINCT line_no)")
        parts += [f"SELECT '{extract}', src_file, '{fault}', count(DISTINCT line_no) FROM {extract}_raw l WHERE {test} GROUP BY src_file"
                  for fault, test in tests.items()]
    return "\nUNION ALL\n".join(parts)


AUDIT_EXTRACTS_SQL = _audit_sql()
