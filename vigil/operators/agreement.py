"""Where two ways to read the same notes agree, field by field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions import cleaning as C
from vigil.operators import notes as N

COUNTS = ["neither", "only_reply", "only_rules", "same", "different"]
FIELDS = [*N.INT_FIELDS, *N.DOUBLE_FIELDS, *N.STRING_FIELDS, "severity_indicators"]
CLOSE = 1e-9


def _text(c: Column) -> Column:
    """A text for comparison; NULL if it is blank or says that the value is unknown."""
    value = F.lower(C.strip(c))
    return F.when(~value.isin("", "unknown"), value)


def _value(field: str, c: Column) -> Column:
    if field == "severity_indicators":
        found = F.sort_array(F.array_distinct(F.filter(F.transform(c, _text), lambda v: v.isNotNull())))
        return F.when(F.size(found) > 0, found)
    return _text(c) if field in N.STRING_FIELDS else c.cast("double")


def compare_records(rules: DataFrame, replies: DataFrame) -> DataFrame:
    """How often each field has a value in neither record, in one only, or in both, equal or not.

    Takes two tables with one row per ``note_id``; notes of both are compared.  A field
    that a table lacks has no value.  All counts come from one pass.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("note_id", *[(_value(f, F.col(f)) if f in rows.columns else F.lit(None)).alias(f"{name}_{f}")
                                        for f in FIELDS])

    both = side(rules, "rules").join(side(replies, "reply"), "note_id")
    sums = []
    for f in FIELDS:
        a, b = F.col(f"rules_{f}"), F.col(f"reply_{f}")
        number = f in N.INT_FIELDS + N.DOUBLE_FIELDS
        equal = (F.abs(a - b) <= CLOSE) if number and f in rules.columns and f in replies.columns else a.eqNullSafe(b)
        tests = [a.isNull() & b.isNull(), a.isNull() & b.isNotNull(), a.isNotNull() & b.isNull(),
                 a.isNotNull() & b.isNotNull() & equal, a.isNotNull() & b.isNotNull() & ~equal]
        sums.append(F.struct(F.lit(f).alias("field"), *[F.count_if(t).alias(n) for t, n in zip(tests, COUNTS)]))
    return (both.agg(F.array(*sums).alias("fields")).select(F.explode("fields").alias("f")).select("f.*")
            .withColumn("agreement", F.try_divide("same", F.col("same") + F.col("different"))))
