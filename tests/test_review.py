"""Faults, signals, counts and drift: reference SQL on the tables, and made-up lines with known answers."""

import pytest
from pyspark.sql import functions as F
from vigil.operators import audit, drift
from vigil.sources import extracts as X


def _lines(spark, table, rows):
    """Lines of one made-up extract; columns not given are null."""
    schema = X.EXTRACT_SCHEMAS[table]
    return spark.createDataFrame([tuple({"src_file": "A24Q1.txt", "caseid": 1, "drug_seq": 1, **r}.get(f.name) for f in schema)
                                  for r in rows], schema)


def test_every_fault_is_found(spark):
    demo = [dict(primaryid=1, line_no=1, age="40", age_cod=" yr ", wt="70", wt_cod="kg"),
            dict(primaryid=1, line_no=2, age="4d", age_cod="YRS", wt="NA", wt_cod="GMS"),
            dict(primaryid=2, line_no=3, age="NaN", wt="1,5"), dict(primaryid=2, line_no=3, age="NaN", wt="1,5")]
    drug = [dict(primaryid=1, line_no=1, dose_amt="5"), dict(primaryid=9, line_no=2, dose_amt="n/k"),
            *[dict(primaryid=1, line_no=3, dose_amt="")] * 3]
    reac = [dict(primaryid=2, line_no=1), dict(primaryid=9, line_no=2)]
    outc = [dict(primaryid=1, line_no=1, outc_cod="DE"), dict(primaryid=1, line_no=2, outc_cod=" de"),
            dict(primaryid=1, line_no=3, outc_cod="")]
    found = audit.faulty_lines(_lines(spark, "demo_raw", demo), _lines(spark, "drug_raw", drug), _lines(spark, "reac_raw", reac),
                               _lines(spark, "outc_raw", outc)).cache()
    assert {(r["extract"], r["line_no"]): set(r["faults"]) for r in found.collect()} == {
        ("demo", 2): {"repeated_report", "bad_age", "unknown_age_unit", "unknown_weight_unit"},
        ("demo", 3): {"repeated_line", "no_outcome", "bad_weight"},
        ("drug", 2): {"no_report", "bad_dose"}, ("drug", 3): {"repeated_line"},
        ("reac", 2): {"no_report"}, ("outc", 2): {"unknown_outcome"}}
    counts = {(r["extract"], r["fault"]): r["line_count"] for r in audit.count_faults(found).collect()}
    assert counts["drug", "repeated_line"] == 2 and counts["demo", "repeated_line"] == 1 and counts["demo", "bad_weight"] == 1


def test_distance_of_equal_disjoint_and_missing_sides(spark):
    left = spark.createDataFrame([(1, 5, 1), (1, 6, 2), (2, 6, None)], "same int, apart int, one_sided int")
    right = spark.createDataFrame([(1, 7, None)] * 2 + [(2, 8, None)], "same int, apart int, one_sided int")
    got = drift.compare_values(left, right, ("a", "b"))
    assert {r["feature"]: r["difference"] for r in got.collect()} == {
        "same": 0.0, "apart": pytest.approx(1.0), "one_sided": None}
    assert got.filter(F.col("feature") == "one_sided").select("a_share", "b_share").distinct().collect() == [(0.5, None)]
