"""Reading raw `$`-separated quarterly files."""

import os

import pytest

from vigil.operators import reports as R
from vigil.sources.extracts import read_delimited_quarters


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write("\n".join(lines).encode("latin-1") + b"\n")


def test_reads_files_in_name_order_by_header_name(spark, tmp_dir):
    # Made-up DEMO files: the second quarter swaps two columns and upper-cases the header.
    _write(tmp_dir, "DEMO24Q1.txt", [
        "primaryid$caseid$age$age_cod$sex$wt$wt_cod$occr_country$extra",
        "11$1$68$YR$M$70$KG$US$x",
        "12$1$NA$YR$F$$KG$FR$y",
        "13$2$7$DEC$F$150$LBS$Gé$z",
    ])
    _write(tmp_dir, "DEMO24Q2.txt", [
        "PRIMARYID$CASEID$AGE$AGE_COD$WT$SEX$WT_COD$OCCR_COUNTRY",
        "11$1$69$YR$80$M$KG$US",
        "14$3$40$YR$60$UNK$KG$DE",
    ])
    demo = read_delimited_quarters(spark, tmp_dir, "DEMO")
    rows = demo.orderBy("src_file", "line_no").collect()
    assert [r["primaryid"] for r in rows] == [11, 12, 13, 11, 14]
    assert rows[1]["age"] is None and rows[1]["wt"] is None
    assert rows[2]["occr_country"] == "Gé"
    assert rows[4]["sex"] == "UNK" and rows[4]["wt"] == "60"
    first = {r["primaryid"]: r for r in R.dedup_keep_first(
        demo.select("primaryid", "caseid", "age", "src_file", "line_no")).collect()}
    assert first[11]["age"] == "68"


def test_missing_files_fail(spark, tmp_dir):
    with pytest.raises(FileNotFoundError):
        read_delimited_quarters(spark, tmp_dir, "OUTC")
    with pytest.raises(FileNotFoundError):
        read_delimited_quarters(spark, os.path.join(tmp_dir, "absent"), "DEMO")


def test_quotes_enclose_separators(spark, tmp_dir):
    # Made-up file with a quoted name, a quoted separator and doubled quotes.
    _write(tmp_dir, "REAC24Q1.txt", ["primaryid$caseid$pt$drug_rec_act", '1$1$"Rash"$x', '2$1$"A$B ""c"""$y'])
    rows = read_delimited_quarters(spark, f"file://{tmp_dir}", "REAC").orderBy("line_no").collect()
    assert [(r["pt"], r["drug_rec_act"]) for r in rows] == [("Rash", "x"), ('A$B "c"', "y")]


def test_a_needed_column_must_be_there(spark, tmp_dir):
    _write(tmp_dir, "OUTC24Q1.txt", ["primaryid$caseid", "1$1"])
    with pytest.raises(ValueError, match="outc_cod"):
        read_delimited_quarters(spark, tmp_dir, "OUTC")
