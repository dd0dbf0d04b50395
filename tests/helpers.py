"""Shared test helpers: a local session and a DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
from pyspark.sql import SparkSession

TABLES = ["demo_raw", "drug_raw", "reac_raw", "outc_raw", "clinical_notes", "llm_replies",
          "model_scores", "fold_scores"]


def make_session() -> SparkSession:
    ckpt = tempfile.mkdtemp(prefix="vigil-ckpt-")
    s = (SparkSession.builder.master("local[4]").appName("vigil-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.checkpoint.dir", ckpt)
         .config("spark.driver.memory", "4g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    return s


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of_spark(df, digits=9):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def rows_of_sql(con, sql, digits=9):
    return [tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_same_rows(df, con, sql, digits=9, ordered=False):
    got = rows_of_spark(df, digits)
    want = rows_of_sql(con, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
