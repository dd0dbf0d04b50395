"""Reading the four quarterly extracts.

Extracts arrive either as delimited text files (``DEMO25Q1.txt``: ``$``
separated, Latin-1, one header row) or as tables already landed with one row
per line and the line's position (``src_file``, ``line_no``).  Either way the
jobs see every field as text, with a declared schema, so that nothing is
inferred from the data and file order stays explicit.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.cleaning import null_if_missing
from vigil.session import names_in, path_exists

# Declared schemas of the landed extract tables.
EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "demo_raw": T.StructType([
        T.StructField("primaryid", T.LongType()),
        T.StructField("caseid", T.LongType()),
        T.StructField("caseversion", T.StringType()),
        T.StructField("i_f_code", T.StringType()),
        T.StructField("rept_cod", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("age_cod", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("wt", T.StringType()),
        T.StructField("wt_cod", T.StringType()),
        T.StructField("occr_country", T.StringType()),
        T.StructField("fda_dt", T.StringType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]),
    "drug_raw": T.StructType([
        T.StructField("primaryid", T.LongType()),
        T.StructField("caseid", T.LongType()),
        T.StructField("drug_seq", T.LongType()),
        T.StructField("role_cod", T.StringType()),
        T.StructField("drugname", T.StringType()),
        T.StructField("dose_amt", T.StringType()),
        T.StructField("dose_unit", T.StringType()),
        T.StructField("route", T.StringType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]),
    "reac_raw": T.StructType([
        T.StructField("primaryid", T.LongType()),
        T.StructField("caseid", T.LongType()),
        T.StructField("pt", T.StringType()),
        T.StructField("drug_rec_act", T.StringType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]),
    "outc_raw": T.StructType([
        T.StructField("primaryid", T.LongType()),
        T.StructField("caseid", T.LongType()),
        T.StructField("outc_cod", T.StringType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]),
}

EXTRACTS = ["demo", "drug", "reac", "outc"]

# Columns each raw text file contributes (the rest of a real file is ignored).
TEXT_COLUMNS = {
    "DEMO": ["primaryid", "caseid", "caseversion", "i_f_code", "rept_cod", "age", "age_cod",
             "sex", "wt", "wt_cod", "occr_country", "fda_dt"],
    "DRUG": ["primaryid", "caseid", "drug_seq", "role_cod", "drugname", "dose_amt",
             "dose_unit", "route"],
    "REAC": ["primaryid", "caseid", "pt", "drug_rec_act"],
    "OUTC": ["primaryid", "caseid", "outc_cod"],
}

# Columns without which no report can be built.
NEEDED_COLUMNS = {"primaryid", "caseid", "age", "age_cod", "sex", "wt", "wt_cod", "occr_country", "drugname", "dose_amt",
                  "route", "pt", "outc_cod"}

QUARTER_PATTERN = re.compile(r"(\d\d)Q([1-4])")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder, with its declared schema when it has one."""
    path = table_path(folder, name)
    reader = spark.read
    if name in EXTRACT_SCHEMAS:
        reader = reader.schema(EXTRACT_SCHEMAS[name])
    return reader.parquet(path)


def read_extract(spark: SparkSession, folder: str, extract: str) -> DataFrame:
    """Read one landed extract ('demo', 'drug', 'reac' or 'outc')."""
    return read_table(spark, folder, f"{extract}_raw")


def null_missing_tokens(df: DataFrame, keep: tuple[str, ...] = ("src_file",)) -> DataFrame:
    """Turn missing-value tokens into NULL in every string column except ``keep``."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType) and field.name not in keep:
            cols.append(null_if_missing(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail fast when an input has no rows; reads one row at most."""
    if not df.take(1):
        raise ValueError(f"{what} has no rows")
    return df


def scan_quarterly_files(spark: SparkSession, folder: str, extract: str = "demo") -> DataFrame:
    """All lines of an extract's quarterly files with missing tokens as NULL.

    Column names are lower case; ``src_file`` and ``line_no`` give each line's
    file position, so file order is (src_file, line_no).  Fails when the
    folder or the extract is missing.
    """
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"no such folder: {folder}")
    if not path_exists(spark, table_path(folder, f"{extract}_raw")):
        raise FileNotFoundError(f"no {extract} extract in {folder}")
    df = read_extract(spark, folder, extract)
    df = df.toDF(*[c.strip().lower() for c in df.columns])
    return null_missing_tokens(df)


def quarter_of(src_file: str) -> str | None:
    """'DEMO25Q1.txt' -> '25Q1'."""
    m = QUARTER_PATTERN.search(src_file)
    return f"{m.group(1)}Q{m.group(2)}" if m else None


def quarter_col(src_file: F.Column | str) -> F.Column:
    """Quarter label of a file name column, such as '25Q1'."""
    c = F.col(src_file) if isinstance(src_file, str) else src_file
    return F.regexp_extract(c, r"(\d\dQ[1-4])", 1)


def read_delimited_quarters(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """Read every ``{prefix}*.txt`` file of a folder in file-name order.

    Files are ``$`` separated Latin-1 text with a header row.  Every field is
    read as text.  Header names are trimmed and lower-cased before columns are
    picked, and files are read per header layout and stacked by name, since a
    multi-file CSV read binds columns by position.  Adds ``src_file`` and a
    ``line_no`` that orders the lines of each file.
    """
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"no such folder: {folder}")
    names = sorted(n for n in names_in(spark, folder)
                   if n.upper().startswith(prefix.upper()) and n.lower().endswith(".txt"))
    if not names:
        raise FileNotFoundError(f"no {prefix}*.txt files in {folder}")
    wanted = TEXT_COLUMNS.get(prefix.upper())
    by_layout: dict[tuple[str, ...], list[str]] = {}
    for name in names:
        path = f"{folder.rstrip('/')}/{name}"
        header = spark.read.option("encoding", "ISO-8859-1").option("sep", "$").csv(path).first() or ()
        layout = tuple((h or "").strip().lower() for h in header)
        by_layout.setdefault(layout, []).append(path)
    parts = []
    for layout, paths in by_layout.items():
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(layout))])
        raw = (spark.read.schema(schema)
               .option("sep", "$").option("header", True)
               .option("encoding", "ISO-8859-1").option("quote", '"').option("escape", '"').option("multiLine", True)
               .csv(paths))
        raw = raw.toDF(*layout)
        missing = sorted(set(wanted or ()) & NEEDED_COLUMNS - set(layout))
        if missing:
            raise ValueError(f"{paths[0]} has no column {', '.join(missing)}")
        keep = [c for c in (wanted or list(layout)) if c in layout]
        part = raw.select(
            *[F.col(c) for c in keep],
            F.col("_metadata.file_name").alias("src_file"),
            F.monotonically_increasing_id().alias("line_no"),
        )
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    out = null_missing_tokens(out)
    for c in ("primaryid", "caseid", "drug_seq"):
        if c in out.columns:
            out = out.withColumn(c, F.col(c).try_cast("long"))
    return out
