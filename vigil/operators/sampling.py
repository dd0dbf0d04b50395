"""Seeded, class-stratified train/test splits and cross-validation folds.

Rows are ordered within their class by ``md5('<seed>:<key>')``, which depends
only on the seed and the key, so the split is the same on every run and under
any partitioning.

Ranking all rows of a class with one window would put a whole class (a third
of the data or more) into one task.  Instead the rank is found in two phases:
rows are counted per (class, hash bucket), where the bucket is the leading
hex digits of the hash, a window over that small table gives each bucket's
starting offset, the offsets are joined back, and the final window runs within
a single (class, bucket).  The offset table has one row per bucket in use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.cleaning import as_fraction

BUCKET_HEX_DIGITS = 3          # 4096 buckets per class


def order_hash(key: Column | str, *salt: object) -> Column:
    """md5 of '<salt>:...:<key>' as lower-case hex."""
    k = F.col(key) if isinstance(key, str) else key
    prefix = "".join(f"{s}:" for s in salt)
    return F.md5(F.concat(F.lit(prefix), k.cast("string")))


def rank_within_class(df: DataFrame, key: str, cls: str, *salt: object,
                      hex_digits: int = BUCKET_HEX_DIGITS) -> DataFrame:
    """Add ``_rank``: 1-based position of each row within its class in hash order."""
    h = df.withColumn("_h", order_hash(key, *salt))
    h = h.withColumn("_b", F.conv(F.substring("_h", 1, hex_digits), 16, 10).cast("int"))
    counts = h.groupBy(cls, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(cls).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(cls, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(cls, "_b").orderBy("_h", key)
    return (h.join(offsets, [cls, "_b"])
            .withColumn("_rank", F.col("_off") + F.row_number().over(within))
            .drop("_h", "_b", "_off"))


def test_allocation(class_counts: dict, test_fraction: float) -> dict:
    """Test rows per class: total ceil(f * n), shared by largest remainder.

    Every class gets floor(f * n_c); the few rows left go one each to the
    classes with the largest remainders (ties to the smaller class value), so
    each class differs from f * n_c by less than one.  Exact integer
    arithmetic throughout.
    """
    p, q = as_fraction(test_fraction)
    total = sum(class_counts.values())
    want = -(-total * p // q)
    base = {c: n * p // q for c, n in class_counts.items()}
    rem = {c: n * p % q for c, n in class_counts.items()}
    extra = want - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-rem[c], c))
    return {c: base[c] + (1 if i < extra else 0) for i, c in enumerate(order)}


def stratified_split(df: DataFrame, key: str = "report_id", cls: str = "severity_encoded",
                     test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test') preserving each class's share.

    Only the per-class counts (one row per class) reach the driver.
    """
    counts = {r[0]: r[1] for r in df.groupBy(cls).count().collect()}
    alloc = test_allocation(counts, test_fraction)
    amap = F.create_map(*[x for c, n in alloc.items() for x in (F.lit(c), F.lit(n))])
    ranked = rank_within_class(df, key, cls, seed)
    split = F.when(F.col("_rank") <= F.element_at(amap, F.col(cls)), F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_rank")


def stratified_folds(df: DataFrame, k: int, key: str = "report_id", cls: str = "severity_encoded",
                     seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1; within a class fold sizes differ by at most one.

    ``cls`` must take few values (an encoded label), as in ``stratified_split``.
    """
    ranked = rank_within_class(df, key, cls, seed, k)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def split_by_keys(df: DataFrame, test_keys: DataFrame, key: str = "report_id") -> DataFrame:
    """Add ``split``: 'test' for keys in ``test_keys``, else 'train'.

    Repeats in the key list do not matter and unmatched keys add no rows.
    """
    marks = test_keys.select(F.col(key)).distinct().withColumn("_t", F.lit(True))
    return (df.join(marks, key, "left")
            .withColumn("split", F.when(F.col("_t"), F.lit("test")).otherwise(F.lit("train")))
            .drop("_t"))


def balanced_class_weights(df: DataFrame, cls: str = "severity_encoded") -> DataFrame:
    """Per class: row count and weight n / (k * n_class); weights sum to n."""
    counts = df.groupBy(cls).agg(F.count(F.lit(1)).alias("row_count"))
    whole = Window.partitionBy()
    # The grouped table has one row per class, so the global window is tiny.
    return counts.select(
        cls, "row_count",
        (F.sum("row_count").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("row_count")))
        .alias("weight"))


def with_class_weights(df: DataFrame, cls: str = "severity_encoded", col: str = "weight") -> DataFrame:
    """Attach each row's balanced class weight; rows without a class are dropped.

    The weights (one for each class) are put into the plan, so no row moves.
    """
    weights = {r[cls]: r["weight"] for r in balanced_class_weights(df, cls).collect() if r[cls] is not None}
    known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None)
    weight = F.element_at(known, F.col(cls)) if weights else known.cast("double")
    return df.filter(F.col(cls).isNotNull()).withColumn(col, weight)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  ``{reports}`` is the SQL of the labelled reports.
# ---------------------------------------------------------------------------

SPLIT_SQL_TEMPLATE = """
WITH rep AS ({reports}),
lab AS (SELECT report_id, CASE severity WHEN 'Mild' THEN 0 WHEN 'Moderate' THEN 1
                                      WHEN 'Severe' THEN 2 END AS cls FROM rep),
c AS (SELECT cls, count(*) AS n FROM lab GROUP BY cls),
a0 AS (SELECT cls, n, n // 5 AS base, n % 5 AS rem FROM c),
tot AS (SELECT (sum(n) + 4) // 5 - sum(base) AS extra FROM a0),
a AS (SELECT cls, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, cls) <= (SELECT extra FROM tot)
                              THEN 1 ELSE 0 END AS alloc FROM a0),
rk AS (SELECT lab.*, row_number() OVER (PARTITION BY cls ORDER BY md5('42:' || report_id), report_id) AS r
       FROM lab)
SELECT rk.report_id, rk.cls, CASE WHEN rk.r <= a.alloc THEN 'test' ELSE 'train' END AS split
FROM rk JOIN a ON rk.cls = a.cls
"""

FOLDS_SQL_TEMPLATE = """
WITH sp AS ({split}),
tr AS (SELECT * FROM sp WHERE split = 'train')
SELECT report_id, CAST((row_number() OVER (PARTITION BY cls ORDER BY md5('42:{k}:' || report_id), report_id) - 1)
                       % {k} AS INTEGER) AS fold
FROM tr
"""
