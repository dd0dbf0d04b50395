"""Whiten embeddings: independent components of equal variance.

Entries are taken in whole steps, so that sums are exact whatever order tasks
finish in.  The covariance comes from each distinct vector once, or a group of
copies would bend the components towards itself.  Only sums over the dimensions
reach the driver, where the components are found by contour integration.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.spectrum import largest_eigenpairs
from vigil.session import materialize

STEPS = 64
COMPONENTS = 16
_LARGEST = float(2**53)
_LEAST_SHARE = 1e-12
_WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
             "identity_error double")


def in_steps(vectors: DataFrame, steps: int) -> DataFrame:
    """Sound vectors of the commonest length, as whole numbers of steps: ``vec_id, x``."""
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda v: F.floor(v * steps))
    entries = F.transform(F.col("embedding").cast("array<double>"), lambda v: v * steps)
    sound = F.forall(entries, lambda v: v.isNotNull() & (F.abs(v) < _LARGEST) & ~F.isnan(v))
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(sound, scaled).alias("x")).filter("x is not null")
    width = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.filter(F.size("x") == (width["width"] if width else 0))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _totals(fitted: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and their sum in each dimension."""

    def add(batches):
        count, sums = 0, 0
        for batch in batches:
            count, sums = count + len(batch), sums + _matrix(batch).sum(axis=0)
        if count:
            yield pa.RecordBatch.from_arrays([pa.array([[count, *sums.tolist()]])], names=["sums"])

    rows = (fitted.select("x").mapInArrow(add, "sums array<long>").select(F.posexplode("sums").alias("at", "value"))
            .groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect())
    return (rows[0]["value"], np.array([r["value"] for r in rows[1:]], np.int64)) if rows else (0, np.zeros(0, np.int64))


def _covariance(fitted: DataFrame, n: int, sums: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors, projected on the columns of ``onto``."""

    def add(batches):
        total = np.zeros((onto.shape[1], onto.shape[1]))
        for batch in batches:
            centred = (n * _matrix(batch) - sums) / n @ onto
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(total.ravel()[None].tolist())], names=["products"])

    rows = (fitted.select("x").mapInArrow(add, "products array<double>").select(F.posexplode("products").alias("at", "value"))
            .groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect())
    return np.array([r["value"] for r in rows]).reshape(onto.shape[1], -1) / n


def _deviations(centred: np.ndarray) -> pa.Array:
    """Exact sums of squares; null where one does not fit in a long."""
    near = (centred.astype(float) ** 2).sum(axis=1)
    sums = (centred ** 2).sum(axis=1)
    for at in np.flatnonzero(near > 2.0**62):
        exact = sum(v * v for v in centred[at].tolist())
        near[at], sums[at] = (np.inf, 0) if exact >= 2**63 else (0, exact)
    return pa.array(sums, mask=np.isinf(near))


def whiten(vectors: DataFrame, components: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """Whitened components of every vector.

    Takes ``vec_id, embedding``; returns for each vector and component
    ``vec_id, component, n, deviation, whitened, explained, identity_error``:
    components go from 1 by falling variance; ``n`` is the number of distinct
    vectors; ``deviation`` is the squared distance from their mean, times n
    squared, in steps (null if it does not fit); ``explained`` is the
    component's share of all variance; ``identity_error`` is how far the
    covariance of the result is from the identity at most.

    Vectors that are null, or hold a null, non-finite or enormous entry, are left
    out, and so are those of another length than most.  Rows that repeat are each
    whitened but fitted once.  Directions without variance have no component, so
    equal vectors or none give no rows.
    """
    rows = in_steps(vectors, steps)
    fitted = materialize(rows.select("x").distinct())
    n, sums = _totals(fitted)
    if not len(sums):
        return vectors.sparkSession.createDataFrame([], _WHITENED)
    covariance = _covariance(fitted, n, sums, np.eye(len(sums)))
    variance, axes = largest_eigenpairs(covariance, components)
    whole = np.trace(covariance)
    used = variance > _LEAST_SHARE * whole
    variance, onto = variance[used], axes[:, used] / np.sqrt(variance[used])
    count = len(variance)
    error = float(np.abs(_covariance(fitted, n, sums, onto) - np.eye(count)).max()) if count else 0.0

    def project(batches):
        for batch in batches:
            centred = n * _matrix(batch) - sums
            size = len(batch)
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(pa.array(np.repeat(np.arange(size), count))),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)), pa.array(np.full(size * count, n)),
                _deviations(centred).take(pa.array(np.repeat(np.arange(size), count))),
                pa.array((centred / n @ onto).ravel()), pa.array(np.tile(variance / whole, size)),
                pa.array(np.full(size * count, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, _WHITENED)


def whiten_embeddings(spark, folder: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
