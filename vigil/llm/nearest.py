"""Exact nearest neighbours of a set of query vectors, as a block matrix join.

Queries and candidates are dealt into blocks of bounded size, and each pair of
blocks is one task's work.  There, vectors rounded to eight-bit integers give
every inner product with a bound on its error; only pairs that can still be
among the nearest are computed again in double precision.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 32768
_TILE = 4096
_FOUND = "query_id long, vec_id long, score double"


def _rounded(x: np.ndarray):
    """Eight-bit integers, their scale, and the lengths of the rounded vector and of the error."""
    scale = np.abs(x).max(axis=1, keepdims=True) / 127
    whole = np.rint(x / scale).astype(np.int8)
    near = whole * scale
    return whole, scale[:, 0], np.linalg.norm(near, axis=1), np.linalg.norm(x - near, axis=1)


def _nearest_in_block(table: pa.Table, k: int) -> pa.Table:
    width = table["width"][0].as_py()
    x = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    ids, asked = table["vec_id"].to_numpy(), table["asked"].to_numpy()
    queries, query_ids, rows, row_ids = x[asked], ids[asked], x[~asked], ids[~asked]
    heaps = [[] for _ in query_ids]
    for q in range(0, len(queries), _TILE // 4):
        a, a_scale, a_near, a_off = _rounded(queries[q:q + _TILE // 4])
        for r in range(0, len(rows), _TILE):
            b, b_scale, b_near, b_off = _rounded(rows[r:r + _TILE])
            # Sums of eight-bit products are whole numbers that a float holds exactly.
            exact = np.float32 if width * 127 * 127 < 2**24 else np.float64
            guess = (a.astype(exact) @ b.astype(exact).T) * a_scale[:, None] * b_scale
            error = (np.outer(a_off, b_near + b_off) + np.outer(a_near, b_off)) * 1.000001 + 1e-12
            low = guess - error
            own = query_ids[q:q + len(a), None] == row_ids[r:r + len(b)]
            low[own] = -np.inf
            last = np.partition(low, -k, axis=1)[:, -k] if len(b) > k else np.full(len(a), -np.inf)
            for i in range(len(a)):
                heap = heaps[q + i]
                least = max(last[i], heap[0][0]) if len(heap) == k else last[i]
                at = np.flatnonzero((guess[i] + error[i] >= least) & ~own[i])
                scores = (rows[r + at] * queries[q + i]).sum(axis=1)
                order = np.lexsort((row_ids[r + at], -scores))[:k]
                for score, row in zip(scores[order].tolist(), row_ids[r + at[order]].tolist()):
                    if len(heap) < k:
                        heapq.heappush(heap, (score, -row))
                    elif (score, -row) > heap[0]:
                        heapq.heapreplace(heap, (score, -row))
                    else:
                        break
    found = [(q, -row, score) for q, heap in zip(query_ids.tolist(), heaps) for score, row in heap]
    columns = list(zip(*found)) if found else [[], [], []]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def _numbers(count: int) -> Column:
    return F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Takes ``vec_id, embedding``; returns ``query_id, rank, vec_id, score``.
    Every row is a candidate for every query but its own; ties go to the
    smaller ``vec_id``.  Vectors that are null, empty or zero, or hold null or
    non-finite numbers, take no part; vectors of different lengths are not
    compared.  Rows that repeat a ``vec_id`` count once, by the least vector.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v)) \
        & F.exists("vector", lambda v: v != 0)
    rows = (vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"), is_query.alias("asked"))
            .filter("vec_id is not null and vector is not null").filter(sound)
            .groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked"))
            .withColumn("width", F.size("vector")))
    count = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    across = max(math.ceil(count[0] / BLOCK_ROWS), min(24, math.ceil(count[0] / 1024)), 1)
    down = max(math.ceil(count[1] / BLOCK_ROWS), 1)
    place = F.xxhash64("vec_id")
    candidates = rows.withColumn("asked", F.lit(False)).withColumn("column", F.pmod(place, F.lit(across))) \
        .withColumn("row", F.explode(_numbers(down)))
    queries = rows.filter("asked").withColumn("row", F.pmod(place, F.lit(down))) \
        .withColumn("column", F.explode(_numbers(across)))
    found = candidates.unionByName(queries).groupBy("width", "row", "column").applyInArrow(
        lambda table: _nearest_in_block(table, k), _FOUND)
    best = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id", "score")))
    return (found.groupBy("query_id").agg(F.slice(best, 1, k).alias("best"))
            .select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score"))


def search_nearest_vectors(spark, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
