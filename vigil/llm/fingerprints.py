"""SimHash fingerprints of documents and the groups of those that differ in few bits.

Every two different fingerprints that can be near are compared, in tiles.  A
tile holds fingerprints whose halves have the same numbers of set bits.  Two
fingerprints differ in at least as many bits as those numbers do, so tiles
further apart than the radius never meet, and inside a pair of tiles the numbers
of the quarters rule out most of the rest.  What is left is compared by
exclusive-or and bit counts.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vigil.llm.words import return_memory
from vigil.operators.components import components
from vigil.operators.joins import join_counted
from vigil.session import materialize

TILE_ROWS = 16384
_SEED = 42
_SHINGLES_AT_ONCE = 1 << 16
_RUN_ROWS = 256
_CELLS_AT_ONCE = 1 << 18


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit fingerprint of one text; 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, length: end + 1 + length))
    starts = [0, *(end + 1 for end in ends[:-1])]
    count = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _SHINGLES_AT_ONCE):
        to = min(count, at + _SHINGLES_AT_ONCE)
        hashes = [xxh64_intdigest(joined[a:b], _SEED) for a, b in zip(starts[at:to], ends[at + size - 1:to + size - 1])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """One row ``doc_id, fingerprint`` for each document id; the least one where an id repeats."""

    def build(batches):
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            found = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])
            return_memory()

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null")
            .mapInArrow(build, "doc_id long, fingerprint long")
            .groupBy("doc_id").agg(F.min("fingerprint").alias("fingerprint")))


def _quarters(prints: np.ndarray) -> np.ndarray:
    """Set bits of each 16-bit quarter."""
    return np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int8)


def _unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all nodes that the links ``a, b`` connect the same label, in place."""
    while True:
        a, b = label[a], label[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label[:] = label[label]


def near_groups(a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    """Label the fingerprints of two tiles by the groups that links between the tiles form.

    The labels are positions in ``a`` followed by ``b``.  They take the place
    of the links, whose number can grow with the square of a group.
    """
    label = np.arange(len(a) + len(b))
    of_a, of_b = _quarters(a), _quarters(b)
    order = np.lexsort(of_a.T)
    for at in range(0, len(a), _RUN_ROWS):
        run = order[at:at + _RUN_ROWS]
        low, high = of_a[run].min(axis=0), of_a[run].max(axis=0)
        gap = np.maximum(low - of_b, 0) + np.maximum(of_b - high, 0)
        near = np.flatnonzero(gap.sum(axis=1) <= radius)
        step = max(1, _CELLS_AT_ONCE // len(run))
        for start in range(0, len(near), step):
            part = near[start:start + step]
            i, j = np.nonzero(np.bitwise_count(a[run, None] ^ b[part]) <= radius)
            _unite(label, run[i], part[j] + len(a))
    return label


def _links(pairs: DataFrame, radius: int) -> DataFrame:

    def compare(batches):
        for batch in batches:
            for a, first_a, b, first_b in zip(*(batch[c] for c in ("prints", "firsts", "prints_b", "firsts_b"))):
                label = near_groups(a.values.to_numpy().view(np.uint64), b.values.to_numpy().view(np.uint64), radius)
                firsts = np.concatenate([first_a.values.to_numpy(), first_b.values.to_numpy()])
                linked = firsts != firsts[label]
                yield pa.RecordBatch.from_arrays([pa.array(firsts[linked]), pa.array(firsts[label][linked])],
                                                 names=["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def near_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Groups of fingerprints with ``radius`` differing bits or fewer: ``node, component``.

    Takes ``fingerprint, first`` with each fingerprint once and a whole number
    that names it.  Fingerprints near no other do not appear.
    """
    placed = prints.select(
        "fingerprint", "first", F.bit_count(F.shiftrightunsigned("fingerprint", 32)).alias("high"),
        F.bit_count(F.col("fingerprint").bitwiseAND(0xFFFFFFFF)).alias("low"))
    # At most 33 x 33 rows.
    cells = materialize(placed.groupBy("high", "low").agg(
        F.count("*").alias("rows"), F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("parts")))
    tiles = materialize(
        placed.join(F.broadcast(cells), ["high", "low"])
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
        .groupBy("high", "low", "part").agg(F.collect_list(F.struct("fingerprint", "first")).alias("all"))
        .select("high", "low", "part", F.col("all.fingerprint").alias("prints"), F.col("all.first").alias("firsts")))
    steps = [(h, w) for h in range(radius + 1) for w in range(-radius, radius + 1) if h + abs(w) <= radius and (h, w) >= (0, 0)]
    partners = cells.select(F.col("high").alias("high_b"), F.col("low").alias("low_b"), F.col("parts").alias("parts_b"))
    tasks = max(64, math.ceil((cells.agg(F.sum("rows")).first()[0] or 0) / 4096))
    where = ["high_b", "low_b", "part_b"]
    left = (tiles.withColumn("step", F.explode(F.array(*(F.struct(F.lit(h).alias("h"), F.lit(w).alias("w")) for h, w in steps))))
            .withColumns({"high_b": F.col("high") + F.col("step.h"), "low_b": F.col("low") + F.col("step.w")})
            .join(F.broadcast(partners), ["high_b", "low_b"])
            .withColumn("part_b", F.explode(F.sequence(F.lit(0), F.col("parts_b") - 1)))
            .filter("step.h > 0 or step.w > 0 or part <= part_b").select(*where, "prints", "firsts"))
    right = tiles.toDF(*where, "prints_b", "firsts_b")
    return components(materialize(_links(left.repartition(tasks, *where).join(right.repartition(tasks, *where), where), radius)))


def group_by_fingerprint(docs: DataFrame, shingle: int = 5, radius: int = 3) -> DataFrame:
    """SimHash fingerprint of every document and the group of near ones it is in.

    Takes ``doc_id, text``; returns ``doc_id, fingerprint, component_id``.
    Letters A-Z are lower-cased; every run of ``shingle`` words counts, repeats
    included, and a shorter text counts as one run.  A bit is set if more than
    half of the 64-bit hashes have it.  Documents link if their fingerprints
    differ in ``radius`` bits or fewer; ``component_id`` is the least document
    id reachable by links, itself included.  Null, empty and blank texts have
    the fingerprint 0 and link like any other.  An id that repeats counts as one
    document, by the least fingerprint; rows without an id are left out.
    """
    prints = materialize(fingerprints(docs, shingle))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))
    groups = near_fingerprints(distinct, radius).withColumnRenamed("node", "first")
    placed = materialize(distinct.join(groups, "first", "left").select(
        "fingerprint", "copies", F.coalesce("component", "first").alias("component_id")))
    return join_counted(prints, placed, ["fingerprint"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def group_documents_by_fingerprint(spark, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in four bits or fewer."""
    return group_by_fingerprint(spark.read.parquet(f"{folder}/documents.parquet"), 4, 4)
