"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import materialize


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every node to its least neighbour."""
    ends = edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
    if larger:
        ends = ends.unionByName(edges.select(F.col("a").alias("node"), F.col("b").alias("other")))
    least = ends.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    moved = ends.join(least, "node")
    if larger:
        moved = moved.filter("other > node").select(F.col("least").alias("a"), F.col("other").alias("b"))
    else:
        moved = moved.select(F.col("least").alias("a"), F.col("other").alias("b")).unionByName(
            least.select(F.col("least").alias("a"), F.col("node").alias("b")))
    return moved.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node reachable from every linked node: ``node, component``.

    Takes links ``a, b`` of whole numbers, in either direction, repeated or
    not.  Nodes without a link to another node do not appear.  Each round
    leaves every node linked to smaller ones only, so the rounds grow with the
    logarithm of the longest chain; links never leave the executors.
    """
    edges = materialize(edges.filter("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    mark = None
    while True:
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen or not seen[0]:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
        mark, edges = seen, materialize(_stars(_stars(edges, True), False))
