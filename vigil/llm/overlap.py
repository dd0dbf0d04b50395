"""Exact Jaccard join of documents on word shingles, as a T-occurrence search.

To reach the similarity a pair must share T shingles.  Each document orders its
shingles from rare to common.  Its T - 1 most common ones are its long lists,
which are only probed; a partner must then occur in one of the short lists
that are left, so only those are merged (the DivideSkip division of lists).
Candidates are confirmed by binary probes into the partner's sorted shingles.

Three things keep large groups of copies linear.  Documents of which too few
shingles occur anywhere else leave first.  Equal sets are one class with one
representative.  In each short list all documents are first compared with one
hub only; afterwards pairs matter only where they could still join two
components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.repeats import ANY, Keys, repeats, slice_count
from vigil.llm.words import PIECE_BYTES, mix, return_memory, shingle_sets, words_of
from vigil.operators.components import components
from vigil.operators.joins import join_counted
from vigil.session import materialize


#: Document ids that are sent to every task (some 20 MB) rather than met by moving the texts.
SENT_IDS = 500_000


def _digests(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 128-bit digest of each set, as four whole numbers."""
    parts = []
    for salt in (1, 2):
        sums = np.append(np.uint64(0), np.cumsum(mix(hashes + np.uint64(salt)), dtype=np.uint64))
        sums = sums[bounds[1:]] - sums[bounds[:-1]]
        parts += [sums >> np.uint64(32), sums & np.uint64(0xFFFFFFFF)]
    return np.stack(parts, axis=1).astype(np.int64)


def _set_sizes(docs: DataFrame, shingle: int) -> DataFrame:
    """Size and digest of every document's set, and how many of its shingles occur elsewhere at all."""

    def keys(batch):
        for words in words_of(batch["doc_id"].to_numpy(), batch["text"], lower=True, most_bytes=3 * PIECE_BYTES):
            hashes, bounds = shingle_sets(words, shingle)
            sizes = np.diff(bounds)
            texts = np.arange(len(sizes))
            # Every hit has place 0.  One row of each document ends in its size plus one and its digest.
            about = np.column_stack([sizes + 1, _digests(hashes, bounds)])
            yield Keys(words.ids, hashes, np.repeat(texts, sizes), np.zeros(len(hashes), np.int64),
                       settled=(np.repeat(texts, 5), about.ravel()))

    size = F.coalesce(F.try_element_at("places", F.lit(-5)), F.lit(0))
    return repeats(docs, keys, ANY, slice_count(docs)).select(
        "doc_id", size.alias("size"), F.size("places").alias("hits"),
        F.when(size > 0, F.slice("places", -4, 4)).alias("digest")).groupBy("doc_id").agg(
        (F.max("size") - 1).alias("n"), (F.sum("hits") - 5 * F.count_if(F.col("size") > 0)).alias("shared"),
        F.max("digest").alias("digest"))


def _sets(docs: DataFrame, shingle: int) -> DataFrame:
    """Sorted shingle hashes of each document."""

    def build(batches):
        for batch in batches:
            for words in words_of(batch["doc_id"].to_numpy(), batch["text"], lower=True):
                hashes, bounds = shingle_sets(words, shingle)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.ids, pa.int64()), pa.array(np.diff(bounds), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))],
                    names=["doc_id", "n", "shingles"])
            return_memory()

    return docs.mapInArrow(build, "doc_id long, n long, shingles array<long>")


def _probe(left: pd.Series, right: pd.Series) -> pd.Series:
    """Shared members of two sets that are both in unsigned order."""
    counts = []
    for a, b in zip(left, right):
        a, b = np.asarray(a, np.int64).view(np.uint64), np.asarray(b, np.int64).view(np.uint64)
        a, b = (a, b) if len(a) <= len(b) else (b, a)
        counts.append(int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum()))
    return pd.Series(counts, dtype="int64")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets reach the similarity."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("n").alias("na"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("n").alias("nb"), F.col("shingles").alias("sb"))
    shared = F.pandas_udf(_probe, "long")("sa", "sb")
    return (pairs.join(left, "a").join(right, "b").withColumn("shared", shared)
            .filter((100 + percent) * F.col("shared") >= percent * (F.col("na") + F.col("nb")))
            .select("a", "b"))


def _short_lists(sets: DataFrame, percent: int) -> DataFrame:
    """The short lists each document is in: ``shingle, doc_id, n, own, rest``.

    ``own`` counts shingles that no other document has, ``rest`` the shingles
    from this one on in the order from rare to common.
    """
    each = sets.select("doc_id", "n", F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count("*").alias("docs")).filter("docs > 1")
    ranked = (each.join(common, "shingle").groupBy("doc_id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("docs", "shingle"))).alias("lists")))
    own = F.col("n") - F.size("lists")
    short = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - own
    return (ranked.select("doc_id", "n", own.alias("own"), F.when(short > 0, F.slice(
                "lists", F.lit(1), F.greatest(short, F.lit(1)).cast("int"))).alias("short"))
            .filter("short is not null")
            .select("doc_id", "n", "own", F.posexplode("short").alias("at", "list"))
            .select("list.shingle", "doc_id", "n", "own", (F.col("n") - F.col("own") - F.col("at")).alias("rest")))


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked by shingle similarity.

    Takes ``doc_id, text``; returns ``doc_id, n_shingles, component_id``.
    Letters A-Z are lower-cased; a set holds the distinct runs of ``shingle``
    words, or the whole sequence of a shorter text.  Two documents link when
    their common shingles are ``percent`` per cent of their union or more.
    ``component_id`` is the least document id reachable by links, itself
    included.  Null, empty and blank texts have no shingles and link with
    nothing.  Rows that repeat a document id count as one document, rows without
    one are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null")
    sizes = materialize(_set_sizes(docs, shingle))
    possible = sizes.filter((F.col("n") > 0) & (100 * F.col("shared") >= percent * F.col("n")))
    classes = materialize(possible.groupBy("digest", "n").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))
    members = materialize(join_counted(possible, classes, ["digest", "n"]).select("doc_id", "first"))
    wanted = members.filter("doc_id = first").select("doc_id")
    if wanted.count() <= SENT_IDS:
        wanted = F.broadcast(wanted)
    firsts = materialize(_sets(docs.join(wanted, "doc_id", "left_semi"), shingle).dropDuplicates(["doc_id"]))

    lists = materialize(_short_lists(firsts, percent))
    hubs = lists.groupBy("shingle").agg(F.min(F.struct("own", "doc_id", "n")).alias("hub"))
    near = lists.join(hubs, "shingle").filter(
        (F.col("doc_id") != F.col("hub.doc_id"))
        & (100 * F.least("n", "hub.n") >= percent * F.greatest("n", "hub.n")))
    links = materialize(_linked(near.select(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b"))
                                .distinct(), firsts, percent))
    joined = components(links)

    marked = lists.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    mixed = marked.groupBy("shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    open_lists = marked.join(mixed, "shingle", "left_semi")
    x, y = open_lists.alias("x"), open_lists.alias("y")
    reach = (100 + percent) * F.least("x.rest", "y.rest") >= percent * (F.col("x.n") + F.col("y.n"))
    across = x.join(y, (F.col("x.shingle") == F.col("y.shingle"))
                    & (F.col("x.component") < F.col("y.component")) & reach)
    more = _linked(across.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct(),
                   firsts, percent)
    groups = components(links.unionByName(more))

    placed = members.join(groups, members["first"] == groups["node"], "left").select(
        "doc_id", F.coalesce("component", "first").alias("component_id"))
    return sizes.join(placed, "doc_id", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def group_similar_documents(spark, folder: str) -> DataFrame:
    """Groups of documents with at least 85 per cent of their four-word shingles in common."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), 4, 85)
