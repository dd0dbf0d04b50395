"""Remove long passages that an earlier document already holds.

A passage is ``size`` consecutive words.  Anchors of a few words are hashed
only where the word position, modulo a period, lies in a difference cover: for
any two positions some common shift brings both into the cover, so two equal
passages always share an anchor at the same offset.  Only passages round a
shared anchor are then extended to their full length and compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.repeats import ANY, EARLIER_TEXT, Keys, repeats, slice_count
from vigil.llm.words import PIECE_BYTES, sequence_hashes, words_of

#: Perfect difference covers: every difference modulo the period occurs.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}
PASSAGE_WORDS = 13


def cover_for(size: int) -> tuple[int, tuple[int, ...]]:
    """The largest period that leaves anchors of at least half a passage."""
    fitting = [p for p in COVERS if size - p + 1 >= max(1, size // 2)]
    return (max(fitting), COVERS[max(fitting)]) if fitting else (1, (0,))


def remove_repeated_passages(docs: DataFrame, size: int = PASSAGE_WORDS) -> DataFrame:
    """Words left of each document once passages of smaller document ids are gone.

    Takes ``doc_id, text``; returns ``doc_id, n_words, n_removed, kept_text``
    with the kept words joined by one space.  Every word of a passage that
    also starts in a document with a smaller id is removed; passages are judged
    on the input, not on what is left.  A null or empty text has no words; a
    document shorter than a passage stays whole; repeats inside one document
    stay.  Rows that repeat a document id are treated alike, rows without one are
    left out.
    """
    period, cover = cover_for(size)
    anchor = size - period + 1
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null")
    slices = slice_count(docs)

    def anchors(batch):
        for words in words_of(batch["doc_id"].to_numpy(), batch["text"], most_bytes=8 * PIECE_BYTES):
            hashes, whole = sequence_hashes(words, anchor)
            texts = words.owners()
            places = np.arange(len(hashes)) - words.bounds[texts]
            at = np.flatnonzero(whole & np.isin(places % period, cover))
            yield Keys(words.ids, hashes[at], texts[at], places[at])

    def passages(batch):
        shared = batch["places"]
        bounds, values = shared.offsets.to_numpy(), shared.values.to_numpy()
        done = 0
        for words in words_of(batch["doc_id"].to_numpy(), batch["text"], most_bytes=8 * PIECE_BYTES):
            hashes, whole = sequence_hashes(words, size)
            count = len(words.ids)
            edges = bounds[done:done + count + 1]
            done += count
            marked = values[edges[0]:edges[-1]] + np.repeat(words.bounds[:-1], np.diff(edges))
            # A passage is a candidate if a shared anchor lies inside it.
            spread = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(spread, np.maximum(marked - (size - anchor), 0), 1)
            np.add.at(spread, marked + 1, -1)
            at = np.flatnonzero(whole & (np.cumsum(spread[:-1]) > 0))
            texts = words.owners()[at]
            yield Keys(words.ids, hashes[at], texts, at - words.bounds[texts])

    shared = _by_document(repeats(docs, anchors, ANY, slices))
    found = repeats(docs.join(shared, "doc_id"), passages, EARLIER_TEXT, slices)

    def keep(batches):
        for batch in batches:
            rows = []
            for text, starts in zip(batch["text"].to_pylist(), batch["places"]):
                words = (text or "").encode().split()
                removed = 0
                if starts.is_valid:
                    gone = np.zeros(len(words) + 1, np.int64)
                    starts = np.unique(starts.values.to_numpy())
                    gone[starts] += 1
                    np.add.at(gone, starts + size, -1)
                    gone = np.cumsum(gone[:-1]) > 0
                    removed = int(gone.sum())
                    words_left = [w for w, g in zip(words, gone.tolist()) if not g]
                else:
                    words_left = words
                rows.append((len(words), removed, b" ".join(words_left).decode()))
            columns = list(zip(*rows)) if rows else [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    return (docs.join(_by_document(found), "doc_id", "left")
            .mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept_text string"))


def _by_document(found: DataFrame) -> DataFrame:
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list("places")).alias("places"))


def cut_repeated_passages(spark, folder: str) -> DataFrame:
    """Words removed from, and a digest of what is left of, every document of the corpus."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
