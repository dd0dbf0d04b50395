"""Identify the language of whole texts by their nearest centroid.

Texts become unit vectors of hashed letter pairs and triples, weighted by
frequency and rarity.  Each language has several centroids, clustered from a
bounded sample of labelled texts, so that different kinds of text in one
language keep their own.  A text takes the language of the centroid with the
largest cosine, and is rejected where that cosine is below what labelled texts
of its length reach.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import return_memory, text_bytes

UNKNOWN = "und"
_CELLS = 4096
#: Lengths of texts are told apart by powers of two.
_LENGTHS = 24
#: A bound is this share of the cosine that all but one in a hundred labelled texts reach.
_MARGIN = 0.85
#: Fewer labelled texts say nothing about a bound.
_LEAST_TEXTS = 50
_LETTERS = np.zeros(256, np.uint32)
_LETTERS[97:123] = np.arange(1, 27)
_LETTERS[65:91] = np.arange(1, 27)
_LETTERS[128:] = np.arange(27, 155)


@dataclass
class LanguageModel:
    """Centroids as unit rows, the language of each, the weight of each cell, and least cosines by centroid and length."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least_cosines: np.ndarray


def _counts(data: np.ndarray) -> np.ndarray:
    """Letter pairs and triples of one text by hashed cell; runs of other bytes are one break."""
    codes = _LETTERS[data]
    if len(codes) < 2:
        return np.zeros(_CELLS, np.float32)
    pairs = codes[:-1] * np.uint32(155) + codes[1:]
    triples = pairs[:-1] * np.uint32(155) + codes[2:]
    cells = [(x * np.uint32(2654435761)) >> np.uint32(20) for x in (pairs[pairs > 0], triples[triples > 0] + np.uint32(7))]
    return np.bincount(np.concatenate(cells), minlength=_CELLS).astype(np.float32)


def _vectors(batch_text: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(batch_text)
    edges = offsets.tolist()
    rows = [_counts(data[a:b]) for a, b in zip(edges[:-1], edges[1:])]
    return np.log1p(np.stack(rows)) if rows else np.zeros((0, _CELLS), np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _lengths(x: np.ndarray) -> np.ndarray:
    """The length class of each text, by its number of letter pairs and triples."""
    return np.minimum(np.log2(np.expm1(x).sum(axis=1) + 1.001).astype(np.int64), _LENGTHS - 1)


def _cluster(x: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means that starts from texts far from each other."""
    centres = x[:1]
    while len(centres) < min(count, len(x)):
        centres = np.vstack([centres, x[np.argmin((x @ centres.T).max(axis=1))]])
    for _ in range(12):
        near = np.argmax(x @ centres.T, axis=1)
        centres = _unit(np.stack([x[near == i].sum(axis=0) if (near == i).any() else centres[i]
                                  for i in range(len(centres))]))
    return centres


def _least_cosines(sample: DataFrame, languages: np.ndarray, sums: np.ndarray, weights: np.ndarray,
                   floor: float) -> np.ndarray:
    """What cosine a text needs, from the labelled texts and their beginnings of all lengths.

    ``sums`` are the centroids before scaling.  Each text is taken out of its
    own centroid first, as it would be closer to that than any new text.
    """
    shared = sample.sparkSession.sparkContext.broadcast((languages, sums, weights))

    def measure(batches):
        languages, sums, weights = shared.value
        centroids = _unit(sums)
        for batch in batches:
            near, lengths, cosines = [], [], []
            for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                data = text.encode()
                sizes = [int(2 ** (i / 2)) for i in range(6, 2 * _LENGTHS) if 2 ** (i / 2) < len(data)]
                x = _vectors(pa.array([data, *(data[:size] for size in sizes)], pa.binary()).view(pa.string()))
                unit = _unit(x * weights)
                own = np.flatnonzero(languages == language)
                if not len(own):
                    continue
                others = centroids[own]
                home = (others @ unit[0]).argmax()
                rest = sums[own[home]] - unit[0]
                others[home] = rest / np.linalg.norm(rest) if np.linalg.norm(rest) > 0.01 else 0
                found = unit @ others.T
                known = found.max(axis=1) > 0
                near += own[found.argmax(axis=1)][known].tolist()
                lengths += _lengths(x)[known].tolist()
                cosines += found.max(axis=1)[known].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(near, pa.int32()), pa.array(lengths, pa.int32()),
                                              pa.array(cosines, pa.float32())], names=["near", "length", "cosine"])
            return_memory()

    rows = sample.mapInArrow(measure, "near int, length int, cosine float").toPandas()
    near, length, cosine = (rows[c].to_numpy() for c in ("near", "length", "cosine"))
    least = np.full((len(languages), _LENGTHS), floor)
    for size in range(_LENGTHS):
        # Longer texts than any labelled one need what the longest need.
        least[:, size] = least[:, max(size - 1, 0)]
        together = length == size
        if together.sum() < _LEAST_TEXTS:
            continue
        usual = np.quantile(cosine[together], 0.01)
        for i in range(len(languages)):
            alone = cosine[together & (near == i)]
            # Centroids of nearly equal texts must not keep out other texts of their language.
            own = min(usual, np.quantile(alone, 0.01)) if len(alone) >= _LEAST_TEXTS else usual
            least[i, size] = max(floor, _MARGIN * own)
    return least


def fit_languages(labelled: DataFrame, per_language: int = 500, centroids: int = 4,
                  least_cosine: float = 0.05) -> LanguageModel:
    """Learn centroids from ``doc_id, text, lang``.

    About ``per_language`` texts of each language are used, chosen by a hash
    of their id; that bounds what reaches the driver.  Rows without text or
    language do not count.  Texts with a cosine under ``least_cosine`` are
    rejected at any length, also where too few texts are labelled to learn more.
    """
    labelled = labelled.filter("lang is not null and text is not null and length(trim(text)) > 0")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    chance = F.lit(0.0)
    for language, size in sizes.items():
        chance = F.when(F.col("lang") == language, min(1.0, per_language / size)).otherwise(chance)
    sample = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < chance * (1 << 20)).select("lang", "text")

    def build(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                piece = batch.slice(at, 256)
                rows = [x.astype(np.float16).tobytes() for x in _vectors(piece["text"])]
                yield pa.RecordBatch.from_arrays([piece["lang"], pa.array(rows, pa.binary())], names=["lang", "cells"])

    rows = sorted(sample.mapInArrow(build, "lang string, cells binary").collect())
    if not rows:
        return LanguageModel([], np.zeros((0, _CELLS), np.float32), np.ones(_CELLS, np.float32),
                             np.zeros((0, _LENGTHS)))
    names = np.array([r["lang"] for r in rows])
    x = np.stack([np.frombuffer(r["cells"], np.float16) for r in rows]).astype(np.float32)
    weights = np.log((1 + len(x)) / (1 + (x > 0).sum(axis=0))).astype(np.float32) + 1
    x = _unit(x * weights)
    parts = {n: _cluster(x[names == n], centroids) for n in sorted(set(names.tolist()))}
    languages = np.array([n for n, c in parts.items() for _ in c])
    centres = np.vstack(list(parts.values())).astype(np.float32)
    sums = np.zeros_like(centres)
    for name in parts:
        own = np.flatnonzero(languages == name)
        members = x[names == name]
        np.add.at(sums, own[(members @ centres[own].T).argmax(axis=1)], members)
    return LanguageModel(languages.tolist(), centres, weights, _least_cosines(sample, languages, sums, weights, least_cosine))


def language_of(text: Column, model: LanguageModel) -> Column:
    """The language of each whole text as a struct of ``lang_pred``, ``score`` and ``accepted``."""

    def predict(texts: pa.Array) -> pa.Array:
        names, scores, accepted = [], [], []
        for at in range(0, len(texts), 256):
            piece = texts.slice(at, 256)
            counts = _vectors(piece)
            x = _unit(counts * model.weights)
            cosines = x @ model.centroids.T if model.languages else np.zeros((len(x), 1), np.float32)
            best = cosines.argmax(axis=1)
            near = np.clip(cosines[np.arange(len(x)), best], 0, 1).astype(np.float64)
            lettered = np.array([any(map(str.isalpha, t or "")) for t in piece.to_pylist()], bool) & bool(model.languages)
            names += [model.languages[i] if ok else UNKNOWN for i, ok in zip(best.tolist(), lettered.tolist())]
            scores.append(np.where(lettered, near, 0))
            accepted.append(lettered & (near >= model.least_cosines[best, _lengths(counts)] if model.languages else False))
        return_memory()
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores or [[]]), pa.float64()),
             pa.array(np.concatenate(accepted or [[]]).astype(bool))], names=["lang_pred", "score", "accepted"])

    return F.arrow_udf(predict, "lang_pred string, score double, accepted boolean")(text.cast("string"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every text: ``doc_id, lang_pred, score, accepted``.

    Only ``text`` is looked at, in full.  ``score`` is the cosine to the nearest
    centroid, from 0 to 1.  A null text, or one without a letter, is ``und``
    with score 0.  ``accepted`` is false for those and for texts farther from
    every centroid than labelled texts of their length.
    """
    return docs.select("doc_id", language_of(F.col("text"), model).alias("found")).select("doc_id", "found.*")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def predict_document_languages(spark, folder: str) -> DataFrame:
    """The predicted language of every document, from a model that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_languages(docs.filter(~held_out(F.col("doc_id"))))
    return identify_languages(docs, model).withColumn("held_out", held_out(F.col("doc_id")))
