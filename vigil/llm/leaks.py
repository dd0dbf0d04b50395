"""Find copies of benchmark items in training documents.

A copy is a Smith-Waterman alignment over words, so copies with changed,
missing or added words score high while shared phrases do not.  Pairs of words
that stand next to each other, or with one word between them, are the seeds
that say where to align.

A copy that reaches the score ``s`` of an item of ``n`` words must hold at
least ``s * n - 1`` of the item's seeds: each edit between two matching words
costs a point, and the points run out before more of them can be two edits
apart.  So an item can do without all but one of that many, and its most
frequent ones in the corpus are left out, without missing a copy.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import Words, mix, return_memory, words_of

LEAST_WORDS = 3
LEAST_SCORE = 0.5
BLOCK_BYTES = 4 << 20
_FILTER = 1 << 22
_SAME, _OTHER, _GAP = 2, -1, -1
_SECOND = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Items:
    """A bounded block of benchmark items with their seeds."""

    ids: np.ndarray
    words: list[np.ndarray]
    grams: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    filter: np.ndarray

    def keep(self, chosen: np.ndarray) -> Items:
        grams = self.grams[chosen]
        marks = np.zeros(_FILTER, bool)
        marks[grams & np.uint64(_FILTER - 1)] = True
        return Items(self.ids, self.words, grams, self.owners[chosen], self.places[chosen], marks)

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of these hashes that may be seeds."""
        return np.flatnonzero(self.filter[hashes & np.uint64(_FILTER - 1)])


def _seeds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all pairs of words at most one word apart in a text, and where each pair begins."""
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    hashes, places = [], []
    for step in (1, 2):
        first = np.flatnonzero(np.arange(len(ends)) + step < ends)
        hashes.append(mix(words.hashes[first] + words.hashes[first + step] * _SECOND))
        places.append(first)
    return np.concatenate(hashes), np.concatenate(places)


def _items(ids: list[int], texts: list[str]) -> Items:
    words = next(words_of(np.array(ids, np.int64), pa.array(texts, pa.string()), lower=True, most_bytes=2**62))
    hashes, places = _seeds(words)
    owners = words.owners()[places]
    order = np.flatnonzero(np.diff(words.bounds)[owners] >= LEAST_WORDS)
    order = order[np.argsort(hashes[order], kind="stable")]
    parts = [words.hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    owners, places = owners[order], places[order]
    block = Items(words.ids, parts, hashes[order], owners, places - words.bounds[owners], np.zeros(0, bool))
    return block.keep(np.arange(len(order)))


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """Best local alignment as a share of the item's own score, and the word of the text where it ends."""
    steps = np.arange(len(text) + 1) * -_GAP
    row = np.zeros(len(text) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        new = np.zeros_like(row)
        np.maximum(row[:-1] + np.where(text == word, _SAME, _OTHER), row[1:] + _GAP, out=new[1:])
        # A gap in the item continues the best score to its left, less one for each step.
        row = np.maximum(np.maximum.accumulate(new + steps) - steps, 0)
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax()) - 1
    return best / (_SAME * len(item)), end


def _frequencies(docs: DataFrame, items: Items) -> np.ndarray:
    """How often each of the items' seeds occurs in the whole corpus."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches):
        known = shared.value
        first = np.unique(known.grams)
        total = np.zeros(len(first) + 1, np.int64)
        for batch in batches:
            for words in words_of(batch["doc_id"].to_numpy(), batch["text"], lower=True):
                found, _ = _seeds(words)
                found = found[known.hits(found)]
                at = np.minimum(np.searchsorted(first, found), max(len(first) - 1, 0))
                total += np.bincount(at[first[at] == found] if len(first) else at, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["gram", "times"])

    rows = docs.mapInArrow(count, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times")).collect()
    first, which = np.unique(items.grams, return_inverse=True)
    times = np.zeros(len(first), np.int64)
    for row in rows:
        times[row["gram"]] = row["times"]
    return times[which]


def _enough_seeds(items: Items, times: np.ndarray, least_score: float) -> np.ndarray:
    """The seeds at each item's rarest places, as many as every copy with the least score must meet."""
    sizes = np.array([len(w) for w in items.words], np.int64)
    starts = np.cumsum(sizes) - sizes
    place = starts[items.owners] + items.places
    frequency = np.bincount(place, times, minlength=int(sizes.sum()))
    met = np.ceil(least_score * sizes - 1 - 1e-9).astype(np.int64)
    kept = sizes - 1 - np.maximum(met - 1, 0)
    used = np.unique(place)
    owner = np.repeat(np.arange(len(sizes)), sizes)[used]
    order = np.lexsort((used, frequency[used], owner))
    rank = np.arange(len(used)) - np.searchsorted(owner, owner)
    chosen = np.zeros(int(sizes.sum()), bool)
    chosen[used[order]] = rank < kept[owner]
    return np.flatnonzero(chosen[place])


def _search(docs: DataFrame, items: Items, least_score: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def compare(batches):
        known = shared.value
        for batch in batches:
            found = []
            for words in words_of(batch["doc_id"].to_numpy(), batch["text"], lower=True):
                hashes, places = _seeds(words)
                at = known.hits(hashes)
                hashes, at = hashes[at], places[at]
                low = np.searchsorted(known.grams, hashes)
                many = np.searchsorted(known.grams, hashes, side="right") - low
                at, seed = np.repeat(at, many), np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
                texts = np.searchsorted(words.bounds, at, side="right") - 1
                # Seeds of one copy lie near one diagonal; each run of near diagonals is aligned once.
                begins = at - known.places[seed]
                order = np.lexsort((begins, known.owners[seed], texts))
                best = {}
                last = None
                for text, item, begin in zip(texts[order].tolist(), known.owners[seed][order].tolist(), begins[order].tolist()):
                    if last and last[:2] == (text, item) and begin <= last[2]:
                        continue
                    size = len(known.words[item])
                    # More added words than this cost a perfect copy its score.
                    slack = math.ceil(_SAME * size * (1 - least_score)) + 1
                    last = text, item, begin + slack // 2
                    a = max(begin - slack, int(words.bounds[text]))
                    b = min(last[2] + size + slack, int(words.bounds[text + 1]))
                    # The score is never above the share of the item's words that occur here at all.
                    if np.isin(known.words[item], words.hashes[a:b]).sum() / size < least_score:
                        continue
                    score, end = align(known.words[item], words.hashes[a:b])
                    if score >= least_score and score > best.get((text, item), (0, 0))[0]:
                        best[text, item] = score, a + end - int(words.bounds[text])
                found += [(int(words.ids[t]), int(known.ids[i]), s, e) for (t, i), (s, e) in best.items()]
            columns = list(zip(*found)) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                names=["doc_id", "item_id", "score", "last_word"])
            return_memory()

    return docs.mapInArrow(compare, "doc_id long, item_id long, score double, last_word long")


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Documents that hold a copy of a benchmark item: ``doc_id, item_id, score, last_word``.

    Takes ``doc_id, text`` and ``item_id, text``.  ``score`` is the alignment's
    share of a perfect copy's, ``last_word`` where in the document it ends; each
    document and item has its best copy only.  Every copy of two words or more
    that reaches ``least_score`` is found.  Letters A-Z match in either case.  Null or empty texts and rows without an id hold nothing, and items of fewer than three words
    are not looked for.  Items go to the tasks in blocks of bounded size, and
    the corpus is read twice for each block.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null")
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter(
        "item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect() if size else []
        if not rows:
            continue
        held = _items([r["item_id"] for r in rows], [r["text"] for r in rows])
        part = _search(docs, held.keep(_enough_seeds(held, _frequencies(docs, held), least_score)), least_score)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, last_word long")
    return found.groupBy("doc_id", "item_id").agg(
        F.max(F.struct("score", "last_word")).alias("best")).select("doc_id", "item_id", "best.*")


def find_benchmark_copies(spark, folder: str) -> DataFrame:
    """Every document of the corpus with a copy of a benchmark item."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
