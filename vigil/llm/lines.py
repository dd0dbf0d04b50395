"""Remove lines that nearly repeat an earlier line of the corpus.

Two lines nearly repeat each other if few edits turn one into the other: one
word in eight may be changed, and one of these edits may add or leave out a
word.  Every line emits hashed keys of what is left of it after deletions, and
near repeats meet on an equal key.

* Lines up to fifteen words allow one edit.  They emit a key for every way to
  leave out one word.  The place of the missing word is part of the keys that
  compare lines of equal length, so an equal key proves the edit distance.
* Longer lines allow more edits, and the ways to leave out several words are
  too many.  A line with ``k`` edits is cut into ``k + 1`` pieces, of which one
  stays whole; a variant leaves out all pieces but one.  Lines that meet on such
  a key carry their word hashes along, and their edit distance is verified.

A first pass on the pieces alone drops the lines that nothing resembles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vigil.llm.repeats import ANY, EARLIER_PLACE, Keys, settle, repeats, slice_count
from vigil.llm.words import PIECE_BYTES, Words, _power, mix, return_memory, runs_of_rows, words_of

#: Lines of fewer words are removed only if they repeat exactly; longer ones may differ by an edit for this many words.
LEAST_EDITED_WORDS = 8
MOST_EDITS = 15
#: Lines from this length on allow more than one edit.
LONG_WORDS = 2 * LEAST_EDITED_WORDS
#: The pieces of a line have numbers below this, whatever they are compared with.
_PIECES = 64
#: Words that are compared at a time.
_COMPARED = 1 << 20
_LINES = pa.schema([("slice", pa.int32()), *((name, pa.binary()) for name in (
    "keys", "owners", "docs", "numbers", "sizes", "words"))])
_KEPT = "text string, n_lines int, n_removed int"
_SHORT, _SWAP = np.uint64(0xA0761D6478BD642F), np.uint64(0x8EBC6AF09C88C6E3)


class _Lines:
    """Hashes of word runs inside lines, each line being one text of ``words``."""

    def __init__(self, words: Words):
        self.first, self.end = words.bounds[:-1], words.bounds[1:]
        self.size = self.end - self.first
        self.sums = np.zeros(len(words.hashes) + 1, np.uint64)
        np.cumsum(words.hashes * _power("up", len(words.hashes)), out=self.sums[1:])
        self.down = _power("down", len(words.hashes) + 2)

    def run(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[begin]) * self.down[begin]

    def whole(self) -> np.ndarray:
        """Key of each whole line; short lines have keys of their own kind."""
        keys = mix(self.run(self.first, self.end) + self.size.astype(np.uint64))
        return np.where(self.size < LEAST_EDITED_WORDS, keys ^ _SHORT, keys)

    def without(self, line: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Key of each given line with the word at ``place`` left out."""
        a, b, i = self.first[line], self.end[line], self.first[line] + place
        rest = (self.sums[b] - self.sums[i + 1]) * self.down[a + 1]
        return mix(self.run(a, i) + rest + (self.size[line] - 1).astype(np.uint64))

    def pieces(self, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of the pieces of lines, their lines and their numbers.

        A line is compared with others of its length, and as the shorter one
        with lines of one word more, of at least ``least`` words.  As the
        shorter one it has the pieces of the longer one, before the added word
        and after it; these have numbers from 16 on.
        """
        keys, owners, numbers = [], [], []
        for role, (more, shift) in enumerate([(0, 0), (1, 0), (1, 1)]):
            at = np.flatnonzero((self.size + more >= least) & (self.size >= LEAST_EDITED_WORDS))
            counts = most_edits(self.size[at] + more) + 1
            line, count = np.repeat(at, counts), np.repeat(counts, counts)
            number = np.arange(len(line)) - np.repeat(np.cumsum(counts) - counts, counts)
            length = self.size[line] + more
            begin, end = number * length // count - shift, (number + 1) * length // count - shift
            inside = (begin >= 0) & (end <= self.size[line])
            line, number, length = line[inside], number[inside], length[inside]
            run = self.run(self.first[line] + begin[inside], self.first[line] + end[inside])
            keys.append(mix(run + mix((length * 16 + number).astype(np.uint64))))
            owners.append(line)
            numbers.append(number + 16 * role)
        return np.concatenate(keys), np.concatenate(owners), np.concatenate(numbers)


def most_edits(size: np.ndarray) -> np.ndarray:
    """Edits that near repeats may differ by, where the longer line has ``size`` words."""
    return np.minimum(size // LEAST_EDITED_WORDS, MOST_EDITS)


def _lines_of(batch: pa.RecordBatch, most_bytes: int):
    """Lines of runs of texts as texts of their own, with their documents and numbers."""
    for run in runs_of_rows(batch, most_bytes):
        split = pc.split_pattern(run["text"], "\n")
        counts = pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False)
        docs = np.repeat(run["doc_id"].to_numpy(), counts)
        numbers = np.arange(len(docs)) - np.repeat(np.cumsum(counts) - counts, counts)
        for words in words_of(np.arange(len(docs)), split.flatten(), most_bytes=most_bytes):
            yield docs[words.ids], numbers[words.ids], words


def _piece_keys(batch: pa.RecordBatch):
    """Whole short lines, and the pieces of the others."""
    for docs, numbers, words in _lines_of(batch, 2 * PIECE_BYTES):
        lines = _Lines(words)
        short = np.flatnonzero((lines.size > 0) & (lines.size < LEAST_EDITED_WORDS))
        keys, owners, pieces = lines.pieces(LEAST_EDITED_WORDS)
        ids, texts = np.unique(docs, return_inverse=True)
        yield Keys(ids, np.append(lines.whole()[short], keys), texts[np.append(short, owners)],
                   np.append(numbers[short] * _PIECES, numbers[owners] * _PIECES + pieces),
                   np.append(np.zeros(len(short), bool), pieces >= 16))


class _Places:
    """Places in documents, from a column of lists."""

    def __init__(self, ids: pa.Array, places: pa.ListArray, unit: int = 1):
        self.ids = np.unique(ids.to_numpy())
        owners = np.repeat(ids.to_numpy(), pc.fill_null(pc.list_value_length(places), 0).to_numpy())
        self.codes = np.unique(self._code(owners, places.flatten().to_numpy() // unit))

    def _code(self, docs: np.ndarray, places: np.ndarray) -> np.ndarray:
        return (np.searchsorted(self.ids, docs) << 32) + places

    def hold(self, docs: np.ndarray, places: np.ndarray) -> np.ndarray:
        return np.isin(self._code(docs, places), self.codes)


def _variant_keys(batch: pa.RecordBatch):
    """The chosen lines and, of each line with one edit that is not yet a plain repeat, all its variants."""
    wanted = _Places(batch["doc_id"], batch["places"], _PIECES)
    # Every word may become two keys here, so the runs are shorter.
    for docs, numbers, words in _lines_of(batch, 3 * PIECE_BYTES // 2):
        lines = _Lines(words)
        at = np.flatnonzero(wanted.hold(docs, numbers) & (lines.size > 0))
        whole = lines.whole()[at]
        again, _ = settle(whole, docs[at], numbers[at], None, EARLIER_PLACE)
        settled, at, whole = at[again], at[~again], whole[~again]
        edited = at[(lines.size[at] >= LEAST_EDITED_WORDS) & (lines.size[at] < LONG_WORDS)]
        line = np.repeat(edited, lines.size[edited])
        place = np.arange(len(line)) - np.repeat(np.cumsum(lines.size[edited]) - lines.size[edited], lines.size[edited])
        shorter = lines.without(line, place)
        swapped = mix((shorter ^ _SWAP) + place.astype(np.uint64))
        owners = np.concatenate([at, line, line])
        weak = np.zeros(len(owners), bool)
        weak[len(at):len(at) + len(line)] = True
        ids, texts = np.unique(docs, return_inverse=True)
        yield Keys(ids, np.concatenate([whole, shorter, swapped]), texts[owners], numbers[owners], weak,
                   (texts[settled], numbers[settled]))


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of runs, end to end."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _sent_words(hashes: np.ndarray) -> bytes:
    """Word hashes in three bytes each, enough to tell the words of two lines apart place by place."""
    return hashes.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()


def _received_words(sent: bytes) -> np.ndarray:
    hashes = np.zeros((len(sent) // 3, 4), np.uint8)
    hashes[:, :3] = np.frombuffer(sent, np.uint8).reshape(-1, 3)
    return hashes.view("<u4").ravel()


def _long_lines(batch: pa.RecordBatch, slices: int):
    """Long lines that are no plain repeats, with their words, for each slice that one of their shared pieces is in."""
    wanted, gone = _Places(batch["doc_id"], batch["places"]), _Places(batch["doc_id"], batch["repeated"])
    for docs, numbers, words in _lines_of(batch, 3 * PIECE_BYTES // 2):
        lines = _Lines(words)
        # A line of one edit may have gone as a near repeat, and can still be what a longer one repeats.
        left = (lines.size < LONG_WORDS) | ~gone.hold(docs, numbers)
        keys, owners, pieces = lines.pieces(LONG_WORDS)
        shared = np.flatnonzero(left[owners] & wanted.hold(docs[owners], numbers[owners] * _PIECES + pieces))
        slots = (keys[shared] >> np.uint64(40)) % np.uint64(slices)
        order = np.argsort(slots, kind="stable")
        shared, slots = shared[order], slots[order]
        filled, starts = np.unique(slots, return_index=True)
        rows = []
        for slot, a, b in zip(filled.tolist(), starts.tolist(), [*starts[1:].tolist(), len(shared)]):
            sent, line = np.unique(owners[shared[a:b]], return_inverse=True)
            hashes = words.hashes[_spans(lines.first[sent], lines.size[sent])]
            shorter = pieces[shared[a:b]] >= 16
            rows.append((slot, keys[shared[a:b]].tobytes(), (line * 2 + shorter).astype(np.uint32).tobytes(),
                         docs[sent].astype(np.int64).tobytes(), numbers[sent].astype(np.uint32).tobytes(),
                         lines.size[sent].astype(np.uint32).tobytes(), _sent_words(hashes)))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), _LINES.types)],
                                             schema=_LINES)


def _near(words: np.ndarray, first: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the lines ``a`` and ``b``, at most one word apart in length, are within the edit bound."""
    near = np.zeros(len(a), bool)
    ends = np.cumsum(np.minimum(size[a], size[b]))
    at = 0
    while at < len(a):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _COMPARED, side="right")))
        longer = np.where(size[a[at:to]] >= size[b[at:to]], a[at:to], b[at:to])
        other = a[at:to] + b[at:to] - longer
        length, more = size[other], size[longer] - size[other]
        x, y = _spans(first[longer], length), _spans(first[other], length)
        begins = np.cumsum(length) - length
        before = (words[x] != words[y]).astype(np.int64)
        after = (words[x + np.repeat(more, length)] != words[y]).astype(np.int64)
        # With the added word at a place, words before it are compared in line and those after it moved by one.
        saved = np.cumsum(before - after)
        saved = np.minimum.reduceat(saved, begins) - np.append(0, saved)[begins]
        edits = np.add.reduceat(after, begins) + np.minimum(saved, 0) + more
        near[at:to] = edits <= most_edits(size[longer])
        at = to
    return near


def _compare_lines(table: pa.Table) -> pa.Table:
    """The lines of one slice that nearly repeat an earlier one on an equal piece."""
    parts, total = [], 0
    for row in table.to_pylist():
        owners, numbers, sizes = (np.frombuffer(row[c], np.uint32) for c in ("owners", "numbers", "sizes"))
        docs = np.frombuffer(row["docs"], np.int64)
        parts.append((np.frombuffer(row["keys"], np.uint64), owners.astype(np.int64) + 2 * total, docs,
                      numbers.astype(np.int64), sizes.astype(np.int64), _received_words(row["words"])))
        total += len(docs)
    keys, owners, docs, numbers, size, words = (np.concatenate([p[i] for p in parts]) for i in range(6))
    first = np.cumsum(size) - size
    line, shorter = owners >> 1, (owners & 1) > 0
    order = np.lexsort((numbers[line], docs[line], keys))
    keys, line, shorter = keys[order], line[order], shorter[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    other = np.repeat(heads, np.diff(np.append(heads, len(keys))))
    found = np.zeros(len(size), bool)
    # Each line meets the earlier ones of its piece in turn, from the first on, until one is near.
    left = np.flatnonzero(other < np.arange(len(keys)))
    while len(left):
        a, b = line[left], line[other[left]]
        apart = (docs[a] != docs[b]) | (numbers[a] != numbers[b])
        compared = np.flatnonzero(apart & ~(shorter[left] & shorter[other[left]]))
        found[a[compared[_near(words, first, size, a[compared], b[compared])]]] = True
        other[left] += 1
        left = left[~found[line[left]] & (other[left] < left)]
    return pa.table({"doc_id": pa.array(docs[found], pa.int64()),
                     "places": pa.array(numbers[found].astype(np.int32)[:, None].tolist(), pa.list_(pa.int32()))})


def _near_repeats(docs: DataFrame, slices: int) -> DataFrame:
    """Long lines that nearly repeat an earlier one: ``doc_id, places``, in several rows a document."""

    def split(batches):
        for batch in batches:
            yield from _long_lines(batch, slices)
            return_memory()

    def meet(table):
        found = _compare_lines(table)
        return_memory()
        return found

    return (docs.mapInArrow(split, from_arrow_schema(_LINES)).groupBy("slice")
            .applyInArrow(meet, "doc_id long, places array<int>"))


def _without_lines(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
    rows = []
    for text, gone in zip(texts, places):
        if text is None or gone is None:
            rows.append((text, 0 if text is None else text.count("\n") + 1, 0))
            continue
        lines, gone = text.split("\n"), set(gone.tolist())
        rows.append(("\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_removed"])


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Each document without the lines that nearly repeat an earlier one.

    Takes ``doc_id, text``; returns ``doc_id, text, n_lines, n_removed``.  A
    line goes if an earlier line, by document id and then position, has the
    same words, or, where both have eight words or more, differs by at most one
    edit for every eight words of the longer line, fifteen in all.  An edit
    changes a word in its place; one of them may add or leave out a word.
    Lines are judged on the input.  Lines without words stay.  A null text
    stays null and has no lines.  Rows that repeat a document id are one
    document's lines at equal places, so they lose the same lines.  Rows without
    a document id are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null")
    slices = slice_count(docs)

    def gathered(found: DataFrame) -> DataFrame:
        return found.groupBy("doc_id").agg(
            F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))

    alike = docs.join(gathered(repeats(docs, _piece_keys, ANY, slices)), "doc_id")
    found = gathered(repeats(alike, _variant_keys, EARLIER_PLACE, slices))
    near = _near_repeats(alike.join(found.withColumnRenamed("places", "repeated"), "doc_id", "left"), slices)
    found = gathered(found.unionByName(near))
    return (docs.join(found, "doc_id", "left")
            .select("doc_id", F.pandas_udf(_without_lines, _KEPT)("text", "places").alias("kept"))
            .select("doc_id", "kept.*"))


def drop_repeated_lines(spark, folder: str) -> DataFrame:
    """Every document of the corpus without its repeated and nearly repeated lines."""
    return remove_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
