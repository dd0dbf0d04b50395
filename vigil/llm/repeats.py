"""Find the hashed keys of texts that occur elsewhere in the corpus.

Every task settles the keys of a run of texts among themselves before anything
is shuffled: a key that many texts of the run share travels once.  The rest
goes to a slice of the key space as packed arrays, a few bytes a key, and meets
the keys of all other runs there; only the places of repeated keys come back.
The number of slices follows the size of the corpus, so what one task holds
does not grow with the input.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import return_memory

SLICE_BYTES = 16 << 20
LEAST_SLICES = 64
ANY, EARLIER_TEXT, EARLIER_PLACE = "any", "earlier text", "earlier place"
_PACKED = "slice int, keys binary, texts binary, places binary, docs binary"
_FOUND = "doc_id long, places array<int>"


@dataclass
class Keys:
    """Keys of some texts: ``texts`` are positions in ``ids``, ``places`` say where in the text.

    ``weak`` keys match only keys that are not weak.  ``settled`` holds texts
    and places that are known to repeat already.
    """

    ids: np.ndarray
    keys: np.ndarray
    texts: np.ndarray
    places: np.ndarray
    weak: np.ndarray | None = None
    settled: tuple[np.ndarray, np.ndarray] | None = None


def slice_count(docs: DataFrame, text: str = "text") -> int:
    """Slices for the keys of these texts, about 16 MB of text each."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(LEAST_SLICES, math.ceil(size / SLICE_BYTES))


def settle(keys, docs, places, weak, rule) -> tuple[np.ndarray, np.ndarray]:
    """Which keys repeat one before them, and which keys others still have to be compared with."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(keys)))
    hit, lead = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    if not len(keys):
        return hit, lead
    if rule == ANY:
        # One key stands for those that are settled; weak ones alone settle nothing.
        strong = np.ones(len(keys), bool) if weak is None else ~weak[order]
        hit[order] = np.repeat((sizes > 1) & np.logical_or.reduceat(strong, starts), sizes)
        ahead = np.flatnonzero(strong)
        group = np.repeat(starts, sizes)[ahead]
        lead[order[ahead[np.append(True, group[1:] != group[:-1])[:len(ahead)]]]] = True
        return hit, lead
    rank = docs
    if rule == EARLIER_PLACE:
        rank = np.empty(len(keys), np.int64)
        by_place = np.lexsort((places, docs))
        moved = (np.diff(docs[by_place]) != 0) | (np.diff(places[by_place]) != 0)
        rank[by_place] = np.append(0, np.cumsum(moved))
    rank, last = rank[order], np.iinfo(np.int64).max
    strong = rank if weak is None else np.where(weak[order], last, rank)
    first_strong = np.repeat(np.minimum.reduceat(strong, starts), sizes)
    first = np.repeat(np.minimum.reduceat(rank, starts), sizes)
    hit[order] = rank > np.where(strong == last, first_strong, first)
    lead[order] = (strong == first_strong) & (strong != last)
    return hit, lead


def _ints(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in two bytes each where all fit, else in four."""
    return values.astype(np.uint16 if not len(values) or values.max() < 65536 else np.uint32).tobytes()


def _row(slot: int, keys: bytes, texts, places, ids) -> tuple:
    present, texts = np.unique(texts, return_inverse=True)
    return slot, keys, _ints(texts), _ints(places), ids[present].astype(np.int64).tobytes()


def _packed_rows(run: Keys, rule: str, slices: int) -> Iterator[tuple]:
    hit, lead = settle(run.keys, run.ids[run.texts], run.places, run.weak, rule)
    texts, places = run.texts[hit], run.places[hit]
    if run.settled is not None:
        texts, places = np.append(texts, run.settled[0]), np.append(places, run.settled[1])
    if len(texts):
        yield _row(-1 - int(run.ids[0]) % slices, b"", texts, places, run.ids)
    send = np.flatnonzero(~hit | lead)
    slots = (run.keys[send] >> np.uint64(40)) % np.uint64(slices)
    order = np.argsort(slots.astype(np.uint16) if slices < 65536 else slots, kind="stable")
    send, slots = send[order], slots[order]
    weak = 0 if run.weak is None else run.weak[send]
    codes = run.places[send] * 4 + weak * 2 + ~hit[send]
    kind = np.uint32 if rule == ANY else np.uint64
    filled, starts = np.unique(slots, return_index=True)
    for slot, a, b in zip(filled.tolist(), starts.tolist(), [*starts[1:].tolist(), len(send)]):
        yield _row(slot, run.keys[send[a:b]].astype(kind).tobytes(), run.texts[send[a:b]],
                   codes[a:b], run.ids)


def _meet(table: pa.Table, rule: str) -> pa.Table:
    """What repeats in one slice, as one row per document."""
    parts = []
    for row in table.to_pylist():
        ids = np.frombuffer(row["docs"], np.int64)
        texts = np.frombuffer(row["texts"], np.uint16 if len(ids) <= 65536 else np.uint32)
        width = len(row["places"]) // len(texts)
        parts.append((ids[texts], np.frombuffer(row["places"], np.uint16 if width == 2 else np.uint32),
                      np.frombuffer(row["keys"], np.uint32 if rule == ANY else np.uint64)))
    docs, codes, keys = (np.concatenate([p[i] for p in parts]) for i in range(3))
    codes = codes.astype(np.int64)
    if table["slice"][0].as_py() >= 0:
        weak = (codes & 2) > 0
        hit, _ = settle(keys, docs, codes >> 2, weak if weak.any() else None, rule)
        hit &= (codes & 1) > 0
        docs, codes = docs[hit], codes[hit] >> 2
    order = np.argsort(docs, kind="stable")
    ids, starts = np.unique(docs[order], return_index=True)
    places = pa.ListArray.from_arrays(pa.array(np.append(starts, len(docs)).astype(np.int32)),
                                      pa.array(codes[order].astype(np.int32)))
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "places": places})


def repeats(docs: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[Keys]],
            rule: str, slices: int) -> DataFrame:
    """Places of the keys that repeat: ``doc_id, places``, in several rows a document.

    With ``ANY`` a key repeats if it occurs again anywhere and one of them is not weak; keys are then
    compared on 32 bits and their slice, so a rare place may be none (a filter
    to be followed by an exact test).  With ``EARLIER_TEXT`` a key repeats one
    of a smaller document id, with ``EARLIER_PLACE`` one at a smaller document
    id or place; both compare all 64 bits.
    """

    def split(batches):
        for batch in batches:
            for run in keys_of(batch):
                rows = list(_packed_rows(run, rule, slices))
                if rows:
                    columns = list(zip(*rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[0], pa.int32()),
                         *(pa.array(c, pa.binary()) for c in columns[1:])],
                        names=["slice", "keys", "texts", "places", "docs"])
            return_memory()

    def meet(table):
        found = _meet(table, rule)
        return_memory()
        return found

    return docs.mapInArrow(split, _PACKED).groupBy("slice").applyInArrow(meet, _FOUND)
