"""Encode and decode texts with a merge-type SentencePiece vocabulary.

A text is cut before each run of spaces, which no piece of the vocabulary
crosses, and every word is merged on its own: an agenda holds the adjacent
pairs of symbols that form a piece, and the best-scored pair, leftmost on
ties, is merged until none is left.  Characters outside the vocabulary become
byte pieces.  New words of equal length go through their agendas side by side,
one merge each at a time.  Merged words are remembered, and each new one is checked against
the sentencepiece library before it is used.
"""

from __future__ import annotations

import hashlib
import os
import re
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import PIECE_BYTES, return_memory, runs_of_rows

SPACE = "▁"
NEVER = 2**31 - 1
LONGEST_ROW = 40
_KEPT_WORDS = 140_000
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PairTable:
    """What two adjacent symbols merge into, and in which order, for whole arrays of pairs."""

    def __init__(self, ranks: dict[str, float]):
        self.symbols = sorted({*ranks, *chain.from_iterable(ranks), *map(chr, range(128))})
        number = {s: i for i, s in enumerate(self.symbols)}
        order = {score: i for i, score in enumerate(sorted(set(ranks.values())))}
        self.characters = np.full(0x110000, -1, np.int32)
        for s, i in number.items():
            if len(s) == 1:
                self.characters[ord(s)] = i
        pairs = [(number[p[:i]], number[p[i:]], order[score], number[p]) for p, score in ranks.items()
                 for i in range(1, len(p)) if p[:i] in number and p[i:] in number]
        left, right, rank, merged = (np.array(x, np.int64) for x in zip(*pairs))
        self.bits = max(8, len(pairs).bit_length() + 1)
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full((1 << self.bits, 2), NEVER, np.int32)
        keys, waiting = left << 32 | right, np.arange(len(pairs))
        slots = self._slot(keys)
        while len(waiting):
            free = waiting[self.keys[slots[waiting]] < 0]
            self.keys[slots[free]] = keys[free]
            placed = waiting[self.keys[slots[waiting]] == keys[waiting]]
            self.values[slots[placed], 0], self.values[slots[placed], 1] = rank[placed], merged[placed]
            waiting = waiting[self.keys[slots[waiting]] != keys[waiting]]
            slots[waiting] = (slots[waiting] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def slots(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Table rows of these pairs; pairs that never merge get an empty row."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._slot(keys)
        found = self.keys[slots]
        waiting = np.flatnonzero((found != keys) & (found >= 0))
        while len(waiting):
            slots[waiting] = (slots[waiting] + 1) & (len(self.keys) - 1)
            found = self.keys[slots[waiting]]
            waiting = waiting[(found != keys[waiting]) & (found >= 0)]
        return slots.reshape(left.shape)


class PieceEncoder:
    """Words to piece ids for one vocabulary file, given as bytes."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        special = {i for i in range(size) if self.library.is_control(i) or self.library.is_unknown(i)
                   or self.library.is_byte(i)}
        self.ids = {self.library.id_to_piece(i): i for i in range(size) if i not in special}
        #: Place of each piece in the order of merging: higher scores first.
        self.ranks = {p: -self.library.get_score(i) for p, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.printed = [str(i) for i in range(size)]
        self.whole_words = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.pairs = PairTable(self.ranks)
        self.numbers = np.array([self.ids.get(s, self.bytes[ord(s)] if s < "\x80" and len(s) == 1 else -1)
                                 for s in self.pairs.symbols], np.int32)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Piece ids of many words as 32-bit integers, one merge in each of them at a time.

        Words of equal length form a table whose rows are their agendas.
        """
        out = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = self.pairs.characters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        starts = np.cumsum(lengths) - lengths
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            if length > LONGEST_ROW:
                for i in rows.tolist():
                    out[i] = self.merge(words[i])
                continue
            symbols = codes[starts[rows, None] + np.arange(length)]
            strange = (symbols < 0).any(axis=1)
            for i in rows[strange].tolist():
                out[i] = self.merge(words[i])
            rows, symbols = rows[~strange], symbols[~strange]
            slots = self.pairs.slots(symbols[:, :-1], symbols[:, 1:]) if length > 1 else np.zeros((len(rows), 0), np.int64)
            while len(rows):
                ranks = self.pairs.values[slots, 0]
                at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
                each = np.arange(len(rows))
                open_ = ranks[each, at] < NEVER if ranks.shape[1] else np.zeros(len(rows), bool)
                ids = self.numbers[symbols[~open_]]
                data, width = ids.tobytes(), 4 * ids.shape[1]
                for i, begin in zip(rows[~open_].tolist(), range(0, len(data), width)):
                    out[i] = data[begin:begin + width]
                for i in rows[~open_][(ids < 0).any(axis=1)].tolist():
                    out[i] = self.merge(words[i])
                rows, at, symbols, slots = rows[open_], at[open_], symbols[open_], slots[open_]
                each, column = np.arange(len(rows)), np.arange(symbols.shape[1] - 1)
                merged = self.pairs.values[slots[each, at], 1]
                symbols = np.where(column <= at[:, None], symbols[:, :-1], symbols[:, 1:])
                symbols[each, at] = merged
                slots = np.where(column[:-1] < at[:, None], slots[:, :-1], slots[:, 1:])
                for side in (at - 1, at):
                    near = np.flatnonzero((side >= 0) & (side < slots.shape[1]))
                    slots[near, side[near]] = self.pairs.slots(symbols[near, side[near]], symbols[near, side[near] + 1])
        return out

    def merge(self, word: str) -> bytes:
        """Piece ids of one word as 32-bit integers, by the agenda."""
        ranks, symbols = self.ranks, list(word)
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(ranks[p], i, p) for i, p in enumerate(map(str.__add__, symbols, symbols[1:])) if p in ranks]
        heapify(agenda)
        while agenda:
            _, i, piece = heappop(agenda)
            j = after[i]
            left = symbols[i]
            if not left or j == end or left + symbols[j] != piece:
                continue
            symbols[i], symbols[j] = piece, ""
            k = after[i] = after[j]
            if k < end:
                before[k] = i
                pair = piece + symbols[k]
                if pair in ranks:
                    heappush(agenda, (ranks[pair], i, pair))
            h = before[i]
            if h >= 0:
                pair = symbols[h] + piece
                if pair in ranks:
                    heappush(agenda, (ranks[pair], h, pair))
        out, ids = [], self.ids
        for s in symbols:
            if s:
                known = ids.get(s)
                if known is None:
                    out.extend(self.bytes[b] for b in s.encode())
                else:
                    out.append(known)
        return np.array(out, np.int32).tobytes()

    def learn(self, words: set[str]) -> None:
        """Merge and remember words, after a check of the new ones against the library."""
        if len(self.recent) + len(words) > _KEPT_WORDS:
            self.older, self.recent = self.recent, {}
        new = []
        for word in words - self.recent.keys():
            known = self.older.get(word)
            if known is None:
                new.append(word)
            else:
                self.recent[word] = known
        merged = dict(zip(new, self.merge_words(new)))
        # The library puts one space before every text, so a word goes in without its own.
        spaced = [w for w in new if w[0] == SPACE and len(w) > 1]
        expected = self.library.encode([w[1:] for w in spaced], num_threads=1)
        flat = np.fromiter(chain.from_iterable(expected), np.int32)
        if flat.tobytes() != b"".join([merged[w] for w in spaced]):
            raise ValueError("the vocabulary does not merge words as its library does")
        self.recent.update(merged)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Piece ids of each text."""
        if self.whole_words:
            cut = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        else:
            cut = [[SPACE + t.replace(" ", SPACE)] if t else [] for t in texts]
        self.learn(set(chain.from_iterable(cut)))
        known = self.recent
        return [np.frombuffer(b"".join([known[w] for w in words]), np.int32).tolist() for words in cut]


_encoders: dict[bytes, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    key = hashlib.sha256(model).digest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file of ``folder``, by default that of ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes, with_ids: bool = True) -> DataFrame:
    """Piece ids of every whole text and the text decoded from them.

    Takes ``doc_id, text``; returns ``doc_id, n_tokens, ids_sha256, decoded``
    and, if wanted, ``ids``.  The digest is that of the decimal ids joined by
    commas.  No begin or end ids are added.  A null or empty text has no ids
    and decodes to an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded string" + ", ids array<int>" * with_ids

    fields = ["doc_id", "n_tokens", "ids_sha256", "decoded", "ids"]

    def encode(batches):
        encoder = _encoder(shared.value)
        names = encoder.printed
        for batch in batches:
            for piece in runs_of_rows(batch, PIECE_BYTES):
                ids = encoder.encode([t or "" for t in piece["text"].to_pylist()])
                printed = [hashlib.sha256(",".join([names[i] for i in x]).encode()).hexdigest() for x in ids]
                columns = [piece["doc_id"], pa.array([len(x) for x in ids], pa.int64()), pa.array(printed, pa.string()),
                           pa.array([encoder.library.decode(x) for x in ids], pa.string())]
                if with_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=fields[:len(columns)])
            return_memory()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, schema)


def encode_document_pieces(spark, folder: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return encode_pieces(docs, vocabulary_file("piece_bpe_32k.model"), with_ids=False).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
