"""Store token ids of a corpus in compressed planes, and read them back.

Ids are written in ascending document order, each document followed by an end
id.  They are cut into blocks of a fixed number of ids; the bytes (or bits) of
a block that have equal weight are put side by side as one plane, and each
plane is compressed with zstandard.  A chunk holds the blocks of some whole
documents with their ids and lengths, so it can be read alone.  The chunk index
(what each chunk holds and where it starts) is in columns of the same files.
"""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigil.llm.pieces import vocabulary_file
from vigil.llm.words import return_memory, runs_of_rows, text_bytes
from vigil.session import work_dir

BLOCK_IDS = 1 << 14
CHUNK_IDS = 1 << 18
END_ID = 0
_KEPT_WORDS = 500_000
_STORED = ("part int, chunk int, first_doc long, docs int, tokens long, start_in_part long, "
           "doc_ids binary, lengths binary, blocks array<array<binary>>")
_MARKS = (b".", b",")
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Other white space right before a plain one: the split pattern keeps the two together.
_MIXED_SPACE = "[\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}][ \\t-\\r]"


def to_planes(ids: np.ndarray, bits: int = 8) -> list[bytes]:
    """One block of ids as compressed planes of one or eight bits, least weight first."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits == 1:
        rows = np.packbits(np.unpackbits(rows, axis=1, bitorder="little").T, axis=1).T
    squeeze = zstandard.ZstdCompressor(level=1)
    planes = [squeeze.compress(np.ascontiguousarray(p).tobytes()) if p.any() else b"" for p in rows.T]
    while planes and not planes[-1]:
        planes.pop()
    return planes


def from_planes(planes: list[bytes], count: int, bits: int = 8) -> np.ndarray:
    """The ``count`` ids of a block; empty and missing planes are zero."""
    expand = zstandard.ZstdDecompressor()
    width = count if bits == 8 else (count + 7) // 8
    rows = np.zeros((32 // bits, width), np.uint8)
    for i, plane in enumerate(planes):
        if plane:
            rows[i] = np.frombuffer(expand.decompress(plane), np.uint8)
    if bits == 1:
        rows = np.packbits(np.unpackbits(rows, axis=1)[:, :count].T, axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


class WordTokens:
    """Token ids of whole texts from a byte-level vocabulary, word by word.

    Its split pattern always begins a new token at white space after a word, and
    between a letter or digit and a mark, so words with the white space before
    them can be encoded on their own and remembered, without a full stop or
    comma at their end.  All encoding is the tokenizers library's; texts that
    hold one of its added tokens go to it as a whole.
    """

    def __init__(self, vocabulary: str):
        self.library = Tokenizer.from_str(vocabulary)
        self.added = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

        size = self.library.get_vocab_size()
        #: Bytes of each token; its printed form has one character for each.
        self.widths = np.array([len(self.library.id_to_token(i) or "") for i in range(size)])
        self.marks = dict(zip(_MARKS, self._library([m.decode() for m in _MARKS])))

    def _library(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes()
                for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of new words; those between white space go to the library as one text."""
        joined = [w for w in words if w[0] in b" \n" and not w.isspace()]
        rest = [w for w in words if w[0] not in b" \n" or w.isspace()]
        found = dict(zip(rest, self._library([w.decode() for w in rest])))
        if joined:
            ids = np.frombuffer(self._library([b"".join(joined).decode()])[0], np.uint32)
            ends = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum(list(map(len, joined)))) + 1
            data, ends = ids.tobytes(), (4 * ends).tolist()
            found.update(zip(joined, (data[i:j] for i, j in zip([0, *ends], ends))))
        return found

    def _learn(self, words: list[bytes]) -> list[bytes]:
        """Ids of words that were not used lately; they are remembered from now on."""
        if len(self.recent) + len(words) > _KEPT_WORDS:
            self.older, self.recent = self.recent, {}
        recent, older = self.recent, self.older
        stems = [w[:-1] if w[-1:] in _MARKS and w[-2:-1].isalnum() else w for w in words]
        recent |= self._words([w for w in set(stems) if w not in recent and w not in older])
        found = [(recent.get(s) or older[s]) + (self.marks[w[-1:]] if len(s) < len(w) else b"")
                 for w, s in zip(words, stems)]
        recent.update(zip(words, found))
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each text has."""
        texts = texts.cast(pa.large_string()).fill_null("")
        whole = pc.match_substring_regex(texts, _MIXED_SPACE)
        for token in self.added:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        if pc.any(whole).as_py():
            ids, counts = self.encode(pc.if_else(whole, "", texts))
            alone = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i, found in zip(alone.tolist(), self._library(texts.take(pa.array(alone)).to_pylist())):
                parts[i] = np.frombuffer(found, np.uint32)
            return np.concatenate(parts), np.array(list(map(len, parts)))

        data, offsets = text_bytes(texts)
        data, edges = data[offsets[0]:offsets[-1]], offsets - offsets[0]
        space, last = _SPACE[data], np.zeros(len(data) + 1, bool)
        last[1:-1] = ~space[:-1] & space[1:]
        last[edges[edges > 0]] = True
        ends = np.flatnonzero(last)
        words = pa.Array.from_buffers(pa.large_binary(), len(ends), [
            None, pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
        _, cuts, held = words.dictionary.buffers()
        held, cuts = held.to_pybytes() if held else b"", np.frombuffer(cuts, np.int64)[:len(words.dictionary) + 1].tolist()
        different = [held[i:j] for i, j in zip(cuts, cuts[1:])]
        known = list(map(self.recent.get, different))
        missing = [i for i, ids in enumerate(known) if ids is None]
        for i, ids in zip(missing, self._learn([different[i] for i in missing])):
            known[i] = ids
        sizes = np.array(list(map(len, known)), np.int64) // 4
        word = words.indices.to_numpy()
        counts = np.append(0, np.cumsum(sizes[word]))
        # Token k of the texts is token k - counts[w] of its word w.
        shift = (np.cumsum(sizes) - sizes)[word] - counts[:-1]
        ids = np.frombuffer(b"".join(known), np.uint32)[np.repeat(shift, sizes[word]) + np.arange(counts[-1])]
        return ids, np.diff(counts[np.searchsorted(ends, edges, side="right")])


_tokens: dict[str, WordTokens] = {}


def _word_tokens(vocabulary: bytes) -> WordTokens:
    key = hashlib.sha256(vocabulary).hexdigest()
    if key not in _tokens:
        _tokens.clear()
        _tokens[key] = WordTokens(vocabulary.decode())
    return _tokens[key]


def write_token_ids(docs: DataFrame, vocabulary: bytes, path: str) -> None:
    """Encode every whole text of ``doc_id, text`` and write all ids to a new folder.

    A null or empty text leaves only its end id.  Rows that repeat a document
    id follow each other, in the order of their texts; rows without one are left
    out.  An empty table leaves files without chunks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def store(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part = _word_tokens(shared.value), TaskContext.get().partitionId()
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(),
                 pa.binary(), pa.list_(pa.list_(pa.binary()))]
        squeeze, chunk, start = zstandard.ZstdCompressor(level=1), 0, 0
        for piece in (run for batch in batches for run in runs_of_rows(batch, 4 << 20)):
            ids, lengths = encoder.encode(piece["text"])
            ids, lengths = np.insert(ids, np.cumsum(lengths), END_ID), lengths + 1
            ends, held, begin = np.cumsum(lengths), piece["doc_id"].to_numpy(), 0
            while begin < len(ends):
                first = int(ends[begin] - lengths[begin])
                to = min(len(ends), int(np.searchsorted(ends, first + CHUNK_IDS)) + 1)
                own = ids[first:ends[to - 1]]
                row = (part, chunk, int(held[begin]), to - begin, len(own), start,
                       squeeze.compress(held[begin:to].tobytes()), squeeze.compress(lengths[begin:to].astype(np.uint32).tobytes()),
                       [to_planes(own[i:i + BLOCK_IDS]) for i in range(0, len(own), BLOCK_IDS)])
                yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)],
                                                 names=[c.split()[0] for c in _STORED.split(", ")])
                begin, chunk, start = to, chunk + 1, start + len(own)
            return_memory()

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(store, _STORED).write.option("compression", "none").parquet(path))


def read_token_ids(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Read the files of :func:`write_token_ids`: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before, ``n_tokens`` includes the
    end id, and the checksum covers the ids as little-endian 32-bit integers.
    ``with_ids`` adds the ids themselves.
    """
    chunks = spark.read.schema(_STORED).parquet(path)
    # One row for each part of the files, of which there are as many as tasks that wrote them.
    parts = chunks.groupBy("part").agg(F.sum("tokens").alias("tokens")).orderBy("part").collect()
    starts = dict(zip([p["part"] for p in parts], np.cumsum([0] + [p["tokens"] for p in parts]).tolist()))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids

    def load(batches):
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                expand, left, ids = zstandard.ZstdDecompressor(), row["tokens"], []
                for planes in row["blocks"]:
                    ids.append(from_planes(planes, min(BLOCK_IDS, left)))
                    left -= len(ids[-1])
                ids = np.concatenate(ids)
                lengths = np.frombuffer(expand.decompress(row["lengths"]), np.uint32).astype(np.int64)
                edges = np.append(0, np.cumsum(lengths))
                data = memoryview(ids.tobytes())
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                columns = [pa.array(np.frombuffer(expand.decompress(row["doc_ids"]), np.int64)),
                           pa.array(edges[:-1] + starts[row["part"]] + row["start_in_part"]), pa.array(lengths),
                           pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(ids.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(
                    columns, names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    return chunks.select("part", "start_in_part", "tokens", "doc_ids", "lengths", "blocks").mapInArrow(load, schema)


def store_document_tokens(spark, folder: str) -> DataFrame:
    """Write the token ids of every document to the shared folder and read them back."""
    path = f"{work_dir(spark, 'token-ids')}/{uuid.uuid4().hex}"
    write_token_ids(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_file("byte_bpe_50k.json"), path)
    return read_token_ids(spark, path)
