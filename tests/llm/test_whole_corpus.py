"""The jobs over a folder of tables, against plain statements of what they return."""

import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.plain_lines import near_lines
from tests.llm.test_fingerprints import groups_of, plain_fingerprint
from vigil.llm import (fingerprints, hosts, languages, leaks, lines, nearest, overlap, pieces, planes, spans, whitening,
                       wrappers)


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_similar_documents(spark, small_dir, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[j:j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    least, changed = {i: i for i in sets}, True
    linked = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in linked:
            if least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in overlap.group_similar_documents(spark, small_dir).collect()}
    assert got == {i: (len(s), least[i]) for i, s in sets.items()}


def test_fingerprint_groups(spark, small_dir, texts):
    prints = {i: plain_fingerprint(t, 4) for i, t in texts.items()}
    least = groups_of(prints, 4)
    got = {tuple(r) for r in fingerprints.group_documents_by_fingerprint(spark, small_dir).collect()}
    assert got == {(i, f"{p:016x}", least[i]) for i, p in prints.items()}


def test_repeated_passages(spark, small_dir, texts):
    first, cut = {}, {i: t.encode().split() for i, t in sorted(texts.items())}
    for i, words in cut.items():
        for j in range(len(words) - 12):
            first.setdefault(tuple(words[j:j + 13]), i)
    want = set()
    for i, words in cut.items():
        gone = {k for j in range(len(words) - 12) if first[tuple(words[j:j + 13])] < i for k in range(j, j + 13)}
        want.add((i, len(words), len(gone), _sha(b" ".join(w for k, w in enumerate(words) if k not in gone).decode())))
    assert {tuple(r)[:4] for r in spans.cut_repeated_passages(spark, small_dir).collect()} == want


def test_repeated_lines(spark, small_dir, texts):
    by_size, want = {}, {}
    for i, text in sorted(texts.items()):
        want[i] = []
        for line in text.split("\n"):
            words = line.encode().split()
            near = [x for n in ((-1, 0, 1) if len(words) >= 8 else (0,)) for x in by_size.get(len(words) + n, [])]
            if not words or not any(near_lines(x, words) for x in near):
                want[i].append(line)
            by_size.setdefault(len(words), []).append(words)
    got = {r["doc_id"]: r["text"] or "" for r in lines.drop_repeated_lines(spark, small_dir).collect()}
    assert got == {i: "\n".join(kept) for i, kept in want.items()}


def test_pieces_and_tokens(spark, small_dir, texts):
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.vocabulary_file("piece_bpe_32k.model"))
    want = {(i, len(ids), _sha(",".join(map(str, ids))), _sha(library.decode(ids)))
            for i, ids in ((i, library.encode(t)) for i, t in texts.items())}
    assert {tuple(r)[:4] for r in pieces.encode_document_pieces(spark, small_dir).collect()} == want
    library, start, want = Tokenizer.from_str(pieces.vocabulary_file("byte_bpe_50k.json").decode()), 0, set()
    for i, text in sorted(texts.items()):
        ids = library.encode(text, add_special_tokens=False).ids + [0]
        want.add((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert {tuple(r)[:4] for r in planes.store_document_tokens(spark, small_dir).collect()} == want


def test_languages(spark, sf_dir):
    known = {r["doc_id"]: r for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    got = languages.predict_document_languages(spark, sf_dir).collect()
    assert {r["doc_id"] for r in got} == set(known) and len(got) == len(known)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and 0 <= r["score"] <= 1 for r in got)
    assert all((r["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", known[r["doc_id"]]["text"] or "")) for r in got)
    held = [r for r in got if r["held_out"] and known[r["doc_id"]]["lang"] and r["lang_pred"] != "und"]
    assert sum(r["lang_pred"] == known[r["doc_id"]]["lang"] for r in held) >= 0.97 * len(held) > 0


def test_benchmark_copies(spark, small_dir, texts):
    items = {r["item_id"]: " ".join((r["text"] or "").lower().split()) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()}
    plain = {i: " ".join(t.lower().split()) for i, t in texts.items()}
    exact = {i for i, t in plain.items() if any(len(x.split()) > 8 and f" {x} " in f" {t} " for x in items.values())}
    assert exact <= {r["doc_id"] for r in leaks.find_benchmark_copies(spark, small_dir).collect()}


def test_page_addresses_and_texts(spark, small_dir, texts):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    pages = {r["page_id"]: r for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    got = hosts.judge_page_addresses(spark, small_dir).collect()
    assert len(got) == len(pages)
    for r in got:
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", pages[r["page_id"]]["url"] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(h + p, v) for (h, p), v in rules.items() if f".{host}".endswith(f".{h}") and path.startswith(p)]
        rule, verdict = max(fits, key=lambda f: len(f[0])) if fits else (None, r["verdict"])
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, verdict) and verdict in ("allow", "block")
    for r in wrappers.extract_page_texts(spark, small_dir).collect():
        assert r["url"] == pages[r["page_id"]]["url"] and r["n_chars"] == len(r["text"])
        shown = re.search(r"/(\d+)(?:\.\w+)?/?(?:[?#].*)?$", r["url"] or "")
        if shown:
            assert "".join(r["text"].split()).endswith("".join(texts[int(shown[1])].split()))


def test_vectors(spark, small_dir):
    rows = {r["vec_id"]: np.array(r["embedding"], np.float64) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()}
    ids, x = np.array(sorted(rows)), np.stack([rows[i] for i in sorted(rows)])
    want = set()
    for q in ids[ids % 20 == 0].tolist():
        scores = (x * rows[q]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:20]
        want |= {(q, n + 1, int(ids[i])) for n, i in enumerate(order)}
    assert {tuple(r)[:3] for r in nearest.search_nearest_vectors(spark, small_dir).collect()} == want
    white = whitening.whiten_embeddings(spark, small_dir).collect()
    assert len(white) == 16 * len(ids) and max(r["identity_error"] for r in white) < 1e-9


def test_corpus_pipeline(spark, small_dir, texts):
    docs, columns = spark.read.parquet(f"{small_dir}/documents.parquet"), None
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir).cache()
        columns = columns or docs.columns
        assert kept.columns == columns and 0 < kept.count() <= docs.count(), name
        docs = kept
    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, small_dir).collect()}
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.vocabulary_file("piece_bpe_32k.model"))
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(out) == set(left)
    assert all(list(out[i]["ids"]) == library.encode(t or "") for i, t in left.items())


def test_corpus_stages_work_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, docs = spark.conf.get(setting), spark.range(0, 5000, 1, 1)
    try:
        stage = corpus_pipeline.in_small_batches(lambda spark, docs, folder: docs.mapInArrow(sizes, "rows long"))
        got = [r["rows"] for r in stage(spark, docs, "").collect()]
        assert sum(got) == 5000 and max(got) <= corpus_pipeline.BATCH_ROWS
        spark.conf.set(setting, 100)
        assert max(r["rows"] for r in stage(spark, docs, "").collect()) == 100
    finally:
        spark.conf.set(setting, before)
