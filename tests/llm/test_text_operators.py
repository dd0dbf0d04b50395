"""Operators on whole texts against brute-force statements of what they return."""

import base64
import hashlib
import os
import random
import re
import zlib

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigil.llm.languages import fit_languages, identify_languages
from vigil.llm.leaks import align, find_leaks
from vigil.llm.lines import remove_repeated_lines
from vigil.llm.overlap import similar_documents
from vigil.llm.pieces import encode_pieces, vocabulary_file
from vigil.llm.planes import from_planes, read_token_ids, to_planes, write_token_ids
from vigil.llm.spans import remove_repeated_passages
from tests.llm.plain_lines import near_lines

LONG = " ".join(f"w{i}" for i in range(400))
#: Made-up rows: nulls, blanks, copies, a near copy, a shared passage and a long text.
ROWS = [(1, LONG), (2, LONG.replace("w200 ", "other ")), (3, None), (4, ""), (5, " \n\t "), (6, "one"), (7, "One"),
        (8, LONG), (9, "x y z " + " ".join(f"w{i}" for i in range(50, 70)) + " end"), (10, "a  b\tc\n d é 日本 </s> "),
        (11, "a b c d e f g h\nx\n\nx"), (12, "a b c Z e f g h\nx"), (13, "long " * 30_000), (14, "a<|endoftext|> b, c.\u3000\n don't.")]
SCHEMA = "doc_id long, text string, places string, slice int, n int"


@pytest.fixture(scope="module")
def docs(spark):
    """The rows with extra columns named like those the operators use inside."""
    return spark.createDataFrame([(i, t, "p", 1, 2) for i, t in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _sets(size):
    out = {}
    for i, text in ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        out[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    return out


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (1, 50)])
def test_similar_documents(docs, size, percent):
    sets = _sets(size)
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs, size, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_repeated_passages(docs):
    first, want = {}, {}
    cut = {i: (t or "").encode().split() for i, t in ROWS}
    for i, words in cut.items():
        for j in range(len(words) - 12):
            first.setdefault(tuple(words[j:j + 13]), i)
    for i, words in cut.items():
        gone = {k for j in range(len(words) - 12) if first[tuple(words[j:j + 13])] < i for k in range(j, j + 13)}
        want[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in remove_repeated_passages(docs).collect()}
    assert got == want


def test_repeated_lines(docs):
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(docs).collect()}
    assert got[11] == "a b c d e f g h\nx\n"
    assert got[12] == "" and got[8] == "" and got[2] == "" and got[7] == "One"
    assert got[3] is None and got[5] == " \n\t " and got[1] == LONG


def test_words_that_swap_places_are_two_edits(spark):
    rows = [(1, "a b c d e f g h i"), (2, "b a c d e f g h i"), (3, "a b c d e f g h i j"), (4, "c d e f g h i")]
    got = {r["doc_id"]: r["n_removed"] for r in
           remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 0, 2: 0, 3: 1, 4: 0}


def test_near_lines_of_all_lengths(spark):
    """Made-up lines with random edits, each against every earlier line."""
    pick, rows = random.Random(5), []
    for size in [*range(6, 40), 63, 64, 65, 127, 128, 300]:
        line = [f"{size}.{i}" for i in range(size)]
        rows.append(line)
        for _ in range(12):
            copy = pick.choice(rows[-3:])[:]
            for at in pick.sample(range(len(copy)), pick.randint(0, min(len(copy) // 6 + 1, 17))):
                copy[at] = f"new{pick.randint(0, 3)}"
            at = pick.randrange(len(copy))
            copy[at:at + 1] = pick.choice([[copy[at]], [copy[at]], [], [copy[at], "more"]])
            rows.append(copy)
    pick.shuffle(rows)
    want = {i: int(any(near_lines(x, line) for x in rows[:i])) for i, line in enumerate(rows)}
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(rows)], "doc_id long, text string").repartition(5)
    assert {r["doc_id"]: r["n_removed"] for r in remove_repeated_lines(table).collect()} == want
    assert 100 < sum(want.values()) < len(rows) - 100
    one = spark.createDataFrame([(1, "\n".join(" ".join(x) for x in rows))], "doc_id long, text string")
    assert remove_repeated_lines(one).first()["n_removed"] == sum(want.values())


def test_benchmark_copies(spark, docs):
    item = " ".join(f"w{i}" for i in range(100, 130))
    items = spark.createDataFrame([(1, item), (2, "nothing like it at all here"), (3, None), (4, "w5")], "item_id long, text string")
    edited = item.replace("w110", "changed").replace("w120 ", "").upper()
    more = spark.createDataFrame([(20, f"before {edited} after"), (21, "w100 w101 w102 and then none")], "doc_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["score"] for r in find_leaks(docs.select("doc_id", "text").union(more), items).collect()}
    assert set(got) == {(1, 1), (2, 1), (8, 1), (20, 1)}
    assert got[1, 1] == 1 and 0.8 < got[20, 1] < 1


def test_every_edited_benchmark_copy_is_found(spark):
    import numpy as np
    rng = np.random.default_rng(5)
    items = [[f"i{i}w{j}" if j % 4 else "the" for j in range(size)] for i, size in enumerate([3, 5, 9, 17, 30, 44] * 4)]
    texts = []
    # Made-up copies: words changed, left out or added at random, every third changed, one added after each.
    for words in items:
        for share in (0.2, 0.25, 0.3, 0.35):
            copy = [{0: ["new"], 1: [], 2: [w, "new"]}[int(rng.integers(3))] if rng.random() < share else [w] for w in words]
            texts.append([x for part in copy for x in part])
            texts.append([w if rng.random() >= share else "new" for w in words])
        texts.append([w if j % 3 != 2 else "new" for j, w in enumerate(words)])
        texts.append([x for w in words for x in (w, "new")])
    texts = [["the", "before"] * 30 + words + ["the", "after"] * 30 for words in texts]
    ids = {w: i for i, w in enumerate(sorted({w for words in items + texts for w in words}))}
    coded = [np.array([ids[w] for w in words]) for words in texts]
    want = {(t, i): align(np.array([ids[w] for w in words]), text)[0]
            for i, words in enumerate(items) for t, text in enumerate(coded)}
    want = {pair: score for pair, score in want.items() if score >= 0.5}
    got = find_leaks(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"),
                     spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]): r["score"] for r in got.collect()} == want


def test_pieces_equal_the_library(docs):
    model = vocabulary_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for r in encode_pieces(docs, model).collect():
        ids = library.encode(dict(ROWS)[r["doc_id"]] or "")
        assert list(r["ids"]) == ids and r["n_tokens"] == len(ids) and r["decoded"] == library.decode(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_token_files_read_back(spark, docs, tmp_dir):
    vocabulary = vocabulary_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(vocabulary.decode())
    write_token_ids(docs.union(docs.limit(2).withColumn("doc_id", F.lit(None))), vocabulary, f"{tmp_dir}/ids")
    got, start = {r["doc_id"]: r for r in read_token_ids(spark, f"{tmp_dir}/ids", with_ids=True).collect()}, 0
    for i, text in ROWS:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (got[i]["start"], got[i]["n_tokens"], list(got[i]["ids"])) == (start, len(ids), ids)
        assert got[i]["ids_crc32"] == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))
        start += len(ids)


@pytest.mark.parametrize("bits", [1, 8])
def test_planes_round_trip(bits):
    import numpy as np
    for ids in ([0], [1, 2**32 - 1, 7], range(1000)):
        ids = np.array(list(ids), np.uint32)
        assert (from_planes(to_planes(ids, bits), len(ids), bits) == ids).all()


def test_languages_of_held_out_texts(spark, docs, sf_dir):
    table = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    model = fit_languages(table.filter("doc_id % 2 = 0"))
    found = identify_languages(table.filter("doc_id % 2 = 1"), model).join(table, "doc_id")
    assert found.filter("lang_pred = lang").count() >= 0.97 * found.count()
    odd = {r["doc_id"]: r for r in identify_languages(docs, model).collect()}
    assert {i for i, r in odd.items() if r["lang_pred"] == "und"} == {3, 4, 5}
    assert not odd[3]["accepted"] and odd[3]["score"] == 0 and 0 <= odd[10]["score"] <= 1


def test_texts_in_no_known_language_are_rejected(spark, sf_dir):
    table = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    model = fit_languages(table.filter("doc_id % 2 = 0"))
    clean = table.filter("doc_id % 2 = 1 and text rlike '[a-zA-Z]{3}'")
    for size in (20, 60, 300, 100_000):
        found = identify_languages(clean.selectExpr("doc_id", f"substring(text, 1, {size}) as text"), model)
        assert found.filter("accepted").count() >= 0.97 * found.count()
    # Made-up noise, and a language that no document is written in.
    rng = random.Random(3)
    odd = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz     ", k=size)) for size in (300, 1000, 5000) for _ in range(10)]
    odd += [base64.b64encode(rng.randbytes(size)).decode() for size in (300, 1000, 4000) for _ in range(10)]
    odd.append("Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja "
               "omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä.")
    rows = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    assert identify_languages(rows, model).filter("accepted").count() == 0


def test_empty_tables(spark, empty, tmp_dir):
    items = spark.createDataFrame([], "item_id long, text string")
    assert similar_documents(empty).count() == remove_repeated_passages(empty).count() == 0
    assert remove_repeated_lines(empty).count() == find_leaks(empty, items).count() == 0
    write_token_ids(empty, vocabulary_file("byte_bpe_50k.json"), f"{tmp_dir}/none")
    assert read_token_ids(spark, f"{tmp_dir}/none").count() == 0
    model = fit_languages(empty.withColumn("lang", empty["text"]))
    assert identify_languages(empty, model).count() == 0


def test_repeated_rows_and_missing_ids(docs):
    twice = docs.union(docs).union(docs.selectExpr("cast(null as long)", "text", "places", "slice", "n"))
    assert similar_documents(twice).count() == len(ROWS)
    want = {r["doc_id"]: r["text"] for r in remove_repeated_lines(docs).collect()}
    assert {r["doc_id"]: r["text"] for r in remove_repeated_lines(twice).collect()} == want
