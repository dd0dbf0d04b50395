"""Page texts, page addresses and nearest vectors on small made-up rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.llm.hosts import judge_pages
from vigil.llm.nearest import nearest_vectors
from vigil.llm import wrappers
from vigil.llm.wrappers import common_places, extract_main_text, infer_wrapper, expression, main_text
from vigil.operators.components import components

PAGE = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class='post'><h2>{0}</h2><p>First &amp; <b>{1}</b><br>line.<p>Second\n  block</div>"
        "<div id=comments><p>I disagree</p></div><form><p>Sign up</p></form><footer>&copy; x</footer></body></html>")


def test_main_text_of_odd_pages(spark):
    pages = [(i, f"http://a.example/{i}", PAGE.format(f"Title {i}", f"word{i}")) for i in range(5)]
    pages += [(10, "http://a.example/x", None), (11, None, ""), (12, "http://b.example", "a < b &amp; c"),
              (13, "http://a.example/y", "<p>other layout<aside>skip</aside>")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit(1))
    got = {r["page_id"]: r for r in extract_main_text(rows).collect()}
    assert got[3]["text"] == "Title 3\nFirst & word3 line.\nSecond block" and got[3]["n_chars"] == len(got[3]["text"])
    assert [got[i]["text"] for i in (10, 11, 12, 13)] == ["", "", "a < b & c", "other layout"]
    assert extract_main_text(rows.limit(0)).count() == 0


def test_skipped_elements_end_without_end_tags():
    for page, want in [
        ('<article><p class="notice">Old<p>Real text</p><p>More</article>', "Real text\nMore"),
        ('<article><ul><li class="ad">Buy<li>One<li>Two</ul>End</article>', "One\nTwo\nEnd"),
        ('<article><section><div class="ad">Buy<b>now</section><p>Real</article>', "Real"),
        ('<article><p class="notice">Old<div>Real</div>text</article>', "Real\ntext"),
        ('<article><div class="ad">Buy<div>this</div>now</div>Real</article>', "Real"),
        ('<article><table><tr><td class="ad">Buy<td>One<tr><td>Two</table></article>', "One\nTwo"),
        ('<main><article>Real</main><p>Other', "Real"),
    ]:
        assert main_text(page, "article") == want
    assert main_text("<html><head><title>T</title><body><nav>Menu</nav><p>Real", None) == "Real"


def test_each_template_of_a_host_has_its_own_wrapper(spark):
    # Made-up pages of three templates, with ids of their own.
    rows = []
    for i in range(30):
        body = [f'<article id="post-{i}" class="post post-{i}"><h1>Title {i}</h1><p>Story {i}</p><div class="legal">All rights</div>'
                f'</article><article class="teaser"><p>Next {i}</p></article>',
                f'<div class="top">Our shop</div><div class="text" id="t{i}"><p>Product {i}</p><p>Price {i}</p></div>',
                f'<main id="m{i}"><p>Answer {i}</p></main><div class="list"><p>Question {i}</p></div>'][0 if i < 26 else i % 2 + 1]
        rows.append((i, f"http://a.example.com/{i}", f"<html><body>{body}</body></html>"))
    got = {r["page_id"]: r["text"] for r in
           extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\nStory {i}" if i < 26 else f"Answer {i}" if i % 2 else f"Product {i}\nPrice {i}"
                   for i in range(30)}


@pytest.mark.parametrize("sent", [32 << 20, -1])
def test_a_shared_article_is_no_boilerplate(spark, monkeypatch, sent):
    # Made-up pages: the same article with other adverts and titles, and articles in two kinds of elements.
    monkeypatch.setattr(wrappers, "SENT_BYTES", sent)
    rows = [(i, "http://a.example/", f'<body><article><div class="ad">Buy {i}</div><p>One story that all pages tell</p></article>')
            for i in range(4)]
    rows += [(10 + i, "http://b.example/", f'<body><article><h1>No {i}</h1><div class="text"><p>One story that all tell</p></div></article>')
             for i in range(4)]
    rows += [(20 + i, "http://c.example/", f'<body><article class="lead"><p>First {i}</article><article class="rest"><p>Then {i}</article>')
             for i in range(4)]
    got = {r["page_id"]: r["text"] for r in
           extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(4):
        assert got[i] == "One story that all pages tell" and got[10 + i] == f"No {i}\nOne story that all tell"
        assert got[20 + i] == f"First {i}\nThen {i}"


def test_longest_common_places():
    rng = np.random.default_rng(9)
    for _ in range(300):
        x, y = (rng.integers(0, 4, rng.integers(0, 12)).tolist() for _ in range(2))
        best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
        for i, a in enumerate(x):
            for j, b in enumerate(y):
                best[i + 1][j + 1] = best[i][j] + 1 if a == b else max(best[i][j + 1], best[i + 1][j])
        found = common_places(x, y)
        assert len(found) == best[-1][-1] and all(x[i] == y[j] for i, j in found)
        assert all(i < k and j < m for (i, j), (k, m) in zip(found, found[1:]))


def test_wrapper_generalises_differences():
    made = infer_wrapper(["<ul><li>a</li><li>b</li></ul><p>x</p>", "<ul><li>c</li><li>d</li><li>e</li></ul><i>new</i><p>x</p>"])
    assert expression(made) == "<ul> (<li> # </li>)+ </ul> (<i> new </i>)? <p> x </p>"


def test_rules_and_reputation(spark):
    urls = ["http://A.net/x?y", "https://m.example.net/en/1", "http://example.net", "x://s.example.com/de/1#z", "ftp://b.org/fr/",
            None, "nothing", "http://bad.site.io/1", "http://good.site.io/2", "http://new.example/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    extra = spark.createDataFrame([(100 + i, f"http://{'bad' if i % 2 else 'good'}.site.io/{i}") for i in range(400)], pages.schema)
    outcomes = extra.select("page_id", (F.col("page_id") % 2 == 0).alias("good"))
    got = {r["page_id"]: r for r in judge_pages(pages.union(extra), outcomes).collect()}
    assert [got[i]["rule"] for i in range(5)] == ["net/", "example.net/en/", None, "example.com/de/", "org/fr/"]
    assert [got[i]["verdict"] for i in range(10)] == [
        "block", "allow", "allow", "block", "allow", "allow", "allow", "block", "allow", "allow"]
    assert (got[0]["host"], got[0]["path"], got[5]["host"], got[6]["path"]) == ("a.net", "/x", "", "")
    assert judge_pages(pages.limit(0), outcomes.limit(0)).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 8)).astype(np.float32).round(2)
    x[50:120] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (920, [0.0] * 8), (940, [math.nan] * 8), (960, [1.0] * 7 + [None]), (980, [math.inf] * 8), (1000, [1.0])]
    table = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<float>").withColumn("width", F.lit("w"))
    got = {}
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    x = x.astype(np.float64)
    for q in range(0, 300, 20):
        scores = (x * x[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != q][:7]
        assert got.pop(q) == [(i, scores[i]) for i in order]
    assert not got


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 99), (7, 7), (99, 100)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 99: 99, 100: 99}
