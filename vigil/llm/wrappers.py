"""Extract the main text of web pages with wrappers learned from each host.

Pages of one host come from a few templates, told apart by the kinds of
elements that divide a page.  A wrapper is a regular expression without unions
over page tokens: fixed tags and texts, text slots, optional groups and
repeated groups.  It starts as one page of a template and is aligned with
further ones; where they differ it is generalised.  The element that holds the
wrapper's article slots then tells where the main text of every page of that
template is; the texts of elements in it without a slot are the same on every
page and are left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from vigil.llm.hosts import host_of
from vigil.operators.joins import join_counted
from vigil.session import materialize

#: Elements whose content is never main text.
SKIPPED = {"nav", "header", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe", "button",
           "select", "textarea", "svg", "head", "title", "menu", "dialog", "object", "canvas"}
#: Words in class or id names that mark such content on general elements.
MARKS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
         "disclaimer", "footer", "header", "menu", "nav", "navbar", "newsletter", "notice", "popup", "promo", "related",
         "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "teaser", "teasers", "widget"}
#: Elements that run inside a block of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_LIMITS = {"html", "table", "td", "th", "caption", "template", "object"}
_LISTS = _LIMITS | {"ul", "ol", "menu"}
_TABLES = {"html", "table", "template"}
_ROWS, _CELLS = {"tbody", "thead", "tfoot"}, {"td", "th"}
#: Start tags that end an open paragraph.
ENDS_PARAGRAPH = HEADINGS | {
    "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "header", "hgroup", "hr", "li", "main", "menu", "nav", "ol", "p", "pre",
    "search", "section", "summary", "table", "ul"}
#: Elements that a start tag ends if they are open, and the elements beyond which it does not look for them.
ENDED = {"li": ({"li"}, _LISTS), "dt": ({"dt", "dd"}, _LIMITS | {"dl"}), "dd": ({"dt", "dd"}, _LIMITS | {"dl"}),
         "option": ({"option"}, _LIMITS | {"select", "optgroup"}), "optgroup": ({"optgroup"}, _LIMITS | {"select"}),
         "tr": ({"tr", "caption"}, _TABLES), **dict.fromkeys(_CELLS, (_CELLS, _TABLES | {"tr"})),
         **dict.fromkeys(_ROWS, (_ROWS | {"caption"}, _TABLES))}
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Elements that divide a page; which of them it has tells its template.
DIVIDING = {"article", "aside", "body", "center", "div", "main", "section", "table", "td"}
PAGES_PER_TEMPLATE = 8
#: Elements that hold main text whatever their classes are.
MAIN = ("article", "main")
#: Learned wrappers up to this size are sent to every task.
SENT_BYTES = 32 << 20
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


_DIVISION = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(" + "|".join(sorted(DIVIDING)) + r")(?=[\s/>])((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S | re.I)
_CLASS = re.compile(r"""\bclass\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


def template_of(page: str | None) -> str:
    """The kinds of elements that divide a page, by name and classes.

    Ids and classes with a digit often belong to one page only and do not
    count, nor do adverts, menus and the like, which come and go.
    """
    kinds = set()
    for _, name, rest in set(_DIVISION.findall(page or "")):
        classes = " ".join(x.strip("\"'") for x in _CLASS.findall(rest)).lower()
        if name and not _noise(name.lower(), classes):
            kinds.add(".".join([name.lower(), *sorted({c for c in classes.split() if not re.search(r"\d", c)})]))
    return " ".join(sorted(kinds))


def shared_names(pages: list[str]) -> set[str]:
    """Words in class and id names that more than one of the pages has, or that the only page has."""
    seen = Counter(word for page in pages for word in {w for t in tokens(page) if isinstance(t, tuple) for w in t[1].split()})
    return {word for word, times in seen.items() if times > 1 or len(pages) == 1}


def _kind(name: str, names: str, known: set[str]) -> str:
    return ".".join([name, *sorted(known.intersection(names.split()))]) if names else name


def tokens(page: str):
    """Tags as ``(name, names in class and id, closes)`` and the texts between them, in page order."""
    at = 0
    for found in _TOKEN.finditer(page):
        if found.start() > at:
            yield page[at:found.start()]
        at = found.end()
        if found["name"]:
            names = " ".join(x.strip("\"'") for x in _NAMED.findall(found["rest"])) if found["rest"].strip(" /") else ""
            yield found["name"].lower(), names.lower(), bool(found["close"])
    if at < len(page):
        yield page[at:]


def _noise(name: str, names: str) -> bool:
    return name in SKIPPED or bool(names) and not MARKS.isdisjoint(re.split(r"[\s_-]+", names))


class OpenElements:
    """The elements open at a place of a page, also where end tags are left out or misplaced."""

    def __init__(self):
        self.names: list[str] = []

    def _last(self, names: set[str], limits: set[str]) -> int:
        for i in range(len(self.names) - 1, -1, -1):
            if self.names[i] in names:
                return i
            if self.names[i] in limits:
                break
        return -1

    def _end(self, at: int) -> None:
        if at >= 0:
            del self.names[at:]

    def text(self) -> None:
        """Text outside the elements of a head ends the head."""
        if self.names and self.names[-1] == "head":
            self.names.pop()

    def start(self, name: str) -> None:
        """End what the start tag implies the end of; elements with content are then open."""
        if name not in IN_HEAD:
            self.text()
        if name in ENDED:
            self._end(self._last(*ENDED[name]))
        if name in ENDS_PARAGRAPH:
            self._end(self._last({"p"}, _LIMITS | {"button"}))
        if name in HEADINGS and self.names and self.names[-1] in HEADINGS:
            self.names.pop()

    def open(self, name: str) -> None:
        if name not in VOID:
            self.names.append(name)

    def close(self, name: str) -> None:
        """End an element and all that it holds; an end tag without its element does nothing."""
        if name in INLINE:
            at = self._last({name}, _LIMITS)
            if at >= 0 and not INLINE.issuperset(self.names[at:]):
                # The blocks that began inside go on, no longer held by this element.
                self.names[at] = ""
                return
        else:
            tabular = name in _TABLES | _ROWS | _CELLS | {"tr", "caption", "body"}
            at = self._last({name}, _TABLES if tabular else _LISTS if name == "li" else _LIMITS)
        self._end(at)


# A wrapper is a list of nodes: a tag, ("text", words or None for a slot), ("optional", nodes) or ("repeat", nodes).

def _shape(node) -> tuple:
    if node[0] == "text":
        return ("text",)
    if node[0] in ("optional", "repeat"):
        return node[0], tuple(map(_shape, node[1]))
    return node


def _fold(nodes: list) -> list:
    """Turn runs of equal shape into repeated groups, short groups first, until none is left."""
    size = 1
    while size <= min(12, len(nodes) // 2):
        shapes, at, folded = [_shape(n) for n in nodes], 0, []
        while at < len(nodes):
            unit, end = shapes[at:at + size], at + size
            while len(unit) == size and shapes[end:end + size] == unit:
                end += size
            if end > at + size:
                body = nodes[at:at + size]
                for again in range(at + size, end, size):
                    body = _align(body, nodes[again:again + size])
                folded.append(body[0] if size == 1 and body[0][0] == "repeat" else ("repeat", body))
                at = end
            else:
                folded.append(nodes[at])
                at += 1
        size = 1 if len(folded) < len(nodes) else size + 1
        nodes = folded
    return nodes


def _merge(a, b):
    if a[0] == "text":
        return a if a == b else ("text", None)
    if a[0] in ("optional", "repeat"):
        return a[0], _align(a[1], b[1])
    return a


def common_places(x: list, y: list) -> list[tuple[int, int]]:
    """Places of a longest common subsequence, in order.

    One bit for each pair of places is kept, as long whole numbers, so pages of
    any length can be aligned.
    """
    places: dict = {}
    for j, item in enumerate(y):
        places[item] = places.get(item, 0) | 1 << j
    every = (1 << len(y)) - 1
    row, rows = every, []
    for item in x:
        hit = row & places.get(item, 0)
        row = (row + hit | row - hit) & every
        rows.append(row)
    found, i, j = [], len(x), len(y)
    while i and j:
        if rows[i - 1] >> j - 1 & 1:
            j -= 1
            continue
        i -= 1
        if not i or rows[i - 1] >> j - 1 & 1:
            j -= 1
            found.append((i, j))
    return found[::-1]


def _align(a: list, b: list) -> list:
    """The least general wrapper of two: common nodes in order, all others optional."""
    out, i, j = [], 0, 0

    def optional(nodes):
        if nodes:
            out.extend(nodes if len(nodes) == 1 and nodes[0][0] == "optional" else [("optional", nodes)])

    for at_a, at_b in common_places([_shape(n) for n in a], [_shape(n) for n in b]):
        optional(a[i:at_a])
        optional(b[j:at_b])
        out.append(_merge(a[at_a], b[at_b]))
        i, j = at_a + 1, at_b + 1
    optional(a[i:])
    optional(b[j:])
    return out


def infer_wrapper(pages: list[str]) -> list:
    """The wrapper of some pages of one template."""
    wrapper, known = None, shared_names(pages)
    for page in pages:
        nodes = []
        for token in tokens(page):
            if isinstance(token, tuple):
                nodes.append((("/" if token[2] else "") + _kind(token[0], token[1], known),))
            elif words := " ".join(html.unescape(token).split()):
                nodes.append(("text", words))
        nodes = _fold(nodes)
        wrapper = nodes if wrapper is None else _fold(_align(wrapper, nodes))
    return wrapper or []


def expression(wrapper: list) -> str:
    """A wrapper as text: ``#`` is a slot, ``( )?`` an optional and ``( )+`` a repeated group."""
    parts = []
    for node in wrapper:
        if node[0] == "text":
            parts.append("#" if node[1] is None else node[1])
        elif node[0] in ("optional", "repeat"):
            parts.append(f"({expression(node[1])})" + ("?" if node[0] == "optional" else "+"))
        else:
            parts.append(f"<{node[0]}>")
    return " ".join(parts)


def article_element(wrapper: list) -> str:
    """The element, as its name and classes, that holds most of the wrapper's slots for main text.

    An ``article`` or ``main`` element is taken before any other, and then
    stands for all of them on a page.
    """
    slots: Counter = Counter()
    path: list[str] = []

    def walk(nodes, weight):
        for node in nodes:
            if node[0] == "text":
                for element in dict.fromkeys(path[1:]):
                    slots[element] += weight * (2 if node[1] is None else 1)
            elif node[0] in ("optional", "repeat"):
                walk(node[1], weight * (3 if node[0] == "repeat" else 1))
            elif node[0][0] == "/":
                names = [p.split(".")[0] for p in path]
                if node[0][1:] in names:
                    del path[len(names) - 1 - names[::-1].index(node[0][1:]):]
            elif node[0].split(".")[0] not in VOID:
                path.append(node[0])

    walk(wrapper, 1)
    fitting = {e: n for e, n in slots.items() if e.split(".")[0] not in INLINE | {"p", "ul", "ol", "li", "body", "html"}
               and not _noise(e.split(".")[0], " ".join(e.split(".")[1:]))}
    for name in MAIN:
        if any(e.split(".")[0] == name for e in fitting):
            return name
    return max(sorted(fitting), key=fitting.get) if fitting else ""


def fixed_texts(wrapper: list) -> set[str]:
    """Texts of dividing elements without a slot, each after its element; none if the wrapper has no slot."""
    slots, fixed = set(), set()
    path: list[str] = []

    def walk(nodes, always):
        for node in nodes:
            if node[0] == "text":
                if node[1] is None or not always:
                    slots.update(path)
                elif path:
                    fixed.add((path[-1], node[1]))
            elif node[0] in ("optional", "repeat"):
                walk(node[1], False)
            elif node[0][0] == "/":
                names = [p.split(".")[0] for p in path]
                if node[0][1:] in names:
                    del path[len(names) - 1 - names[::-1].index(node[0][1:]):]
            elif node[0].split(".")[0] in DIVIDING:
                path.append(node[0])

    walk(wrapper, True)
    return {f"{element} {text}" for element, text in fixed if element not in slots} if slots else set()


def main_text(page: str | None, element: str | None, known: set[str] | None = None, fixed: set[str] = frozenset()) -> str:
    """Blocks of the main text of a page, one to a line.

    ``element`` is where the page's template keeps it; without it, or on a page
    that lacks it, the text of the whole body counts.  Of class and id names
    only the ``known`` words count, if given.  ``fixed`` texts are left out in their elements.  Menus, forms, notices,
    scripts and the like are left out wherever they stand.
    """
    if not page:
        return ""
    listed = list(tokens(page))
    wanted = (element or "").partition(".")[0]

    def kind(name, names):
        return _kind(name, names, set(names.split()) if known is None else known)

    inside = [i for i, t in enumerate(listed) if isinstance(t, tuple) and not t[2] and t[0] == wanted
              and (not _noise(t[0], t[1]) if wanted in MAIN else kind(t[0], t[1]) == element)] if wanted else []
    blocks, words = [], []

    def close_block():
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            blocks.append(text)
        words.clear()

    elements = OpenElements()
    starts = set(inside)
    divisions: dict[int, str] = {}

    def is_fixed(text):
        within = next((i for i in range(len(elements.names) - 1, -1, -1) if elements.names[i] in DIVIDING), None)
        return within is not None and f"{divisions[within]} {' '.join(html.unescape(text).split())}" in fixed

    # How many elements are open outside the one that is read, and outside the one that is skipped.
    read, skipped = None if inside else -1, None
    for at, token in enumerate(listed):
        if isinstance(token, str):
            if token.strip():
                elements.text()
        elif token[2]:
            elements.close(token[0])
        else:
            elements.start(token[0])
        names = elements.names
        if skipped is not None and (len(names) <= skipped or not names[skipped]):
            skipped = None
        if read is not None and 0 <= read and (len(names) <= read or not names[read]):
            read = None
            close_block()
        if isinstance(token, str):
            if read is not None and skipped is None and not (fixed and is_fixed(token)):
                words.append(token)
            continue
        name, marks, closes = token
        if read is not None and skipped is None:
            if name == "br":
                words.append(" ")
            elif name not in INLINE:
                close_block()
        if closes:
            continue
        if read is None and at in starts:
            read, skipped = len(names), None
        elif read is not None and skipped is None and name not in VOID and _noise(name, marks):
            skipped = len(names)
        if fixed and name in DIVIDING:
            divisions[len(names)] = kind(name, marks)
        elements.open(name)
    close_block()
    return "\n".join(blocks)


def boilerplate(wrapper: list, element: str, known: set[str], pages: list[str]) -> set[str]:
    """The fixed texts that are no part of the pages' articles.

    Pages may hold the same article, whose texts are then fixed as well.  So
    fixed texts count as boilerplate only if they are the smaller part of what
    the pages say.
    """
    fixed = fixed_texts(wrapper)
    whole, left = (sum(len(main_text(p, element, known, f).split()) for p in pages) for f in (frozenset(), fixed))
    return fixed if 2 * left > whole else set()


def learn_wrappers(pages: DataFrame, pages_per_template: int = PAGES_PER_TEMPLATE) -> DataFrame:
    """One wrapper for each template of a host: ``host, template, wrapper, element, known, fixed``.

    Takes ``page_id, host, template, html``.  Every template that any page has
    gets a wrapper.  It is inferred from at most ``pages_per_template`` pages,
    chosen by a hash of their id, so a template of any size costs the same.
    """
    order = Window.partitionBy("host", "template").orderBy(F.xxhash64("page_id"), "page_id")
    chosen = pages.withColumn("at", F.row_number().over(order)).filter(F.col("at") <= pages_per_template)

    def infer(group: pd.DataFrame) -> pd.DataFrame:
        listed = [page for page in group.sort_values(["at"])["html"] if page]
        wrapper, known = infer_wrapper(listed), shared_names(listed)
        element = article_element(wrapper)
        return pd.DataFrame({"host": [group["host"].iloc[0]], "template": [group["template"].iloc[0]],
                             "wrapper": [expression(wrapper)], "element": [element], "known": [" ".join(sorted(known))],
                             "fixed": ["\n".join(sorted(boilerplate(wrapper, element, known, listed)))]})

    return chosen.select("host", "template", "at", "html").groupBy("host", "template").applyInPandas(
        infer, "host string, template long, wrapper string, element string, known string, fixed string")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    Takes ``page_id, url, html``.  Character references are decoded, white
    space inside a block becomes one space, and blocks are joined by line
    breaks in page order.  A null or empty page has an empty text; pages
    without a host share their wrappers; unclosed elements run to the end of what
    holds them.
    """
    template = F.pandas_udf(lambda html: html.map(template_of).astype(object), "string")
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"),
                         host_of(F.col("url").cast("string")).alias("host"))
    pages = pages.withColumn("template", F.xxhash64(template("html")))

    def read(html: pd.Series, element: pd.Series, known: pd.Series, fixed: pd.Series) -> pd.Series:
        texts = []
        for page, e, k, f in zip(html, element, known, fixed):
            k, f = set(k.split()), set(f.split("\n")) - {""}
            texts.append(main_text(page, e, k, f) or (main_text(page, e, k) if f else ""))
        return pd.Series(texts, dtype="object")

    keys = ["host", "template"]
    learned = materialize(learn_wrappers(pages).select(*keys, "element", "known", "fixed"))
    if (learned.agg(F.sum(F.octet_length("known") + F.octet_length("fixed") + 100)).first()[0] or 0) <= SENT_BYTES:
        read_by = pages.join(F.broadcast(learned), keys)
    else:
        read_by = join_counted(pages, learned.join(pages.groupBy(keys).agg(F.count("*").alias("copies")), keys), keys)
    return (read_by
            .select("page_id", "url", F.pandas_udf(read, "string")("html", "element", "known", "fixed").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def extract_page_texts(spark, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
