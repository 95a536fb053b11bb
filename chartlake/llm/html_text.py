"""Main text of web pages: the contiguous region where text outweighs markup.

A page is read as a sequence of words and tags. Words score by the element they stand in,
tags score negative; the weights are log-odds learnt from pages that mark their main text
with an ``article`` element. One linear scan finds the region of greatest total score,
which is widened to the whole element that holds it. Parts that are boilerplate by their
element or class name are left out and do not count; an article's own ``header`` is one of them.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most pages that the weights are learnt from.
MAX_LABELLED = 2_000
#: Kinds of words and tags that get weights, most frequent first. A kind is an element name, so
#: only pages with invented element names can have more.
MAX_KINDS = 5_000

#: Elements whose content is never text.
SILENT = ("script", "style", "template", "svg", "noscript", "iframe", "textarea", "select", "title")
#: Elements and name parts of class, id or role that hold no main text.
BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog"}
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsored|promo|banner|cookies?|consent|notice|alert|popup|modal|"
    r"menu|nav|navbar|navigation|breadcrumbs?|sidebar|side|footer|header|masthead|comments?|replies|disqus|"
    r"share|sharing|social|related|recommended|newsletter|subscribe|signup|login|search|widget|toolbar|pagination)"
    r"(?:$|[\s_-])", re.IGNORECASE)
#: Elements whose names say nothing against their text.
WHOLE = {"html", "body", "main", "article", "p", "h1", "h2", "h3", "h4", "h5", "h6"}
#: Share of a page's words that makes an element its wrapper if the page marks no main text.
WRAPPER = 0.75
#: Elements that do not interrupt a line of text; a line break inside a block is white space.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

#: The inside of a tag after its name. Quotes count only where a value begins.
_ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*"|'[^']*')|/(?!>)|[^>/])*+"""
_token = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(SILENT)})(?=[\s/>]){_ATTRIBUTES}(?:/>|>.*?(?:</\1\s*>|\Z))"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({_ATTRIBUTES}/?)>"
    r"|<[!?/][^>]*>"
    r"|([^<]+|<)", re.DOTALL | re.IGNORECASE)
_names = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


def _is_dull(tag: str, attributes: str) -> bool:
    """Whether an element is boilerplate by its tag, or by its class, role or id.

    Any part of a class or role counts, of an id only the last: ids also name an article's sections,
    as ``side-effects`` or ``related-work`` do.
    """
    if tag in BOILERPLATE_TAGS:
        return True
    if tag in WHOLE:
        return False
    for kind, *values in _names.findall(attributes):
        name = next(filter(None, values), "")
        if BOILERPLATE_NAMES.search(re.split(r"[\s_-]", name)[-1] if kind.lower() == "id" else name):
            return True
    return False


class Element:
    """An element of a page: its place among the page's parts, its words, and whether it is boilerplate."""

    __slots__ = ("tag", "parent", "first", "last", "words", "dull")

    def __init__(self, tag: str, parent: Element | None, first: int, dull: bool = False):
        self.tag, self.parent, self.first, self.last, self.words, self.dull = tag, parent, first, -1, 0, dull

    def around(self) -> Iterator[Element]:
        """The element and those around it, from the inside out."""
        at = self
        while at is not None:
            yield at
            at = at.parent


def _judge(elements: list[Element]) -> None:
    """Settle which elements are boilerplate: those named so, unless they hold the main text, and all inside them."""
    for e in reversed(elements[1:]):
        e.parent.words += e.words
    marked = [e for e in elements if e.tag == "article"] or [e for e in elements if e.tag == "main"]
    if marked:
        wrappers = set(max(marked, key=lambda e: e.words).around())
    else:
        wrappers = {e for e in elements if e.words > WRAPPER * elements[0].words}
    for e in elements[1:]:
        e.dull = e.parent.dull or e.dull and e not in wrappers


def parts(page: str) -> list[tuple[str, str | None, Element]]:
    """A page as (name, text, element): text is None for a tag, whose own name and element are given.

    For text, ``name`` is the nearest open element that is no inline one. Unclosed
    elements end with the element around them.
    """
    out: list[tuple[str, str | None, Element]] = []
    stack = [Element("", None, 0)]
    elements = stack[:]

    def close(at: int) -> None:
        for e in stack[at:]:
            e.last = len(out)
        del stack[at:]

    for m in _token.finditer(page):
        _, closing, tag, attributes, text = m.groups()
        if text is not None:
            block = next((e.tag for e in reversed(stack) if e.tag not in INLINE or e.tag == "a"), "") or "body"
            stack[-1].words += len(text.split())
            out.append((block, text, stack[-1]))
        elif tag:
            tag = tag.lower()
            element = stack[-1]
            if closing:
                at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
                if at is not None:
                    element = stack[at]
                    close(at)
            else:
                if tag == "p":  # a paragraph ends the one before it
                    at = next((i for i in range(len(stack) - 1, 0, -1)
                               if stack[i].tag == "p" or stack[i].tag not in INLINE), None)
                    if at is not None and stack[at].tag == "p":
                        close(at)
                element = stack[-1]
                if tag not in VOID and not attributes.endswith("/"):
                    element = Element(tag, stack[-1], len(out), _is_dull(tag, attributes))
                    stack.append(element)
                    elements.append(element)
            out.append((("/" if closing else "") + tag, None, element))
    close(0)
    _judge(elements)
    return out


def tally(page: str) -> Counter:
    """How often each kind of word and tag lies inside and outside the page's one article."""
    counts: Counter = Counter()
    if len(re.findall(r"<article\b", page, re.IGNORECASE)) != 1:
        return counts
    inside = False
    for name, text, element in parts(page):
        if text is not None:
            if not element.dull:
                counts["word", name, inside] += len(text.split())
        elif name == "article":
            inside = True
        elif name == "/article":
            inside = False
        elif not element.dull and name.lstrip("/") not in INLINE:
            counts["tag", name, inside] += 1
    return counts


def weights_of(counts: dict[tuple[str, str, bool], int]) -> dict[tuple[str, str], float]:
    """Log-odds of lying in the main text, kept negative for tags."""
    out = {}
    for kind, name in {(k, n) for k, n, _ in counts}:
        odds = math.log((counts.get((kind, name, True), 0) + 1) / (counts.get((kind, name, False), 0) + 1))
        out[kind, name] = min(-0.1, max(-3.0, odds)) if kind == "tag" else min(2.0, max(-2.0, odds))
    return out


#: Weights of kinds that the labelled pages lack.
UNKNOWN = {"word": 0.5, "tag": -0.5}


def whole(found: list[tuple[str, str | None, Element]], start: int, end: int) -> tuple[int, int]:
    """Widen a region of a page's parts to the element that holds it: an article, or else the smallest.

    The body of a page holds everything and widens nothing.
    """
    texts = [i for i in range(start, end) if found[i][1] and found[i][1].strip() and not found[i][2].dull]
    if not texts:
        return start, end
    holders = [e for e in found[texts[0]][2].around() if e.last > texts[-1]]
    holder = next((e for e in holders if e.tag == "article"), holders[0])
    if holder.tag in ("", "html", "body"):
        return start, end
    return min(start, holder.first), max(end, holder.last)


def main_text(page: str | None, weights: dict[tuple[str, str], float]) -> str:
    """The main text of a page: one line per block; empty for a page without text."""
    found = parts(page or "")
    best, best_at, total, start = 0.0, (0, 0), 0.0, 0
    for i, (name, text, element) in enumerate(found):
        if element.dull:
            continue
        if text is not None:
            total += len(text.split()) * weights.get(("word", name), UNKNOWN["word"])
        elif name.lstrip("/") not in INLINE:
            total += weights.get(("tag", name), UNKNOWN["tag"])
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, best_at = total, (start, i + 1)
    blocks, line = [], []
    for name, text, element in found[slice(*whole(found, *best_at))]:
        if text is not None:
            if not element.dull:
                line.append(text)
        elif name.lstrip("/") not in INLINE:
            blocks.append("".join(line))
            line = []
        elif name == "br":
            line.append(" ")
    blocks.append("".join(line))
    return "\n".join(filter(None, (" ".join(html.unescape(b).split()) for b in blocks)))


def learn_weights(pages: DataFrame, column: str = "html", key: str = "page_id",
                  max_labelled: int = MAX_LABELLED) -> dict[tuple[str, str], float]:
    """Learn the weights from up to ``max_labelled`` pages with one ``article``, chosen by a hash of the key."""
    def tallies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for page in batch["page"]:
                total.update(tally(page))
        yield pd.DataFrame([(*k, n) for k, n in total.items()], columns=["kind", "name", "inside", "n"])

    marked = pages.filter(F.lower(column).contains("<article")).select(F.col(key).alias("key"))
    chosen = marked.orderBy(F.xxhash64("key"), "key").limit(max_labelled).distinct()
    rows = (pages.select(F.col(key).alias("key"), F.col(column).alias("page")).join(F.broadcast(chosen), "key")
            .select("page").mapInPandas(tallies, "kind string, name string, inside boolean, n long")
            .groupBy("kind", "name", "inside").agg(F.sum("n").alias("n")).orderBy(F.desc("n")).limit(MAX_KINDS).collect())
    return weights_of({(r["kind"], r["name"], r["inside"]): r["n"] for r in rows})


def extracted(column: Column, weights: dict[tuple[str, str], float]) -> Column:
    """The main text of a column of pages; empty for null, empty and text-free pages."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, weights) for p in pages], dtype=object)

    return extract(column)
