"""Main text of web pages by minimum-cut labelling.

A page is a row of text blocks.  A classifier gives each block a cost for
being called content and one for being called boilerplate.  These become
capacities from the source and to the sink of a graph; neighbouring blocks, and
blocks that are close in the document tree, are joined by edges that cost
something to cut.  The minimum cut labels all blocks of the page at once.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never shown as text.
SILENT = frozenset("script style noscript template head title svg math iframe object select option textarea button".split())
#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Evidence for content (above 0) or boilerplate (below 0) from the elements around a block, as log odds.
ELEMENT_ODDS = {
    "article": 4.0, "main": 3.0, "p": 0.5, "blockquote": 0.5, "pre": 0.5, "h1": 0.5, "h2": 0.3,
    "nav": -9.0, "footer": -9.0, "aside": -9.0, "form": -9.0, "header": -7.0, "menu": -9.0, "dialog": -9.0, "fieldset": -6.0,
}
#: Evidence from words in class, id and role attributes around a block.
NAME_ODDS = (
    (re.compile(r"(?:^|[\W_])(?:article|post|entry|story|main|content)(?:[-_]?(?:body|text|content))?(?:$|[\W_])"), 2.5),
    (re.compile(
        r"(?:^|[\W_])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|menu\w*|nav\w*|side[-_]?bar|footer|header|masthead|bread[-_]?crumbs?|"
        r"cookies?|consent|notices?|alert|popup|modal|newsletter|subscri\w*|share|social|related|comments?|replies|disqus|login|search|widget|"
        r"complementary|contentinfo|navigation)(?:$|[\W_\d])"), -9.0),
)
#: Evidence per text that is all links, and per doubling of its length beyond 16 characters.
LINK_ODDS, LENGTH_ODDS = -4.0, 0.25
BASE_ODDS = 0.1
#: What it costs to label apart neighbours in the page, and blocks of one parent that follow each other.
ADJACENT, SIBLINGS = 0.3, 0.7

#: Names that say what a page lacks or has elsewhere, as "no-sidebar" on the element around a page.
_ELSEWHERE = re.compile(r"(?<![a-z0-9])(?:no|not|non|without|with|has|hides?)[-_][\w-]*")

#: Start of a comment, a tag or another declaration.
_TOKEN = re.compile(r"<!--|<(/?)([a-zA-Z][^\s/>]*)|<[!?]")
_TAG_MARK = re.compile(r">|=\s*([\"'])")
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CLOSE_P = BLOCKS - {"li", "td", "th", "tr", "body", "html"}


@dataclass
class Block:
    """Text of one block, with the log odds from its elements, its parent's number and its characters in links.

    ``named`` has the numbers of the elements around it whose names speak against it.
    """

    odds: float
    parent: int
    named: tuple[int, ...] = ()
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


def _attribute_odds(attributes: str) -> float:
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower() if "=" in attributes else ""
    names = _ELSEWHERE.sub(" ", names)
    hits = [odds for pattern, odds in NAME_ODDS if names and pattern.search(names)]
    return min(hits, default=0.0)


class _Tags:
    """Finds the end of tags.  A ">" in a quoted value does not end a tag, if the quote does."""

    def __init__(self, html: str):
        self.html = html
        self.last_quote = {q: html.rfind(q) for q in "\"'"}  # so that unclosed quotes are not searched again and again

    def end(self, at: int) -> int:
        """Place after the tag whose attributes start at ``at``, or -1."""
        while mark := _TAG_MARK.search(self.html, at):
            at, quote = mark.end(), mark[1]
            if not quote:
                return at
            if self.last_quote[quote] >= at:
                at = self.html.index(quote, at) + 1
        return -1


@dataclass(frozen=True)
class _Element:
    """An open element: log odds so far, its number, that of the element outside its block, and names as in Block."""

    name: str = ""
    odds: float = 0.0
    number: int = 0
    outside: int = 0
    named: tuple[int, ...] = ()


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page, in order.  Unclosed and cut-off markup is read as browsers do, as far as text goes."""
    blocks: list[Block] = []
    stack, opened, tags = [_Element()], Counter(), _Tags(html)
    against: dict[int, float] = {}  # odds from the names of elements
    around: set[int] = set()  # elements that hold the page's heading or article
    number, current, at = 0, None, 0

    def close(name: str) -> None:
        while True:
            last = stack.pop().name
            opened[last] -= 1
            if last == name:
                return

    while token := _TOKEN.search(html, at):
        if at < token.start():
            current = _add(blocks, current, stack[-1], html[at : token.start()], opened["a"])
        name = (token[2] or "").lower()
        if not name:
            close_mark = "-->" if token[0] == "<!--" else ">"
            end = html.find(close_mark, token.end())
            at = end + len(close_mark) if end >= 0 else len(html)
            continue
        at = tags.end(token.end())
        if at < 0:  # the page is cut off inside a tag
            at = len(html)
            break
        if token[1]:
            if opened[name]:
                close(name)
        elif name in SILENT and name != "head":
            end = re.compile(f"</{re.escape(name)}\\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        elif name not in VOID:
            if name in _CLOSE_P and opened["p"]:
                close("p")
            number += 1
            parent = stack[-1]
            own = name == "header" and opened["article"]  # an article's own heading
            names = 0.0 if own else _attribute_odds(html[token.end() : at - 1])
            named = parent.named
            if names < 0:
                against[number] = names
                named = (*named, number)
            if name in ("h1", "main", "article"):
                around.update(parent.named)
            odds = parent.odds + names + (0.0 if own else ELEMENT_ODDS.get(name, 0.0))
            stack.append(_Element(name, odds, number, parent.number if name in BLOCKS else parent.outside, named))
            opened[name] += 1
        if name in BLOCKS:
            current = None
        elif name == "br" and current:
            current.pieces.append(" ")
    if at < len(html):
        _add(blocks, current, stack[-1], html[at:], opened["a"])
    blocks = [b for b in blocks if b.text()]
    _forgive_wrappers(blocks, {n: against[n] for n in around})
    return blocks


def _forgive_wrappers(blocks: list[Block], against: dict[int, float]) -> None:
    """Take back what the names of elements say that hold the page's heading or article and most of its text."""
    sizes = Counter()
    for block in blocks:
        for number in block.named if against else ():
            sizes[number] += len(block.text())
    half = sum(len(b.text()) for b in blocks) / 2 if against else 0
    for block in blocks if against else ():
        block.odds -= sum(against[n] for n in block.named if n in against and sizes[n] > half)


def _add(blocks: list[Block], current: Block | None, element: _Element, raw: str, links: int) -> Block | None:
    if current is None:
        if raw.isspace():
            return None
        current = Block(element.odds, element.outside, element.named)
        blocks.append(current)
    text = unescape(raw)
    current.pieces.append(text)
    current.linked += len(text) if links > 0 else 0
    return current


def content_odds(block: Block) -> float:
    """Log odds that a block is content."""
    size = max(1, len(block.text()))
    length = max(0, min(size, 4096).bit_length() - 5)
    return BASE_ODDS + block.odds + LENGTH_ODDS * length + LINK_ODDS * min(1.0, block.linked / size)


def minimum_cut(odds: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Labels (True: source side) of least total cost, by augmenting paths.

    A node on the wrong side costs the size of its odds; an edge whose ends
    have different labels costs its weight.  A node whose odds outweigh all of
    its edges keeps its own label, so only the others are put in the graph.
    """
    near: list[dict[int, float]] = [{} for _ in odds]
    for (i, j), weight in edges.items():
        near[i][j] = near[j][i] = near[i].get(j, 0.0) + weight
    fixed = [abs(o) >= sum(n.values()) for o, n in zip(odds, near)]
    label = [o > 0 for o in odds]
    free = [i for i, f in enumerate(fixed) if not f]
    if not free:
        return label
    source, sink = -1, -2
    graph: dict[int, dict[int, float]] = {source: {}, sink: {}, **{i: {} for i in free}}
    for i in free:
        pull = odds[i] + sum(w if label[j] else -w for j, w in near[i].items() if fixed[j])
        graph[source][i], graph[i][source] = max(0.0, pull), 0.0
        graph[i][sink], graph[sink][i] = max(0.0, -pull), 0.0
        graph[i].update((j, w) for j, w in near[i].items() if not fixed[j])
    while True:
        came, queue = {source: source}, deque([source])
        while queue and sink not in came:
            i = queue.popleft()
            for j, room in graph[i].items():
                if room > 1e-12 and j not in came:
                    came[j] = i
                    queue.append(j)
        if sink not in came:
            return [i in came if not fixed[i] else label[i] for i in range(len(odds))]
        path, j = [], sink
        while j != source:
            path.append((came[j], j))
            j = came[j]
        flow = min(graph[i][j] for i, j in path)
        for i, j in path:
            graph[i][j] -= flow
            graph[j][i] += flow


def main_text(html: str | None) -> str:
    """The content blocks of a page, joined by blank lines; empty if there are none."""
    blocks = page_blocks(html or "")
    edges = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = ADJACENT
        if block.parent in last:
            before = last[block.parent], i
            edges[before] = edges.get(before, 0.0) + SIBLINGS
        last[block.parent] = i
    kept = minimum_cut([content_odds(b) for b in blocks], edges)
    return "\n\n".join(b.text() for b, k in zip(blocks, kept) if k)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (``page_id, url, html``).

    A null or blank page, or one without content, has an empty text.  Pages
    are read whole.  Other columns are ignored.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield pd.Series([main_text(h) for h in html], dtype=object)

    return pages.select("page_id", "url", extract("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
