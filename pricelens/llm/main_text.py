"""Extract the main text of web pages by a minimum cut.

A page is split into blocks of text.  A classifier says what it would cost to
take a block as content and what it would cost to drop it, from the elements around
it, its length and its links.  Neighbouring blocks, and blocks of the same
element, are likely to be of the same kind, so parting them costs something as well.
The cheapest division of all blocks is the minimum cut between a source and a sink.
"""

from __future__ import annotations

import html
import re
from collections import deque

from pyspark.sql import DataFrame

from .batches import map_batches

# Comments, elements whose content is no text, and tags with their attributes.  Scripts and the like reach to the end of
# the page if nothing ends them, as in browsers; a drawing or a list of options without an end tag skips nothing.
MARKUP = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|noscript|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(template|svg|math|object|select)\b[^>]*(?<!/)>.*?</\2\s*>"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>"""
    r"|<[!?][^>]*>",
    re.I | re.S,
)
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark math object q ruby rp rt s samp "
    "small span strike strong sub sup svg time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that close an open one of the same group.
SIBLINGS = {"p": "p", "li": "li", "dt": "dd", "dd": "dd", "tr": "tr", "td": "td", "th": "td", "option": "option"}
ATTRIBUTES = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)

# What elements and words in their class, id or role say: below 0 boilerplate, above 0 content.
ELEMENTS = {
    "nav": -9, "footer": -9, "aside": -9, "form": -9, "button": -9, "menu": -9, "dialog": -9, "header": -5,
    "article": 5, "main": 4, "h1": 1, "h2": 1, "h3": 1, "p": 1, "blockquote": 1, "pre": 1,
}
WORDS = dict.fromkeys(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer disqus footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination pager popup promo promotion related replies reply respond search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe subscription tags toolbar widget".split(), -9
) | dict.fromkeys("article body content entry main post story text".split(), 3)
# Words that say where a part of a page is, not what.  "site-footer" is a footer, but "has-sidebar" is no sidebar.
PLACES = set(
    "area bar block bottom box container global group inner item items left list page primary right secondary section "
    "site top wrap wrapper".split()
)
SIZE = 1 << 22  # bytes of pages that are read at a time
NEAR, SAME = 1.0, 1.5  # cost of parting neighbours, and neighbours of the same element


class Block:
    """Text between two block-level tags, with the element it lies in."""

    def __init__(self, parent: int, hint: float):
        self.parent, self.hint = parent, hint
        self.parts: list[str] = []
        self.linked = 0

    def finish(self) -> bool:
        self.text = " ".join(html.unescape("".join(self.parts)).split())
        return bool(self.text)

    def cost(self) -> float:
        """What dropping the block costs; below 0, what taking it costs."""
        links = self.linked / max(1, sum(map(len, self.parts)))
        return self.hint + min(2.0, len(self.text) / 100) - 4 * links - 0.5


def _named(names: str) -> list[int]:
    """What the names in a class, id or role say; one with other words than those above says nothing."""
    values = []
    for name in names.split():
        words = set(re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower())) - PLACES
        if words and words <= WORDS.keys():
            values.append(min(map(WORDS.__getitem__, words)))
    return values


def _hint(tag: str, attributes: str, above: float, outermost: bool, named: bool) -> float:
    """The hint for what lies in an element; signs of boilerplate outweigh those of content around them.

    The names of a page's body, its main element and its ``outermost`` articles
    tell of the page's layout or topic, so they are no signs of boilerplate.
    """
    own = float(ELEMENTS.get(tag, 0))
    if tag == "header" and above > 0:
        own = 0.0  # the heading of an article
    if attributes and tag not in ("html", "body"):
        given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTES.finditer(attributes)}
        values = _named(" ".join(given.get(k, "") for k in ("class", "id", "role", "aria-label"))) if named else []
        if tag == "main" or tag == "article" and outermost:
            values = [value for value in values if value > 0]
        own = min([own, *values]) if min(values, default=0) < 0 else own + max(values, default=0)
        if "hidden" in given or given.get("aria-hidden", "").lower() == "true" or NO_DISPLAY.search(given.get("style", "")):
            own = -9.0
    return min(above, own) if above <= -5 or own <= -5 else min(6.0, above + own)


def page_blocks(page: str, named: bool = True) -> list[Block]:
    """The page's blocks of text in order; unclosed and stray tags are tolerated.

    Without ``named``, classes, ids and roles say nothing about the blocks.
    """
    blocks: list[Block] = []
    open_elements = [("", 0, 0.0)]  # tag, number, hint
    number = links = at = 0
    block = Block(0, 0.0)

    def add(text: str) -> None:
        if text:
            block.parts.append(text)
            if links:
                block.linked += len(text)

    for match in MARKUP.finditer(page):
        add(page[at : match.start()])
        at = match.end()
        tag = (match[4] or "").lower()
        if tag == "a":
            links = 0 if match[3] else 1
        if tag == "br":
            add(" ")
        if not tag or tag in INLINE or tag == "br":
            continue
        if match[3]:
            if any(tag == name for name, _, _ in open_elements):
                while open_elements.pop()[0] != tag:
                    pass
        else:
            group = SIBLINGS.get(tag)
            if group and SIBLINGS.get(open_elements[-1][0]) == group:
                open_elements.pop()
            if tag not in EMPTY:
                number += 1
                outermost = tag == "article" and all(name != tag for name, _, _ in open_elements)
                open_elements.append((tag, number, _hint(tag, match[5], open_elements[-1][2], outermost, named)))
        links = 0
        if block.finish():
            blocks.append(block)
        # A paragraph's neighbour is the next paragraph, so its element is the one around it.
        around = open_elements[-2] if open_elements[-1][0] in SIBLINGS else open_elements[-1]
        block = Block(around[1], open_elements[-1][2])
    add(page[at:])
    if block.finish():
        blocks.append(block)
    return blocks


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when source and sink are parted at the least cost.

    A cost above 0 ties a node to the source, one below 0 to the sink; ``edges``
    tie nodes to one another.  Finds the maximum flow along shortest paths, all
    those of one length at a time.
    """
    n = len(costs)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def tie(a: int, b: int, there: float, back: float) -> None:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for node, cost in enumerate(costs):
        tie(*((source, node) if cost > 0 else (node, sink)), abs(cost), 0.0)
    for a, b, cost in edges:
        tie(a, b, cost, cost)

    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for edge in out[node]:
                if room[edge] > 1e-9 and to[edge] not in level:
                    level[to[edge]] = level[node] + 1
                    queue.append(to[edge])
        if sink not in level:
            return [node in level for node in range(n)]
        tried = [0] * (n + 2)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(room[edge] for edge in path)
                for edge in path:
                    room[edge] -= flow
                    room[edge ^ 1] += flow
                path, node = [], source
            elif tried[node] < len(out[node]):
                edge = out[node][tried[node]]
                if room[edge] > 1e-9 and level.get(to[edge]) == level[node] + 1:
                    path.append(edge)
                    node = to[edge]
                else:
                    tried[node] += 1
            elif path:
                node = to[path.pop() ^ 1]
                tried[node] += 1
            else:
                break


def main_text(page: str) -> str:
    """The main text of one page; blocks are joined by a space.

    Where names leave no content at all, they don't tell the parts of the page
    apart, so it is divided without them.
    """
    return _content(page_blocks(page)) or _content(page_blocks(page, named=False))


def _content(blocks: list[Block]) -> str:
    """The text of the blocks that the minimum cut keeps."""
    last: dict[int, int] = {}
    edges = []
    for at, block in enumerate(blocks):
        if block.parent in last:
            edges.append((last[block.parent], at, SAME))
        elif at:
            edges.append((at - 1, at, NEAR))
        last[block.parent] = at
    kept = minimum_cut([block.cost() for block in blocks], edges)
    return " ".join(block.text for block, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages`` (``page_id, url, html``).

    ``text`` is empty where a page is null, empty or has no content.  Rows that
    repeat an id are read one by one; other columns are ignored.
    """

    def build(batch):
        pages = batch.column("html").to_pylist()
        return {
            "page_id": batch.column("page_id"), "url": batch.column("url"),
            "text": [main_text(page) if page else "" for page in pages],
        }

    return map_batches(pages.select("page_id", "url", "html"), build, "page_id long, url string, text string", SIZE)
