"""Extract the main text of web pages by a minimum cut between content and boilerplate.

A page becomes a row of text blocks.  What a block stands in and looks like sets
the cost of calling it content or boilerplate; these costs are its capacities to
the two terminals.  Neighbouring blocks and blocks of the same element are tied
by edges that are paid for when they get different labels.  The cheapest cut
labels all blocks at once, so that a short line inside an article stays with it.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from syncweave.llm.words import pieces

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    # a quote opens a value only behind an equals sign; elsewhere it is a character like any other
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+>|[^>]*(?:>|\Z))", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose content is not text of the page.
SILENT = {"script", "style", "template", "noscript", "iframe", "svg", "textarea", "object", "math"}
#: Elements that stay inside a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ARTICLE = {"article", "main"}
FRAME = {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select"}
#: Words in class, id and role names that mark boilerplate.
FRAME_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "consent", "cookie", "cookies", "disqus", "footer", "form", "header", "menu", "modal", "nav", "navbar",
               "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "search", "share",
               "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
#: Those of them that page builders also put around running text.
WEAK_NAMES = {"widget"}
#: Costs.  Each is evidence that is added up, so that text and neighbours can outweigh a tag or a name.
FRAMED, NAMED, ARTICLE_TEXT, LOOKS, NEIGHBOUR, SIBLING = 8.0, 0.5, 4.0, 2.0, 1.0, 0.5
LONG_BLOCK = 80


@dataclass
class Element:
    name: str
    order: int
    outer: Element | None = None
    article: Element | None = None
    frame: float = 0.0
    #: The header of an article that the element stands in.
    header: Element | None = None
    text: int = 0
    title: bool = False


@dataclass
class Block:
    element: Element
    runs: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.runs).split())

    def size(self) -> int:
        return sum(map(len, self.runs))


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, each with the element it stands in."""
    open_elements, open_names = [Element("", 0)], Counter()
    found = [Block(open_elements[0])]
    at = order = links = 0
    while at < len(page):
        tag = MARKUP.search(page, at)
        run = page[at:tag.start() if tag else len(page)]
        if run:
            found[-1].runs.append(html.unescape(run))
            found[-1].linked += len(run) if links else 0
        if not tag:
            break
        at, name, closing = tag.end(), (tag[2] or "").lower(), bool(tag[1])
        if name in SILENT and not closing:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name == "a":
            links = 0 if closing else 1
        elif name == "br":
            found[-1].runs.append(" ")
        elif name and (name not in INLINE):
            if closing:
                while open_names[name]:
                    closed = open_elements.pop().name
                    open_names[closed] -= 1
                    if closed == name:
                        break
            elif name not in VOID:
                if name in ("p", "li") and open_elements[-1].name == name:
                    open_elements.pop()  # its end tag may be left out
                    open_names[name] -= 1
                outer, order = open_elements[-1], order + 1
                names = {w for m in NAMES.finditer(tag[3]) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
                names &= FRAME_NAMES if name not in ("html", "body") else set()
                frame = FRAMED if name in FRAME or names - WEAK_NAMES else NAMED if names else 0.0
                if name == "h1" and outer.header:
                    outer = outer.header.outer  # an article's title is part of it, unlike the rest of its header
                open_elements.append(Element(name, order, outer, outer.article, frame, outer.header))
                open_names[name] += 1
                if outer.article and not outer.header and (name == "header" or "header" in names):
                    open_elements[-1].header = open_elements[-1]
                if name in ARTICLE:
                    open_elements[-1].article = open_elements[-1]
            found.append(Block(open_elements[-1]))
    return [b for b in found if b.text()]


def elements(found: list[Block]) -> list[Element]:
    """The elements that the blocks stand in, outer ones first."""
    seen: dict[int, Element] = {}
    for block in found:
        at: Element | None = block.element
        while at and at.order not in seen:
            seen[at.order] = at
            at = at.outer
    return [seen[order] for order in sorted(seen)]


def costs(found: list[Block]) -> list[tuple[float, float]]:
    """What it costs to call each block boilerplate, and to call it content.

    A frame element or name counts unless it is around most of the page's text and
    its title.  An article counts by its text, compared with the page's largest:
    small ones beside a long text are cards that lead to other pages.
    """
    plain = [max(0, b.size() - b.linked) for b in found]
    for block, size in zip(found, plain):
        block.element.text += size
        block.element.title |= block.element.name == "h1"
    nested = elements(found)
    for element in reversed(nested):
        if element.outer:
            element.outer.text += element.text
            element.outer.title |= element.title
    total, titled = sum(plain), any(b.element.name == "h1" for b in found)
    for element in nested:  # from here on, frame is the strongest one around an element
        own = 0.0 if 2 * element.text > total and element.title == titled else element.frame
        element.frame = max(own, element.outer.frame if element.outer else 0.0)
    frames = [b.element.frame for b in found]
    texts: dict[int, int] = {}
    for block, size, frame in zip(found, plain, frames):
        if frame < FRAMED:
            part = block.element.article.order if block.element.article else 0
            texts[part] = texts.get(part, 0) + size
    largest, pairs = max(texts.values(), default=0) or 1, []
    for block, size, frame in zip(found, plain, frames):
        article = block.element.article
        share = texts.get(article.order if article else 0, 0) / largest
        unlinked = 1 - min(1.0, 2 * block.linked / block.size())
        heading = 1.0 if re.fullmatch(r"h[1-6]", block.element.name) else 0.0
        content = LOOKS * max(min(block.size() / LONG_BLOCK, 2.0), heading) * unlinked + (ARTICLE_TEXT * share if article else 0.0)
        beside = 0.0 if article and article.name == "main" else ARTICLE_TEXT * (1 - share)
        pairs.append((content, LOOKS * 0.75 + beside + frame))
    return pairs


def content_side(kept: list[float], dropped: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Nodes on the source side of a minimum cut, found by Dinic's maximum flow.

    ``kept[i]`` ties node i to the source, ``dropped[i]`` to the sink.
    """
    count = len(kept)
    source, sink = count, count + 1
    near: list[list[int]] = [[] for _ in range(count + 2)]
    to: list[int] = []
    room: list[float] = []

    def tie(a: int, b: int, forth: float, back: float) -> None:
        near[a].append(len(to))
        near[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((forth, back))

    for i, (a, b) in enumerate(zip(kept, dropped)):
        through = min(a, b)  # flows straight from source to sink
        if a > through:
            tie(source, i, a - through, 0.0)
        elif b > through:
            tie(i, sink, b - through, 0.0)
    for a, b, weight in ties:
        tie(a, b, weight, weight)
    while True:
        level = [-1] * (count + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for e in near[node]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[node] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:count]]
        tried, path, node = [0] * (count + 2), [], source
        while True:
            if node == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                node = to[path[full] ^ 1]
                del path[full:]
            elif tried[node] < len(near[node]):
                e = near[node][tried[node]]
                if room[e] > 1e-9 and level[to[e]] == level[node] + 1:
                    path.append(e)
                    node = to[e]
                else:
                    tried[node] += 1
            elif path:
                node = to[path.pop() ^ 1]
                tried[node] += 1
            else:
                break


def extract(page: str | None) -> str:
    """The main text of one page, one line per block; empty for a null or textless page."""
    found = blocks(page or "")
    pairs = costs(found)
    ties = [(i, i + 1, NEIGHBOUR) for i in range(len(found) - 1)]
    last: dict[int, int] = {}
    for i, b in enumerate(found):
        if b.element.order in last:
            ties.append((last[b.element.order], i, SIBLING))
        last[b.element.order] = i
    chosen = content_side([a for a, _ in pairs], [b for _, b in pairs], ties)
    return "\n".join(b.text() for b, content in zip(found, chosen) if content)


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Return (page_id, url, text) for every page, read from its whole html.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out.  Character references are decoded, and
    white space within a block becomes one space.  A null page has an empty
    text.  Repeated rows are kept, other columns ignored.
    """
    chosen = pages.select(pages[id_col].alias("page_id"), pages[url_col].cast("string").alias("url"),
                          pages[html_col].cast("string").alias("html"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for batch in batches for p in pieces(batch, "html")):
            texts = pa.array([extract(h) for h in piece["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([piece["page_id"], piece["url"], texts], ["page_id", "url", "text"])

    kind = chosen.schema["page_id"].dataType.simpleString()
    return chosen.mapInArrow(each, f"page_id {kind}, url string, text string")
