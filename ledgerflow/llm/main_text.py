"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text.  A classifier gives each block a cost for calling it
content and one for calling it boilerplate.  Neighbouring blocks, and blocks of the same
parent element, pay for being labelled differently.  The labelling of least total cost is a
minimum cut between the two labels, found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.words import extended, text_blocks

#: Elements whose text is never shown as text.
_HIDDEN = {"script", "style", "title", "noscript", "template", "iframe", "object", "svg", "head", "select", "textarea", "button"}
#: Elements without an end tag.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stand inside a line of text; all others begin a new block.
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
           "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
#: Elements that hold boilerplate by their meaning, and those that hold the article.
_ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "fieldset"}
_ARTICLE = {"article", "main"}
#: Whole names in class, id and role that point to boilerplate, and elements whose names say nothing about it.
_ASIDE_NAMES = re.compile(
    r"(?i)(?:^|\s)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"signup|login|nav\w*|menu|breadcrumbs?|header|masthead|footer|sidebar|aside|widget|related|recommend\w*|share|social|"
    r"comments?|comment-\w+|replies|disqus|respond|pagination|pager|toolbar|search|complementary|contentinfo)(?:$|\s)")
_UNNAMED = {"html", "body"} | _ARTICLE
#: Inside an article, also parts of a name such as ``cookie-banner`` or ``user-comments`` tell.
_ASIDE_PARTS = re.compile(r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|banner|newsletter|subscribe|"
                          r"popup|modal|comments?|disqus|breadcrumbs?|sidebar)(?:$|[\s_-])")
#: A quote begins a value only after an equals sign; nothing that was matched is tried again.
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(?:!|\?)[^>]*>?|"
                    r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|))*+)>", re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_SPACE = re.compile(r"\s+")


@dataclass
class Block:
    """Text of a page between two block boundaries, with what its ancestors say about it."""

    parent: int
    aside: bool
    article: bool
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    #: Elements around the block whose names point to boilerplate, and the outermost article.
    named: tuple[int, ...] = ()
    within: int = 0


def page_blocks(page: str) -> list[Block]:
    """Text blocks of an HTML page in page order, without hidden elements and empty blocks.

    Tags that are left open, closed twice or cut off are taken as they come.  Names that point
    to boilerplate are ignored on elements that contain the article, the one with the most text.
    """
    # Open elements: name, number, aside, number of the outermost article, elements with boilerplate names.
    stack: list[tuple[str, int, bool, int, tuple[int, ...]]] = [("", 0, False, 0, ())]
    around: dict[int, tuple[int, ...]] = {}
    blocks: list[Block] = []
    count, at, fresh, links = 0, 0, True, 0

    def add(text: str) -> None:
        nonlocal fresh
        if not text.strip() and (fresh or not blocks):
            return
        if fresh:
            inner = next((s for s in reversed(stack) if s[0] not in _INLINE), stack[0])
            blocks.append(Block(inner[1], stack[-1][2], stack[-1][3] > 0, inner[0] in ("h1", "h2", "h3"),
                                named=stack[-1][4], within=stack[-1][3]))
            fresh = False
        blocks[-1].parts.append(text)
        blocks[-1].linked += len(text) if links else 0

    last = page.rfind(">")  # no tag ends after it
    while at <= last and (found := _TOKEN.search(page, at)):
        add(page[at:found.start()])
        at, name = found.end(), (found[2] or "").lower()
        if not name:
            continue
        if name == "br":
            add(" ")
        elif name not in _INLINE:
            fresh = True
        if found[1]:
            place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if place:
                del stack[place:]
                links = sum(s[0] == "a" for s in stack)
        elif name in _HIDDEN:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page) if name in ("script", "style") else at
        elif name not in _VOID and not found[3].endswith("/"):
            if name in ("p", "li") and stack[-1][0] == name:
                stack.pop()
            count += 1
            names = " ".join(next(filter(None, m.groups()), "") for m in _NAMES.finditer(found[3]))
            names = re.sub(r"(?i)(?<!\S)header(?!\S)", "", names) if stack[-1][3] else names  # an article has a header of its own
            aside = stack[-1][2] or name in _ASIDE and not (name == "header" and stack[-1][3])
            named, within = stack[-1][4], stack[-1][3]
            if name in _ARTICLE and not within:
                within, around[count] = count, named
            if name not in _UNNAMED and (_ASIDE_NAMES.search(names) or within and _ASIDE_PARTS.search(names)):
                named += (count,)
            stack.append((name, count, aside, within, named))
            links += name == "a"
    rest = page[at:]
    cut = re.compile("<[/a-zA-Z!]").search(rest, rest.rfind(">") + 1)  # a tag that the page breaks off in
    add(rest[:cut.start()] if cut else rest)
    for block in blocks:
        block.text = _SPACE.sub(" ", html.unescape("".join(block.parts))).strip()
    sizes = dict.fromkeys(around, 0)
    for block in blocks:
        if block.within and not block.aside and block.named == around[block.within]:
            sizes[block.within] += len(block.text)
    ignored = set(around[max(sizes, key=sizes.__getitem__)]) if sizes else set()
    for block in blocks:
        block.aside = block.aside or not ignored.issuperset(block.named)
    return [b for b in blocks if b.text]


def block_costs(block: Block, has_article: bool) -> tuple[float, float]:
    """Cost of calling the block boilerplate, and of calling it content."""
    linked = min(1.0, block.linked / max(1, sum(map(len, block.parts))))
    words = block.text.count(" ") + 1
    content = 0.5 + min(words, 40) / 20 + (1.0 if block.text[-1:] in ".!?:;\"”»" else 0.0) + 1.5 * block.heading
    boilerplate = 1.0 + 3.0 * linked
    if block.aside:
        boilerplate += 50.0
    elif block.article:
        content += 20.0
    elif has_article:
        boilerplate += 10.0
    return content, boilerplate


def minimum_cut(content: list[float], boilerplate: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels (True: content) of least total cost.

    ``content[i]`` is paid if i is labelled boilerplate, ``boilerplate[i]`` if it is labelled
    content, and an edge's weight if its ends differ.
    """
    n = len(content)
    source, sink = n, n + 1
    graph: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for i in range(n):
        # Only the difference of the two costs has to flow through the graph.
        both = min(content[i], boilerplate[i])
        graph[source][i], graph[i][source] = content[i] - both, 0.0
        graph[i][sink], graph[sink][i] = boilerplate[i] - both, 0.0
    for a, b, weight in edges:
        graph[a][b] = graph[a].get(b, 0.0) + weight
        graph[b][a] = graph[b].get(a, 0.0) + weight
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for b, free in graph[a].items():
                if free > 1e-9 and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if sink not in level:
            return [i in level for i in range(n)]
        # Blocking flow along the levels; ``todo`` keeps the neighbours not yet tried.
        todo = {a: iter(list(graph[a])) for a in level}
        path = [source]
        while path:
            a = path[-1]
            if a == sink:
                steps = list(zip(path, path[1:]))
                flow = min(graph[x][y] for x, y in steps)
                for x, y in steps:
                    graph[x][y] -= flow
                    graph[y][x] += flow
                full = next(k for k, (x, y) in enumerate(steps) if graph[x][y] <= 1e-9)
                # The neighbour whose edge is full is done; go on from the node before it.
                del path[full + 1:]
                continue
            step = next((b for b in todo[a] if graph[a][b] > 1e-9 and level.get(b) == level[a] + 1), None)
            if step is None:
                path.pop()
            else:
                path.append(step)


def main_text(page: str, neighbour: float = 0.8, sibling: float = 0.4) -> str:
    """Main text of a page: its content blocks, joined by a space; empty if it has none.

    ``neighbour`` is the cost of labelling two blocks in a row differently, ``sibling`` that
    of two successive blocks of one parent element.
    """
    blocks = page_blocks(page)
    has_article = any(b.article and not b.aside for b in blocks)
    costs = [block_costs(b, has_article) for b in blocks]
    edges = [(i - 1, i, neighbour) for i in range(1, len(blocks)) if blocks[i - 1].aside == blocks[i].aside]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.parent in last:
            edges.append((last[block.parent], i, sibling))
        last[block.parent] = i
    labels = minimum_cut([c for c, _ in costs], [b for _, b in costs], edges)
    return " ".join(b.text for b, content in zip(blocks, labels) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to ``pages`` (any columns); null html is empty.

    An existing column ``text`` is replaced and ``html`` is left out.
    """
    kept = pages.drop("text")
    rest = kept.drop("html")
    columns = rest.columns

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches, "html"):
            found = [main_text(t.decode("utf-8", "replace")) for t in texts]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in columns), pa.array(found, pa.string())],
                                             names=[*columns, "text"])

    return kept.mapInArrow(extract, extended(rest, "text string"))
