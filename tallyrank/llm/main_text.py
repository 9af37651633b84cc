"""Main text of web pages by a minimum cut between content and boilerplate.

A page is read into blocks of text. Each block has a cost for being called
content and one for being called boilerplate, from its place in the page,
its links and its wording; these are its capacities to the two terminals.
Blocks that follow each other, or stand in the same element, are joined by
edges that make it costly to label them differently. The minimum cut is the
cheapest labelling of the whole page.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag without its ``>`` ends before the next one. No part of a page is read twice, however broken it is.
_ATTRIBUTES = r"(?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^<>])*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|template|textarea|svg|iframe|noscript|title|select)\b{_ATTRIBUTES}>?"
    r".*?(?:</(?P=raw)\s*+>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>{_ATTRIBUTES})>?"
    r"|<[!?/][^<>]*+>?"
    r"|(?P<text>[^<]++|<)",
    re.I | re.S,
)
# Elements that never end a block of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt"
    " ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Opening one of these ends an open element of the same kind.
_CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())

# Elements that hold one block each; these belong together with their siblings.
_LEAVES = frozenset("p li dt dd td th h1 h2 h3 h4 h5 h6 blockquote pre".split())

# Weight of an element for (+) or against (-) its blocks being content.
_TAGS = {
    "article": 3.0, "main": 2.0, "p": 0.5, "h1": 0.5, "h2": 0.3, "h3": 0.3, "blockquote": 0.5, "pre": 0.5,
    "nav": -8.0, "footer": -8.0, "aside": -8.0, "form": -8.0, "button": -8.0, "menu": -8.0,
    "dialog": -8.0, "head": -50.0, "header": -4.0, "li": -0.3,
}
_BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:nav\w*|menu\w*|header|masthead|topbar|footer\w*|side-?bar\w*|ads?|advert\w*|sponsor\w*"
    r"|promo\w*|banner\w*|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe\w*|signup|login"
    r"|comments?|comment-?\w*|disqus\w*|repl(?:y|ies)|respond|related\w*|recommended|share\w*|sharing|social\w*"
    r"|breadcrumbs?|pagination|pager|widgets?|copyright|legal|disclaimer|search\w*|toolbar|tags|skip\w*"
    r"|outbrain|taboola|form)(?:$|[\s_-])",
    re.I,
)
_CONTENT = re.compile(
    r"(?:^|[\s_-])(?:article\w*|content|main|post|entry|story|body|text)(?:$|[\s_-])", re.I
)
# Elements that are never the article, however long they are.
_NEVER = frozenset("nav footer aside menu dialog button".split())
# Signs of an article: its own elements, or headings with paragraphs.
_ARTICLES = frozenset("article main".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Boilerplate that may well be longer than the article.
_COMMENTS = re.compile(r"comment|disqus|repl(?:y|ies)|respond", re.I)
_ROLES = {"navigation": -8.0, "banner": -8.0, "contentinfo": -8.0, "complementary": -8.0, "search": -8.0,
          "main": 2.0, "article": 3.0}
_HINT = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))|\bhidden\b", re.I)
_NEIGHBOUR = 0.6
_SAME_ELEMENT = 0.8


@dataclass
class Element:
    tag: str
    above: int
    number: int
    family: int
    reward: float = 0.0
    penalty: float = 0.0
    comments: bool = False
    # How much of the penalty counts.
    scale: float = 1.0


@dataclass
class Block:
    parts: list[str] = field(default_factory=list)
    weight: float = 0.0
    element: int = 0
    family: int = 0
    linked: int = 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def _hints(attributes: str) -> list[float]:
    """Weights of an element's class, id and role."""
    weights = []
    for name, *values in _HINT.findall(attributes):
        value = "".join(values)
        if name.lower() == "role":
            weights.append(_ROLES.get(value.lower(), 0.0))
        elif name:
            weights.append(-8.0 * bool(_BOILERPLATE.search(value)) or 1.0 * bool(_CONTENT.search(value)))
        else:
            weights.append(-8.0)
    return weights


def read_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Blocks of text and elements in page order; the blocks have no weights yet."""
    blocks, block = [], Block()
    elements = [Element("", 0, 0, 0)]
    open_ = [*elements]
    depth = Counter([""])
    links = 0

    def end_block() -> None:
        nonlocal block
        if block.parts:
            if not all(map(str.isspace, block.parts)):
                blocks.append(block)
            block = Block()

    for token in _TOKEN.finditer(page):
        text, tag = token["text"], token["tag"]
        if text:
            if not block.parts:
                block.element, block.family = open_[-1].number, open_[-1].family
            block.parts.append(text)
            block.linked += len(text) * bool(links)
            continue
        if not tag:
            if token["raw"]:
                block.parts.append(" ") if block.parts else None
            continue
        tag = tag.lower()
        if tag in _INLINE:
            if tag == "a":
                links = 0 if token["close"] else 1
            elif tag == "br" and block.parts:
                block.parts.append(" ")
            continue
        end_block()
        links = 0
        if token["close"]:
            if depth[tag]:
                depth[open_[-1].tag] -= 1
                while open_.pop().tag != tag:
                    depth[open_[-1].tag] -= 1
        elif tag not in _EMPTY:
            if tag in _CLOSES_ITSELF and open_[-1].tag == tag:
                open_.pop()
                depth[tag] -= 1
            above, number = open_[-1].number, len(elements)
            element = Element(tag, above, number, above if tag in _LEAVES else number)
            weights = [_TAGS.get(tag, 0.0) * (tag != "header")]
            # What html and body say of themselves holds for the whole page.
            if token["attributes"] and tag not in ("html", "body"):
                weights += _hints(token["attributes"])
                element.comments = bool(_COMMENTS.search(token["attributes"]))
            element.reward = sum(w for w in weights if w > 0)
            element.penalty = sum(w for w in weights if w < 0)
            elements.append(element)
            open_.append(element)
            depth[tag] += 1
    end_block()
    return blocks, elements


def _summed_weights(elements: list[Element]) -> list[float]:
    """Weight of each element and all around it; a header counts against its blocks outside of content only."""
    sums = [0.0]
    for e in elements[1:]:
        above = sums[e.above]
        penalty = e.penalty + _TAGS["header"] * (e.tag == "header" and above <= 0)
        sums.append(above + e.reward + e.scale * penalty)
    return sums


def _may_hold_article(elements: list[Element]) -> list[bool]:
    """Whether each element has signs of an article inside, and no article lies beside it."""
    articles, headings, paragraphs = ([0] * len(elements) for _ in range(3))
    around = [0] * len(elements)
    for e in elements[1:]:
        articles[e.number] = e.tag in _ARTICLES
        headings[e.number] = e.tag in _HEADINGS
        paragraphs[e.number] = e.tag == "p"
        around[e.number] = around[e.above] + (elements[e.above].tag in _ARTICLES)
    for e in reversed(elements[1:]):
        for signs in (articles, headings, paragraphs):
            signs[e.above] += signs[e.number]
    return [
        e.tag not in _NEVER
        and articles[e.number] + around[e.number] == articles[0]
        and (articles[e.number] > 0 or headings[e.number] > 0 < paragraphs[e.number])
        for e in elements
    ]


def weigh_blocks(read: list[tuple[str, Block]], elements: list[Element]) -> None:
    """Give each block the summed weights of the elements around it.

    An element that holds more than half of the text outside links is hardly
    boilerplate, whatever its name: many pages stand in one form, or in a
    ``no-sidebar``. The less text outside of it reads as content, the less its
    penalty counts, provided that the article may be inside. Comments are often
    longer than the article, so theirs counts in full from a tenth of their
    length on.
    """
    prose = [0] * len(elements)
    for text, block in read:
        prose[block.element] += max(0, len(text) - block.linked)
    for e in reversed(elements[1:]):
        prose[e.above] += prose[e.number]
    # Each of these elements lies in the one before it.
    within: dict[int, list[tuple[str, Block]]] = {i: [] for i, n in enumerate(prose) if 2 * n > prose[0] or not i}
    innermost = [0]
    for e in elements[1:]:
        innermost.append(e.number if e.number in within else innermost[e.above])
    for text, block in read:
        within[innermost[block.element]].append((text, block))
    sums, relief, outside = _summed_weights(elements), 0.0, 0
    likely = _may_hold_article(elements)
    for number, own in within.items():
        e = elements[number]
        if number and likely[number]:
            share = outside / prose[number]
            e.scale = min(1.0, 10 * share if e.comments else share * share)
            relief -= (1 - e.scale) * e.penalty
        for text, block in own:
            block.weight = sums[block.element] + relief
            if content_score(text, block) > 0:
                outside += max(0, len(text) - block.linked)
    sums = _summed_weights(elements)
    for _, block in read:
        block.weight = sums[block.element]


def content_score(text: str, block: Block) -> float:
    """How much cheaper it is to call a block content than boilerplate."""
    size = len(text)
    links = min(1.0, block.linked / size)
    return block.weight - 1 + min(2.0, size / 100) + 0.5 * (text[-1] in ".!?…\"'”") - 4 * links


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the source's side of the minimum cut.

    A positive score is a node's capacity from the source, a negative one its
    capacity to the sink; ``edges`` have equal capacities both ways. A node
    whose own capacity outweighs all its edges is settled at once and passes
    them on to its neighbours; the maximum flow is found among the others.
    """
    scores = [*scores]
    near: list[list[tuple[int, float]]] = [[] for _ in scores]
    for one, two, weight in edges:
        near[one].append((two, weight))
        near[two].append((one, weight))
    open_weight = [sum(w for _, w in n) for n in near]
    settled = [False] * len(scores)
    queue = deque(range(len(scores)))
    while queue:
        node = queue.popleft()
        if settled[node] or abs(scores[node]) < open_weight[node]:
            continue
        settled[node] = True
        for other, weight in near[node]:
            if not settled[other]:
                scores[other] += weight if scores[node] > 0 else -weight
                open_weight[other] -= weight
                queue.append(other)
    inside = [s > 0 for s in scores]
    rest = [i for i, done in enumerate(settled) if not done]
    if rest:
        for node, side in zip(rest, _source_side(rest, scores, near, settled), strict=True):
            inside[node] = side
    return inside


def _source_side(
    nodes: list[int], scores: list[float], near: list[list[tuple[int, float]]], settled: list[bool]
) -> list[bool]:
    """Maximum flow by shortest augmenting levels; the side still reached from the source."""
    place = {node: i for i, node in enumerate(nodes)}
    source, sink = len(nodes), len(nodes) + 1
    arcs: list[list[int]] = [[] for _ in range(len(nodes) + 2)]
    head: list[int] = []
    room: list[float] = []

    def connect(a: int, b: int, forward: float, back: float) -> None:
        for start, end, capacity in ((a, b, forward), (b, a, back)):
            arcs[start].append(len(head))
            head.append(end)
            room.append(capacity)

    for i, node in enumerate(nodes):
        if scores[node] > 0:
            connect(source, i, scores[node], 0.0)
        elif scores[node] < 0:
            connect(i, sink, -scores[node], 0.0)
        for other, weight in near[node]:
            if not settled[other] and node < other:
                connect(i, place[other], weight, weight)
    while True:
        level = [-1] * len(arcs)
        level[source] = 0
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for arc in arcs[node]:
                if room[arc] > 1e-9 and level[head[arc]] < 0:
                    level[head[arc]] = level[node] + 1
                    queue.append(head[arc])
        if level[sink] < 0:
            return [level[i] >= 0 for i in range(len(nodes))]
        following = [0] * len(arcs)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(room[arc] for arc in path)
                for arc in path:
                    room[arc] -= flow
                    room[arc ^ 1] += flow
                path, node = [], source
            while following[node] < len(arcs[node]):
                arc = arcs[node][following[node]]
                if room[arc] > 1e-9 and level[head[arc]] == level[node] + 1:
                    path.append(arc)
                    node = head[arc]
                    break
                following[node] += 1
            else:
                if not path:
                    break
                node = head[path.pop() ^ 1]
                following[node] += 1


def main_text(page: str) -> str:
    """The blocks that the cut calls content, a blank line apart; empty if there are none."""
    blocks, elements = read_blocks(page)
    read = [(text, block) for block in blocks if (text := block.text())]
    weigh_blocks(read, elements)
    edges, last = [], {}
    for i, (_, block) in enumerate(read):
        if i:
            edges.append((i - 1, i, _NEIGHBOUR))
        if block.family in last:
            edges.append((last[block.family], i, _SAME_ELEMENT))
        last[block.family] = i
    inside = minimum_cut([content_score(text, block) for text, block in read], edges)
    return "\n\n".join(text for (text, _), keep in zip(read, inside, strict=True) if keep)


def main_text_column(page: Column | str) -> Column:
    """``main_text`` of a column of HTML; null counts as empty."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return texts(F.coalesce(F.col(page) if isinstance(page, str) else page, F.lit("")))
