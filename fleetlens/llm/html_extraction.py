"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node that holds main text or doesn't. A node's
own evidence is its tag, the words of its class, id and role, those of its parent, the
length of its text and the share of links; a potential on each parent-child pair says how rarely the
answer changes on the way down. Sum-product messages, once up and once down the
tree, give each node's exact marginal. All potentials are counts from labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlens.llm.common import map_batches
from fleetlens.llm.html_examples import PAGES

#: Elements within a line of text; they are no nodes and don't part words.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text a reader never sees as text.
HIDDEN = frozenset("button canvas head iframe noscript object option script select style svg template textarea title".split())
#: Elements that can stand in a head. Any other, or text, ends a head without an end tag.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: An end tag that may be missing: what begins closes these open elements, up to the nearest of the second group.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}


@dataclass
class Node:
    parent: int
    tag: str
    names: set[str] = field(default_factory=set)
    label: int = 0
    text: int = 0
    linked: int = 0


class Page(HTMLParser):
    """Nodes of a page in document order, and its pieces of text as (node, text); an empty piece parts words."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, "page")]
        self.pieces: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("page", 0)]
        self.links = self.hidden = 0
        self.feed(html)
        self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """What begins with ``<![`` is a comment up to the next ``>``, as browsers read it, whatever follows."""
        return self.parse_bogus_comment(i)

    def _border(self) -> None:
        self.pieces.append((self.open[-1][1], ""))

    def _leave(self, depth: int) -> None:
        while len(self.open) > depth:
            tag = self.open.pop()[0]
            self.links -= tag == "a"
            self.hidden -= tag in HIDDEN
            if tag not in INLINE:
                self._border()

    def _end_head(self, tag: str) -> None:
        """Close an open head if ``tag``, or text for an empty one, can't stand in it."""
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._leave(len(self.open) - 1)
        elif tag == "body" and "head" in (names := [name for name, _ in self.open]):
            self._leave(names.index("head"))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_head(tag)
        if tag in VOID:
            if tag in ("br", "hr"):
                self._border()
            return
        ended, within = CLOSES.get(tag, (set(), set())) if tag not in INLINE else (set(), set())
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth][0]
            if name in ended or name == "p" and tag not in INLINE and tag not in HIDDEN:
                self._leave(depth)
                break
            if name in within or name not in INLINE and not ended:
                break
        node = self.open[-1][1]
        if tag not in INLINE:
            self._border()
            given = dict(attrs)
            names = set(re.findall(r"[a-z]+", " ".join(given.get(k) or "" for k in ("class", "id", "role")).lower()))
            label = given.get("data-main")
            self.nodes.append(Node(node, tag, names, int(label) if label in ("0", "1") else self.nodes[node].label))
            node = len(self.nodes) - 1
        self.open.append((tag, node))
        self.links += tag == "a"
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self._leave(depth)
                return
            if tag in INLINE and self.open[depth][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.hidden and data.strip():
            self._end_head("")
        if self.hidden:
            return
        node = self.open[-1][1]
        self.pieces.append((node, data))
        if size := len(data.strip()):
            self.nodes[node].text += size
            self.nodes[node].linked += size * (self.links > 0)


def _evidence(nodes: list[Node]) -> list[list[str]]:
    """Each node's features, with text lengths summed over what lies inside."""
    text, linked = [n.text for n in nodes], [n.linked for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        text[nodes[i].parent] += text[i]
        linked[nodes[i].parent] += linked[i]
    size = lambda n: "none" if not n else "short" if n < 40 else "line" if n < 120 else "long"
    around = lambda n: [nodes[n.parent].tag, *nodes[n.parent].names] if n.parent >= 0 else []
    return [[f"tag {n.tag}", f"text {size(t)}", f"links {round(2 * k / t) if t else 0} {size(t)}", *(f"name {x}" for x in n.names), *(f"in {x}" for x in around(n))] for n, t, k in zip(nodes, text, linked)]


@dataclass
class Model:
    """Log odds of main text for a feature; chance of main text at the root, and below a parent without and with it."""

    odds: dict[str, float]
    root: float
    below: tuple[float, float]


def train(pages: Iterable[str]) -> Model:
    """Potentials from pages whose elements carry ``data-main`` labels."""
    seen, totals, pairs = (Counter(), Counter()), [1, 1], [[1, 1], [1, 1]]
    for html in pages:
        nodes = Page(html).nodes
        for node, found in zip(nodes, _evidence(nodes)):
            seen[node.label].update(found)
            totals[node.label] += 1
            if node.parent >= 0:
                pairs[nodes[node.parent].label][node.label] += 1
    odds = {f: log((seen[1][f] + 0.05) / (totals[1] + 0.1)) - log((seen[0][f] + 0.05) / (totals[0] + 0.1)) for f in seen[0] | seen[1]}
    return Model(odds, 0.05, tuple(yes / (no + yes) for no, yes in pairs))


def marginals(nodes: list[Node], model: Model) -> list[float]:
    """Each node's probability of main text: messages go up from the leaves, then down from the root."""
    own = [(1.0, exp(max(-30.0, min(30.0, sum(model.odds.get(f, 0.0) for f in found))))) for found in _evidence(nodes)]
    low, high = model.below
    belief, up = [list(x) for x in own], [(1.0, 1.0)] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        no, yes = belief[i]
        total = no + yes
        up[i] = (((1 - low) * no + low * yes) / total, ((1 - high) * no + high * yes) / total)
        above = belief[nodes[i].parent]
        above[0], above[1] = above[0] * up[i][0], above[1] * up[i][1]
        total = above[0] + above[1]
        above[0], above[1] = above[0] / total, above[1] / total
    out = [0.0] * len(nodes)
    no, yes = belief[0][0] * (1 - model.root), belief[0][1] * model.root
    out[0] = yes / (no + yes)
    for i in range(1, len(nodes)):
        # The parent's marginal without what this node told it.
        no, yes = (1 - out[nodes[i].parent]) / up[i][0], out[nodes[i].parent] / up[i][1]
        no, yes = belief[i][0] * (no * (1 - low) + yes * (1 - high)), belief[i][1] * (no * low + yes * high)
        out[i] = yes / (no + yes)
    return out


def main_text(html: str, model: Model) -> str:
    """Text of the nodes that more likely hold main text than not: character references
    decoded, white space as single spaces, blocks in page order with a space between them."""
    page = Page(html)
    chosen = [p > 0.5 for p in marginals(page.nodes, model)]
    return " ".join("".join(text or " " for node, text in page.pieces if chosen[node]).split())


def extract(pages: DataFrame, *, labelled: Iterable[str] = PAGES) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.
    A page without main text, an empty one and null have an empty text. Other columns are ignored."""
    model = train(labelled)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, model) if html else "" for html in batch.column(2).to_pylist()]
            yield pa.record_batch({"page_id": batch.column(0), "url": batch.column(1), "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    return map_batches(pages.select("page_id", "url", "html"), read, "page_id long, url string, text string, n_chars long")
