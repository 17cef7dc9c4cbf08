"""Main text of web pages by minimum-cut labelling of their blocks.

A linear classifier gives each block of text a score for being content. The scores
become capacities to the two terminals of a graph, and blocks that follow each
other or share a parent are tied by further edges. The minimum cut of that graph
labels all blocks of a page at once, so a short paragraph goes with its neighbours.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(r"<(?:!--|(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)|[!?/])", re.I)
#: The rest of a tag, whose quoted values may hold a >.
_TAG_REST = re.compile(r"""(?:[^>"']++|"[^"]*"|'[^']*')*+>""")
#: Elements that are skipped with all they hold, and what ends them.
_SKIPPED = {tag: re.compile(rf"</{tag}\s*+>", re.I) for tag in """script style noscript template title svg iframe object
select textarea math""".split()}
_INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt
rp s samp small span strike strong sub sup time tt u var wbr""".split())
_VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that a new element of the same kind ends.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
_BOILERPLATE_TAGS = frozenset("nav footer aside button header menu dialog head".split())
_CONTENT_TAGS = frozenset(["article", "main"])
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Names such as has-sidebar tell how a whole page is laid out.
_BOILERPLATE_NAMES = re.compile(r"""(?<![a-z])(?:ads?|adv|adverts?|advertisements?|banners?|sponsor(?:ed|s)?|promos?|
    promotions?|cookies?|consent|gdpr|notices?|alerts?|newsletter|subscribe|subscription|signup|menus?|nav|navbar|
    navigation|(?<!has-)(?<!with-)(?<!no-)(?<!content-)sidebars?|side|footer|header|masthead|breadcrumbs?|comments?|commentlist|disqus|repl(?:y|ies)|respond|
    discussion|share|sharing|social|related|recommended|popups?|modal|overlay|widgets?|login|search|searchbox|
    copyright|pagination|pager|toolbar|complementary|contentinfo|form)(?![a-z])""", re.I | re.X)
_CONTENT_NAMES = re.compile(r"(?<![a-z])(?:article|content|post|entry|story|main|body|text)(?![a-z])", re.I)

#: What a form, and a name that boilerplate often has, take from the scores of the blocks inside.
FORM_COST, NAME_COST = 1.0, 3.0
#: Edges between blocks: one follows the other, and both lie in the same element.
FOLLOWS, SAME_PARENT = 0.3, 1.2


@dataclass
class Element:
    tag: str
    content: float
    boilerplate: bool
    cost: float = 0.0
    last_block: int = -1


@dataclass
class Block:
    text: str
    score: float


def content_score(text: str, linked: int, tag: str, parent: Element) -> float:
    """How far a block looks like content (above 0) or boilerplate (below 0)."""
    if parent.boilerplate:
        return -6.0
    words = text.count(" ") + 1
    return (parent.content - parent.cost - 1.5 + min(2.0, 0.5 * math.log(words))
            + (0.5 if text[-1] in ".!?:;\"'”»…" else 0.0) + (1.0 if tag in ("p", "h1", "blockquote", "pre") else 0.0)
            - 3.0 * min(1.0, linked / len(text)))


def tags(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """The markup of a page: where each piece starts and ends, its tag, whether it ends an element, and its attributes.

    Comments and skipped elements have an empty tag; unclosed, they reach to the end
    of the page. Once a tag's quotes leave it without an end, quotes no longer hide
    a > on that page. So each part of a page is read a fixed number of times.
    """
    last, at, quotes = page.rfind(">"), 0, True
    while found := _MARKUP.search(page, at, last + 1):
        start, at = found.span()
        tag, ends = (found["tag"] or "").lower(), bool(found["end"])
        attributes = ""
        if found[0] == "<!--":
            close = page.find("-->", at)
            at = close + 3 if close >= 0 else len(page)
        elif tag in _SKIPPED and not ends:
            close = _SKIPPED[tag].search(page, page.find(">", at) + 1)
            tag, at = "", close.end() if close else len(page)
        else:
            rest = _TAG_REST.match(page, at) if tag and quotes else None
            quotes = quotes and (rest is not None or not tag)
            end = rest.end() if rest else page.find(">", at) + 1
            attributes, at = page[at:end], end
        yield start, at, tag, ends, attributes
    if (start := page.find("<!--", at)) >= 0:
        yield start, len(page), "", False, ""


def page_blocks(page: str) -> tuple[list[Block], list[tuple[int, int, float]]]:
    """The blocks of a page in order, and the edges between them.

    Markup that isn't closed or nested well is read as browsers do, roughly.
    """
    stack = [Element("", 0.0, False)]
    opened: Counter[str] = Counter()
    blocks: list[Block] = []
    edges: list[tuple[int, int, float]] = []
    pieces: list[str] = []
    linked = link_from = 0
    in_link = False

    def flush() -> None:
        nonlocal linked, in_link
        text = " ".join(html.unescape("".join(pieces)).split())
        if in_link:
            linked += sum(map(len, pieces[link_from:]))
        pieces.clear()
        if text:
            here = stack[-1]
            parent = stack[-2] if here.tag in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6") else here
            k = len(blocks)
            blocks.append(Block(text, content_score(text, linked, here.tag, here)))
            if k:
                edges.append((k - 1, k, FOLLOWS))
            if parent.last_block >= 0:
                edges.append((parent.last_block, k, SAME_PARENT))
            parent.last_block = k
        linked, in_link = 0, False

    at = 0
    for start, end, tag, ends, attributes in tags(page):
        if start > at:
            pieces.append(page[at:start])
        at = end
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "br":
                pieces.append(" ")
            elif tag == "a":
                if in_link:
                    linked += sum(map(len, pieces[link_from:]))
                in_link, link_from = not ends, len(pieces)
            continue
        flush()
        if ends:
            while opened[tag]:
                closed = stack.pop().tag
                opened[closed] -= 1
                if closed == tag:
                    break
        elif tag not in _VOID:
            if stack[-1].tag == tag and tag in _SELF_CLOSING or stack[-1].tag == "p":
                opened[stack.pop().tag] -= 1
            opened[tag] += 1
            names = " ".join(_NAMES.findall(attributes)) if "=" in attributes else ""
            named = bool(names and _BOILERPLATE_NAMES.search(names))
            cost = NAME_COST if named else FORM_COST if tag == "form" else 0.0
            content = 4.0 if tag in _CONTENT_TAGS else 1.5 if names and _CONTENT_NAMES.search(names) else 0.0
            up = stack[-1]
            boilerplate = up.boilerplate or tag in _BOILERPLATE_TAGS
            if tag in ("html", "body") or tag in _CONTENT_TAGS and not named:
                # The page's own wrappers may be named after all they hold, or be a form.
                stack.append(Element(tag, max(content, up.content), boilerplate))
            elif cost and tag not in _CONTENT_TAGS:
                # What lies around a marked element says nothing for it.
                stack.append(Element(tag, 0.0, boilerplate, max(cost, up.cost)))
            else:
                stack.append(Element(tag, max(content, up.content), boilerplate, up.cost))
    pieces.append(page[at:])
    flush()
    return blocks, edges


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The labels of least cost: True for the side of the source.

    Node ``k`` costs ``abs(scores[k])`` if its label differs from the score's
    sign, and an edge costs its capacity if its ends differ. Nodes that no edge
    could turn are settled first; shortest augmenting paths do the rest.
    """
    around: list[dict[int, float]] = [{} for _ in scores]
    for a, b, capacity in edges:
        around[a][b] = around[a].get(b, 0.0) + capacity
        around[b][a] = around[b].get(a, 0.0) + capacity
    left, label = list(scores), [score > 0 for score in scores]
    open_ = set(range(len(scores)))
    turn = deque(open_)
    while turn:
        k = turn.popleft()
        if k in open_ and abs(left[k]) >= sum(around[k].values()):
            open_.discard(k)
            label[k] = left[k] > 0
            for other, capacity in around[k].items():
                left[other] += capacity if label[k] else -capacity
                del around[other][k]
                turn.append(other)
            around[k] = {}
    reached: dict[int, int] = {}
    while open_:
        reached = {k: -1 for k in open_ if left[k] > 1e-9}
        queue, end = deque(reached), -1
        while queue and end < 0:
            k = queue.popleft()
            for other, capacity in around[k].items():
                if capacity > 1e-9 and other not in reached:
                    reached[other] = k
                    if left[other] < -1e-9:
                        end = other
                        break
                    queue.append(other)
        if end < 0:
            break
        path = [end]
        while reached[path[-1]] >= 0:
            path.append(reached[path[-1]])
        flow = min(left[path[-1]], -left[end], *(around[a][b] for b, a in zip(path, path[1:], strict=False)))
        left[path[-1]] -= flow
        left[end] += flow
        for b, a in zip(path, path[1:], strict=False):
            around[a][b] -= flow
            around[b][a] += flow
    for k in open_:
        label[k] = k in reached
    return label


def main_text(page: str | None) -> str:
    """The text of a page's content blocks, joined by spaces; empty if there are none."""
    blocks, edges = page_blocks(page or "")
    kept = minimum_cut([block.score for block in blocks], edges)
    return " ".join(block.text for block, keep in zip(blocks, kept, strict=True) if keep)


def extract_text(pages: DataFrame, markup: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page; a column named ``into`` is replaced.

    A null or empty page has an empty text.
    """
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in column], pa.string())

    return pages.withColumn(into, F.arrow_udf(extract, "string")(F.col(markup)))
