"""Main text of web pages: paragraphs give points to what holds them, and the best container wins."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metropanel.llm.workers import ship_library

#: Comments, elements whose content is no markup, and tags. Nothing here can backtrack.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<[!?][^>]*+>?"
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data dfn em font i img kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
#: Elements that aren't part of an article.
ASIDE = set("nav footer aside form button select dialog menu object".split())
#: Words in an element's class, id or role that say the same.
ASIDE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies dialog disqus footer masthead menu modal "
    "nav navbar navigation newsletter notice notices popup promo related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
#: Of these, the ones that a part of an article may carry as well. There they count only if links
#: or hardly any text are all it has.
DOUBTFUL_NAMES = set("consent dialog menu related replies share social".split())
#: Elements whose own names never exclude them.
WHOLE = {"html", "body", "article", "main"}
#: What an opening tag ends, as browsers have it, if it is open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Asides that can be longer than the article, so their length doesn't make them wrappers.
BESIDE = ASIDE - {"form"}
BESIDE_NAMES = {"comment", "comments", "disqus", "replies", "respond"}
#: Characters outside links from which a block counts as a paragraph.
PARAGRAPH = 25
#: Containers with this share of the best one's own points belong to the text too.
SCORED = 0.2
#: Share of a part's characters in links from which it counts as a menu.
LINKED = 0.5


class _Node:
    __slots__ = ("tag", "parent", "number", "block", "inner", "aside", "whole", "points", "own", "chars", "linked")

    def __init__(self, tag: str, parent: _Node | None, number: int = 0):
        self.tag, self.parent, self.number = tag, parent, number
        #: The innermost element around this one that isn't inline, and how many inline ones of each name are open in it.
        self.block: _Node = parent.block if parent and tag in INLINE else self
        self.inner: Counter[str] = self.block.inner if self.block is not self else Counter()
        self.aside: _Aside | None = parent and parent.aside
        self.whole = tag in ("article", "main") or parent is not None and parent.whole
        self.points, self.own, self.chars, self.linked = 0.0, 0.0, 0, 0


class _Aside:
    """An element marked as an aside, with the paragraph characters in it: all, and those of articles."""

    __slots__ = ("outer", "beside", "doubtful", "linked", "inner", "here", "held", "left_out")

    def __init__(self, outer: _Aside | None, beside: bool, doubtful: bool = False):
        self.outer, self.beside, self.doubtful, self.linked = outer, beside, doubtful, 0
        self.inner: list[_Aside] = []
        self.here, self.held, self.left_out = [0, 0], [0, 0], True


def _aside(tag: str, attributes: str, node: _Node) -> _Aside | None:
    """Return the aside that an element inside ``node`` opens, if it does."""
    if tag in ASIDE or tag == "header" and not node.whole:
        return _Aside(node.aside, tag in BESIDE or tag == "header")
    if tag in WHOLE or not attributes:
        return None
    named = set(re.split(r"[^a-z0-9]+", " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()))
    named &= ASIDE_NAMES
    return _Aside(node.aside, not BESIDE_NAMES.isdisjoint(named), node.whole and named <= DOUBTFUL_NAMES) if named else None


def _open_wrappers(asides: list[_Aside], found: list[tuple[_Node, str, int]]) -> None:
    """Unmark the asides that are wrappers of the page's text, from the outermost inwards.

    If no paragraph is outside asides, those that hold the most, or the articles, are wrappers.
    Otherwise it takes the only articles or over half of the paragraphs, and comments, menus and
    the like never count.
    """
    for node, _, linked in found:
        if node.aside:
            node.aside.linked += linked
    counted = [block for block in found if block[0].whole or len(block[1]) - block[2] >= PARAGRAPH] or found
    free, total = [0, 0], 0
    for node, text, linked in counted:
        size = len(text) - linked
        total += size
        here = node.aside.here if node.aside else free
        here[0] += size
        here[1] += size * node.whole
    for aside in reversed(asides):
        aside.held = [aside.held[k] + aside.here[k] for k in (0, 1)]
        if aside.outer:
            aside.outer.inner.append(aside)
            aside.outer.held = [aside.outer.held[k] + aside.held[k] for k in (0, 1)]
    level = [aside for aside in asides if not aside.outer]
    while level:
        if free[0]:
            wrappers = [a for a in level if not a.beside and not free[1] and (a.held[1] or 2 * a.held[0] > total)]
        else:
            kind = int(any(a.held[1] for a in level))
            most = max(a.held[kind] for a in level)
            wrappers = [a for a in level if most and 2 * a.held[kind] >= most]
        wrappers += [a for a in level if a.doubtful and a not in wrappers and a.held[0] > max(PARAGRAPH, a.linked)]
        for aside in wrappers:
            aside.left_out = False
            free = [free[k] + aside.here[k] for k in (0, 1)]
        level = [inner for aside in wrappers for inner in aside.inner]


def blocks(html: str) -> list[tuple[_Node, str, int]]:
    """Return (element, text, characters in links) of the text blocks of a page outside asides, in order."""
    node = _Node("html", None)
    asides: list[_Aside] = []
    found: list[tuple[_Node, str, int]] = []
    texts: list[str] = []
    links = linked = at = made = 0
    opened: Counter[str] = Counter()

    def leave(holder: _Node) -> None:
        """Close all elements inside ``holder``."""
        nonlocal node
        while node is not holder:
            (node.inner if node.tag in INLINE else opened)[node.tag] -= 1
            node = node.parent

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(texts)).split()) if texts else ""
        texts.clear()
        if text:
            found.append((node.block, text, min(linked, len(text))))
        linked = 0

    for mark in MARKUP.finditer(html):
        if mark.start() > at:
            texts.append(html[at : mark.start()])
            linked += (mark.start() - at) * bool(links)
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close()
        elif tag == "br":
            texts.append(" ")
        if mark[2]:
            links -= tag == "a" and links > 0
            if (node.inner if tag in INLINE else opened)[tag] > 0:
                holder = node
                while holder.tag != tag:
                    holder = holder.parent
                leave(holder.parent)
            continue
        if tag in VOID:
            continue
        ends = ENDS.get(tag, set()) if tag in ENDS or tag in INLINE else {"p"}
        holder = node if tag in INLINE else node.block
        if holder.tag in ends and holder.parent:
            leave(holder.parent)
            links = 0
        links += tag == "a"
        made += 1
        if tag in INLINE:
            node = _Node(tag, node, made)
            node.inner[tag] += 1
            continue
        aside = _aside(tag, mark[4], node)
        opened[tag] += 1
        node = _Node(tag, node, made)
        if aside:
            node.aside = aside
            asides.append(aside)
    if at < len(html):
        texts.append(re.sub(r"<[^<>]*\Z", "", html[at:]))
    close()
    _open_wrappers(asides, found)
    return [block for block in found if not (block[0].aside and block[0].aside.left_out)]


def _common(nodes: list[_Node]) -> _Node:
    """Return the lowest element that is or holds each of some elements."""
    path: list[_Node] = []
    part: _Node | None = nodes[0]
    while part:
        path.append(part)
        part = part.parent
    place = {part: k for k, part in enumerate(path)}
    highest = 0
    for part in nodes[1:]:
        passed = []
        while part not in place:
            passed.append(part)
            part = part.parent
        place |= dict.fromkeys(passed, place[part])
        highest = max(highest, place[part])
    return path[highest]


def main_text(html: str) -> str:
    """Return the blocks of the page's main part, one a line.

    Each block gives its container points for itself, its commas and its length, and every
    further ancestor half of those below. Points count less the more of a container's text is
    in links. An article element around the best container is taken whole. Without one, the
    smallest element around it and all others that score well by their own blocks is kept, but
    for link lists.
    """
    found = blocks(html)
    containers: dict[_Node, None] = {}
    below: dict[_Node, None] = {}
    for node, text, linked in found:
        node.chars += len(text)
        node.linked += linked
        (node.parent or node).own += 1 + text.count(",") + min(len(text) / 100, 3)
        below[node] = None
        part = node.parent or node
        while part and part not in containers:
            containers[part] = None
            part = part.parent
    # An element is made after those around it, so each is complete before it is added to its parent.
    for part in sorted(containers | below, key=lambda part: -part.number):
        part.points += part.own
        if part.parent:
            part.parent.points += part.points / 2
            part.parent.chars += part.chars
            part.parent.linked += part.linked
    if not containers:
        return ""
    unlinked = lambda c: 1 - c.linked / max(1, c.chars)
    best = max(containers, key=lambda c: c.points * unlinked(c))
    above = best
    while above and above.tag not in ("article", "main"):
        above = above.parent
    around = above or best.parent or best
    if not above:
        least = SCORED * max(c.own * unlinked(c) for c in containers)
        around = _common([around, *(c for c in containers if c.own and c.own * unlinked(c) >= least and c.linked < LINKED * max(1, c.chars))])
    # The part of ``around`` that each element lies in, or None outside it.
    inside: dict[_Node, _Node | None] = {around: around}
    kept = []
    for node, text, _ in found:
        passed = []
        part = node
        while part and part not in inside and part.parent is not around:
            passed.append(part)
            part = part.parent
        top = inside.get(part, part)
        inside |= dict.fromkeys(passed, top)
        if top is around or top and (above or top is best or top.linked < LINKED * max(1, top.chars)):
            kept.append(text)
    return "\n".join(kept)


def extract(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Add the main text of each page as a last column, and drop the markup.

    A null or empty page, or one without text, gives an empty string. Other columns, repeated
    rows and nulls in them pass through; an existing column of the new name is replaced.
    """
    ship_library(pages.sparkSession)
    others = [c for c in pages.columns if c not in (html_column, text_column)]
    schema = pages.select(*(F.col(f"`{c}`") for c in others)).schema.add(text_column, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], schema.names)

    return pages.select(*(F.col(f"`{c}`") for c in others), html_column).mapInArrow(run, schema)


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).withColumn("n_chars", F.length("text").cast("bigint"))
