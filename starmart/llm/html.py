"""Main text of web pages by tree scoring.

A page is read into a tree of its block elements.  Every paragraph gives points for its length and its
commas to the elements above it, the nearest most, less what its links hold of it.  The element with the
most points is the heart of the article.  Siblings that also score well belong to it, and so do headings and
text of any length around it, up to the element that holds the title, unless they are mostly links.  Elements
that are boilerplate by tag or by name (menus, adverts, forms, comments and so on) are left out first, unless they are
wrapped around the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import map_rows

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("script style noscript template head title iframe object svg math canvas audio video select "
             "textarea nav aside footer menu dialog".split())
#: What a head may hold; anything else ends it, as its end tag and the body's start tag may be left out.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
#: Words in an element's class, id or role that mark it as no part of the article.
NAMES = set("ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner comment comments "
            "disqus respond reply replies cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe "
            "subscription signup login sidebar complementary menu nav navbar navigation breadcrumb breadcrumbs pagination pager "
            "footer contentinfo masthead topbar toolbar share sharing social related recommended recommendations widget "
            "hidden search form".split())
#: Those of them that mark readers' comments.
COMMENTS = set("comment comments disqus respond reply replies".split())
ARTICLE = {"article", "main"}
#: An element of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDS = {"ul", "ol", "dl", "table"}
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
SIBLING = 0.2  # of the best score


class Node:
    __slots__ = ("tag", "parent", "dropped", "doubt", "inside", "score", "text", "linked")

    def __init__(self, tag: str, parent: Node | None, dropped: bool, doubt: bool = False):
        self.tag, self.parent, self.doubt = tag, parent, doubt
        self.dropped = dropped or bool(parent and parent.dropped)
        self.inside = tag in ARTICLE or bool(parent and parent.inside)
        self.score, self.text, self.linked = 0.0, 0, 0

    def line(self) -> dict[Node, None]:
        """The element and all above it, nearest first."""
        found, node = {}, self
        while node:
            found[node] = None
            node = node.parent
        return found


class PageReader(HTMLParser):
    """Collects a page's text blocks, each with the element that holds it and the length of its links."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.node = Node("", None, False)
        self.nodes = [self.node]  # in page order
        self.link_in: Node | None = None  # the block that an open link began in
        self.blocks: list[tuple[Node, str, int]] = []
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text and not self.node.dropped:
                self.blocks.append((self.node, text, min(self.linked, len(text))))
            self.parts, self.linked = [], 0

    def end_head(self) -> None:
        if self.node.tag == "head":
            self.end_block()
            self.leave(self.node)

    def leave(self, node: Node) -> None:
        """Go on in the parent of ``node``; a link that was left open ends with the block that it began in."""
        while self.link_in and self.node is not node.parent:
            if self.node is self.link_in:
                self.link_in = None
            self.node = self.node.parent
        self.node = node.parent

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body":
            self.handle_endtag("head")
        elif tag not in IN_HEAD:
            self.end_head()
        if tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.link_in = self.node if any(key == "href" for key, _ in attrs) else None
        elif tag not in INLINE:
            self.end_block()
            if self.node.tag == "p" or self.node.tag in HEADINGS:
                self.leave(self.node)
            at = self.node
            while at.parent and at.tag not in HOLDS and tag in ENDS:
                if at.tag in ENDS[tag]:
                    self.leave(at)
                at = at.parent
            if tag not in VOID:
                self.node = Node(tag, self.node, self.is_boilerplate(tag, attrs), tag in ("form", "button") or self.is_doubtful(tag, attrs))
                self.nodes.append(self.node)

    def is_boilerplate(self, tag: str, attrs: list) -> bool:
        """Whether an element is surely no part of the article."""
        if tag in UNSEEN or tag == "header" and not self.node.inside:
            return True
        if tag in ("html", "body"):
            return False
        if any(key in ("class", "id", "role") and set(re.split(r"[^a-z0-9]+", (value or "").lower())) & COMMENTS for key, value in attrs):
            return True
        return not (tag in ARTICLE and not self.node.inside) and any(
            key in ("hidden", "aria-hidden") and value != "false" or key == "style" and re.search(r"display:\s*none", value or "") for key, value in attrs)

    def is_doubtful(self, tag: str, attrs: list) -> bool:
        """Whether an element's names say that it is no part of the article."""
        if tag in ("html", "body") or tag in ARTICLE and not self.node.inside:
            return False
        for key, value in attrs:
            if key in ("class", "id", "role"):
                words = set(re.split(r"[^a-z0-9]+", (value or "").lower()))
                if words & NAMES or "header" in words and not self.node.inside:
                    return True
        return False

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link_in = None
        elif tag not in INLINE and tag not in VOID:
            self.end_block()
            at = self.node
            while at.parent and at.tag != tag:
                at = at.parent
            if at.parent:
                self.leave(at)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        self.parts.append(data)
        if self.link_in:
            self.linked += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip sections such as <![if ...]> to their end, known or not."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1


def _sizes(blocks: list[tuple[Node, str, int]], nodes: list[Node]) -> None:
    """Set every element's length of text and of links to what these blocks hold of it."""
    for node in nodes:
        node.text = node.linked = 0
    for node, text, linked in blocks:
        node.text += len(text)
        node.linked += linked
    for node in reversed(nodes):  # children come after their parents
        if node.parent:
            node.parent.text += node.text
            node.parent.linked += node.linked


def _without_boilerplate(blocks: list[tuple[Node, str, int]], nodes: list[Node]) -> list[tuple[Node, str, int]]:
    """The blocks outside doubtful elements, and those in doubtful ones that hold the article after all.

    Class names such as "no-sidebar" also stand on elements around a whole page.  So if no marked article lies outside
    them, elements with most of the page's text, or with a marked article of a third of it, stay; forms stay with any.
    """
    _sizes(blocks, nodes)
    total = nodes[0].text
    marks: dict[Node, int] = {}  # the largest marked article in an element
    clear: dict[Node, bool] = {}
    for node in nodes:
        clear[node] = not node.doubt and (node.parent is None or clear[node.parent])
    for node in reversed(nodes):
        size = max(marks.get(node, 0), node.text if node.tag in ARTICLE else 0)
        if node.parent and size:
            marks[node.parent] = max(marks.get(node.parent, 0), size)
    marked = any(clear[node] and node.text for node in nodes if node.tag in ARTICLE)
    stays: dict[Node, bool] = {}
    for node in nodes:
        most = 2 * node.text > total
        good = most or marks.get(node, 0) > 0 if node.tag == "form" else not marked and (most or 3 * marks.get(node, 0) >= total > 0)
        stays[node] = (not node.doubt or good) and (node.parent is None or stays[node.parent])
    return [block for block in blocks if stays[block[0]]]


def _score(blocks: list[tuple[Node, str, int]], nodes: list[Node]) -> dict[int, Node]:
    _sizes(blocks, nodes)
    scored: dict[int, Node] = {}
    for node, text, _ in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        at, share = node.parent if node.tag == "p" and node.parent else node, 1.0
        for divisor in (2, 3, 4, 5, 6, 7):
            scored[id(at)] = at
            at.score += points * share
            if not at.parent:
                break
            at, share = at.parent, 1 / divisor
    for node in scored.values():
        node.score *= 1 - min(1.0, node.linked / max(node.text, 1))
    return scored


def _below(top: Node, nodes: list[Node]) -> set[Node]:
    """An element and all inside it."""
    found = {top}
    for node in nodes:
        if node.parent in found:
            found.add(node)
    return found


def _surroundings(best: Node, blocks: list[tuple[Node, str, int]], nodes: list[Node]) -> Node:
    """The element whose text around ``best`` may belong to the article.

    For a marked article it is the outermost mark, else the parent.  If the page's title stands before that
    element, it is the nearest one that holds both.
    """
    around = best
    if best.tag in ARTICLE:
        at = best.parent
        while at:
            around, at = at if at.tag in ARTICLE else around, at.parent
    elif best.parent:
        around = best.parent
    below = _below(around, nodes)
    inner = [node.tag for node, *_ in blocks if node.tag in HEADINGS and node in below]
    before: list[Node] = []
    for node, *_ in blocks:
        if node in below:
            break
        if node.tag in HEADINGS:
            before.append(node)
    if before and (not inner or best.tag not in ARTICLE and min(n.tag for n in before) < min(inner)):
        title = [n for n in before if n.tag == min(n.tag for n in before)][-1]
        above = title.line()
        while around not in above:
            around = around.parent
    return around


def _link_lists(best: Node, around: Node, nodes: list[Node]) -> set[Node]:
    """Elements in ``around`` beside ``best`` that links make up most of, with all inside them."""
    found: set[Node] = set()
    above = best.line()
    for node in nodes:
        if node is not around and node not in above and (2 * node.linked > node.text or node.parent in found):
            found.add(node)
    return found


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by one space; empty if the page has no text."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    nodes = reader.nodes
    blocks = _without_boilerplate(reader.blocks, nodes)
    if not blocks:
        return ""
    scored = _score(blocks, nodes)
    best = max(scored.values(), key=lambda n: n.score)  # of equals the first in the page
    top = best
    while top.parent and top.inside and top.tag not in ARTICLE:
        top = top.parent
    if top.tag in ARTICLE:
        best = top
    chosen = {id(best)} | {k for k, n in scored.items() if n.parent is best.parent and n.score > 0
                           and (n.score >= SIBLING * best.score or n.tag in ARTICLE and best.tag in ARTICLE)}
    around = _surroundings(best, blocks, nodes)
    near, lists = _below(around, nodes), _link_lists(best, around, nodes)
    belongs: set[Node] = set()
    for node in nodes:
        if id(node) in chosen or node.parent in belongs:
            belongs.add(node)

    kept: list[str] = []
    follows, before_link = True, False  # whether the text after a heading is kept; whether a linked heading comes next
    for node, text, linked in reversed(blocks):
        heading, link = node.tag in HEADINGS, 2 * linked > len(text)
        keep = node in belongs
        if not keep and node in near:
            # A heading goes with the text below it, even as a link; of several linked ones in a row only the last does.
            keep = follows and not (link and before_link) if heading else not link and node not in lists
        if keep:
            kept.append(text)
        follows, before_link = follows if heading else keep, heading and link
    return " ".join(reversed(kept))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text (empty if the page has none), n_chars.

    One row per input row; a NULL html is an empty page.  White space inside a block, character
    references for it included, becomes one space.  Only page_id, url and html are read.
    """
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, html in rows:
            text = main_text(html)
            yield page_id, url, text, len(text)

    columns = (F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return map_rows(pages.select(*columns), run, "page_id long, url string, text string, n_chars long")
