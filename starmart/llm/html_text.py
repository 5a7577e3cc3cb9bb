"""Main text of web pages by tree scoring.

Every paragraph earns points for its length and its commas. Its parent takes
the points in full, ancestors further up a shrinking share, and each
container's sum is discounted by the share of its text that stands in links.
The best container is kept, with those of its siblings that read like text.
Parts that a page marks as something else (menus, adverts, forms, reader
comments, ...) are left out before scoring, and so are lists of links and threads of
signed entries around the best container, whatever the page calls them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import text_slices, texts

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
PARAGRAPHS = frozenset("p pre blockquote td li dd dt figcaption h1 h2 h3 h4 h5 h6".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLES = frozenset(("article", "main"))
DROPPED = frozenset("head title script style noscript template nav footer aside form button select textarea "
                    "input iframe svg canvas object audio video menu dialog map".split())
DROPPED_ROLES = frozenset("navigation banner complementary contentinfo search dialog alertdialog alert menu "
                          "menubar toolbar form".split())
# Words in a class or id that mark a part as not belonging to the text.
DROPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies discussion disqus footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice notices notification overlay pager pagination popup promo promotion promoted recommended "
    "reactions related replies respond responses share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar "
    "widget".split())
# Words in a class that mark who signed an entry, or when.
SIGNED_WORDS = frozenset("author avatar byline date posted reply time timestamp user username".split())
# Start tags that end an open element of the given kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table body article main section div".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    __slots__ = ("tag", "kind", "parent", "children", "dropped", "header", "signed", "score", "length", "links", "commas")

    def __init__(self, tag: str, parent: Node | None = None):
        self.tag, self.kind, self.parent, self.children = tag, "", parent, []
        self.dropped = self.header = self.signed = False
        self.score, self.length, self.links, self.commas = 0.0, 0, 0, 0


class TreeBuilder(HTMLParser):
    """Elements and text of a page; tolerates tags that are left open or closed twice."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.top = Node("#root")
        self.nodes = [self.root]
        self.open: Counter[str] = Counter()

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE and tag not in VOID and self.open["p"]:
            self._close({"p"})
        if tag in CLOSES:
            self._close(CLOSES[tag])
        node = Node(tag, self.top)
        attrs = dict(attrs)
        node.kind = attrs.get("class") or ""
        node.dropped, node.header = self._unwanted(tag, attrs)
        node.signed = tag == "time" or bool(node.kind) and not SIGNED_WORDS.isdisjoint(WORD.findall(node.kind.lower()))
        self.top.children.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.top = node
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in INLINE:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.open[tag]:
            while self.top.tag != tag:
                self._pop()
            self._pop()

    def handle_data(self, data):
        self.top.children.append(data)

    def unknown_decl(self, data):
        pass

    def updatepos(self, i, j):
        return j  # line numbers are not needed

    def _pop(self):
        self.open[self.top.tag] -= 1
        self.top = self.top.parent

    def _close(self, tags: set[str]):
        """End the innermost open element of ``tags`` unless another container lies between."""
        if not any(self.open[t] for t in tags):
            return
        node = self.top
        while node.parent is not None and node.tag not in tags:
            if node.tag in SCOPES:
                return
            node = node.parent
        if node.parent is not None:
            while self.top is not node:
                self._pop()
            self._pop()

    def _unwanted(self, tag: str, attrs: dict) -> tuple[bool, bool]:
        """(left out, header): of a header inside an article only the headings are kept."""
        if tag in ("html", "body"):
            return False, False
        if not attrs:
            header = tag == "header"
            inside = header and any(self.open[t] for t in ARTICLES)
            return tag in DROPPED or header and not inside, inside
        words = {w.lower() for w in WORD.findall(f"{attrs.get('class') or ''} {attrs.get('id') or ''}")}
        hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true" or re.search(
            r"display\s*:\s*none", attrs.get("style") or "")
        if tag in DROPPED or hidden or (attrs.get("role") or "").lower() in DROPPED_ROLES:
            return True, False
        # The classes of a page's main part often tell of what stands beside it.
        if tag != "main" and words & DROPPED_WORDS:
            return True, False
        if tag == "header" or "header" in words and tag not in HEADINGS:
            inside = any(self.open[t] for t in ARTICLES)
            return not inside, inside
        return False, False


def _pieces(start: Node) -> Iterator[tuple[str, bool]]:
    """Text below ``start`` in page order with whether it stands in a link; ' ' between blocks."""
    # (child, in a link, only headings wanted)
    stack: list[tuple[Node | str, bool, bool]] = [(start, False, False)]
    while stack:
        item, link, headings = stack.pop()
        if isinstance(item, str):
            if not headings:
                yield item, link
            continue
        if item.dropped:
            continue
        headings = (headings or item.header) and item.tag not in HEADINGS
        link = link or item.tag == "a"
        if item.tag not in INLINE:
            yield " ", False
            stack.append((" ", False, False))
        stack.extend((child, link, headings) for child in reversed(item.children))


def _measure(nodes: list[Node]) -> None:
    """Text, link text and commas of every element, and whether it holds a signature; children before parents."""
    for node in reversed(nodes):
        for child in node.children:
            if isinstance(child, str):
                node.length += len(child.strip())
                node.commas += child.count(",")
        if node.tag == "a":
            node.links = node.length
        if node.parent is not None and not node.dropped:
            node.parent.length += node.length
            node.parent.links += node.links
            node.parent.commas += node.commas
            node.parent.signed |= node.signed


def _score(nodes: list[Node]) -> None:
    unseen = set()
    for node in nodes:
        if node.dropped or id(node.parent) in unseen:
            unseen.add(id(node))
            continue
        own = [c for c in node.children if isinstance(c, str) and not c.isspace()]
        if not node.length or node.tag not in PARAGRAPHS and (not own or node.tag in INLINE):
            continue
        # Text that stands in a container directly counts without that of its parts.
        length, commas = (node.length, node.commas) if node.tag in PARAGRAPHS else (
            sum(map(len, own)), sum(c.count(",") for c in own))
        points = 1 + commas + min(length / 100, 3)
        points *= 1 - node.links / node.length
        # Text that stands in a container directly scores for the container itself.
        above, level = (node.parent if node.tag in PARAGRAPHS else node), 1
        while above is not None and level <= 5:
            above.score += points / level
            above, level = above.parent, level + 1


def _is_thread(node: Node) -> bool:
    """Whether the element lists two or more entries of one kind that are each signed, as readers' comments are."""
    entries = Counter((c.tag, c.kind) for c in node.children
                      if isinstance(c, Node) and c.signed and not c.dropped and c.tag not in INLINE)
    return any(count > 1 for count in entries.values())


def _drop_around(nodes: list[Node], best: Node) -> None:
    """Leave out containers that are mostly links, or threads, unless the best container lies in them."""
    around = set()
    above: Node | None = best
    while above is not None:
        around.add(id(above))
        above = above.parent
    for node in nodes:
        if node.length and node.tag not in PARAGRAPHS and node.tag not in INLINE and id(node) not in around:
            node.dropped = node.dropped or node.links > 0.5 * node.length or _is_thread(node)


def main_text(html: str) -> str:
    """The article of a page as one line; empty if the page has none."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    nodes = builder.nodes
    _measure(nodes)
    _score(nodes)
    best = max(nodes, key=lambda n: n.score * (1 - n.links / n.length) if n.length else 0)
    if best.score <= 0:
        return ""
    _drop_around(nodes, best)
    article = best
    while article is not None and article.tag not in ARTICLES:
        article = article.parent
    if article is not None:
        kept = [article]
    elif best.parent is None:
        kept = [best]
    else:
        kept = [n for n in best.parent.children if n is best or isinstance(n, Node) and _reads_like_text(n, best)]
    return " ".join("".join(piece for node in kept for piece, _ in _pieces(node)).split())


def _reads_like_text(node: Node, best: Node) -> bool:
    """Whether a sibling of the best container belongs to the article."""
    if node.dropped or not node.length or node.links / node.length > 0.25:
        return False
    return node.tag in PARAGRAPHS or node.score >= 0.2 * best.score


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """One row per page: ``id_col``, ``url_col``, ``text`` and ``n_chars`` (code points).

    Character references are decoded and white space becomes single spaces. A
    null or empty page, or one without an article, gives an empty text.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "_html"):
            found = [main_text(html) for html in texts(part, "_html")]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(found, pa.string()),
                 pa.array(map(len, found), pa.int64())], names=[id_col, url_col, "text", "n_chars"])

    kinds = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in (id_col, url_col))
    return pages.select(id_col, url_col, F.col(html_col).alias("_html")).mapInArrow(
        extract, f"{kinds}, text string, n_chars bigint")
