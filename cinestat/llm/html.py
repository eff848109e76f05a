"""The main text of web pages by composite text density.

For every node of a page's tree, the density is its characters per tag, weighted by how little of
them is link text: navigation has many tags and links for few characters, an article the reverse. A
node's density sum adds up its children. The subtree with the largest sum is the core of the
article. The least density on the way from there to ``body`` is the threshold that the article's
other parts have to reach: a walk down from ``body`` passes only elements that do, and takes from each
the subtree with the largest sum. Inside these, menus and adverts below the threshold go, but linked
lines and lists of sources stay.

Elements that are never article text (menus, headers, footers, sidebars, notices, adverts, forms,
scripts, styles, comments of readers) are left out beforehand, by tag, role or class name.
Null and empty pages, and pages without any text, give an empty string.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_LEFT_OUT = {"script", "style", "noscript", "template", "nav", "header", "footer", "aside", "form", "button", "select", "textarea", "iframe", "svg", "object", "dialog", "menu", "head", "title"}
_LEFT_OUT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo(?:tion)?|banner|nav(?:bar|igation)?|menu|breadcrumbs?|header|footer|sidebar|side|"
    r"aside|widget|related|share|social|comments?|replies|respond|disqus|cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|pagination|pager)(?:$|[\s_-])", re.I)
_LEFT_OUT_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
    "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that group others, as adverts do inside an article.
_BOXES = {"div", "section", "table", "center", "fieldset", "details"}
_TAG_BEGINS = re.compile("<[A-Za-z/!?]")
#: Elements that end an open paragraph, as browsers have it.
_ENDS_PARAGRAPH = {
    "address", "article", "blockquote", "center", "details", "div", "dl", "fieldset", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "main", "ol", "p",
    "pre", "section", "table", "ul", *_LEFT_OUT} - {"script", "style", "button", "select", "textarea", "iframe", "svg", "object", "template", "noscript"}
_ENDS_ITSELF = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table", "tbody", "thead", "tfoot"}, "td": {"tr"}, "th": {"tr"}, "option": {"select"}}


class Node:
    """An element: its children are nodes and strings."""

    __slots__ = ("tag", "parent", "children", "kept", "chars", "tags", "link_chars", "link_tags", "density", "sum", "best")

    def __init__(self, tag: str, parent: Node | None, kept: bool) -> None:
        self.tag, self.parent, self.kept = tag, parent, kept
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0
        self.best = self  # of the subtree, the node with the largest density sum


def _is_kept(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    found = dict(attributes)
    if tag in _LEFT_OUT or "hidden" in found or found.get("aria-hidden") == "true" or (found.get("role") or "").lower() in _LEFT_OUT_ROLES:
        return False
    names = f"{found.get('class') or ''} {found.get('id') or ''}"
    return tag in ("body", "html", "article", "main") or not _LEFT_OUT_NAMES.search(names)


class _Tree(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", None, True)]
        self.open = [self.nodes[0]]
        self.places: dict[str, list[int]] = defaultdict(lambda: [0])  # of the open elements of each name

    def _close(self, tags: set[str], until: set[str]) -> None:
        """Close the innermost open element of these names, unless one of ``until`` lies inside it."""
        last = max(self.places[tag][-1] for tag in tags)
        if last > max((self.places[tag][-1] for tag in until), default=0):
            while len(self.open) > last:
                self.places[self.open.pop().tag].pop()

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in _ENDS_PARAGRAPH:
            self._close({"p"}, {"td", "th", "button", "object", "table"})
        if tag in _ENDS_ITSELF:
            self._close({"dt", "dd"} if tag in ("dt", "dd") else {"td", "th"} if tag in ("td", "th") else {tag}, _ENDS_ITSELF[tag])
        parent = self.open[-1]
        node = Node(tag, parent, parent.kept and _is_kept(tag, attributes))
        self.nodes.append(node)
        parent.children.append(node)
        if tag not in _VOID:
            self.places[tag].append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)  # outside foreign elements, browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, set() if tag not in _INLINE else {"article", "main", "body", "td", "th"})

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)

    def read(self, page: str) -> None:
        """Parse a page. A last tag that never ends is no text, and is cut off before the parser looks for its end."""
        end = page.rfind(">") + 1
        self.feed(page[:end] + _TAG_BEGINS.split(page[end:], maxsplit=1)[0])
        self.close()


def _measure(nodes: list[Node]) -> None:
    """Densities and density sums. Nodes come in page order, so children follow their parents."""
    for node in reversed(nodes):
        own = sum(len(x) - x.count(" ") for x in node.children if isinstance(x, str)) if node.kept else 0
        node.chars += own
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent is not None and node.kept:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
    body = next((n for n in nodes if n.tag == "body"), nodes[0])
    of_links = body.link_chars / max(body.chars, 1)
    for node in nodes:
        if node.kept and node.chars:
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars * node.link_chars / plain + of_links * node.chars + math.e) + 1  # above 1 on pages without links
            weight = (node.chars / max(node.link_chars, 1)) * (max(node.tags, 1) / max(node.link_tags, 1))
            node.density = node.chars / max(node.tags, 1) * max(math.log(weight) / math.log(base), 0.0)
            if node.parent is not None and node.tag not in _INLINE:  # bold words are no part of their own
                node.parent.sum += node.density
    for node in reversed(nodes):
        if node.kept and node.parent is not None and node.best.sum > node.parent.best.sum:
            node.parent.best = node.best


def _is_menu_or_advert(node: Node) -> bool:
    """Whether a part of an article that is mostly links is a menu, by its many short links, or an advert, by its box."""
    return node.tag in _BOXES or node.link_tags > 5 and node.link_chars < 20 * node.link_tags


def _choose(body: Node) -> None:
    """Leave out what belongs neither to the core nor to another part that is dense enough."""
    node = body.best
    threshold = node.density
    while node is not body:
        node = node.parent
        threshold = min(threshold, node.density)
    parts, above, walk = set(), set(), [body]
    while walk:
        node = walk.pop()
        if node.kept and node.density >= threshold and node not in parts:
            part = node.best
            parts.add(part)
            while part is not body and part.parent not in above:
                part = part.parent
                above.add(part)
            walk += [x for x in node.children if isinstance(x, Node)]
    walk = [(body, body in parts)]
    while walk:
        node, inside = walk.pop()
        for child in node.children:
            if isinstance(child, Node) and child.kept:
                links = child.density < threshold and 2 * child.link_chars > child.chars
                if child in parts:
                    walk.append((child, True))
                elif inside:
                    child.kept = not links or child.tag in _INLINE or child.tag in _HEADINGS or not _is_menu_or_advert(child)
                    walk.append((child, True))
                elif child in above:
                    walk.append((child, False))
                else:  # words right inside an element that leads to a part stay, and so do bold ones among them
                    child.kept = child.tag in _INLINE and not links


def _blocks(node: Node) -> Iterator[str]:
    """Text in page order with line breaks around blocks. White space of the page is made spaces first."""
    stack: list[Node | str] = [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            yield item
        elif item.kept:
            if item.tag == "br":
                yield " "
            around = [] if item.tag in _INLINE else ["\0"]
            stack += [*around, *(x if isinstance(x, Node) else x.replace("\0", " ") for x in reversed(item.children))]
            if around:
                yield "\0"


def main_text(page: str) -> str:
    """The article's text: one line for each block, with single spaces."""
    tree = _Tree()
    tree.read(page)
    _measure(tree.nodes)
    body = next((n for n in tree.nodes if n.tag == "body"), tree.nodes[0])
    _choose(body)
    lines = (" ".join(block.split()) for block in "".join(_blocks(body)).split("\0"))
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame) -> DataFrame:
    """Each page's (page_id, url, html) main text: page_id, url, text."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                texts = [main_text(html.as_py() or "") for html in part.column("html")]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extracted, "page_id long, url string, text string")
