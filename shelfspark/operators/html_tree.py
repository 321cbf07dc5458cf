"""Per-page HTML reading used inside the extraction tasks.

Captured pages are rarely well-formed: paragraphs and list items are left
open, `dt`/`dd` appear outside `dl`, and scripts contain closing tags. This
module cuts a page into tags and text with one regular expression, builds the
tree (void elements, implied end tags, raw text) and matches the structural
selectors of a `Profile`. It returns raw slot values only; every field rule runs
later as Spark column expressions.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from html import unescape

from shelfspark.profile import Profile, Sel

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)
# opening one of these closes an open <p>
CLOSES_P = frozenset(
    """address article aside blockquote center details dialog dir div dl fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p
    pre section summary table ul li dd dt""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# elements that stop the search for an element to close implicitly
SCOPE = frozenset("html table td th caption marquee object template button applet".split())
# what an opening tag closes implicitly: the tags, and the elements where the search for them stops
ENDS = {tag: [(("p",), SCOPE)] for tag in CLOSES_P}
ENDS["li"] = [*ENDS["li"], (("li",), SCOPE | {"ul", "ol"})]
ENDS |= {tag: [*ENDS[tag], (("dt", "dd"), SCOPE | {"dl"})] for tag in ("dt", "dd")}
ENDS["tr"] = [(("tr",), SCOPE - {"td", "th"})]
ENDS |= {tag: [(("td", "th"), SCOPE - {"td", "th"} | {"tr"})] for tag in ("td", "th")}
NO_TEXT = frozenset(("script", "style"))
RCDATA = frozenset(("title", "textarea"))
# elements whose content is text up to their own end tag
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in (*NO_TEXT, *RCDATA)}

# A comment, an end tag, a start tag with its attributes, other markup, or text.
_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|</([a-zA-Z][^\s/>]*)[^>]*+(?:>|\Z)|<([a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+)(>|\Z)"""
    r"""|<(?:[!?]|/(?!\Z))[^>]*+(?:>|\Z)|[^<]++|<""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/>][^\s/=>]*+)(?:\s*+=[\s=]*+("[^"]*+"|'[^']*+'|[^\s>]*+))?+""")


class Node:
    __slots__ = ("tag", "attrs", "parent", "children", "idx", "_text")

    def __init__(self, tag, attrs, parent, idx):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.children = []
        self.idx = idx
        self._text = None

    def text(self) -> str:
        """Concatenated descendant text, skipping script and style content."""
        if self._text is None:
            parts = []
            stack = [self]
            while stack:
                item = stack.pop()
                if isinstance(item, str):
                    parts.append(item)
                elif item.tag not in NO_TEXT or item is self:
                    stack.extend(reversed(item.children))
            self._text = "".join(parts)
        return self._text


class TreeBuilder:
    """The elements of a page, in order and by tag, as a tree below `root`."""

    def __init__(self, html: str, stop_after_title: bool = False):
        self.root = Node("#root", {}, None, 0)
        self.stack = [self.root]
        self.open = Counter()
        self.elements: list[Node] = []
        self.by_tag: dict[str, list[Node]] = {}
        self.title: Node | None = None
        at, size = 0, len(html)
        while at < size:
            token = _TOKEN.match(html, at)
            at = token.end()
            end_tag, tag = token[1], token[2]
            if tag:
                if not token[4]:  # a tag that is cut off by the end of the page
                    return
                tag = tag.lower()
                self._start(tag, token[3])
                raw = RAW_END.get(tag)
                if raw:
                    end = raw.search(html, at)
                    text, at = html[at : end.start() if end else size], end.start() if end else size
                    if text:
                        self.stack[-1].children.append(unescape(text) if tag in RCDATA else text)
                    if stop_after_title and tag == "title":
                        return
            elif end_tag:
                self._end(end_tag.lower())
            elif html[token.start()] != "<" or at == token.start() + 1:
                self.stack[-1].children.append(unescape(token[0]) if "&" in token[0] else token[0])

    # -- tree building -------------------------------------------------
    def _close_to(self, i: int) -> None:
        while len(self.stack) > i:
            self.open[self.stack.pop().tag] -= 1

    def _find_open(self, tags, stop) -> int:
        if not any(map(self.open.get, tags)):
            return -1
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in tags:
                return i
            if tag in stop:
                return -1
        return -1

    def _start(self, tag: str, attributes: str) -> None:
        for ended, scope in ENDS.get(tag, ()):
            i = self._find_open(ended, scope)
            if i > 0:
                self._close_to(i)
        if (tag == "option" and self.stack[-1].tag == "option") or (tag in HEADINGS and self.stack[-1].tag in HEADINGS):
            self._close_to(len(self.stack) - 1)
        amap = {}
        for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
            name = name.lower()
            if name not in amap:
                if value[:1] in ("'", '"') and value[:1] == value[-1:]:
                    value = value[1:-1]
                amap[name] = unescape(value) if "&" in value else value
        parent = self.stack[-1]
        node = Node(tag, amap, parent, len(self.elements) + 1)
        parent.children.append(node)
        self.elements.append(node)
        self.by_tag.setdefault(tag, []).append(node)
        if tag == "title" and self.title is None:
            self.title = node
        if tag not in VOID:
            self.stack.append(node)
            self.open[tag] += 1

    def _end(self, tag: str) -> None:
        if self.open[tag]:
            i = len(self.stack) - 1
            while self.stack[i].tag != tag:
                i -= 1
            self._close_to(i)


def build(html: str) -> TreeBuilder:
    return TreeBuilder(html)


def first_title(html: str | None) -> str | None:
    """Text of the first title element, parsing only as far as its end."""
    if html is None:
        return None
    tb = TreeBuilder(html, stop_after_title=True)
    return None if tb.title is None else tb.title.text()


# -- selector matching ------------------------------------------------------

def _attrs_ok(node: Node, tests) -> bool:
    attrs = node.attrs
    for name, op, value in tests:
        got = attrs.get(name)
        if got is None:
            return False
        if op == "=":
            if got != value:
                return False
        elif op == "*=":
            if value not in got:
                return False
    return True


def matches(node: Node, sel: Sel, scope: Node | None = None) -> bool:
    if sel.tag is not None and node.tag != sel.tag:
        return False
    if sel.attrs and not _attrs_ok(node, sel.attrs):
        return False
    if sel.has_child is not None and not any(
        isinstance(c, Node) and c.tag == sel.has_child for c in node.children
    ):
        return False
    if sel.text_has is not None and sel.text_has not in node.text():
        return False
    if sel.inside is not None:
        p = node.parent
        while p is not None and p is not scope and p.tag != "#root":
            if matches(p, sel.inside, scope):
                return True
            p = p.parent
        return False
    return True


def _select(nodes, sels, scope: Node | None = None) -> list[Node]:
    return [n for n in nodes if any(matches(n, s, scope) for s in sels)]


def _select_first(nodes, sels, scope: Node | None = None) -> Node | None:
    for n in nodes:
        for s in sels:
            if matches(n, s, scope):
                return n
    return None


def descendants(node: Node) -> list[Node]:
    out = []
    stack = list(reversed(node.children))
    while stack:
        item = stack.pop()
        if isinstance(item, Node):
            out.append(item)
            stack.extend(reversed(item.children))
    return out


def _attr(node: Node | None, name: str) -> str | None:
    return None if node is None else node.attrs.get(name)


def _text(node: Node | None) -> str | None:
    return None if node is None else node.text()


def _candidates(tb: TreeBuilder, sels) -> list[Node]:
    """Elements that could match any of `sels`, in document order."""
    tags = {s.tag for s in sels}
    if None in tags:
        return tb.elements
    if len(tags) == 1:
        return tb.by_tag.get(next(iter(tags)), [])
    merged = [n for t in tags for n in tb.by_tag.get(t, [])]
    merged.sort(key=lambda n: n.idx)
    return merged


def read_slots(html: str, profile: Profile, wanted: Container[str] | None = None) -> dict:
    """Raw values of every slot of one page (or of those in `wanted`), as one nested record."""
    tb = build(html)
    els = tb.elements

    def select(sels):
        return _select(_candidates(tb, sels), sels)

    def select_first(sels):
        return _select_first(_candidates(tb, sels), sels)

    def cards():
        for card in select(profile.cards):
            below = descendants(card)
            link = _select_first(below, profile.card_link, card)
            price = _select_first(below, profile.card_price, card)
            yield {"card_id": card.attrs.get("id"), "href": _attr(link, "href"), "text": _text(link), "price": _text(price)}

    def spec_rows():
        for row in select(profile.spec_rows):
            below = descendants(row)
            cells: list[str] = []
            for kinds in profile.spec_cells:
                cells = [c.text() for c in below if c.tag in kinds]
                if cells:
                    break
            yield cells

    readers = {
        "title": lambda: _text(select_first(profile.title)),
        "links": lambda: [n.attrs["href"] for n in tb.by_tag.get("a", []) if "href" in n.attrs],
        "cat_links": lambda: [n.attrs.get("href") for n in select(profile.category_links)],
        "next_href": lambda: _attr(select_first(profile.next_page), "href"),
        "has_next": lambda: select_first(profile.next_page) is not None,
        "cards": lambda: list(cards()),
        "bare_links": lambda: [{"href": n.attrs.get("href"), "text": n.text()} for n in select(profile.bare_links)],
        "heading": lambda: _text(select_first(profile.name)),
        "og_title": lambda: _attr(select_first(profile.name_fallback), "content"),
        "sku_text": lambda: _text(select_first(profile.sku)),
        "sku_meta": lambda: _attr(select_first(profile.sku_fallback), "content"),
        "brand_alt": lambda: _attr(select_first(profile.brand), "alt"),
        "price_text": lambda: _text(select_first(profile.price)),
        "jsonld": lambda: [n.text() for n in select(profile.jsonld)],
        "images": lambda: [{"src": n.attrs.get("src"), "data_src": n.attrs.get("data-src")} for n in select(profile.images)],
        "spec_rows": lambda: list(spec_rows()),
        "quantity": lambda: _attr(select_first(profile.quantity), "value"),
        "descriptions": lambda: [_text(select_first(sels)) for sels in profile.descriptions],
        "bullets": lambda: [{"text": n.text(), "parent": n.parent.idx} for n in select(profile.bullets)],
    }
    slots = {name: read() for name, read in readers.items() if wanted is None or name in wanted}
    for node in els:  # without links upwards the tree is freed at once, not when cycles are next looked for
        node.parent = None
    return slots
