"""Extract the main text of web pages, without the templates of their sites.

Every element of a page is hashed twice: with all it holds, and by its place and
shape only, that is the tags and classes around and inside it, where equal
neighbours count once. So a menu is the same on all pages even if its links
differ. Spark counts on how many different pages of a host each hash occurs, and
elements that recur on many of them are the host's template.

The article has the same shape on every page, too. It is the text in article or
main elements or, without those, the innermost box with more than half of what
is no template. Shape tells nothing about what is inside of it or around it, and
its paragraphs and headings are its own words, however often they recur.

Elements that markup names as something else than the article (navigation,
footers, forms, adverts, comments and the like) go as well, which covers hosts
with few pages. Where such markup is around the article it names the layout, and
deletes nothing.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.session import materialize

# An element is part of a host's template if it recurs on so many different
# pages of the host, however many pages the host has.
TEMPLATE_PAGES = 10
# Most recurring elements, 8 bytes each, that are sent to every task.
HELD_TEMPLATES = 1_000_000

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe".split())
_NOT_TEXT = _RAW | frozenset("head nav footer aside select button dialog menu svg math object canvas audio video".split())
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul caption".split()
)
_ARTICLE = frozenset(("article", "main"))
_PAGE = frozenset(("", "html", "body"))
# Elements that may be a template by their shape, or inside an article.
_BOXES = frozenset("div section table ul ol dl figure details header footer nav aside form center fieldset menu".split())
# An element ends where one of these starts right inside it.
_ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"}, "p": _BLOCKS,
}
# Words in a class, id or role that mark an element as no part of the article.
_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsored promo banner sidebar menu nav navbar navigation breadcrumb breadcrumbs "
    "footer cookie cookies consent notice popup modal newsletter subscribe signup social share sharing related recommended "
    "comment comments disqus pagination".split()
)
# Words that, beside those, may name the layout of the whole page.
_LAYOUT = frozenset("wrap wrapper container content main page site layout with has".split())
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[a-zA-Z/!?][^>]*+(?:>|\Z)|[^<]++|<""",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_NAME = re.compile(r"[a-z]+")
MARKED, LAYOUT = 1, 2


class Element:
    """An element of a page: where its pieces of text start and end, its two hashes, and what markup says of it.

    `mark` is MARKED for what markup names as no part of the article, LAYOUT if
    that may also be a name for the whole page's layout, and otherwise 0.
    """

    __slots__ = ("tag", "parent", "start", "end", "mark", "path", "content", "shape", "last")

    def __init__(self, tag: str, parent: Element | None, start: int, mark: int, names: str):
        self.tag, self.parent, self.start, self.end, self.mark = tag, parent, start, start, mark
        self.path = xxhash.xxh64_intdigest(f"{tag} {names}", parent.path if parent else 0)
        self.content, self.shape, self.last = xxhash.xxh64(tag), xxhash.xxh64(f"{tag} {names}"), None

    def close(self, end: int) -> None:
        self.end, self.content, shape = end, self.content.intdigest(), self.shape.digest()
        self.shape = xxhash.xxh64_intdigest(shape, self.path)
        if self.parent:
            self.parent.content.update(self.content.to_bytes(8, "little"))
            if shape != self.parent.last:
                self.parent.shape.update(shape)
                self.parent.last = shape


def parse(source: str) -> tuple[list[str | None], list[Element]]:
    """Pieces of text in page order, None where a block starts or ends, and the elements in the order they start.

    Takes time in proportion to the length of the source, however deep or broken it is.
    """
    pieces: list[str | None] = []
    stack = [Element("", None, 0, 0, "")]
    elements, blocks, opened = [stack[0]], [], Counter()  # blocks: places of the open blocks in the stack

    def close(depth: int) -> None:
        while len(stack) > depth:
            done = stack.pop()
            opened[done.tag] -= 1
            if done.tag in _BLOCKS:
                pieces.append(None)
                blocks.pop()
            done.close(len(pieces))

    at, size = 0, len(source)
    while at < size:
        token = _TOKEN.match(source, at)
        at, tag = token.end(), (token[2] or "").lower()
        if not tag:
            if source[token.start()] != "<" or len(token[0]) == 1:
                pieces.append(token[0])
                stack[-1].content.update(token[0])
        elif token[1]:
            if opened[tag]:
                depth = len(stack) - 1
                while stack[depth].tag != tag:
                    depth -= 1
                close(depth)
        elif tag in _VOID:
            pieces.append(None if tag == "hr" else " ")
        else:
            if tag == "body" and opened["head"]:
                close(next(i for i, e in enumerate(stack) if e.tag == "head"))
            if tag in _BLOCKS:
                while blocks and tag in _ENDED_BY.get(stack[blocks[-1]].tag, ()):
                    close(blocks[-1])
                blocks.append(len(stack))
                pieces.append(None)
            names = _NAME.findall(" ".join(m[1].lower() for m in _NAMES.finditer(token[3]))) if "=" in token[3] else []
            stack.append(Element(tag, stack[-1], len(pieces), _mark(tag, names, opened), " ".join(sorted(names))))
            elements.append(stack[-1])
            opened[tag] += 1
            if tag in _RAW:
                end = re.compile(rf"</{tag}\b", re.IGNORECASE).search(source, at)
                at = end.start() if end else size
    close(0)
    return pieces, elements


def _mark(tag: str, names: list[str], opened: Counter) -> int:
    if tag in _NOT_TEXT:
        return MARKED
    if tag in _PAGE or tag == "main":
        return 0
    if not _MARKS.isdisjoint(names):
        return MARKED if _LAYOUT.isdisjoint(names) else LAYOUT
    return LAYOUT if tag == "form" else MARKED if tag == "header" and not opened["article"] and not opened["main"] else 0


def _sizes(pieces: list[str | None], hidden: list[Element]) -> list[int]:
    """Characters of text before each piece, without white space around pieces and without hidden elements."""
    total, upto, end, gone = 0, [0], 0, iter(hidden)
    following = next(gone, None)
    for i, piece in enumerate(pieces):
        while following and following.start <= i:
            end, following = max(end, following.end), next(gone, None)
        total += len(piece.strip()) if piece and i >= end else 0
        upto.append(total)
    return upto


def _find_article(pieces: list[str | None], elements: list[Element], template: set[int]) -> list[Element]:
    """The elements that hold the article. Marks on what is around them are taken off."""
    hidden = {}
    for e in elements:
        hidden[e] = bool(e.mark) or hidden.get(e.parent, False)
    articles = [e for e in elements if e.tag in _ARTICLE]
    seen = [e for e in articles if not hidden[e]]
    if seen:
        return seen
    strict = [e for e in elements if e.mark == MARKED and e.tag not in _ARTICLE]
    text = _sizes(pieces, [])
    found = max((e for e in articles if not e.mark), key=lambda e: text[e.end] - text[e.start], default=None)
    if not found or text[found.end] - text[found.start] < _sizes(pieces, [e for e in elements if e.mark])[-1]:
        outside = _sizes(pieces, strict)
        wrappers = [e for e in elements if (e.mark == LAYOUT or (e.mark and e.tag in _ARTICLE)) and 2 * (text[e.end] - text[e.start]) > text[-1]]
        found = next((e for e in reversed(wrappers) if 2 * (outside[e.end] - outside[e.start]) > outside[-1]), None)
    around = found
    while around:
        around.mark, around = 0, around.parent
    if found and found.tag in _ARTICLE:
        return [found]
    own = _sizes(pieces, [e for e in elements if e.mark or (e.tag in _BOXES and e.content in template)])
    box = elements[0]
    for e in elements:
        if e.parent is box and (e.tag in _BOXES or e.tag in _PAGE) and 2 * (own[e.end] - own[e.start]) > own[box.end] - own[box.start]:
            box = e
    return [box]


def text_of(pieces: list[str | None]) -> str:
    """Blocks of text, one to a line, with character references decoded and white space collapsed."""
    blocks, block = [], []
    for piece in [*pieces, None]:
        if piece is not None:
            block.append(piece)
        elif block:
            blocks.append(" ".join(html.unescape("".join(block)).split()))
            block = []
    return "\n".join(b for b in blocks if b)


def without_templates(pieces: list[str | None], elements: list[Element], template: set[int]) -> list[str | None]:
    """The pieces outside of marked elements and of the host's template."""
    article = _find_article(pieces, elements, template)
    whole, inside, around = set(article), set(article), set()
    for e in article:
        while e.parent and e.parent not in around:
            e = e.parent
            around.add(e)
    out, end = list(pieces), 0
    for e in elements:
        if e.parent in inside:
            inside.add(e)
        if e.end <= end or e in around:
            continue
        recurs = e.content in template and (e.tag in _BOXES if e in inside else e.tag in _BLOCKS)
        if e.mark or e not in whole and (recurs or (e not in inside and e.tag in _BOXES and e.shape in template)):
            end = e.end
            out[e.start : end] = [None] * (end - e.start)
    return out


def main_text(source: str | None, template: set[int]) -> str:
    """The text of a page without what its markup and its site's template set apart."""
    return text_of(without_templates(*parse(source or ""), template))


def _keys(host: str, elements: list[Element], pieces: list[str | None]) -> dict[int, int]:
    """The hashes of all elements with text that may be a template, by a key that differs from host to host."""
    text = _sizes(pieces, [])
    held = [e for e in elements if text[e.end] > text[e.start] and e.tag in _BLOCKS and e.tag not in _PAGE]
    hashes = {e.content for e in held} | {e.shape for e in held if e.tag in _BOXES}
    return {_signed(xxhash.xxh64_intdigest(host, h)): h for h in hashes}


def _signed(digest: int) -> int:
    return digest - (1 << 64) if digest >> 63 else digest


def _elements(source: Column, host: Column) -> Column:
    """Keys of the elements of a page, and a hash of its text outside of marked ones."""

    @F.arrow_udf("struct<content: bigint, elements: array<bigint>>")
    def read(pages: pa.Array, hosts: pa.Array) -> pa.Array:
        out = []
        for page, host in zip(pages, hosts, strict=True):
            pieces, elements = parse(page.as_py() or "")
            keys = _keys(host.as_py(), elements, pieces)
            own = text_of(without_templates(pieces, elements, set()))
            out.append({"content": _signed(xxhash.xxh64_intdigest(own)), "elements": sorted(keys)})
        return pa.array(out, pa.struct([("content", pa.int64()), ("elements", pa.list_(pa.int64()))]))

    return read(source, host)


def host_of(url: Column) -> Column:
    """Host of a url in lower case; empty for null and where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def _page_key() -> Column:
    """A number for each page. Rows that share it share their template elements, which changes no text."""
    return F.xxhash64("page_id", "url").alias("page")


def host_templates(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> tuple[DataFrame, DataFrame]:
    """Elements that recur on `template_pages` pages of their host: (element), and those of each page: (page, elements).

    Pages with the same text count once, so copies of one article are no template.
    """
    found = pages.select(_page_key(), _elements(F.col("html"), host_of(F.col("url"))).alias("found"))
    found = materialize(found.select("page", "found.*"), "page-elements")
    elements = found.select("content", F.explode("elements").alias("element")).distinct()
    counted = elements.groupBy("element").agg(F.count("*").alias("n")).where(F.col("n") >= template_pages)
    return materialize(counted.select("element"), "recurring-elements"), found.select("page", "elements")


def extract_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """Main text of every page (page_id, url, html): page_id, url, text, n_chars.

    A page with no html or no main text has an empty text. Pages without a host
    in their url are taken for one site. Up to HELD_TEMPLATES recurring elements
    are sent to all tasks; beyond that each page is joined with its own ones,
    for which page sources are shuffled.
    """
    recurring, found = host_templates(pages, template_pages)
    columns = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"), _page_key())
    if recurring.count() <= HELD_TEMPLATES:
        held = np.sort(recurring.toArrow()["element"].to_numpy())
        joined = columns.withColumn("template", F.lit(None).cast("array<bigint>"))
    else:
        held = np.zeros(0, np.int64)
        each = found.select("page", F.explode("elements").alias("element")).join(recurring, "element")
        joined = columns.join(materialize(each.groupBy("page").agg(F.collect_set("element").alias("template")), "page-templates"), "page", "left")

    @F.arrow_udf("string")
    def text(sources: pa.Array, hosts: pa.Array, templates: pa.Array) -> pa.Array:
        out = []
        for source, host, template in zip(sources, hosts, templates, strict=True):
            pieces, elements = parse(source.as_py() or "")
            keys = _keys(host.as_py(), elements, pieces)
            known = set(template.as_py() or ())
            if len(held) and keys:
                own = np.array(list(keys))
                known.update(own[held[np.minimum(np.searchsorted(held, own), len(held) - 1)] == own].tolist())
            out.append(text_of(without_templates(pieces, elements, {h for key, h in keys.items() if key in known})))
        return pa.array(out, pa.string())

    out = joined.select("page_id", "url", text("html", "host", "template").alias("text"))
    return out.withColumn("n_chars", F.length("text").cast("long"))
