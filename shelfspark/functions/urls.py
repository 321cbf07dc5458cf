"""Link resolution as Spark column expressions.

Captured pages hold links as written: absolute, protocol-relative (//host/x),
root-relative (/x), query-only (?page=2), fragment-only or relative to the
page's directory. They are resolved against the page url by the usual
relative-reference rules so that links can be joined to captured urls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.functions.text import strip_ws

_SCHEME = r"^([A-Za-z][A-Za-z0-9+.-]*):"
_ORIGIN = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)"


def _remove_dot_segments(target: Column) -> Column:
    """Take `.` and `..` segments out of a rooted path; its query and fragment stay as they are.

    Each `..` removes the segment before it; at the root there is none to remove.
    """
    path = F.regexp_extract(target, r"^[^?#]*", 0)
    segments = F.split(F.substring(path, F.lit(2), F.length(path)), "/")

    def step(kept: Column, segment: Column) -> Column:
        parent = F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0)))
        return F.when(segment == "..", parent).when(segment == ".", kept).otherwise(F.concat(kept, F.array(segment)))

    kept = F.aggregate(segments, F.array().cast("array<string>"), step)
    # A path that ends in a dot segment names a folder.
    kept = F.when(F.element_at(segments, -1).isin(".", ".."), F.concat(kept, F.array(F.lit("")))).otherwise(kept)
    plain = F.concat(F.lit("/"), F.array_join(kept, "/"), F.substring(target, F.length(path) + 1, F.length(target)))
    return F.when(path.contains("/."), plain).otherwise(target)


def usable_href(href: Column) -> Column:
    """False for hrefs that lead nowhere: missing, blank or javascript."""
    t = strip_ws(href)
    return href.isNotNull() & (t != "") & ~F.lower(t).startswith("javascript:")


def url_parts(base: Column) -> Column:
    """Pieces of a page url that relative links resolve against.

    Computing them once per page (as a column) keeps them out of the
    per-link work when many links of a page are resolved.
    """
    origin = F.regexp_extract(base, _ORIGIN, 1)
    no_query = F.regexp_extract(base, r"^([^?#]*)", 1)
    directory = F.when(no_query == origin, F.concat(origin, F.lit("/"))).otherwise(
        F.regexp_extract(no_query, r"^(.*/)", 1)
    )
    return F.struct(
        F.regexp_extract(base, _SCHEME, 1).alias("scheme"),
        origin.alias("origin"),
        no_query.alias("no_query"),
        F.regexp_extract(base, r"^([^#]*)", 1).alias("no_fragment"),
        F.substring(directory, F.length(origin) + 1, 1 << 30).alias("dir_path"),
    )


def resolve_stripped(parts: Column, h: Column) -> Column:
    """Resolve an href already trimmed of white space against url_parts."""
    host = F.regexp_extract(h, r"^//[^/?#]*", 0)
    rest = F.substring(h, F.length(host) + 1, F.length(h))
    return (
        F.when(h.rlike(_SCHEME), h)
        .when(h.startswith("//"), F.concat(parts["scheme"], F.lit(":"), host, F.when(rest.startswith("/"), _remove_dot_segments(rest)).otherwise(rest)))
        .when(h.startswith("/"), F.concat(parts["origin"], _remove_dot_segments(h)))
        .when(h.startswith("?"), F.concat(parts["no_query"], h))
        .when(h.startswith("#"), F.concat(parts["no_fragment"], h))
        .otherwise(F.concat(parts["origin"], _remove_dot_segments(F.concat(parts["dir_path"], h))))
    )


def resolve(base: Column, href: Column, parts: Column | None = None) -> Column:
    """Absolute url of `href` as found on the page at `base`.

    Returns null for hrefs that lead nowhere (see usable_href). Pass `parts`
    (url_parts of base, as a column) when resolving many links of a page.
    """
    p = parts if parts is not None else url_parts(base)
    return F.when(usable_href(href), resolve_stripped(p, strip_ws(href)))


def url_path(url: Column) -> Column:
    """Path part of an absolute url ('' when it has none)."""
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)


def is_product_url(url: Column) -> Column:
    """Product pages live under /p/."""
    return url_path(url).startswith("/p/")
