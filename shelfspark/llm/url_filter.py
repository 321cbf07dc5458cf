"""Judge urls by a few rules and a long list of blocked urls.

Rules name hosts and paths. A url that no rule fits is blocked if the list has
it. The list's canonical urls are hashed into a blocked Bloom filter, which is
small enough to send to every task whatever the length of the list. Most urls
end there; the few that the filter lets through as possible hits are joined with
the list itself, which removes the false ones. Everything is DataFrame
operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.session import materialize

BLOCK, ALLOW = "block", "allow"
# A url sets one bit in each word of a single block.
WORDS = 8
BITS_PER_URL = 16
# Most blocks of a filter, about 50 MB in memory. A list of over 17 million urls
# gets fewer bits for each, so more of its misses need the exact join.
MAX_BLOCKS = 1 << 19
# A url with more than one in so many of the possible hits is joined by itself.
HOT_SHARE = 1000
# Query parameters that say where a visitor came from, not which page is meant.
_TRACKING = r"^(utm_[^=]*|gclid|fbclid|ref)(=|$)"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where paths start with `path`."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a url; both empty where there is no `://`."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, n), F.lit("")) for n in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def canonical_url(url: Column) -> Column:
    """One spelling for all urls of a page: no scheme, login, usual port, fragment or tracking parameters; null without a host."""
    host, path = host_and_path(url)
    host = F.regexp_replace(F.regexp_replace(host, r"(?s)^.*@", ""), r"\.?(:(80|443)?)?$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike(_TRACKING)))
    page = F.concat(host, F.when(path == "", "/").otherwise(path), F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))
    return F.when(host != "", page)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does.

    Of equally long ones the rule with the longer host counts, then the first.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(reversed(rules), key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def _bit(url: Column, word: int) -> Column:
    """The bit that a url sets in a word of its block: six bits of a second hash tell which."""
    place = F.shiftrightunsigned(F.xxhash64(url, F.lit(1)), 6 * word).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)


def bloom_filter(urls: DataFrame, blocks: int) -> DataFrame:
    """Blocked Bloom filter of a column `canonical`: a row for each block in use, with its words."""
    words = [F.bit_or(_bit(F.col("canonical"), i)).alias(f"word_{i}") for i in range(WORDS)]
    return urls.groupBy(_block(F.col("canonical"), blocks).alias("block")).agg(*words)


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """Verdict on every page's url: page_id, host, path, rule, verdict.

    `listed` has a column `url` with the blocked ones, in any spelling. `rules`
    come first; where none fits, `rule` is null and the list decides. A url
    that is null or has no host is allowed unless a rule fits it. Repeated rows
    are judged each, repeated and null urls of the list change nothing.
    """
    listed = listed.select(canonical_url(F.col("url")).alias("canonical")).where("canonical is not null").distinct()
    listed = materialize(listed, "listed-urls")
    blocks = min(MAX_BLOCKS, 1 + listed.count() * BITS_PER_URL // (64 * WORDS))
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
    open_url = F.when(F.col("fits").isNull(), canonical_url(F.col("url")))
    judged = judged.select("page_id", "host", "path", "fits.rule", "fits.verdict", open_url.alias("canonical"))

    url = F.col("canonical")
    hit = F.lit(True)
    for i in range(WORDS):
        hit &= F.col(f"word_{i}").bitwiseAND(_bit(url, i)) != 0
    passed = judged.withColumn("block", _block(url, blocks)).join(F.broadcast(bloom_filter(listed, blocks)), "block", "left")
    passed = materialize(passed.select(*judged.columns, F.coalesce(hit & url.isNotNull(), F.lit(False)).alias("possible")), "judged-urls")
    return _confirm(passed, listed)


def _confirm(passed: DataFrame, listed: DataFrame) -> DataFrame:
    """Join the possible hits with the list; urls with very many rows go a way of their own."""
    columns = ["page_id", "host", "path", "rule"]
    possible = passed.where("possible").select(*columns, "canonical")
    found = possible.groupBy("canonical").agg(F.count("*").alias("n"))
    found = found.join(listed.withColumn("listed", F.lit(True)), "canonical", "left")
    found = materialize(found, "possible-urls")
    hot = F.col("n") * HOT_SHARE > found.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    many = F.broadcast(found.where(hot))  # at most HOT_SHARE urls
    few = possible.join(many, "canonical", "left_anti").join(found.where(~hot), "canonical")
    verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW).alias("verdict")
    rest = passed.where("not possible").select(*columns, F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"))
    return rest.union(possible.join(many, "canonical").select(*columns, verdict)).union(few.select(*columns, verdict))
