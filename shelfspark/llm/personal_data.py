"""Find and mask personal data in texts.

Regular expressions propose spans, checks on the digits confirm them (Luhn for
cards, mod 97 for bank accounts, value ranges for addresses), and words near a
span raise its score. Emails, IP addresses, card and phone numbers count
whatever is near them; a national number has no checksum and counts only with
a word beside it that says what it is.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id")

# Score of a span before its surroundings are read, what a context word adds,
# and the least score that counts.
BASE_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "national_id": 0.3}
CONTEXT_BONUS = 0.3
THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT = {
    "email": r"e-?mail|contact|write|mail",
    "ip": r"ip|address|host|server|login",
    "card": r"card|visa|mastercard|amex|credit|debit|payment",
    "phone": r"phone|tel|mobile|call|fax|whatsapp",
    "iban": r"iban|account|bank|transfer|konto|compte|cuenta",
    "national_id": r"ssn|social security|national id|identity number",
}
_CONTEXT = {kind: re.compile(rf"\b(?:{words})\b", re.IGNORECASE) for kind, words in CONTEXT.items()}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can start only where a run of digits starts, which the look-behind
# says outright; without it a long run would be tried again from each digit.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_NATIONAL = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn checksum."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number has a valid check part."""
    plain = account.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _emails(text: str):
    done, at = 0, text.find("@")
    while at >= 0:
        end = at + 1
        if domain := _DOMAIN.match(text, at + 1):
            start = at
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                done = end = domain.end()
                yield start, end
        at = text.find("@", end)


def _octet(part: str) -> bool:
    value = part.lstrip("0")
    return len(value) <= 3 and int(value or 0) <= 255


def _accounts(text: str):
    """Bank account numbers; words and numbers after one can look like more of it, so shorter ends are tried too."""
    m = _IBAN.search(text)
    while m:
        start, end = m.span()
        while end > start and not mod97(text[start:end]):
            end = text.rfind(" ", start, end)
        if end > start:
            yield start, end
        m = _IBAN.search(text, max(end, start + 1))


def _numbers(text: str):
    for m in _IP.finditer(text):
        if all(map(_octet, m.groups())):
            yield "ip", m
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _NOT_DIGITS.sub("", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                yield "card", m
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
                yield "phone", m
    for m in _NATIONAL.finditer(text):
        yield "national_id", m


def _score(text: str, kind: str, start: int, end: int) -> float:
    near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
    return min(1.0, BASE_SCORE[kind] + (CONTEXT_BONUS if _CONTEXT[kind].search(near) else 0.0))


def find_spans(text: str | None) -> list[Span]:
    """Personal data in one text, by start and then by the order of KINDS."""
    if not text:
        return []
    found = [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        found += [(kind, m.start(), m.end()) for kind, m in _numbers(text)]
        found += [("iban", *span) for span in _accounts(text)]
    scored = (Span(*x, _score(text, *x)) for x in found)
    return sorted((x for x in scored if x.score >= THRESHOLD), key=lambda x: (x.start, KINDS.index(x.kind)))


def mask(text: str | None) -> str | None:
    """The text with each span replaced by its kind in brackets; overlapping spans get one mark."""
    spans = find_spans(text)
    if not spans:
        return text
    out, done = [], 0
    for x in spans:
        if x.start >= done:
            out += [text[done : x.start], f"[{x.kind.upper()}]"]
        done = max(done, x.end)
    return "".join([*out, text[done:]])


def personal_data_spans(text: Column) -> Column:
    """Spans of personal data in a text column (code points, end exclusive); a null text has none."""

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(
            pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
        )
        return pa.array([[x._asdict() for x in find_spans(t.as_py())] for t in texts], kind)

    return spans(text)


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns, with personal data in `text` masked.

    Rows are handled one by one, so repeated rows give repeated results; null
    and empty texts stay as they are, and other columns are not touched.
    """

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([mask(t.as_py()) for t in texts], pa.string())

    return documents.withColumn(text, masked(F.col(text)))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def _of_kinds(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of the base kinds.

    One row for each row of `documents`, in which only doc_id and text are
    read. A text without personal data, an empty one and a null one have zero
    counts and empty lists.
    """
    found = documents.select("doc_id", personal_data_spans(F.col("text")).alias("found"))
    base = _of_kinds("found", *BASE_KINDS)
    return found.select(
        "doc_id",
        *[F.size(_of_kinds("found", kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"),
    )
